"""The corpus reports over a whole data folder: columns and one row per document."""

import pytest

from cabflow.llm import queries

COLUMNS = {
    "count_document_tokens": ["doc_id", "n_bytes", "n_tokens", "over_limit"],
    "group_near_duplicates": ["doc_id", "n_shingles", "component_id", "kept"],
    "align_document_tokens": ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"],
    "shard_documents": ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"],
}


@pytest.mark.parametrize("name", COLUMNS)
def test_report_has_one_row_per_document(spark, small_dir, name):
    report = getattr(queries, name)(spark, small_dir)
    assert report.columns == COLUMNS[name]
    ids = sorted(r.doc_id for r in report.select("doc_id").collect())
    assert ids == sorted(r.doc_id for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id").collect())


def test_nearest_report_has_five_ranks_per_query(spark, small_dir):
    rows = queries.find_nearest_vectors(spark, small_dir).collect()
    assert rows and {r["rank"] for r in rows} == {1, 2, 3, 4, 5} and all(r.query_id % 50 == 0 != r.vec_id - r.query_id for r in rows)
