"""One report per corpus operator over the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.config import fresh_workspace
from cabflow.llm import alignment, decontamination, line_frequency, near_dedup, nearest, personal_data, repeated_text, sampled_pieces, sharding, token_counts, toxicity, warc


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document. One in five labelled documents is kept out of the fit."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = _table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(docs, _table(spark, data_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", "lang", held_out.alias("held_out"), toxicity.toxicity_score(F.col("text"), model).alias("score"))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
                         toxicity.is_toxic(F.col("score"), F.col("lang"), model).alias("toxic"))


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4,096 tokens."""
    docs = _table(spark, data_dir, "documents")
    sized = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return token_counts.count_tokens(sized).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 4096).alias("over_limit"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents shuffled uniformly into 40 shards whose row counts differ by one at most."""
    docs = _table(spark, data_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"),
    )
    return sharding.shuffle_into_shards(docs, n_shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_by_line_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of each document, and whether it passes the quality rules."""
    judged = line_frequency.judge_lines(_table(spark, data_dir, "documents"))
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & ~F.col("depleted")).alias("kept"), "n_template_words",
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80 percent of their word pairs, with the one that stays."""
    rule = near_dedup.NearDuplicates(words=2)
    return near_dedup.near_duplicate_groups(_table(spark, data_dir, "documents"), rule=rule)


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items found in documents, with the place and similarity of each."""
    return decontamination.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archives, read them back, and describe each page's record."""
    folder = fresh_workspace(spark, "archives")
    warc.write_archives(_table(spark, data_dir, "pages"), folder)
    page = lambda uri: F.regexp_extract(uri, "<urn:page:(-?[0-9]+)>", 1).try_cast("long")
    records = warc.read_archives(spark, folder, with_payload=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
    stored = records.where("record_type = 'response'").select(F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("stored_bytes"))
    return records.join(stored, "refers_to", "left").select(
        "page_id", F.coalesce("payload_bytes", "stored_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and all places."""
    found = personal_data.find_personal_data(_table(spark, data_dir, "documents"))

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(number, personal_data.KINDS), F.sha2(places(F.col("base")).cast("binary"), 256).alias("base_sha256"),
                        places(F.array_sort(F.concat("base", "learned"))).alias("spans"))


def sample_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two different random segmentations of every document, with their pieces and probabilities."""
    return sampled_pieces.sample_pieces(_table(spark, data_dir, "documents"), k=2)


def remove_repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without the 200-byte stretches that occur more than once."""
    cleaned = repeated_text.remove_repeats(_table(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cleaned.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                          F.sha2("kept", 256).alias("kept_sha256"))


def find_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = _table(spark, data_dir, "embeddings")
    return nearest.nearest(vectors, vectors.where("vec_id % 50 = 0")).select("query_id", "rank", "vec_id", "score")


def align_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how common the linked pairs are."""
    return alignment.align_tokenizers(_table(spark, data_dir, "documents"))
