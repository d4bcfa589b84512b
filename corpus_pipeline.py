"""Turns a folder of raw documents into sampled token sequences for training.

Toxic documents go, one document of each near-duplicate group stays, documents that hold benchmark
items go, personal data is masked, and the rest is segmented. Each stage reads what the one before
it wrote, so a failed run can resume between stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm import decontamination, near_dedup, personal_data, sampled_pieces, toxicity
from cabflow.llm.staging import staged


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents below the toxicity threshold of their language, by a classifier fitted on the labels."""
    model = toxicity.fit_toxicity(docs, _table(spark, data_dir, "labels"))
    score = "_score_" + "_".join(docs.columns)  # a name that no column has
    scored = docs.withColumn(score, toxicity.toxicity_score(F.col("text"), model))
    return scored.where(~toxicity.is_toxic(F.col(score), F.col("lang"), model)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80 percent of its five-word runs."""
    groups = near_dedup.near_duplicate_groups(docs)
    return docs.join(groups.where(~F.col("kept")).select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return decontamination.without_leaks(docs, _table(spark, data_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return personal_data.mask_personal_data(docs)


def segment(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Two different random segmentations of every document."""
    return sampled_pieces.sample_pieces(docs, k=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("segmentation", segment),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = _table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
