"""A backfill that resumes: a journal table remembers which stages of which month are finished.

Each stage reached by a run adds one row to the journal once its tables are complete. A later run skips
what is finished, unless the month's raw file was delivered anew, and goes on with the rest in order.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from cabflow.model import DEFAULT_RULES, CleaningRules, month_range
from cabflow.plans import batch_jobs
from cabflow.plans.layout import Lakehouse
from cabflow.sinks.fs import content_mark, path_exists
from cabflow.sources.tables import read_zones

log = logging.getLogger(__name__)
JOURNAL = "run_no int, year_month string, stage string, outcome string, row_count long, raw_mark string"


def read_journal(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    """All stages reached so far: run_no, year_month, stage, outcome, row_count and the raw file's mark."""
    path = lake.table("backfill_journal")
    return spark.read.schema(JOURNAL).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], JOURNAL)


def resume_backfill(spark: SparkSession, raw_folder: str, zones_path: str, lake: Lakehouse, first: str, last: str,
                    rules: CleaningRules = DEFAULT_RULES) -> int:
    """Do the open stages of a range of months from published monthly files; returns the run's number.

    A failing stage stops its month and all later ones. The journal has one row per stage and run, so the
    job reads it whole.
    """
    past = sorted(read_journal(spark, lake).collect(), key=lambda r: r.run_no)
    run_no = past[-1].run_no + 1 if past else 1
    finished = {(r.year_month, r.stage): r for r in past if r.outcome == "done"}

    def note(month: str, stage: str, outcome: str, rows: int | None, mark: str | None) -> None:
        entry = spark.createDataFrame([(run_no, month, stage, outcome, rows, mark)], JOURNAL)
        entry.coalesce(1).write.mode("append").parquet(lake.table("backfill_journal"))

    for month in map(str, month_range(first, last)):
        raw = batch_jobs.monthly_file(raw_folder, month)
        mark = content_mark(spark, raw)
        stages = {
            "ingest": lambda: batch_jobs.ingest_monthly_file(spark, raw, lake, month),
            "clean": lambda: batch_jobs.clean_month(spark, lake, month, rules).silver_count,
            "aggregate": lambda: sum(batch_jobs.aggregate_month(spark, lake, read_zones(spark, zones_path), month).values()),
            "publish": lambda: sum(batch_jobs.publish_month(spark, lake, month).values()),
        }
        for stage, work in stages.items():
            before = finished.get((month, stage))
            if before and mark in (None, before.raw_mark):
                note(month, stage, "skipped", before.row_count, before.raw_mark)
                continue
            try:
                rows = work()
            except Exception as failure:  # any failure belongs in the journal, Spark's own errors too
                log.warning("%s of %s failed: %s", stage, month, failure)
                note(month, stage, "failed", None, mark)
                return run_no
            note(month, stage, "done", rows, mark)
    return run_no
