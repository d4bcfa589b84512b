"""Monthly batch jobs: raw -> bronze -> silver -> gold -> serving, plus layer profiling.

Each job reads its input layer, runs its gate before anything is written and writes
through Spark's commit protocol, so a failed gate or a lost executor never leaves a
half-written month behind. Only one-row gate metrics come back to the Spark driver.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.model import (
    DEFAULT_RULES,
    GOLD_TABLES,
    PICKUP_DATE,
    PICKUP_TS,
    RAW_TRIP_SCHEMA,
    SOURCE_MONTH,
    CleaningRules,
    YearMonth,
    month_range,
)
from cabflow.operators.cleaning import clean_trips, derive_pickup_date, filter_month, quarantine_trips
from cabflow.operators.gates import DropRateError, GateError, check_drop_rate, check_non_empty, count_rows
from cabflow.operators.layouts import require_fitting_values, to_declared_layout
from cabflow.operators.profile import profile_layer
from cabflow.operators.schema_check import SchemaMismatch, require_schema
from cabflow.operators.summaries import summaries_from_parts, summary_parts
from cabflow.plans.layout import Lakehouse
from cabflow.sinks.files import adopt_month_folder, replace_month_folder, write_month_partition
from cabflow.sinks.fs import delete_own_path, matching_paths
from cabflow.sinks.serving import (
    ensure_serving_database,
    ensure_serving_tables,
    month_rows,
    replace_month,
    serving_table_name,
)
from cabflow.sources.tables import raw_file_schema, read_gold_month, read_layer, read_raw_month, read_silver_month, read_zones

log = logging.getLogger(__name__)


def _ym(month: str | YearMonth) -> YearMonth:
    return month if isinstance(month, YearMonth) else YearMonth.parse(month)


# --- ingest ---------------------------------------------------------------------------

def ingest_month(spark: SparkSession, raw_path: str, lake: Lakehouse, month: str | YearMonth) -> int:
    """Load one monthly raw file into bronze, unfiltered, with the pickup date.

    Refuses a file whose schema differs from the declared one and a month without rows,
    before writing. Bronze is partitioned by source month and pickup date; the month's
    folder is replaced whole, so a rerun equals a single run and other months stay.
    Returns the number of rows loaded.
    """
    ym = _ym(month)
    require_schema(RAW_TRIP_SCHEMA, raw_file_schema(spark, raw_path), raw_path, allow_extra=False)
    return _load_bronze(read_raw_month(spark, raw_path, ym), lake, ym)


def _load_bronze(raw: DataFrame, lake: Lakehouse, ym: YearMonth) -> int:
    n = check_non_empty(count_rows(raw), "raw trip file", str(ym))
    replace_month_folder(derive_pickup_date(raw), lake.bronze, ym)
    return n


def ingest_monthly_files(spark: SparkSession, folder: str, lake: Lakehouse, older_layouts: bool = False) -> dict[str, int | None]:
    """Load every `yellow_tripdata_<YYYY-MM>.parquet` of a folder into bronze under the month in its name.

    Such files hold the trip columns only. A file with other columns or types, or without rows, is
    refused and leaves its month as it was. With `older_layouts`, files in the layout of earlier years are
    brought to today's, unless a value does not fit. Returns the rows loaded by month, None for a refused file.
    """
    loaded: dict[str, int | None] = {}
    for path in matching_paths(spark, monthly_file(folder, "????-??")):
        ym = path.removesuffix(".parquet")[-7:]
        try:
            loaded[ym] = ingest_monthly_file(spark, path, lake, ym, older_layouts)
        except (SchemaMismatch, GateError) as refused:
            log.warning("%s refused: %s", path, refused)
            loaded[ym] = None
    return loaded


def monthly_file(folder: str, month: str) -> str:
    return f"{folder.rstrip('/')}/yellow_tripdata_{month}.parquet"


def ingest_monthly_file(spark: SparkSession, path: str, lake: Lakehouse, month: str | YearMonth, older_layouts: bool = False) -> int:
    """Load one published file, which has no month column, into bronze under the given month."""
    declared, found = T.StructType([f for f in RAW_TRIP_SCHEMA.fields if f.name != SOURCE_MONTH]), raw_file_schema(spark, path)
    if older_layouts:
        rows = spark.read.schema(found).parquet(path)
        require_fitting_values(rows, declared, path)
        rows = to_declared_layout(rows, declared)
    else:
        require_schema(declared, found, path, allow_extra=False)
        rows = spark.read.schema(declared).parquet(path)
    return _load_bronze(rows.withColumn(SOURCE_MONTH, F.lit(str(_ym(month)))), lake, _ym(month))


def read_bronze_month(spark: SparkSession, lake: Lakehouse, month: str | YearMonth) -> DataFrame:
    """Bronze rows of one source month (only that month's folder is read)."""
    return read_layer(spark, lake.bronze).where(F.col(SOURCE_MONTH) == F.lit(str(_ym(month))))


# --- clean ----------------------------------------------------------------------------

@dataclass(frozen=True)
class CleanResult:
    month: str
    month_count: int
    silver_count: int
    quarantine_count: int
    drop_pct: float


def clean_month(spark: SparkSession, lake: Lakehouse, month: str | YearMonth,
                rules: CleaningRules = DEFAULT_RULES) -> CleanResult:
    """Clean one source month of bronze into silver, behind the drop-rate gate.

    Rows to keep (own source month, pickup date in the month, valid) are shuffled once, into ranges
    of pickup time: copies of a row share a range, so they are removed without another shuffle,
    and a range covers few days, so each day gets few files. Kept and rejected rows are written to a
    staging folder; the gate counts them there from file footers. Only when it passes do the
    staged files move into silver and quarantine, without being written again. Both replace the
    whole month, so days that a new delivery no longer holds disappear. A failed gate leaves
    silver unchanged.
    """
    ym = _ym(month)
    in_month = filter_month(read_bronze_month(spark, lake, ym), ym)
    month_count = count_rows(in_month)
    if month_count == 0:
        raise GateError(f"bronze has no rows for {ym}; nothing to clean")
    kept = in_month.repartitionByRange(PICKUP_TS).transform(clean_trips, ym, rules)
    rejected = in_month.transform(quarantine_trips, ym, rules).hint("rebalance", PICKUP_DATE)
    stage = lake.staging(f"clean-{ym}-{uuid.uuid4().hex[:8]}")

    def write_staged(rows: DataFrame, name: str) -> int:
        rows.drop(SOURCE_MONTH).write.partitionBy(PICKUP_DATE).parquet(f"{stage}/{name}")
        return count_rows(spark.read.schema(rows.schema).parquet(f"{stage}/{name}"))

    try:
        silver_count = write_staged(kept, "kept")
        pct = check_drop_rate(month_count, silver_count, rules.max_drop_pct)
        quarantine_count = write_staged(rejected, "rejected")
        adopt_month_folder(spark, f"{stage}/kept", lake.silver, ym)
        adopt_month_folder(spark, f"{stage}/rejected", lake.quarantine, ym)
    finally:
        delete_own_path(spark, stage)
    return CleanResult(str(ym), month_count, silver_count, quarantine_count, pct)


# --- aggregate --------------------------------------------------------------------------

def aggregate_month(spark: SparkSession, lake: Lakehouse, zones: DataFrame, month: str | YearMonth) -> dict[str, int]:
    """Build the four gold summaries of one silver month and write each as its month partition.

    Silver is read once: one grouping-sets aggregate yields the per-date, per-hour and
    per-zone parts, which are persisted (a few hundred rows) and shaped into the four
    summaries. Each summary is gated on being non-empty before its write; each write
    replaces only partition `month`. Returns rows written per table.
    """
    ym = _ym(month)
    silver = read_silver_month(spark, lake.silver, ym)
    parts = summary_parts(silver).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        written = {}
        for table, summary in summaries_from_parts(parts, zones, ym).items():
            n = check_non_empty(count_rows(summary), table, str(ym))
            write_month_partition(summary.drop("year_month"), lake.gold(table), ym)
            written[table] = n
    finally:
        parts.unpersist()
    return written


def gold_month_report(spark: SparkSession, lake: Lakehouse, month: str | YearMonth) -> DataFrame:
    """Per gold table: rows and sum of trip_count in partition `month`, read back."""
    ym = str(_ym(month))
    parts = [
        read_gold_month(spark, lake.gold(t), ym).agg(
            F.lit(t).alias("table_name"), F.lit(ym).alias("year_month"),
            F.count(F.lit(1)).alias("row_count"), F.sum("trip_count").cast("long").alias("trip_total"))
        for t in GOLD_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- publish ----------------------------------------------------------------------------

def publish_month(spark: SparkSession, lake: Lakehouse, month: str) -> dict[str, int]:
    """Load one month of the four gold summaries into the serving tables.

    The month text is validated before any change. Each table's month partition is
    overwritten in one statement, so publishing twice leaves the same rows as once and
    other months are untouched. An empty summary fails its table's load.
    """
    ym = str(YearMonth.parse(month))
    db = lake.serving_database
    ensure_serving_database(spark, db, lake.serving)
    ensure_serving_tables(spark, db)
    loaded = {}
    for table in GOLD_TABLES:
        rows = read_gold_month(spark, lake.gold(table), ym)
        loaded[serving_table_name(table)] = replace_month(spark, db, serving_table_name(table), rows, ym)
    return loaded


def serving_month_report(spark: SparkSession, lake: Lakehouse, month: str) -> DataFrame:
    """Per serving table: its rows for `month`."""
    ym = str(YearMonth.parse(month))
    db = lake.serving_database
    parts = [
        month_rows(spark, db, serving_table_name(t), ym).agg(
            F.lit(serving_table_name(t)).alias("table_name"), F.lit(ym).alias("year_month"),
            F.count(F.lit(1)).alias("row_count"))
        for t in GOLD_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- backfill ---------------------------------------------------------------------------

BACKFILL_STAGES = ("ingest", "clean", "aggregate", "publish")


def backfill_months(spark: SparkSession, raw_path: str, zones_path: str, lake: Lakehouse,
                    first: str, last: str, rules: CleaningRules = DEFAULT_RULES) -> list[dict]:
    """Run ingest, clean, aggregate and publish for each month of a range, in order.

    A failing stage stops that month and all later ones; months already done stay done.
    Returns one record per month attempted.
    """
    zones = read_zones(spark, zones_path)
    out = []
    for ym in month_range(first, last):
        rec = {"year_month": str(ym), "raw_rows": None, "silver_rows": None, "drop_pct": None,
               "status": "ok", "failed_stage": None}
        stage = "ingest"
        try:
            rec["raw_rows"] = ingest_month(spark, raw_path, lake, ym)
            stage = "clean"
            res = clean_month(spark, lake, ym, rules)
            rec["silver_rows"], rec["drop_pct"] = res.silver_count, res.drop_pct
            stage = "aggregate"
            aggregate_month(spark, lake, zones, ym)
            stage = "publish"
            publish_month(spark, lake, str(ym))
        except Exception as exc:  # any failure belongs in the report, Spark's own errors too
            if isinstance(exc, GateError) and rec["raw_rows"] is None:
                rec["raw_rows"] = 0  # the file holds no row of the month
            if stage == "clean":
                rec["silver_rows"] = 0  # a failed clean writes nothing
            rec["status"], rec["failed_stage"], rec["error"] = "failed", stage, str(exc)
            if isinstance(exc, DropRateError):
                rec["drop_pct"] = exc.drop_pct
            out.append(rec)
            break
        out.append(rec)
    return out


# --- profile ----------------------------------------------------------------------------

def profile_bronze(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    """One-row profile of the whole batch bronze layer."""
    return profile_layer(read_layer(spark, lake.bronze))
