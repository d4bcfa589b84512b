"""Reports over a data folder of trip tables, one function per question.

Every function takes a session and a folder holding `trip_records`, `taxi_zones`,
`trip_messages` and `flow_updates` as Parquet, and returns a DataFrame. Reports that
need the lakehouse layers run the jobs into a fresh workspace under the session's
shared checkpoint folder first. Nothing is collected except one-row gate metrics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.config import fresh_workspace
from cabflow.model import (
    DEFAULT_RULES,
    GOLD_TABLES,
    LAYER_COLUMNS,
    RAW_COLUMNS,
    RAW_TRIP_SCHEMA,
    SOURCE_MONTH,
    TRIP_COLUMNS,
    YearMonth,
)
from cabflow.operators import cleaning, flow, messages, profile, sampling, summaries, zones
from cabflow.operators.gates import drop_rate_report, non_empty_report
from cabflow.operators.schema_check import schema_report
from cabflow.plans import batch_jobs
from cabflow.plans.layout import Lakehouse, TripTables
from cabflow.sinks.files import replace_month_folder
from cabflow.sinks.serving import SERVING_COLUMNS
from cabflow.sources.tables import (
    raw_file_schema,
    read_gold_month,
    read_layer,
    read_raw,
    read_raw_month,
    read_silver_month,
    read_zones,
)
from cabflow.sources.topics import read_topic

DEFAULT_MONTH = "2026-01"


def _tables(data_dir: str) -> TripTables:
    return TripTables(data_dir)


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """All raw trip rows with the declared schema."""
    return read_raw(spark, _tables(data_dir).trip_records)


def dated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """All raw trips with their UTC pickup date: the bronze rows, computed without a write."""
    return cleaning.derive_pickup_date(trips(spark, data_dir))


def zone_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_zones(spark, _tables(data_dir).taxi_zones)


def silver_rows(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Silver rows of a month, computed lazily from its own source month."""
    raw = read_raw_month(spark, _tables(data_dir).trip_records, month)
    return cleaning.clean_trips(cleaning.derive_pickup_date(raw), month)


# --- cleaning steps over the raw table -------------------------------------------------

def derive_pickup_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return dated_trips(spark, data_dir).select(*LAYER_COLUMNS)


def filter_month(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return cleaning.filter_month(dated_trips(spark, data_dir), month).select(*LAYER_COLUMNS)


def dedup_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.dedup_exact(trips(spark, data_dir)).select(*RAW_COLUMNS)


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.fill_defaults(trips(spark, data_dir))


def require_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.require_fields(trips(spark, data_dir))


def filter_valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.filter_valid_trips(trips(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    raw = read_raw_month(spark, _tables(data_dir).trip_records, month)
    return cleaning.cleaning_audit(cleaning.derive_pickup_date(raw), month)


def quarantine_invalid_trips(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Rejected trips with the first rule each fails, written to the quarantine layer and read back."""
    raw = read_raw_month(spark, _tables(data_dir).trip_records, month)
    rows = cleaning.quarantine_trips(cleaning.derive_pickup_date(raw), month).select(*LAYER_COLUMNS, "reason")
    lake = _lake(spark)
    replace_month_folder(rows, lake.quarantine, month)
    return read_layer(spark, lake.quarantine, rows.schema).select(*rows.columns)


def spillover_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.spillover_profile(trips(spark, data_dir))


def check_raw_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return schema_report(spark, RAW_TRIP_SCHEMA, raw_file_schema(spark, _tables(data_dir).trip_records))


def scan_raw_month(spark: SparkSession, data_dir: str, month: str = "2026-02") -> DataFrame:
    return read_raw_month(spark, _tables(data_dir).trip_records, month)


# --- gates ---------------------------------------------------------------------------

def gate_non_empty(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH,
                   dataset: str = "trip_records") -> DataFrame:
    raw = read_raw_month(spark, _tables(data_dir).trip_records, month, check_schema=False)
    return non_empty_report(spark, raw, dataset, month)


def gate_drop_rate(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH,
                   limit: float = DEFAULT_RULES.max_drop_pct) -> DataFrame:
    raw = read_raw_month(spark, _tables(data_dir).trip_records, month)
    raw_count, clean_count = cleaning.month_clean_counts(cleaning.derive_pickup_date(raw), month)
    return drop_rate_report(spark, month, raw_count, clean_count, limit)


# --- summaries -------------------------------------------------------------------------

def daily_summary(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return summaries.daily_summary(silver_rows(spark, data_dir, month), month)


def hourly_summary(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return summaries.hourly_summary(silver_rows(spark, data_dir, month), month)


def location_summary(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return summaries.location_summary(silver_rows(spark, data_dir, month), zone_table(spark, data_dir), month)


def borough_summary(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return summaries.borough_summary(silver_rows(spark, data_dir, month), zone_table(spark, data_dir), month)


def order_summaries(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return summaries.rank_summary(location_summary(spark, data_dir, month), "location_summary")


def top_pickup_zones(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH, k: int = 10) -> DataFrame:
    return summaries.top_summary_rows(location_summary(spark, data_dir, month), "location_summary", k)


def join_zone_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.zone_trip_counts(trips(spark, data_dir), zone_table(spark, data_dir))


def join_trip_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.attach_pickup_zone(trips(spark, data_dir), zone_table(spark, data_dir))


# --- profiles ---------------------------------------------------------------------------

def profile_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_partitions(dated_trips(spark, data_dir))


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_nulls(dated_trips(spark, data_dir))


def list_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.list_partitions(dated_trips(spark, data_dir))


def earliest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.earliest_trips(dated_trips(spark, data_dir))


# --- replay selection -------------------------------------------------------------------

REPLAY_DEFAULTS = {"month": "2026-03", "day": 15, "start_hour": 8, "end_hour": 11}


def filter_time_slice(spark: SparkSession, data_dir: str, month: str = "2026-03", day: int | None = 15,
                      start_hour: int | None = 8, end_hour: int | None = 11) -> DataFrame:
    return sampling.filter_time_slice(trips(spark, data_dir), month, day, start_hour, end_hour)


def sample_ordered(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 0) -> DataFrame:
    return sampling.sample_ordered(filter_time_slice(spark, data_dir), n, seed)


def encode_trip_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.encode_trip_json(trips(spark, data_dir))


# --- net flow over tables ----------------------------------------------------------------

def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_topic(spark, _tables(data_dir).trip_messages)


def _updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_topic(spark, _tables(data_dir).flow_updates)


def decode_flow_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.decode_flow_fields(_messages(spark, data_dir))


def flow_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return flow.flow_events(messages.decode_flow_fields(_messages(spark, data_dir), keep=[]))


def net_flow_sliding(spark: SparkSession, data_dir: str, length: str = flow.WINDOW_LENGTH,
                     slide: str = flow.WINDOW_SLIDE) -> DataFrame:
    return flow.net_flow(flow_events(spark, data_dir), length, slide)


def net_flow_tumbling(spark: SparkSession, data_dir: str, length: str = flow.WINDOW_LENGTH) -> DataFrame:
    return flow.net_flow(flow_events(spark, data_dir), length, None)


def net_flow_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return flow.net_flow(flow.trip_record_events(trips(spark, data_dir)))


def flow_update_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded update fields of the landed flow topic, read as a batch."""
    return messages.decode_flow_updates(_updates(spark, data_dir))


def parse_iso_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    decoded = messages.decode_flow_updates(_updates(spark, data_dir))
    return messages.parse_window_times(decoded).select("msg_partition", "msg_offset", "window_start", "window_end")


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    decoded = messages.parse_window_times(messages.decode_flow_updates(_updates(spark, data_dir)))
    return flow.latest_per_key(decoded)


def net_flow_named(spark: SparkSession, data_dir: str) -> DataFrame:
    return flow.name_net_flow(latest_per_key(spark, data_dir), zone_table(spark, data_dir))


def encode_flow_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.encode_flow_json(net_flow_sliding(spark, data_dir))


# --- trip message decoding ---------------------------------------------------------------

def decode_trip_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.decode_trip_json(_messages(spark, data_dir))


def split_valid_corrupt(spark: SparkSession, data_dir: str, rejected: str | None = None) -> DataFrame:
    """Wire rows of the valid messages; the texts of the others are written to `rejected`."""
    valid, corrupt = messages.split_valid_corrupt(decode_trip_json(spark, data_dir))
    corrupt.write.parquet(rejected or fresh_workspace(spark, "corrupt-messages"))
    return valid


def restore_wire_types(spark: SparkSession, data_dir: str, rejected: str | None = None) -> DataFrame:
    """Stored-type trips of the convertible messages; the texts of the others are written to `rejected`."""
    routed = messages.route_trip_messages(_messages(spark, data_dir))
    messages.dead_letters(routed).write.parquet(rejected or fresh_workspace(spark, "dead-letters"))
    return messages.bronze_rows(routed)


# --- jobs run into a fresh lakehouse ---------------------------------------------------------

def _lake(spark: SparkSession) -> Lakehouse:
    return Lakehouse(fresh_workspace(spark, "lakehouse"))


def _source_months(spark: SparkSession, data_dir: str) -> list[str]:
    """Distinct source months of the raw data set (a handful of values)."""
    rows = trips(spark, data_dir).select(SOURCE_MONTH).distinct().orderBy(SOURCE_MONTH).collect()
    return [r[0] for r in rows if r[0] is not None]


def job_ingest_month(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    lake = _lake(spark)
    batch_jobs.ingest_month(spark, _tables(data_dir).trip_records, lake, month)
    return batch_jobs.read_bronze_month(spark, lake, month).select(*LAYER_COLUMNS)


def _ingest_and_clean(spark: SparkSession, data_dir: str, months: list[str]) -> Lakehouse:
    lake = _lake(spark)
    for m in months:
        batch_jobs.ingest_month(spark, _tables(data_dir).trip_records, lake, m)
        batch_jobs.clean_month(spark, lake, m)
    return lake


def job_clean_month(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    lake = _ingest_and_clean(spark, data_dir, [month])
    return read_silver_month(spark, lake.silver, month).select(*LAYER_COLUMNS)


def job_aggregate_month(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    lake = _ingest_and_clean(spark, data_dir, [month])
    batch_jobs.aggregate_month(spark, lake, zone_table(spark, data_dir), month)
    return batch_jobs.gold_month_report(spark, lake, month)


def job_publish_month(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    YearMonth.parse(month)
    lake = _ingest_and_clean(spark, data_dir, [month])
    batch_jobs.aggregate_month(spark, lake, zone_table(spark, data_dir), month)
    batch_jobs.publish_month(spark, lake, month)
    return batch_jobs.serving_month_report(spark, lake, month)


def serving_table_types(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Name and type of every column of the four serving tables, after a month was published."""
    lake = _ingest_and_clean(spark, data_dir, [month])
    batch_jobs.aggregate_month(spark, lake, zone_table(spark, data_dir), month)
    batch_jobs.publish_month(spark, lake, month)
    types = [(name, f.name, f.dataType.simpleString()) for name in SERVING_COLUMNS
             for f in spark.table(f"{lake.serving_database}.{name}").schema.fields]
    return spark.createDataFrame(types, "table_name string, column_name string, column_type string")


BACKFILL_SCHEMA = T.StructType([
    T.StructField("year_month", T.StringType()),
    T.StructField("raw_rows", T.LongType()),
    T.StructField("silver_rows", T.LongType()),
    T.StructField("drop_pct", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("failed_stage", T.StringType()),
])


def job_backfill_months(spark: SparkSession, data_dir: str, first: str = "2026-01", last: str = "2026-03") -> DataFrame:
    lake = _lake(spark)
    t = _tables(data_dir)
    recs = batch_jobs.backfill_months(spark, t.trip_records, t.taxi_zones, lake, first, last)
    rows = [tuple(r[f.name] for f in BACKFILL_SCHEMA.fields) for r in recs]
    return spark.createDataFrame(rows, BACKFILL_SCHEMA)


def _bronze_all_months(spark: SparkSession, data_dir: str) -> Lakehouse:
    lake = _lake(spark)
    for m in _source_months(spark, data_dir):
        batch_jobs.ingest_month(spark, _tables(data_dir).trip_records, lake, m)
    return lake


def job_profile_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch_jobs.profile_bronze(spark, _bronze_all_months(spark, data_dir))


def scan_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_layer(spark, _bronze_all_months(spark, data_dir).bronze).select(*LAYER_COLUMNS)


def scan_silver_month(spark: SparkSession, data_dir: str, month: str = "2026-02") -> DataFrame:
    lake = _ingest_and_clean(spark, data_dir, ["2026-01", "2026-02", "2026-03"])
    return read_silver_month(spark, lake.silver, month).select(*LAYER_COLUMNS)


def scan_gold_month(spark: SparkSession, data_dir: str, table: str = "daily_summary",
                    month: str = "2026-02") -> DataFrame:
    if table not in GOLD_TABLES:
        raise ValueError(f"unknown gold table {table!r}")
    months = ["2026-01", "2026-02", "2026-03"]
    lake = _ingest_and_clean(spark, data_dir, months)
    z = zone_table(spark, data_dir)
    for m in months:
        batch_jobs.aggregate_month(spark, lake, z, m)
    return read_gold_month(spark, lake.gold(table), month)




# --- replay publishing ---------------------------------------------------------------------

def publish_trip_messages(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 0) -> DataFrame:
    """A sampled time slice published as unkeyed trip messages in pickup order, read back."""
    from cabflow.sinks.topics import publish_to_folder

    sample = sample_ordered(spark, data_dir, n, seed)
    numbered = sampling.number_rows(sample, "tpep_pickup_datetime")
    topic = fresh_workspace(spark, "topic")
    publish_to_folder(messages.encode_trip_json(numbered, keep=["position"]), topic)
    landed = read_topic(spark, topic)
    return landed.select(
        F.col("msg_offset").alias("position"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )
