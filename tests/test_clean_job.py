"""The monthly clean job on hand-built bronze rows: counts, quarantine and both gates."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.model import LAYER_SCHEMA
from cabflow.operators.gates import DropRateError, GateError
from cabflow.plans import batch_jobs
from cabflow.plans.layout import Lakehouse
from cabflow.sinks.files import replace_month_folder
from cabflow.sources.tables import read_layer
from cabflow.versions import restore_version

from .trips import trip, trip_frame

REJECTED = T.StructType([*LAYER_SCHEMA.fields, T.StructField("reason", T.StringType())])


def _bronze(spark, root: str, rows: list[dict]) -> Lakehouse:
    lake = Lakehouse(root)
    replace_month_folder(trip_frame(spark, rows), lake.bronze, "2026-01")
    return lake


def test_clean_counts_copies_before_dedup(spark, workdir):
    good = [trip(PULocationID=z, tpep_pickup_datetime=dt.datetime(2026, 1, 1 + z % 28, 9, 0, 0),
                 tpep_dropoff_datetime=dt.datetime(2026, 1, 1 + z % 28, 9, 30, 0)) for z in range(1, 41)]
    rows = good + [
        good[0], good[0],                                  # two extra copies of one trip
        trip(passenger_count=None, trip_distance=float("nan"), PULocationID=7),  # NaN distance: rejected
        trip(tpep_pickup_datetime=dt.datetime(2026, 2, 1, 0, 5, 0),             # outside the month
             tpep_dropoff_datetime=dt.datetime(2026, 2, 1, 0, 25, 0)),
    ]
    lake = _bronze(spark, workdir, rows)
    res = batch_jobs.clean_month(spark, lake, "2026-01")
    assert (res.month_count, res.silver_count, res.quarantine_count) == (43, 40, 1)
    assert res.drop_pct == pytest.approx(100.0 * 3 / 43, rel=1e-12)
    silver = read_layer(spark, lake.silver)
    assert silver.count() == 40
    assert silver.select("PULocationID").distinct().count() == 40
    assert [r.reason for r in read_layer(spark, lake.quarantine, REJECTED).collect()] == ["distance"]
    again = batch_jobs.clean_month(spark, lake, "2026-01")
    assert again == res
    assert read_layer(spark, lake.silver).count() == 40


def test_failed_drop_rate_gate_leaves_silver_unchanged(spark, workdir):
    rows = [trip(PULocationID=z) for z in range(1, 10)] + [trip(fare_amount=-1.0, PULocationID=z) for z in range(1, 3)]
    lake = _bronze(spark, workdir, rows)
    with pytest.raises(DropRateError) as err:
        batch_jobs.clean_month(spark, lake, "2026-01")
    assert err.value.drop_pct == pytest.approx(100.0 * 2 / 11)
    assert not os.path.exists(lake.silver)


def test_month_without_rows_is_refused(spark, workdir):
    lake = _bronze(spark, workdir, [trip()])
    with pytest.raises(GateError):
        batch_jobs.clean_month(spark, lake, "2026-03")


def test_backfill_stops_at_a_month_without_rows(spark, workdir, small_dir):
    good = [trip(PULocationID=z, DOLocationID=z) for z in range(1, 21)]
    raw = os.path.join(workdir, "raw")
    trip_frame(spark, good).drop("pickup_date").write.parquet(raw)
    lake = Lakehouse(os.path.join(workdir, "lake"))
    zones = os.path.join(small_dir, "taxi_zones.parquet")
    recs = batch_jobs.backfill_months(spark, raw, zones, lake, "2026-01", "2026-03")
    assert [(r["year_month"], r["raw_rows"], r["silver_rows"], r["status"], r["failed_stage"]) for r in recs] == [
        ("2026-01", 20, 20, "ok", None),
        ("2026-02", 0, None, "failed", "ingest"),
    ]
    assert recs[0]["drop_pct"] == 0.0 and recs[1]["drop_pct"] is None


def test_a_new_delivery_replaces_the_whole_month(spark, workdir):
    first = trip(PULocationID=1)
    second = trip(PULocationID=2, tpep_pickup_datetime=dt.datetime(2026, 1, 20, 9, 0, 0),
                  tpep_dropoff_datetime=dt.datetime(2026, 1, 20, 9, 30, 0))
    lake = _bronze(spark, workdir, [first, second])
    batch_jobs.clean_month(spark, lake, "2026-01")
    assert read_layer(spark, lake.silver).count() == 2
    replace_month_folder(trip_frame(spark, [second]), lake.bronze, "2026-01")
    batch_jobs.clean_month(spark, lake, "2026-01")
    assert [r.PULocationID for r in read_layer(spark, lake.silver).collect()] == [2]


def test_cleaned_rows_are_written_once(spark, workdir, monkeypatch):
    lake = _bronze(spark, workdir, [trip(PULocationID=z) for z in range(1, 20)] + [trip(fare_amount=-1.0)])

    def write_again(*_):
        raise AssertionError("the staged rows were written a second time")

    monkeypatch.setattr("cabflow.sinks.files.write_version", write_again)
    res = batch_jobs.clean_month(spark, lake, "2026-01")
    assert (res.month_count, res.silver_count, res.quarantine_count) == (20, 19, 1)
    assert sorted(r.PULocationID for r in read_layer(spark, lake.silver).collect()) == list(range(1, 20))
    assert [r.reason for r in read_layer(spark, lake.quarantine, REJECTED).collect()] == ["negative_fare"]


def test_readers_see_whole_months_only(spark, workdir):
    lake = _bronze(spark, workdir, [trip(PULocationID=1), trip(PULocationID=2, tpep_pickup_datetime=dt.datetime(2026, 1, 6, 8))])
    other = trip(PULocationID=9, source_month="2026-02")
    replace_month_folder(trip_frame(spark, [other]), lake.bronze, "2026-02")

    def zones():
        return sorted(r.PULocationID for r in read_layer(spark, lake.bronze).collect())

    corrected = trip_frame(spark, [trip(PULocationID=3)])
    broken = corrected.withColumn("VendorID", F.when(F.col("PULocationID") == 3, F.raise_error(F.lit("disk full")).cast("int")))
    with pytest.raises(Exception, match="disk full"):
        replace_month_folder(broken, lake.bronze, "2026-01")
    assert zones() == [1, 2, 9]
    replace_month_folder(corrected, lake.bronze, "2026-01")
    assert zones() == [3, 9]
    restore_version(spark, lake.bronze, "2026-01")
    assert zones() == [1, 2, 9]
    with pytest.raises(ValueError):
        restore_version(spark, lake.bronze, "2026-02")
