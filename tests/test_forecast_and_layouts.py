"""Demand forecasts against a plain loop, and monthly files in older layouts; odd rows are made up for the tests."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cabflow.model import LAYER_COLUMNS, TRIP_COLUMNS
from cabflow.operators.forecast import expected_demand, forecast_error
from cabflow.plans.batch_jobs import ingest_monthly_files, monthly_file
from cabflow.plans.layout import Lakehouse
from cabflow.plans.reports import trips
from cabflow.sources.tables import read_layer

from .frames import diff, spark_rows
from .trips import trip, trip_frame

UTC = dt.timezone.utc


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_forecast_errs_no_more_than_the_weekly_mean(spark, data_root, folder):
    error = forecast_error(trips(spark, os.path.join(data_root, folder)), "2026-03").first()
    assert error.expected_error <= error.plain_error


def test_forecast_covers_every_zone_and_hour_and_ignores_the_future(spark, small_dir):
    rows, march = trips(spark, small_dir), dt.datetime(2026, 3, 1)
    before = rows.where((F.col("tpep_pickup_datetime") >= "2026-01-01") & (F.col("tpep_pickup_datetime") < "2026-03-01"))
    seen = Counter((r.z, (r.t.weekday(), r.t.hour)) for r in before.select(F.col("PULocationID").alias("z"), F.col("tpep_pickup_datetime").alias("t")).collect())
    hours = Counter()
    for n in range(59 * 24):
        time = dt.datetime(2026, 1, 1) + dt.timedelta(hours=n)
        hours[time.weekday(), time.hour] += 1
    zones = {z for z, _ in seen if z is not None}
    forecast = expected_demand(rows, "2026-03").collect()
    assert {(r.PULocationID, r.hour_start) for r in forecast} == {(z, march + dt.timedelta(hours=n)) for z in zones for n in range(31 * 24)}
    assert len(forecast) == len(zones) * 31 * 24
    for r in forecast:
        slot = (r.hour_start.weekday(), r.hour_start.hour)
        assert r.expected_trips >= 0 and r.plain_trips == pytest.approx(seen[r.PULocationID, slot] / hours[slot])
    assert not diff([tuple(r) for r in forecast], [tuple(r) for r in expected_demand(before, "2026-03").collect()])


def test_older_layouts_load_unless_a_value_does_not_fit(spark, workdir):
    lake, rows = Lakehouse(f"{workdir}/lake"), [trip(), trip(), trip(passenger_count=None, tip_amount=float("nan"))]
    today = trip_frame(spark, rows).select(*TRIP_COLUMNS)
    wide = today.withColumn("VendorID", F.col("VendorID").cast("long")).withColumn("passenger_count", F.coalesce(F.col("passenger_count").cast("double"), F.lit(float("nan"))))
    old = wide.drop("cbd_congestion_fee").withColumnRenamed("Airport_fee", "airport_fee").select(*reversed(
        [c.replace("Airport", "airport") for c in TRIP_COLUMNS if c != "cbd_congestion_fee"]))
    files = {
        "2024-01": old, "2024-02": today.select(*reversed(TRIP_COLUMNS)),
        "2024-03": old.withColumn("VendorID", F.lit(1 << 40)), "2024-04": old.withColumn("passenger_count", F.lit(1.5)),
        "2024-05": old.withColumn("new_fee", F.lit(1.0)), "2024-06": old.drop("extra"), "2024-07": old.withColumn("extra", F.lit("1")),
        "2024-08": old.withColumn("passenger_count", F.lit(float("inf"))), "2024-09": old.limit(0),
    }
    for month, file in files.items():
        file.write.parquet(monthly_file(workdir, month))
    loaded = ingest_monthly_files(spark, workdir, lake, older_layouts=True)
    assert loaded == {month: 3 if month < "2024-03" else None for month in files}
    expected = [today.withColumn("source_month", F.lit(month)).withColumn("pickup_date", F.to_date("tpep_pickup_datetime")) for month in ("2024-01", "2024-02")]
    expected[0] = expected[0].withColumn("cbd_congestion_fee", F.lit(None).cast("double"))
    assert not diff(spark_rows(expected[0].unionAll(expected[1])), spark_rows(read_layer(spark, lake.bronze).select(*LAYER_COLUMNS)))
