"""Recovered dead letters, cleaned streams and shortage alerts: laws on whole topics, and made-up odd messages."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cabflow.config import fresh_workspace
from cabflow.model import STREAM_LAYER_SCHEMA
from cabflow.operators.cleaning import fill_defaults, first_failed_rule
from cabflow.operators.messages import decode_flow_updates, parse_window_times
from cabflow.operators.repairs import repair_trip_messages
from cabflow.plans import stream_reports
from cabflow.plans.layout import Lakehouse, TripTables
from cabflow.sources.topics import read_topic, read_topic_stream
from cabflow.streaming.alerts import ARRIVAL, read_alerts
from cabflow.streaming.clean import clean_batch, read_clean_layer

from .frames import diff, spark_rows

# payloads made up for this test: (text, recovered columns or None)
LETTERS = [
    ('{"VendorID":161.0,"fare_amount":7.25}', {"VendorID": 161, "fare_amount": 7.25}),
    ('{"VendorID":1.61e2,"payment_type":-3.00}', {"VendorID": 161, "payment_type": -3}),
    ('{"PULocationID":7.0,"tip_amount":NaN,"passenger_count":2.5}', {"PULocationID": 7, "passenger_count": 2}),
    ('{"tpep_pickup_datetime":"05/01/2026 08:30","store_and_fwd_flag":"N"}',
     {"tpep_pickup_datetime": dt.datetime(2026, 1, 5, 8, 30), "pickup_date": dt.date(2026, 1, 5), "store_and_fwd_flag": "N"}),
    ('{"tpep_pickup_datetime":"30/02/2026 08:30"}', None), ('{"tpep_pickup_datetime":"05/01/2026 25:30"}', None),
    ('{"VendorID":161.5}', None), ('{"VendorID":99999999999.0}', None), ('{"VendorID":1e999}', None), ('{"VendorID":"161"}', None),
    ('{"VendorID":161.0,"fare_amount":"7"}', None), ('{"passenger_count":1e999}', None),
    ('{"VendorID":161.0', None), ("[161.0]", None), ("null", None),
]


def test_only_messages_with_repairable_faults_are_recovered(spark):
    got = {r.value: r for r in repair_trip_messages(spark.createDataFrame([(text,) for text, _ in LETTERS], "value string")).collect()}
    for text, columns in LETTERS:
        assert got[text].is_recovered == (columns is not None), text
        assert all(got[text][name] == value for name, value in (columns or {}).items()), text


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_recovery_divides_the_dead_letters(spark, data_root, folder):
    lake = Lakehouse(fresh_workspace(spark, "recovery"))
    stream_reports.run_trip_ingest(spark, stream_reports.trip_topic(spark, os.path.join(data_root, folder)), lake)
    landed, letters = stream_reports.read_stream_bronze(spark, lake).count(), stream_reports.read_dead_letters(spark, lake)
    expected = repair_trip_messages(letters)
    for _ in range(2):
        stream_reports.run_recovery(spark, lake)
        recovered = stream_reports.read_recovered(spark, lake)
        assert not diff(spark_rows(expected.where("is_recovered").select(*STREAM_LAYER_SCHEMA.fieldNames())), spark_rows(recovered))
        remaining = spark.read.schema("value string").parquet(lake.stream("dead_letters_remaining"))
        assert not diff(spark_rows(expected.where("NOT is_recovered").select("value")), spark_rows(remaining))
        assert stream_reports.read_stream_bronze(spark, lake).count() == landed + recovered.count()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_streamed_trips_are_cleaned_once_however_they_are_split(spark, data_root, folder):
    lake = Lakehouse(fresh_workspace(spark, "clean_stream"))
    stream_reports.run_trip_ingest(spark, stream_reports.trip_topic(spark, os.path.join(data_root, folder)), lake)
    bronze = stream_reports.read_stream_bronze(spark, lake)
    filled = fill_defaults(bronze.dropDuplicates())
    expected = spark_rows(filled.withColumn("reason", first_failed_rule(filled)))
    for _ in range(2):
        stream_reports.run_clean_stream(spark, lake)
    whole = (lake.stream("silver"), lake.stream("quarantine"))
    split = (lake.stream("silver_split"), lake.stream("quarantine_split"))
    parts = [bronze.where(F.pmod(F.xxhash64("total_amount", "PULocationID"), F.lit(2)) == i) for i in (0, 1)]
    for number, rows in ((0, parts[0]), (1, parts[1]), (1, parts[1]), (2, bronze)):  # batch 1 runs again, then all trips come once more
        clean_batch(rows, number, *split)
    for silver, quarantine in (whole, split):
        layers = [read_clean_layer(spark, path).select(*STREAM_LAYER_SCHEMA.fieldNames(), "reason") for path in (silver, quarantine)]
        assert layers[0].where("reason IS NOT NULL").count() == 0
        assert not diff(expected, spark_rows(layers[0].unionByName(layers[1])))


def alerts_by_loop(rows) -> list[tuple]:
    short, seen, out = {}, {}, []
    for r in sorted(rows, key=lambda r: tuple(r[c] for c in ARRIVAL)):
        if None in (r.window_start, r.window_end, r.taxi_net_flow) or (r.zone_id in seen and r.window_start < seen[r.zone_id]):
            continue
        seen[r.zone_id], now = r.window_start, r.taxi_net_flow < 0
        if now != short.get(r.zone_id, False):
            out.append((r.zone_id, "raised" if now else "cleared", r.msg_time, r.window_start, r.taxi_net_flow, r.topic, r.msg_partition, r.msg_offset))
        short[r.zone_id] = now
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_alerts_equal_a_plain_loop_however_the_stream_is_split(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    topic = read_topic(spark, TripTables(path).flow_updates)
    expected = alerts_by_loop(parse_window_times(decode_flow_updates(topic, keep=ARRIVAL)).collect())
    assert expected
    assert not diff(expected, spark_rows(stream_reports.job_stream_shortage_alerts(spark, path)))
    lake, landing = Lakehouse(fresh_workspace(spark, "alerts")), fresh_workspace(spark, "landing")
    times = [r[0] for r in topic.select("msg_time").distinct().orderBy("msg_time").collect()]
    third = times[len(times) // 3]
    for part, rows in enumerate((topic.where(F.col("msg_time") <= third), topic.where(F.col("msg_time") > third))):
        rows.write.parquet(f"{landing}/part={part}")
        stream_reports.run_shortage_alerts(read_topic_stream(spark, f"{landing}/*/*.parquet"), lake)
    assert not diff(expected, spark_rows(read_alerts(spark, lake.stream("alerts"))))
