"""Chained streams, the compacted store and database loads on small inputs made up for these tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cabflow.model import MESSAGE_SCHEMA
from cabflow.plans.layout import Lakehouse
from cabflow.sources.topics import read_topic_stream
from cabflow.streaming.flow_store import merge_updates, read_flow_store
from cabflow.streaming.live_flow import create_flow_view, run_live_flow
from cabflow.streaming.runner import AVAILABLE_NOW


def _land(spark, root, number, texts):
    rows = [(None, bytearray(t.encode()), "trips", 0, number * 100 + i, dt.datetime(2026, 1, 5, 8, number)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{root}/batch={number}")


def _trip(pickup, dropoff, minute):
    return (f'{{"PULocationID":{pickup},"DOLocationID":{dropoff},"tpep_pickup_datetime":"2026-01-05 08:{minute:02d}:00",'
            f'"tpep_dropoff_datetime":"2026-01-05 08:{minute + 1:02d}:00"}}')


@pytest.mark.slow
def test_live_flow_replaces_totals_and_survives_restarts(spark, workdir):
    topic, lake = f"{workdir}/topic", Lakehouse(f"{workdir}/lake_{dt.datetime.now():%H%M%S%f}")
    zones = f"{workdir}/zones"
    spark.createDataFrame([(1, "North", "One", None), (1, "North", "One", None)], "LocationID int, Borough string, Zone string, service_zone string").write.parquet(zones)

    def flow():
        run_live_flow(spark, read_topic_stream(spark, f"{topic}/*/*.parquet"), lake, AVAILABLE_NOW)
        view = spark.table(create_flow_view(spark, lake, zones)).where(F.minute("window_start") == 0)
        return {r.zone_id: (r.zone_name, r.taxi_net_flow) for r in view.collect()}

    _land(spark, topic, 1, [_trip(1, 2, 5), "broken"])
    assert flow() == {1: ("One", -1), 2: (None, 1)}
    _land(spark, topic, 2, [_trip(1, 1, 6), _trip(1, 2, 7)])
    assert flow() == flow() == {1: ("One", -2), 2: (None, 2)}
    assert [r.value for r in spark.read.parquet(lake.stream("dead_letters")).collect()] == ["broken"]
    assert spark.read.parquet(lake.stream("bronze")).count() == 3


def test_store_keeps_the_latest_update_and_merges_a_batch_once(spark, workdir):
    def updates(*rows):
        day = lambda d: dt.datetime(2026, 1, d, 8)
        return spark.createDataFrame([(day(d), day(d) + dt.timedelta(minutes=15), zone, flow, version, 0, day(d).date()) for d, zone, flow, version in rows],
                                     "window_start timestamp, window_end timestamp, zone_id int, taxi_net_flow long, version long, msg_partition int, window_date date")

    def stored():
        return {(r.window_date.day, r.zone_id): (r.taxi_net_flow, r.version, r.update_count) for r in read_flow_store(spark, workdir).collect()}

    merge_updates(updates((1, 5, 3, 10), (1, 5, 4, 11), (2, None, -1, 12)), 0, workdir)
    second = updates((1, 5, 9, 7), (1, 6, 2, 13))  # the first of these is old and arrives late
    for _ in range(2):
        merge_updates(second, 1, workdir)
        assert stored() == {(1, 5): (4, 11, 3), (1, 6): (2, 13, 1), (2, None): (-1, 12, 1)}
