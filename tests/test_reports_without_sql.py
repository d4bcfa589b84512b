"""Reports that SQL cannot state, checked by round trips and by batch-versus-stream equality.

Each runs over a whole data folder: the smallest scale folder and the odd tables.
"""

import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cabflow.model import RAW_COLUMNS, TRIP_COLUMNS
from cabflow.operators import messages
from cabflow.plans import reports, stream_reports
from cabflow.sources.topics import read_topic

from .frames import spark_rows

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(params=FOLDERS)
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _key(row):
    return tuple("NaN" if isinstance(v, float) and v != v else v for v in row)


def test_raw_schema_matches_declared(spark, folder):
    rows = reports.check_raw_schema(spark, folder).collect()
    assert rows
    assert {r[0] for r in rows} >= set(RAW_COLUMNS)


def test_sample_is_an_ordered_subset_of_the_slice(spark, folder):
    n = 50
    sliced = reports.filter_time_slice(spark, folder)
    sample = reports.sample_ordered(spark, folder, n=n)
    got = sample.collect()
    assert len(got) == min(n, sliced.count())
    times = [r.tpep_pickup_datetime for r in got]
    assert times == sorted(times, key=lambda t: (t is not None, t))
    pool = Counter(_key(r) for r in sliced.collect())
    assert not Counter(_key(r) for r in got) - pool
    assert Counter(_key(r) for r in got) == Counter(_key(r) for r in reports.sample_ordered(spark, folder, n=n).collect())


def test_trip_messages_round_trip_to_the_table(spark, folder):
    encoded = reports.encode_trip_json(spark, folder).selectExpr(
        "0 AS msg_partition", "CAST(0 AS BIGINT) AS msg_offset", "value")
    routed = messages.route_trip_messages(encoded)
    assert routed.where("is_dead_letter").count() == 0
    back = messages.bronze_rows(routed).select(*TRIP_COLUMNS)
    original = reports.trips(spark, folder).select(*TRIP_COLUMNS)
    assert Counter(_key(r) for r in back.collect()) == Counter(_key(r) for r in original.collect())


def test_flow_updates_decode_back_to_net_flow(spark, folder):
    flow = reports.net_flow_sliding(spark, folder)
    expected = Counter((r.zone_id, r.taxi_net_flow) for r in flow.collect())
    encoded = reports.encode_flow_json(spark, folder).collect()
    decoded = [json.loads(r.value) for r in encoded]
    # a null zone has no zone_id field and no key
    assert all(r.key == (None if d.get("zone_id") is None else str(d["zone_id"])) for r, d in zip(encoded, decoded))
    assert Counter((d.get("zone_id"), d["taxi_net_flow"]) for d in decoded) == expected


def test_decode_split_and_restore_partition_the_messages(spark, folder, tmp_path):
    decoded = reports.decode_trip_json(spark, folder)
    total = read_topic(spark, os.path.join(folder, "trip_messages.parquet")).count()
    assert decoded.count() == total
    corrupt, dead = str(tmp_path / "corrupt"), str(tmp_path / "dead")
    valid = reports.split_valid_corrupt(spark, folder, corrupt).count()
    assert valid == decoded.where(~F.col("is_corrupt")).count()
    assert valid + spark.read.parquet(corrupt).count() == total
    restored = reports.restore_wire_types(spark, folder, dead).count()
    assert restored <= valid and restored + spark.read.parquet(dead).count() == total


@pytest.mark.slow
def test_stream_ingest_equals_batch_routing(spark, folder):
    topic = read_topic(spark, os.path.join(folder, "trip_messages.parquet"))
    routed = messages.route_trip_messages(topic)
    batch_bronze = messages.bronze_rows(routed)
    batch_dead = messages.dead_letters(routed)
    stream_bronze = stream_reports.job_stream_ingest(spark, folder).select(*batch_bronze.columns)
    stream_dead = stream_reports.stream_dead_letters(spark, folder)
    assert Counter(_key(r) for r in spark_rows(stream_bronze)) == Counter(_key(r) for r in spark_rows(batch_bronze))
    assert Counter(r.value for r in stream_dead.collect()) == Counter(r.value for r in batch_dead.collect())
    assert stream_bronze.count() + stream_dead.count() == topic.count()
