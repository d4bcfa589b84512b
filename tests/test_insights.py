"""Reports on lateness, shortages, faults and deliveries: against SQL on whole tables, and on made-up odd rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cabflow.operators import faults, lateness, messages
from cabflow.sources.topics import read_topic


def test_running_maximum_does_not_depend_on_the_split(spark):
    rows = [(i, None if i % 5 == 0 else (i * 7919) % 101) for i in range(200)]
    expected, top = {}, None
    for i, value in rows:
        expected[i] = top
        top = value if top is None else top if value is None else max(top, value)
    for parts in (1, 7):
        df = spark.createDataFrame(rows, "at int, value long").repartition(parts)
        got = lateness.with_greatest_before(df, ["at"], "value", "before")
        assert {r.at: r.before for r in got.collect()} == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_messages_with_faults_are_the_dead_letters(spark, data_root, folder):
    topic = read_topic(spark, os.path.join(data_root, folder, "trip_messages.parquet"))
    key = ["topic", "msg_partition", "msg_offset"]
    faulty = faults.message_faults(topic, key).select(*key).distinct()
    assert faulty.count() == messages.dead_letters(messages.route_trip_messages(topic)).count() > 0


# payloads made up for this test: (text, faults)
PAYLOADS = [
    ('{"VendorID":161.0,"fare_amount":"7","tpep_pickup_datetime":"05/01/2026 08:00"}',
     {("wrong_type", "VendorID"), ("wrong_type", "fare_amount"), ("bad_time", "tpep_pickup_datetime")}),
    ('{"VendorID":99999999999}', {("wrong_type", "VendorID")}),
    ('{"passenger_count":1e999}', {("wrong_type", "passenger_count")}),
    ('{"store_and_fwd_flag":true,"vendorid":"x","other":{"VendorID":"y"}}', {("wrong_type", "store_and_fwd_flag")}),
    ("null", {("not_object", None)}), ("[]", {("not_object", None)}), ('"text"', {("not_object", None)}), ("NaN", {("not_object", None)}),
    ("{} {}", {("not_json", None)}), ("{", {("not_json", None)}), ('{"fare_amount":Infinity}', {("not_json", None)}),
    ("{}", set()), (" ", set()), (None, set()), ('{"fare_amount":NaN,"tpep_pickup_datetime":"2026-01-05T08:00:00Z"}', set()),
]


def test_faults_name_reason_and_field(spark):
    now = dt.datetime(2026, 1, 5)
    df = spark.createDataFrame([(i, text, now) for i, (text, _) in enumerate(PAYLOADS)], "n int, value string, msg_time timestamp")
    got = {i: set() for i in range(len(PAYLOADS))}
    for r in faults.message_faults(df, ["n"]).collect():
        got[r.n].add((r.reason, r.field_name))
    assert got == {i: found for i, (_, found) in enumerate(PAYLOADS)}
    dead = messages.route_trip_messages(df).where("is_dead_letter").count()
    assert dead == sum(bool(found) for _, found in PAYLOADS)
    assert faults.dead_letter_reasons(df).agg(F.sum("message_count")).first()[0] == sum(len(found) for _, found in PAYLOADS)
