"""Gates, net flow, revisions and trip-message decoding on small rows built here.

Message texts below are made up for the tests, including deliberately broken ones.
"""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import types as T

from cabflow.operators import gates, messages

from .trips import trip, trip_frame

MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("value", T.StringType()),
])


def test_drop_rate_gate_boundaries():
    assert gates.check_drop_rate(100, 90, 10.0) == pytest.approx(10.0)
    with pytest.raises(gates.DropRateError) as err:
        gates.check_drop_rate(1000, 899, 10.0)
    assert err.value.drop_pct == pytest.approx(10.1)
    with pytest.raises(gates.GateError):
        gates.drop_rate_pct(0, 0)
    with pytest.raises(gates.GateError):
        gates.check_non_empty(0, "trips", "2026-01")


def test_drop_rate_report_row(spark):
    row = gates.drop_rate_report(spark, "2026-01", 200, 190, 10.0).first()
    assert (row.year_month, row.raw_count, row.clean_count, row.passed) == ("2026-01", 200, 190, True)
    assert row.drop_pct == pytest.approx(5.0)


def _brute_force_net_flow(trips, length_min=15, slide_min=5):
    """Every window that contains each event, counted one event at a time."""
    out = defaultdict(int)
    for pu, pu_t, do, do_t in trips:
        for zone, t, delta in ((pu, pu_t, -1), (do, do_t, 1)):
            if t is None:
                continue
            minute = int(t.timestamp() // 60)
            first = (minute - length_min + slide_min) // slide_min * slide_min
            for start in range(first, minute + 1, slide_min):
                if start <= minute < start + length_min:
                    out[(start, zone)] += delta
    return Counter(out)


def test_decode_flags_corrupt_messages(spark):
    rows = [
        (0, 0, '{"VendorID": 2, "PULocationID": 10, "fare_amount": 7.5, "tpep_pickup_datetime": "2026-01-05 08:00:00"}'),
        (0, 1, '{"VendorID": 2, "PULocationID": 10'),
        (0, 2, '{"store_and_fwd_flag": 5}'),
        (0, 3, '{"fare_amount": "7.5"}'),
        (0, 4, "{}"),
        (0, 5, None),
        (0, 6, '{"unknown": [1, 2], "fare_amount": NaN}'),
        (0, 7, "[1, 2]"),
    ]
    decoded = messages.decode_trip_json(spark.createDataFrame(rows, MESSAGE_SCHEMA))
    flags = {r.msg_offset: r.is_corrupt for r in decoded.collect()}
    assert flags == {0: False, 1: True, 2: True, 3: True, 4: False, 5: False, 6: False, 7: True}
    valid, corrupt = messages.split_valid_corrupt(decoded)
    assert valid.count() == 4 and corrupt.count() == 4


def test_encode_then_decode_round_trips_trips(spark):
    rows = [trip(), trip(passenger_count=None, tip_amount=float("nan"), store_and_fwd_flag=None),
            trip(PULocationID=None, RatecodeID=99), trip(trip_distance=float("inf"), extra=float("-inf"))]
    trips = trip_frame(spark, rows).drop("source_month", "pickup_date")
    encoded = messages.encode_trip_json(trips).selectExpr("0 AS msg_partition", "CAST(0 AS BIGINT) AS msg_offset", "value")
    routed = messages.route_trip_messages(encoded)
    assert routed.where("is_dead_letter").count() == 0
    back = messages.bronze_rows(routed).drop("pickup_date")

    def norm(r):
        return tuple("NaN" if isinstance(v, float) and v != v else v for v in r)

    assert Counter(norm(r) for r in back.collect()) == Counter(norm(r) for r in trips.collect())


# deliberately odd payloads, made up for this test: (text, is corrupt)
ODD_PAYLOADS = [
    ('{"VendorID":1,"extra_info":{"fare_amount":"7"},"fare_amount":7.5}', False),
    ('{"VendorID":1} trailing', True),
    ('{"VendorID":1}{"VendorID":2}', True),
    ("{'VendorID':1}", True),
    ('{"VendorID":1,"store_and_fwd_flag":NaN}', True),
    ('{"fare_amount":NaN}', False),
    ("{}", False),
    ("  ", False),
    ("[1]", True),
    ('[{"VendorID":1}]', True),
    ('{"fare_amount":Infinity}', True),
    ('{"fare_amount":-INF}', True),
    ('{"fare_amount":1e999,"store_and_fwd_flag":"I"}', False),
    ('{"VendorID":1}] trailing', True),
    ('{"VendorID":1},{"VendorID":2}', True),
    ('{"VendorID":161.0}', True),
    ('{"note":"a \\"quoted\\" Infinity","VendorID":1}', False),
    ("null", True),
]


def test_decoding_looks_at_top_level_fields_of_one_object(spark):
    rows = [(i, bytearray(text.encode())) for i, (text, _) in enumerate(ODD_PAYLOADS)]
    df = spark.createDataFrame(rows, "msg_offset long, value binary")
    got = {r.msg_offset: r.is_corrupt for r in messages.decode_trip_json(df, keep=["msg_offset"]).collect()}
    assert got == {i: corrupt for i, (_, corrupt) in enumerate(ODD_PAYLOADS)}


def test_flow_fields_need_exactly_one_object(spark):
    # made-up payloads: (text, pickup zone)
    payloads = [('{"PULocationID":7}', 7), ('{"PULocationID":7} trailing', None), ('{"PULocationID":7}{"PULocationID":8}', None),
                ("{'PULocationID':7}", None), ('[{"PULocationID":7}]', None), ('{"PULocationID":7,"fare_amount":"x"}', 7),
                ('{"PULocationID":7,"tpep_pickup_datetime":5}', 7), ("", None), (None, None)]
    df = spark.createDataFrame([(0, i, text) for i, (text, _) in enumerate(payloads)], MESSAGE_SCHEMA)
    got = {r.msg_offset: (r.PULocationID, r.tpep_pickup_datetime) for r in messages.decode_flow_fields(df).collect()}
    assert got == {i: (zone, None) for i, (_, zone) in enumerate(payloads)}
