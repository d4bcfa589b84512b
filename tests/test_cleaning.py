"""Cleaning operators on hand-built rows: month filter, exact dedup, fills, rules, audit."""

import datetime as dt
import math

import pytest

from cabflow.model import CleaningRules, YearMonth, month_range
from cabflow.operators import cleaning

from .trips import trip, trip_frame


def test_month_parse_and_range():
    assert str(YearMonth.parse("2026-12").next) == "2027-01"
    assert [str(m) for m in month_range("2025-11", "2026-02")] == ["2025-11", "2025-12", "2026-01", "2026-02"]
    for bad in ["2026-13", "2026-1", "26-01", "2026/01", None]:
        with pytest.raises(ValueError):
            YearMonth.parse(bad)
    with pytest.raises(ValueError):
        month_range("2026-03", "2026-01")


def test_filter_month_is_half_open(spark):
    rows = [
        trip(tpep_pickup_datetime=dt.datetime(2025, 12, 31, 23, 59, 59)),
        trip(tpep_pickup_datetime=dt.datetime(2026, 1, 1, 0, 0, 0)),
        trip(tpep_pickup_datetime=dt.datetime(2026, 1, 31, 23, 59, 59)),
        trip(tpep_pickup_datetime=dt.datetime(2026, 2, 1, 0, 0, 0)),
        trip(tpep_pickup_datetime=None),
    ]
    kept = cleaning.filter_month(trip_frame(spark, rows), "2026-01").collect()
    assert sorted(r.tpep_pickup_datetime.day for r in kept) == [1, 31]


def test_dedup_treats_null_and_nan_as_equal(spark):
    rows = [trip(tip_amount=None), trip(tip_amount=None), trip(extra=float("nan")), trip(extra=float("nan")),
            trip(), trip()]
    assert cleaning.dedup_exact(trip_frame(spark, rows)).count() == 3


def test_rows_differing_by_null_versus_default_both_stay(spark):
    rows = [trip(mta_tax=None), trip(mta_tax=0.5)]
    out = cleaning.clean_trips(trip_frame(spark, rows), "2026-01").collect()
    assert len(out) == 2
    assert {r.mta_tax for r in out} == {0.5}


def test_fill_defaults_replaces_null_and_nan(spark):
    rows = [trip(passenger_count=None, mta_tax=float("nan"), improvement_surcharge=None, extra=None,
                 tip_amount=float("nan"), Airport_fee=None, cbd_congestion_fee=float("nan"))]
    r = cleaning.fill_defaults(trip_frame(spark, rows)).first()
    assert (r.passenger_count, r.mta_tax, r.improvement_surcharge) == (1, 0.5, 1.0)
    assert (r.extra, r.tip_amount, r.Airport_fee, r.cbd_congestion_fee) == (0.0, 0.0, 0.0, 0.0)
    assert r.fare_amount == 12.0


@pytest.mark.parametrize("changes, reason", [
    ({"fare_amount": None}, "missing_required"),
    ({"total_amount": float("nan")}, "missing_required"),
    ({"tpep_dropoff_datetime": dt.datetime(2026, 1, 5, 8, 0, 0)}, "dropoff_not_after_pickup"),
    ({"tpep_dropoff_datetime": None}, "dropoff_not_after_pickup"),
    ({"passenger_count": 0}, "passengers"),
    ({"trip_distance": 0.0}, "distance"),
    ({"trip_distance": 100.5}, "distance"),
    ({"trip_distance": float("nan")}, "distance"),
    ({"PULocationID": 264}, "pickup_zone"),
    ({"DOLocationID": None}, "dropoff_zone"),
    ({"fare_amount": -1.0}, "negative_fare"),
    ({"tip_amount": -0.01}, "negative_tip"),
    ({"total_amount": -3.0}, "negative_total"),
])
def test_first_failed_rule(spark, changes, reason):
    out = cleaning.quarantine_trips(trip_frame(spark, [trip(**changes)]), "2026-01").collect()
    assert [r.reason for r in out] == [reason]
    assert cleaning.clean_trips(trip_frame(spark, [trip(**changes)]), "2026-01").count() == 0


def test_bounds_are_inclusive_where_stated(spark):
    rows = [trip(trip_distance=100.0, PULocationID=1, DOLocationID=263, fare_amount=0.0, tip_amount=0.0,
                 total_amount=0.0)]
    assert cleaning.clean_trips(trip_frame(spark, rows), "2026-01").count() == 1


def test_rules_are_parameters(spark):
    rules = CleaningRules(max_distance=5.0)
    rows = [trip(trip_distance=4.0), trip(trip_distance=6.0)]
    assert cleaning.clean_trips(trip_frame(spark, rows), "2026-01", rules).count() == 1


def test_cleaning_audit_counts_each_step(spark):
    rows = [trip(), trip(), trip(passenger_count=0), trip(fare_amount=None),
            trip(tpep_pickup_datetime=dt.datetime(2026, 2, 1, 1, 0, 0))]
    audit = {r.step: (r.rows_in, r.rows_out, r.removed)
             for r in cleaning.cleaning_audit(trip_frame(spark, rows), "2026-01").collect()}
    assert audit["month_filter"] == (5, 4, 1)
    assert audit["dedup"] == (4, 3, 1)
    assert audit["required_fields"] == (3, 2, 1)
    assert audit["validity"] == (2, 1, 1)


def test_nan_fare_counts_as_missing(spark):
    out = cleaning.quarantine_trips(trip_frame(spark, [trip(fare_amount=math.nan)]), "2026-01").first()
    assert out.reason == "missing_required"


def test_month_clean_counts_match_the_cleaned_rows(spark):
    rows = [trip(), trip(), trip(passenger_count=0), trip(fare_amount=None), trip(trip_distance=float("nan")),
            trip(trip_distance=float("nan")), trip(tpep_pickup_datetime=dt.datetime(2026, 2, 1, 1, 0, 0))]
    df = trip_frame(spark, rows)
    assert cleaning.month_clean_counts(df, "2026-01") == (6, cleaning.clean_trips(df, "2026-01").count())
    assert cleaning.month_clean_counts(df, "2026-01") == (6, 1)
    assert cleaning.month_clean_counts(df, "2026-03") == (0, 0)
