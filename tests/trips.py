"""Small trip rows built inside tests; every value is made up for the test."""

from __future__ import annotations

import datetime as dt

from cabflow.model import LAYER_SCHEMA

BASE = {
    "VendorID": 1,
    "tpep_pickup_datetime": dt.datetime(2026, 1, 5, 8, 0, 0),
    "tpep_dropoff_datetime": dt.datetime(2026, 1, 5, 8, 20, 0),
    "passenger_count": 1,
    "trip_distance": 2.5,
    "RatecodeID": 1,
    "store_and_fwd_flag": "N",
    "PULocationID": 142,
    "DOLocationID": 236,
    "payment_type": 1,
    "fare_amount": 12.0,
    "extra": 0.5,
    "mta_tax": 0.5,
    "tip_amount": 2.0,
    "tolls_amount": 0.0,
    "improvement_surcharge": 1.0,
    "total_amount": 16.0,
    "congestion_surcharge": 2.5,
    "Airport_fee": 0.0,
    "cbd_congestion_fee": 0.75,
    "source_month": "2026-01",
}


def trip(**changes) -> dict:
    row = dict(BASE, **changes)
    row.setdefault("pickup_date", row["tpep_pickup_datetime"].date() if row["tpep_pickup_datetime"] else None)
    return row


def trip_frame(spark, rows: list[dict]):
    names = LAYER_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], LAYER_SCHEMA)
