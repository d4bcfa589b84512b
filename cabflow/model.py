"""Data model of the trip workload: schemas, the month value and the cleaning preset.

Every operator takes its columns and rules as arguments; the values here are the
defaults for yellow-taxi trip records and their message formats.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import types as T

# Trip columns as stored in the monthly files, in file order, with their Spark types.
TRIP_FIELDS: list[tuple[str, T.DataType]] = [
    ("VendorID", T.IntegerType()),
    ("tpep_pickup_datetime", T.TimestampType()),
    ("tpep_dropoff_datetime", T.TimestampType()),
    ("passenger_count", T.LongType()),
    ("trip_distance", T.DoubleType()),
    ("RatecodeID", T.LongType()),
    ("store_and_fwd_flag", T.StringType()),
    ("PULocationID", T.IntegerType()),
    ("DOLocationID", T.IntegerType()),
    ("payment_type", T.LongType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("Airport_fee", T.DoubleType()),
    ("cbd_congestion_fee", T.DoubleType()),
]
TRIP_COLUMNS: list[str] = [name for name, _ in TRIP_FIELDS]

SOURCE_MONTH = "source_month"
PICKUP_DATE = "pickup_date"
PICKUP_TS = "tpep_pickup_datetime"
DROPOFF_TS = "tpep_dropoff_datetime"

# The declared schema of a raw trip file: the trip columns plus the month of the file.
RAW_TRIP_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in TRIP_FIELDS]
    + [T.StructField(SOURCE_MONTH, T.StringType(), True)]
)
RAW_COLUMNS: list[str] = RAW_TRIP_SCHEMA.fieldNames()
LAYER_COLUMNS: list[str] = RAW_COLUMNS + [PICKUP_DATE]
# Batch bronze and silver: raw columns plus the pickup date (partition columns included).
LAYER_SCHEMA = T.StructType(RAW_TRIP_SCHEMA.fields + [T.StructField(PICKUP_DATE, T.DateType(), True)])
# Streaming bronze: trip columns plus the pickup date, no source month.
STREAM_LAYER_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in TRIP_FIELDS] + [T.StructField(PICKUP_DATE, T.DateType(), True)]
)

# Wire types of a trip message: times travel as text and two counts as doubles.
_WIRE_OVERRIDES = {
    "tpep_pickup_datetime": T.StringType(),
    "tpep_dropoff_datetime": T.StringType(),
    "passenger_count": T.DoubleType(),
    "RatecodeID": T.DoubleType(),
}
TRIP_WIRE_SCHEMA = T.StructType(
    [T.StructField(n, _WIRE_OVERRIDES.get(n, t), True) for n, t in TRIP_FIELDS]
)

# Zone dimension, as in the lookup file.
ZONE_SCHEMA = T.StructType(
    [
        T.StructField("LocationID", T.IntegerType(), True),
        T.StructField("Borough", T.StringType(), True),
        T.StructField("Zone", T.StringType(), True),
        T.StructField("service_zone", T.StringType(), True),
    ]
)

# A landed message: the columns a message-queue source exposes.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("msg_partition", T.IntegerType(), True),
        T.StructField("msg_offset", T.LongType(), True),
        T.StructField("msg_time", T.TimestampType(), True),
    ]
)

# Net-flow update message fields, window times kept as text.
FLOW_UPDATE_WIRE_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.StringType(), True),
        T.StructField("window_end", T.StringType(), True),
        T.StructField("zone_id", T.IntegerType(), True),
        T.StructField("taxi_net_flow", T.LongType(), True),
    ]
)

_MONTH_RE = re.compile(r"^(\d{4})-(0[1-9]|1[0-2])$")


@dataclass(frozen=True, order=True)
class YearMonth:
    """A calendar month, parsed from strict 'YYYY-MM' text."""

    year: int
    month: int

    @classmethod
    def parse(cls, text: str) -> "YearMonth":
        if not isinstance(text, str):
            raise ValueError(f"month must be text 'YYYY-MM', got {text!r}")
        m = _MONTH_RE.match(text)
        if not m:
            raise ValueError(f"month must be 'YYYY-MM' with month 01-12, got {text!r}")
        return cls(int(m.group(1)), int(m.group(2)))

    @property
    def first_day(self) -> date:
        return date(self.year, self.month, 1)

    @property
    def next(self) -> "YearMonth":
        return YearMonth(self.year + 1, 1) if self.month == 12 else YearMonth(self.year, self.month + 1)

    @property
    def next_first_day(self) -> date:
        return self.next.first_day

    def __str__(self) -> str:
        return f"{self.year:04d}-{self.month:02d}"


def month_range(first: str, last: str) -> list[YearMonth]:
    """Months from first to last inclusive."""
    lo, hi = YearMonth.parse(first), YearMonth.parse(last)
    if hi < lo:
        raise ValueError(f"last month {last} is before first month {first}")
    out, cur = [], lo
    while cur <= hi:
        out.append(cur)
        cur = cur.next
    return out


@dataclass(frozen=True)
class CleaningRules:
    """Cleaning preset: fills, required fields, validity bounds and the drop-rate limit."""

    # Values imputed where an optional column is null or NaN.
    fill_values: dict = field(
        default_factory=lambda: {
            "passenger_count": 1,
            "mta_tax": 0.5,
            "improvement_surcharge": 1.0,
            "extra": 0.0,
            "tip_amount": 0.0,
            "tolls_amount": 0.0,
            "congestion_surcharge": 0.0,
            "Airport_fee": 0.0,
            "cbd_congestion_fee": 0.0,
        }
    )
    # Columns without which a trip cannot be summarised.
    required: tuple = ("tpep_pickup_datetime", "fare_amount", "total_amount")
    min_zone: int = 1
    max_zone: int = 263
    max_distance: float = 100.0
    # Percentage of a month's rows that cleaning may remove; exactly the limit passes.
    max_drop_pct: float = 10.0


DEFAULT_RULES = CleaningRules()

# Gold summary names, and the serving table each is published to.
GOLD_TABLES = ("daily_summary", "hourly_summary", "location_summary", "borough_summary")
SERVING_NAMES = {
    "daily_summary": "daily_summary",
    "hourly_summary": "hourly_summary",
    "location_summary": "pickup_location_summary",
    "borough_summary": "borough_summary",
}
ZONE_SERVING_TABLE = "taxi_zone_lookup"
