"""Pickups to expect per zone and hour, from a weekly pattern of the two months before.

Few weeks say little about one hour of a week in one zone. The forecast therefore mixes two estimates: the zone's own
mean in that hour of the week, and its overall demand spread like that of all zones together. The weight of
the first is the one that would have served best in the second month, had only the first been known.
"""

from __future__ import annotations

from calendar import timegm

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabflow.config import fresh_workspace
from cabflow.functions.times import MICROS_PER_HOUR
from cabflow.model import YearMonth

WEEK = 168  # hours
ZONE, SLOT = "PULocationID", "slot"


def _first_hour(month: YearMonth) -> int:
    """Hours from the epoch to the month's start, UTC."""
    return timegm(month.first_day.timetuple()) // 3600


def _before(month: YearMonth) -> YearMonth:
    return YearMonth(month.year - 1, 12) if month.month == 1 else YearMonth(month.year, month.month - 1)


def _occurrences(first: int, end: int) -> Column:
    """How often an hour of the week occurs from hour `first` to before hour `end`."""
    return (F.floor((F.lit(end - 1) - F.col(SLOT)) / WEEK) - F.floor((F.lit(first - 1) - F.col(SLOT)) / WEEK)).cast("double")


def _estimates(counts: DataFrame, trips: str, hours: Column) -> DataFrame:
    """Add `own` and `shared`, the two estimates from a number of trips in a number of hours. `counts` has whole weeks per zone."""
    by_slot = counts.groupBy(SLOT).agg(F.sum(trips).alias("_slot_trips"))
    share = by_slot.withColumn("_share", F.col("_slot_trips") / F.sum("_slot_trips").over(Window.partitionBy()))  # 168 rows
    zone_trips = F.sum(trips).over(Window.partitionBy(ZONE))
    return counts.withColumn("_zone_trips", zone_trips).join(share, SLOT).withColumn("own", F.col(trips) / hours).withColumn(
        "shared", F.coalesce(F.col("_zone_trips") * F.col("_share") / hours, F.lit(0.0))).drop("_zone_trips", "_slot_trips", "_share")


def expected_demand(trips: DataFrame, month: str | YearMonth) -> DataFrame:
    """`expected_trips` for each zone with a pickup in the two months before, and each hour of the month.

    `plain_trips` is the zone's own mean in that hour of the week. Trips of the month itself or later are never read.
    """
    target = month if isinstance(month, YearMonth) else YearMonth.parse(month)
    first, middle, start, end = map(_first_hour, (_before(_before(target)), _before(target), target, target.next))
    hour = F.floor(F.unix_micros("tpep_pickup_datetime") / F.lit(MICROS_PER_HOUR))
    seen = trips.where(F.col(ZONE).isNotNull() & (F.col("tpep_pickup_datetime") >= F.timestamp_seconds(F.lit(first * 3600)))
                       & (F.col("tpep_pickup_datetime") < F.timestamp_seconds(F.lit(start * 3600))))
    found = seen.groupBy(ZONE, F.pmod(hour, F.lit(WEEK)).alias(SLOT)).agg(
        F.count_if(hour < middle).alias("early"), F.count_if(hour >= middle).alias("late"))
    path = fresh_workspace(trips.sparkSession, "weekly_demand")
    found.write.parquet(path)  # at most 168 rows for each zone; read several times below
    found = trips.sparkSession.read.parquet(path)
    weeks = found.select(ZONE).distinct().select(ZONE, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(WEEK - 1).cast("long"))).alias(SLOT))
    counts = weeks.join(found, [ZONE, SLOT], "left").fillna(0, ["early", "late"]).withColumn("both", F.col("early") + F.col("late"))

    known, gap = _estimates(counts, "early", _occurrences(first, middle)), F.col("own") - F.col("shared")
    hours = _occurrences(middle, start)
    fit = known.agg(F.sum(gap * (F.col("late") - hours * F.col("shared"))).alias("gain"), F.sum(hours * gap * gap).alias("spread")).first()
    weight = min(max(fit.gain / fit.spread, 0.0), 1.0) if fit.spread else 1.0

    pattern = _estimates(counts, "both", _occurrences(first, start))
    first_time = F.lit(start) + F.pmod(F.col(SLOT) - F.lit(start), F.lit(WEEK))
    times = F.explode(F.sequence(first_time, F.lit(end - 1).cast("long"), F.lit(WEEK).cast("long")))
    return pattern.select(ZONE, times.alias("_hour"), (F.lit(weight) * F.col("own") + F.lit(1 - weight) * F.col("shared")).alias("expected_trips"),
                          F.col("own").alias("plain_trips")).select(
        ZONE, F.timestamp_seconds(F.col("_hour") * 3600).alias("hour_start"), "expected_trips", "plain_trips")


def forecast_error(trips: DataFrame, month: str | YearMonth) -> DataFrame:
    """One row: mean squared error of the forecast over the month, beside that of the plain weekly mean."""
    hour = F.timestamp_seconds(F.floor(F.unix_micros("tpep_pickup_datetime") / F.lit(MICROS_PER_HOUR)) * 3600)
    demand = trips.groupBy(ZONE, hour.alias("hour_start")).agg(F.count("*").alias("trips"))
    both = expected_demand(trips, month).join(demand, [ZONE, "hour_start"], "left").fillna(0, ["trips"])
    return both.agg(*[F.avg((F.col(f"{kind}_trips") - F.col("trips")) ** 2).alias(f"{kind}_error") for kind in ("expected", "plain")])
