"""Gold summaries of one cleaned month and their ordering.

Each summary is a grouped aggregate of counts and exact cent sums; Spark combines them
map-side, so a hot pickup zone costs one partial row per task, not a skewed shuffle.
Means are derived from the sums at the end. Zone names are attached after aggregating,
and the borough summary aggregates per zone before joining, so the join touches one
row per zone rather than one per trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabflow.functions.money import cents_sum, cents_to_amount, mean_from_cents
from cabflow.functions.times import utc_hour
from cabflow.model import PICKUP_DATE, PICKUP_TS, YearMonth
from cabflow.operators.zones import zone_names


def _month_text(month: str | YearMonth) -> str:
    return str(month if isinstance(month, YearMonth) else YearMonth.parse(month))


def _money_parts(prefix: str, col: str) -> list[Column]:
    return [cents_sum(col).alias(f"_{prefix}_cents"), F.count(col).alias(f"_{prefix}_n")]


def _mean(prefix: str) -> Column:
    return mean_from_cents(F.col(f"_{prefix}_cents"), F.col(f"_{prefix}_n"))


def daily_summary(silver: DataFrame, month: str | YearMonth) -> DataFrame:
    """Per pickup date: trips, revenue (sum of total) and mean amount charged (mean of total)."""
    agg = silver.groupBy(PICKUP_DATE).agg(F.count(F.lit(1)).alias("trip_count"), *_money_parts("total", "total_amount"))
    return agg.select(
        PICKUP_DATE,
        "trip_count",
        cents_to_amount(F.col("_total_cents")).alias("total_revenue"),
        _mean("total").alias("avg_fare"),
        F.lit(_month_text(month)).alias("year_month"),
    )


def hourly_summary(silver: DataFrame, month: str | YearMonth) -> DataFrame:
    """Per UTC hour of pickup, pooling all dates: trips, mean fare and mean tip."""
    agg = silver.groupBy(utc_hour(PICKUP_TS).alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("trip_count"), *_money_parts("fare", "fare_amount"), *_money_parts("tip", "tip_amount")
    )
    return agg.select(
        "pickup_hour",
        "trip_count",
        _mean("fare").alias("avg_fare"),
        _mean("tip").alias("avg_tip"),
        F.lit(_month_text(month)).alias("year_month"),
    )


def _per_zone(silver: DataFrame, measures: dict[str, str]) -> DataFrame:
    parts = [p for prefix, col in measures.items() for p in _money_parts(prefix, col)]
    return silver.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("trip_count"), *parts)


def location_summary(silver: DataFrame, zones: DataFrame, month: str | YearMonth) -> DataFrame:
    """Per pickup zone: trips, mean fare and mean tip, named after aggregating.

    An id with several distinct zone rows yields a row for each; an unmatched id keeps
    null names.
    """
    agg = _per_zone(silver, {"fare": "fare_amount", "tip": "tip_amount"})
    dim = zone_names(zones)
    named = agg.join(dim, agg["PULocationID"] == dim["LocationID"], "left")
    return named.select(
        agg["PULocationID"],
        F.col("Zone").alias("pickup_zone_name"),
        F.col("Borough").alias("pickup_borough"),
        "trip_count",
        _mean("fare").alias("avg_fare"),
        _mean("tip").alias("avg_tip"),
        F.lit(_month_text(month)).alias("year_month"),
    )


def borough_summary(silver: DataFrame, zones: DataFrame, month: str | YearMonth) -> DataFrame:
    """Per pickup borough: trips, mean fare and mean total.

    Trips are first reduced to counts and cent sums per zone; those additive parts are
    joined to the distinct zone rows and summed per borough. Unmatched zones and null
    boroughs form one null group. Equal to joining every trip first.
    """
    per_zone = _per_zone(silver, {"fare": "fare_amount", "total": "total_amount"})
    dim = zone_names(zones)
    named = per_zone.join(dim, per_zone["PULocationID"] == dim["LocationID"], "left")
    agg = named.groupBy("Borough").agg(
        F.sum("trip_count").alias("trip_count"),
        F.sum("_fare_cents").alias("_fare_cents"),
        F.sum("_fare_n").alias("_fare_n"),
        F.sum("_total_cents").alias("_total_cents"),
        F.sum("_total_n").alias("_total_n"),
    )
    return agg.select(
        "Borough",
        F.col("trip_count").cast("long").alias("trip_count"),
        _mean("fare").alias("avg_fare"),
        _mean("total").alias("avg_total"),
        F.lit(_month_text(month)).alias("year_month"),
    )


# Sort order of each summary: its key ascending, or busiest first with the key as tie-break.
# (column, descending) pairs; ascending order puts null first.
SUMMARY_ORDER: dict[str, list[tuple[str, bool]]] = {
    "daily_summary": [("pickup_date", False)],
    "hourly_summary": [("pickup_hour", False)],
    "location_summary": [("trip_count", True), ("PULocationID", False), ("pickup_zone_name", False),
                         ("pickup_borough", False)],
    "borough_summary": [("trip_count", True), ("Borough", False)],
}


def summary_order(table: str) -> list[Column]:
    return [F.col(c).desc() if desc else F.col(c).asc_nulls_first() for c, desc in SUMMARY_ORDER[table]]


def order_summary(summary: DataFrame, table: str) -> DataFrame:
    """Sort a summary by its presentation order."""
    return summary.orderBy(*summary_order(table))


def rank_summary(summary: DataFrame, table: str, position_col: str = "position") -> DataFrame:
    """Add 1-based positions in presentation order.

    A summary has one row per zone, hour, date or borough of one month, a size fixed by
    the domain rather than by the data volume, so numbering it in one ordered pass is
    cheap.
    """
    w = Window.orderBy(*summary_order(table))
    ranked = summary.withColumn(position_col, F.row_number().over(w).cast("int"))
    return ranked.select(position_col, *summary.columns)


def top_summary_rows(summary: DataFrame, table: str, k: int = 10, position_col: str = "position") -> DataFrame:
    """The first k rows of a summary in presentation order, with their positions."""
    top = summary.orderBy(*summary_order(table)).limit(k)
    return rank_summary(top, table, position_col)


# --- all four summaries from one scan ---------------------------------------------------

_GID_DAILY, _GID_HOURLY, _GID_ZONE = 3, 5, 6  # grouping_id of (date), (hour), (zone)


def summary_parts(silver: DataFrame) -> DataFrame:
    """Counts and cent sums per date, per hour and per pickup zone, in one aggregate.

    A grouping-sets aggregate reads the month once and combines map-side; its result
    has one row per date, hour and zone of the month, a size fixed by the calendar
    and the zone list.
    """
    base = silver.select(
        F.col(PICKUP_DATE), utc_hour(PICKUP_TS).alias("pickup_hour"), F.col("PULocationID"),
        "fare_amount", "tip_amount", "total_amount",
    )
    return base.groupingSets(
        [[PICKUP_DATE], ["pickup_hour"], ["PULocationID"]], PICKUP_DATE, "pickup_hour", "PULocationID"
    ).agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("trip_count"),
        *_money_parts("fare", "fare_amount"),
        *_money_parts("tip", "tip_amount"),
        *_money_parts("total", "total_amount"),
    )


def summaries_from_parts(parts: DataFrame, zones: DataFrame, month: str | YearMonth) -> dict[str, DataFrame]:
    """The four gold summaries from `summary_parts`, equal to the one-summary functions."""
    ym = F.lit(_month_text(month)).alias("year_month")
    daily = parts.where(F.col("_gid") == _GID_DAILY).select(
        PICKUP_DATE, "trip_count", cents_to_amount(F.col("_total_cents")).alias("total_revenue"),
        _mean("total").alias("avg_fare"), ym)
    hourly = parts.where(F.col("_gid") == _GID_HOURLY).select(
        "pickup_hour", "trip_count", _mean("fare").alias("avg_fare"), _mean("tip").alias("avg_tip"), ym)
    per_zone = parts.where(F.col("_gid") == _GID_ZONE)
    dim = zone_names(zones)
    named = per_zone.join(dim, per_zone["PULocationID"] == dim["LocationID"], "left")
    location = named.select(
        per_zone["PULocationID"], F.col("Zone").alias("pickup_zone_name"), F.col("Borough").alias("pickup_borough"),
        "trip_count", _mean("fare").alias("avg_fare"), _mean("tip").alias("avg_tip"), ym)
    borough = named.groupBy("Borough").agg(
        F.sum("trip_count").cast("long").alias("trip_count"),
        *[F.sum(f"_{p}_{k}").alias(f"_{p}_{k}") for p in ("fare", "total") for k in ("cents", "n")],
    ).select("Borough", "trip_count", _mean("fare").alias("avg_fare"), _mean("total").alias("avg_total"), ym)
    return {"daily_summary": daily, "hourly_summary": hourly, "location_summary": location,
            "borough_summary": borough}
