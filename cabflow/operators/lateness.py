"""How late events arrive: each event against the greatest event time of all earlier messages.

The running maximum over all arrivals is computed in ranges. Messages are dealt into ranges of arrival order, each
with about as many rows; the maximum of every range, one small row each, gives what came before the range, and a
window inside the range adds the rest. No task ever holds the whole order.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabflow.config import fresh_workspace

ARRIVAL = ["msg_time", "topic", "msg_partition", "msg_offset"]


def with_greatest_before(rows: DataFrame, order: list[str], value: str, name: str) -> DataFrame:
    """Add the greatest `value` (a long) among all rows earlier in `order`, null where there is none."""
    spark, path = rows.sparkSession, fresh_workspace(rows.sparkSession, "ranges")
    # written once, since ranges may be drawn differently when computed again
    rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).write.parquet(path)
    ranged = spark.read.parquet(path)
    tops = sorted(ranged.groupBy("_range").agg(F.max(value)).collect())  # one row per range
    running = accumulate((top for _, top in tops), lambda a, b: a if b is None else b if a is None else max(a, b))
    before = spark.createDataFrame([(r, top) for (r, _), top in zip(tops[1:], running)], "_range int, _before long")
    inside = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return ranged.withColumn("_inside", F.max(value).over(inside)).join(F.broadcast(before), "_range", "left").withColumn(
        name, F.greatest("_before", "_inside")).drop("_range", "_before", "_inside")


def lateness_profile(messages: DataFrame) -> DataFrame:
    """Events by kind and whole minutes late. `messages` has the arrival columns, pickup_time and dropoff_time.

    An event is late by the greatest event time of all earlier messages minus its own, or 0 if that is negative.
    Messages without times change nothing.
    """
    times = messages.select(*ARRIVAL, F.unix_micros("pickup_time").alias("pickup"), F.unix_micros("dropoff_time").alias("dropoff"))
    seen = with_greatest_before(times.withColumn("latest", F.greatest("pickup", "dropoff")), ARRIVAL, "latest", "seen")
    events = seen.select("seen", F.inline(F.array(*[
        F.struct(F.lit(kind).alias("event_kind"), F.col(kind).alias("time")) for kind in ("pickup", "dropoff")])))
    late = F.floor(F.greatest(F.col("seen") - F.col("time"), F.lit(0)) / 60_000_000)
    return events.where("time IS NOT NULL").groupBy("event_kind", late.cast("long").alias("minutes_late")).agg(
        F.count("*").alias("event_count"))
