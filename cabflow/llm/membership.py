"""A filter of fixed size that spares rows a shuffle when they surely have no partner in a join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 25  # 4 MB, however many values there are


def with_likely_member(rows: DataFrame, column: str, members: DataFrame, name: str) -> DataFrame:
    """Add a flag that is false only where `column` is surely not among the values of the one-column table `members`.

    Each member sets one bit of a map, which every task receives. The fuller the map, the more other values are
    flagged as well, so a join still decides; many millions of members make the flag useless but never wrong.
    """
    def place(value: str) -> Column:
        return F.pmod(F.xxhash64(value), F.lit(BITS))

    value = members.columns[0]
    maps = members.groupBy(F.bitmap_bucket_number(place(value)).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place(value))).alias("_bits"))
    at = F.bitmap_bit_position(place(column))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    set_bit = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    marked = rows.withColumn("_bucket", F.bitmap_bucket_number(place(column))).join(F.broadcast(maps), "_bucket", "left")
    return marked.select(*rows.columns, set_bit.alias(name))


def likely_members(rows: DataFrame, column: str, members: DataFrame) -> DataFrame:
    """The rows whose `column` may be among `members`: all that are, and few others."""
    return with_likely_member(rows, column, members, "_likely").where("_likely").drop("_likely")


def without_members(rows: DataFrame, column: str, members: DataFrame) -> DataFrame:
    """The rows whose `column` is not among `members`. Only likely members are shuffled to find out."""
    marked = with_likely_member(rows, column, members, "_likely")
    doubtful = marked.where("_likely").join(members.withColumnRenamed(members.columns[0], column), column, "left_anti")
    return marked.where("NOT _likely").unionByName(doubtful).drop("_likely")
