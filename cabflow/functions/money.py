"""Exact money arithmetic on whole cents.

Amounts are stored as doubles. Summing doubles and rounding afterwards makes half-cent
ties depend on summation order, so every amount is first rounded to whole cents and
summed as a long; means are formed from the cent sum and the count with integer
arithmetic and rounded half away from zero. All of this stays inside Spark's
generated code and aggregates partially before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_cents(col: Column | str) -> Column:
    """Amount in whole cents (long), rounded half away from zero; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c * F.lit(100.0)).cast("long")


def cents_sum(col: Column | str) -> Column:
    """Aggregate: exact sum of the amount in cents."""
    return F.sum(to_cents(col))


def cents_to_amount(cents: Column) -> Column:
    """Cents back to a dollar amount (double)."""
    return cents.cast("double") / F.lit(100.0)


def mean_from_cents(cents: Column, count: Column) -> Column:
    """Mean amount from a cent sum and a count, rounded half away from zero to the cent.

    With c the cent sum and n the count, the mean in cents is floor((2|c| + n) / 2n)
    carrying the sign of c. The division runs on exact decimals, so it stays exact
    however large the sums grow. Null when the count is zero.
    """
    n = count.cast("decimal(38,0)")
    two_n = F.lit(2) * n
    mag = F.lit(2) * F.abs(cents).cast("decimal(38,0)") + n
    whole = ((mag - F.pmod(mag, two_n)) / two_n).cast("long")
    return F.when(count > 0, F.signum(cents) * whole / F.lit(100.0))
