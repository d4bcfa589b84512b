"""Cleaning operators: date a trip, keep one month, deduplicate, impute, require and validate.

Each is a DataFrame -> DataFrame function usable with `df.transform`, built only from
column expressions so Catalyst can merge the filters and push them into the scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.functions.times import utc_date
from cabflow.model import DEFAULT_RULES, PICKUP_DATE, PICKUP_TS, CleaningRules, YearMonth


def derive_pickup_date(df: DataFrame, ts_col: str = PICKUP_TS, out_col: str = PICKUP_DATE) -> DataFrame:
    """Add the UTC calendar date of the pickup; a null pickup gives a null date."""
    return df.withColumn(out_col, utc_date(ts_col))


def month_predicate(month: str | YearMonth, date_col: str = PICKUP_DATE) -> Column:
    """Half-open range [first of month, first of next month) on a date column.

    Written as a range on the raw column so it prunes date partitions and pushes into
    Parquet row-group statistics. A null date never matches.
    """
    ym = month if isinstance(month, YearMonth) else YearMonth.parse(month)
    d = F.col(date_col)
    return (d >= F.lit(ym.first_day)) & (d < F.lit(ym.next_first_day))


def filter_month(df: DataFrame, month: str | YearMonth, date_col: str = PICKUP_DATE) -> DataFrame:
    """Keep rows whose date lies in the month; December rolls into the next year."""
    return df.where(month_predicate(month, date_col))


def dedup_exact(df: DataFrame) -> DataFrame:
    """Drop rows equal to another row in every column.

    Null equals null, NaN equals NaN and -0.0 equals 0.0: Spark normalises floating
    keys before hashing. The aggregate combines map-side, so repeated rows collapse
    before the shuffle.
    """
    return df.dropDuplicates()


def _missing(c: Column) -> Column:
    return c.isNull() | F.isnan(c)


def fill_defaults(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Replace null or NaN by the preset value in each optional column.

    Integral columns only hold nulls; fractional ones may also hold NaN.
    """
    types = dict(df.dtypes)
    out = []
    for name in df.columns:
        if name in rules.fill_values:
            c, v = F.col(name), rules.fill_values[name]
            if types[name] in ("double", "float"):
                c = F.when(_missing(c), F.lit(float(v))).otherwise(c)
            else:
                c = F.coalesce(c, F.lit(v).cast(types[name]))
            out.append(c.alias(name))
        else:
            out.append(F.col(name))
    return df.select(out)


def required_present(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> Column:
    """True when every required column is present and, if fractional, not NaN."""
    types = dict(df.dtypes)
    conds = []
    for name in rules.required:
        c = F.col(name)
        conds.append(~_missing(c) if types[name] in ("double", "float") else c.isNotNull())
    return reduce(lambda a, b: a & b, conds)


def require_fields(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Drop rows missing a field the summaries cannot do without."""
    return df.where(required_present(df, rules))


def validity_rules(rules: CleaningRules = DEFAULT_RULES) -> list[tuple[str, Column]]:
    """Named validity predicates, in the order a rejection reports them.

    A null operand makes a predicate null, which rejects the row. NaN compares above
    every number, so it passes '>= 0' and fails an upper bound.
    """
    def zone_ok(name: str) -> Column:
        return F.col(name).between(rules.min_zone, rules.max_zone)

    return [
        ("dropoff_not_after_pickup", F.col("tpep_dropoff_datetime") > F.col("tpep_pickup_datetime")),
        ("passengers", F.col("passenger_count") > 0),
        ("distance", (F.col("trip_distance") > 0) & (F.col("trip_distance") <= rules.max_distance)),
        ("pickup_zone", zone_ok("PULocationID")),
        ("dropoff_zone", zone_ok("DOLocationID")),
        ("negative_fare", F.col("fare_amount") >= 0),
        ("negative_tip", F.col("tip_amount") >= 0),
        ("negative_total", F.col("total_amount") >= 0),
    ]


def valid_trip(rules: CleaningRules = DEFAULT_RULES) -> Column:
    """True only when every validity predicate is true (null counts as false)."""
    return reduce(lambda a, b: a & b, [F.coalesce(p, F.lit(False)) for _, p in validity_rules(rules)])


def filter_valid_trips(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Keep trips that pass all validity rules."""
    return df.where(valid_trip(rules))


def first_failed_rule(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Name of the first rule a row fails, null when it passes them all.

    Missing required fields come first, then the validity rules in order.
    """
    expr = F.when(~required_present(df, rules), F.lit("missing_required"))
    for name, pred in validity_rules(rules):
        expr = expr.when(~F.coalesce(pred, F.lit(False)), F.lit(name))
    return expr


def clean_trips(df: DataFrame, month: str | YearMonth, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Month filter, exact dedup, fill, required fields, validity: the silver rows of a month.

    Dedup runs before the fill, so rows that differ only by null versus the default
    both stay.
    """
    return (
        df.transform(filter_month, month)
        .transform(dedup_exact)
        .transform(fill_defaults, rules)
        .transform(require_fields, rules)
        .transform(filter_valid_trips, rules)
    )


def month_clean_counts(df: DataFrame, month: str | YearMonth,
                       rules: CleaningRules = DEFAULT_RULES) -> tuple[int, int]:
    """(rows of the month, rows cleaning keeps) from one scan and one shuffle.

    Rows are grouped on all columns, keeping how many copies each distinct row had, so
    the month's count is the sum of copies and the kept count is the number of distinct
    rows that pass; partial aggregation collapses repeated rows before the shuffle.
    """
    in_month = df.transform(filter_month, month)
    copies = "_copies"
    distinct = in_month.groupBy(*in_month.columns).agg(F.count(F.lit(1)).alias(copies))
    filled = distinct.transform(fill_defaults, rules)
    kept = first_failed_rule(filled, rules).isNull()
    row = filled.agg(
        F.coalesce(F.sum(copies), F.lit(0)).cast("long").alias("month_count"),
        F.count_if(kept).alias("clean_count"),
    ).first()
    return int(row[0]), int(row[1])


def quarantine_trips(df: DataFrame, month: str | YearMonth, rules: CleaningRules = DEFAULT_RULES,
                     reason_col: str = "reason") -> DataFrame:
    """Rows of the month that cleaning rejects, after dedup and fill, with their first failed rule."""
    filled = df.transform(filter_month, month).transform(dedup_exact).transform(fill_defaults, rules)
    return filled.withColumn(reason_col, first_failed_rule(filled, rules)).where(F.col(reason_col).isNotNull())


def cleaning_audit(df: DataFrame, month: str | YearMonth, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Rows in and out of each cleaning step of a month, from one pass over the data.

    `df` holds one source month's rows with their pickup date. Rows are grouped on all
    columns plus an in-month flag, carrying their multiplicity; that single shuffle
    combines map-side. One global aggregate then counts every step conditionally, and
    the one-row result is unpivoted into a row per step.
    """
    flag = "_in_month"
    tagged = df.withColumn(flag, F.coalesce(month_predicate(month), F.lit(False)))
    distinct = tagged.groupBy(*tagged.columns).agg(F.count(F.lit(1)).alias("_copies"))
    filled = fill_defaults(distinct, rules)
    in_month = F.col(flag)
    has_req = in_month & required_present(filled, rules)
    counts = filled.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).alias("source_rows"),
        F.coalesce(F.sum(F.when(in_month, F.col("_copies"))), F.lit(0)).alias("month_rows"),
        F.count_if(in_month).alias("dedup_rows"),
        F.count_if(has_req).alias("required_rows"),
        F.count_if(has_req & valid_trip(rules)).alias("valid_rows"),
    )
    def step(name: str, rows_in: str, rows_out: str) -> Column:
        return F.struct(F.lit(name).alias("step"), F.col(rows_in).alias("rows_in"), F.col(rows_out).alias("rows_out"))

    steps = F.array(
        step("month_filter", "source_rows", "month_rows"),
        step("dedup", "month_rows", "dedup_rows"),
        step("required_fields", "dedup_rows", "required_rows"),
        step("validity", "required_rows", "valid_rows"),
    )
    return counts.select(F.inline(steps)).select(
        "step",
        F.col("rows_in").cast("long").alias("rows_in"),
        F.col("rows_out").cast("long").alias("rows_out"),
        (F.col("rows_in") - F.col("rows_out")).cast("long").alias("removed"),
    )
