"""Compare a file's schema with a declared one before loading it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class SchemaMismatch(ValueError):
    """The file's columns or types differ from the declared schema."""


def compare_schemas(declared: T.StructType, found: T.StructType) -> list[tuple[str, str | None, str | None, str]]:
    """(column_name, expected_type, found_type, status) for every name in either schema.

    Names compare exactly, case included; status is 'ok', 'missing', 'extra' or
    'type_mismatch'. Declared columns come first, in declared order.
    """
    exp = {f.name: f.dataType.simpleString() for f in declared.fields}
    got = {f.name: f.dataType.simpleString() for f in found.fields}
    rows = []
    for name, t in exp.items():
        g = got.get(name)
        status = "missing" if g is None else ("ok" if g == t else "type_mismatch")
        rows.append((name, t, g, status))
    for name, g in got.items():
        if name not in exp:
            rows.append((name, None, g, "extra"))
    return rows


SCHEMA_REPORT = T.StructType([
    T.StructField("column_name", T.StringType()),
    T.StructField("expected_type", T.StringType()),
    T.StructField("found_type", T.StringType()),
    T.StructField("status", T.StringType()),
])


def schema_report(spark: SparkSession, declared: T.StructType, found: T.StructType) -> DataFrame:
    """The comparison as a DataFrame (one row per column name)."""
    return spark.createDataFrame(compare_schemas(declared, found), SCHEMA_REPORT)


def require_schema(declared: T.StructType, found: T.StructType, what: str = "file",
                   allow_extra: bool = True) -> None:
    """Raise when a declared column is missing or has another type, or on extra columns unless allowed."""
    accepted = ("ok", "extra") if allow_extra else ("ok",)
    bad = [r for r in compare_schemas(declared, found) if r[3] not in accepted]
    if bad:
        detail = ", ".join(f"{n} ({s}: expected {e}, found {g})" for n, e, g, s in bad)
        raise SchemaMismatch(f"{what} does not match the declared schema: {detail}")
