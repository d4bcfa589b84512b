"""Monthly trip files of earlier years: other names and types for some columns, one column not there yet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.operators.schema_check import SchemaMismatch, require_schema

# How files of earlier years name or store a column, by its name today.
OLD_NAMES = {"Airport_fee": "airport_fee"}
OLD_TYPES = {"passenger_count": "double", "RatecodeID": "double", "VendorID": "bigint", "PULocationID": "bigint", "DOLocationID": "bigint"}
LATER_COLUMNS = {"cbd_congestion_fee"}


def _stored_as(rows: DataFrame, declared: T.StructType) -> dict[str, T.StructField]:
    """The file's field for each declared column, without those that came later; refuses any other layout."""
    found = {f.name: f for f in rows.schema.fields}
    fields = {}
    for field in declared.fields:
        name = field.name if field.name in found else OLD_NAMES.get(field.name, field.name)
        if name in found:
            fields[field.name] = found.pop(name)
    known = [f for f in declared.fields if f.name in fields or f.name not in LATER_COLUMNS]
    read = [T.StructField(name, declared[name].dataType if f.dataType.simpleString() == OLD_TYPES.get(name) else f.dataType)
            for name, f in fields.items()]
    require_schema(T.StructType(known), T.StructType([*read, *found.values()]), "monthly file", allow_extra=False)
    return fields


def _as_declared(field: T.StructField, to: T.DataType) -> Column:
    """The value in its declared type; NaN in a column of whole numbers is a missing value."""
    value = F.col(field.name)
    return value if field.dataType == to else value.try_cast(to)


def require_fitting_values(rows: DataFrame, declared: T.StructType, what: str) -> None:
    """Refuse a file in an unknown layout, or with a value that its declared type cannot hold exactly."""
    lost = []
    for name, field in _stored_as(rows, declared).items():
        if field.dataType != declared[name].dataType:
            value, kept = F.col(field.name), _as_declared(field, declared[name].dataType)
            missing = value.isNull() | F.isnan(value) if isinstance(field.dataType, T.DoubleType) else value.isNull()
            lost.append(F.count_if(~missing & ~F.coalesce(kept.cast(field.dataType) == value, F.lit(False))).alias(name))
    if lost:
        bad = {name: n for name, n in rows.agg(*lost).first().asDict().items() if n}
        if bad:
            raise SchemaMismatch(f"{what} has values that do not fit their declared types, by column: {bad}")


def to_declared_layout(rows: DataFrame, declared: T.StructType) -> DataFrame:
    """The declared columns in order, whatever their order, names and types in the file."""
    fields = _stored_as(rows, declared)
    return rows.select(*[
        (_as_declared(fields[f.name], f.dataType) if f.name in fields else F.lit(None).cast(f.dataType)).alias(f.name) for f in declared.fields])
