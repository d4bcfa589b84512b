"""Repair trip messages that failed on the form of a number or a time only."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.functions.times import parse_time_text, utc_date
from cabflow.model import PICKUP_DATE, TRIP_WIRE_SCHEMA
from cabflow.operators.faults import field_fault
from cabflow.operators.messages import TIME_COLUMNS, computed, field_type, is_object_text, json_value, stored_trip_columns

DAY_FIRST_TIME = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}:\d{2})$"


def _whole_number(value: Column, field: T.StructField) -> Column:
    """The integer that a number such as 161.0 or 1.61e2 stands for, null if it has a fraction or does not fit."""
    kind, path, to = field_type(value, field.name), F.lit(f"$.{field.name}"), field.dataType.simpleString()
    text, number = F.try_variant_get(value, path, "string"), F.try_variant_get(value, path, "double")
    return F.when(kind.startswith("DECIMAL") & text.rlike(r"^-?[0-9]+(\.0+)?$"), F.substring_index(text, ".", 1).try_cast(to)).when(
        kind.isin("DOUBLE", "FLOAT") & (number == F.floor(number)), number.try_cast(to))


def _plain_time(value: Column, field: T.StructField) -> Column:
    """A 'dd/MM/yyyy HH:mm' text in the usual form, null if it has another form or the day does not exist."""
    text = F.try_variant_get(value, F.lit(f"$.{field.name}"), "string")
    usual = F.when(text.rlike(DAY_FIRST_TIME), F.regexp_replace(text, DAY_FIRST_TIME, "$3-$2-$1 $4:00"))
    return F.when(parse_time_text(usual).isNotNull(), usual)


def repair_trip_messages(letters: DataFrame) -> DataFrame:
    """Each text (`value`) with `is_recovered`, and the stored trip columns and pickup date that it then has.

    A message is recovered if every fault in it can be repaired: a whole number written with a fraction of zero in an
    integer field, or a day-first time. Fields without a fault are decoded as in any valid message.
    """
    read = computed(letters, [], F.col("value").cast("string").alias("value"), json_value(F.col("value").cast("string")).alias("_json"))
    value, fields, sound = F.col("_json"), [], [F.col("_json").isNotNull() & is_object_text(F.col("value"))]
    for field in TRIP_WIRE_SCHEMA.fields:
        fault, to = field_fault(value, field), field.dataType.simpleString()
        repaired = F.lit(None).cast(to)
        if isinstance(field.dataType, T.IntegralType):
            repaired = _whole_number(value, field)
        elif field.name in TIME_COLUMNS:
            repaired = _plain_time(value, field)
        fields.append(F.when(fault.isNull(), F.try_variant_get(value, F.lit(f"$.{field.name}"), to)).otherwise(repaired).alias(field.name))
        sound.append(fault.isNull() | repaired.isNotNull())
    is_recovered = F.coalesce(reduce(lambda a, b: a & b, sound), F.lit(False))
    wire = computed(read, ["value"], is_recovered.alias("is_recovered"), *fields)
    return wire.select("value", "is_recovered", *stored_trip_columns()).withColumn(PICKUP_DATE, utc_date("tpep_pickup_datetime"))
