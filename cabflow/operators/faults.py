"""Why trip messages cannot be landed: the kind of fault and the field that has it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.functions.times import parse_time_text
from cabflow.model import TRIP_WIRE_SCHEMA
from cabflow.operators.messages import COUNT_COLUMNS, TIME_COLUMNS, computed, field_type, is_object_text, json_value


def field_fault(value: Column, field: T.StructField) -> Column:
    """The fault of one top-level field of a message, null if it has none."""
    kind, path = field_type(value, field.name), F.lit(f"$.{field.name}")
    whole = isinstance(field.dataType, T.IntegralType)
    if isinstance(field.dataType, T.StringType):
        right = kind == "STRING"
    elif whole:
        right = (kind == "BIGINT") & F.try_variant_get(value, path, field.dataType.simpleString()).isNotNull()
    else:
        right = kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
        if field.name in COUNT_COLUMNS:  # stored as whole numbers: an infinite or far too large count has no type to go to
            number = F.try_variant_get(value, path, "double")
            right &= F.isnan(number) | number.try_cast("long").isNotNull()
    fault = F.when(kind.isNotNull() & (kind != "VOID") & ~right, "wrong_type")
    if field.name in TIME_COLUMNS:
        fault = fault.when((kind == "STRING") & parse_time_text(F.try_variant_get(value, path, "string")).isNull(), "bad_time")
    return fault


def message_faults(messages: DataFrame, keep: list[str]) -> DataFrame:
    """(kept columns, reason, field_name): one row per fault of each message that cannot be landed.

    `not_json`: the text is not exactly one JSON value. `not_object`: it is one value, but no object. `wrong_type`: a
    trip field holds another type than its own. `bad_time`: a time field holds text of another form.
    """
    raw = F.col("value").cast("string")
    read = computed(messages, keep, raw.alias("_text"), json_value(raw).alias("_json"))
    present, value = F.col("_text").rlike(r"\S"), F.col("_json")
    is_object = is_object_text(F.col("_text"))

    def fault(reason: Column, field: str | None = None) -> Column:
        return F.struct(reason.alias("reason"), F.lit(field).cast("string").alias("field_name"))

    whole = F.when(present & value.isNull(), "not_json").when(present & ~is_object, "not_object")
    fields = [fault(F.when(is_object, field_fault(value, f)), f.name) for f in TRIP_WIRE_SCHEMA.fields]
    return read.select(*keep, F.inline(F.array(fault(whole), *fields))).where("reason IS NOT NULL")


def dead_letter_reasons(messages: DataFrame) -> DataFrame:
    """How many messages have each fault in each field, and when the first and last of them came."""
    return message_faults(messages, ["msg_time"]).groupBy("reason", "field_name").agg(
        F.count("*").alias("message_count"), F.min("msg_time").alias("first_seen"), F.max("msg_time").alias("last_seen"))
