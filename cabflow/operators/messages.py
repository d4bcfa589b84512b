"""Trip and net-flow messages: decode, route, restore stored types, encode.

Decoding uses Spark's JSON reader (`from_json`), so it runs inside generated code on
the executors and works the same on a batch table of landed messages and on a stream.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.functions.times import parse_time_text, utc_date
from cabflow.model import (
    FLOW_UPDATE_WIRE_SCHEMA,
    PICKUP_DATE,
    TRIP_COLUMNS,
    TRIP_FIELDS,
    TRIP_WIRE_SCHEMA,
)

CORRUPT = "_corrupt_record"
MESSAGE_KEYS = ["msg_partition", "msg_offset"]

# Trip time text is written like this; whole seconds, UTC.
TRIP_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Window bounds in net-flow updates: ISO-8601 with milliseconds and Z, UTC.
FLOW_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"

# Wire columns that carry doubles which must turn back into whole counts.
COUNT_COLUMNS = ("passenger_count", "RatecodeID")
TIME_COLUMNS = ("tpep_pickup_datetime", "tpep_dropoff_datetime")
_NUMERIC_WIRE = [f.name for f in TRIP_WIRE_SCHEMA.fields if isinstance(f.dataType, T.DoubleType)]


def message_text(df: DataFrame) -> DataFrame:
    """Landed or streamed messages with key and value as UTF-8 text."""
    return df.select(
        "topic", "msg_partition", "msg_offset", "msg_time",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def _text(col: str) -> Column:
    return F.col(col).cast("string")


# Text fields of a trip message; the JSON reader would silently turn a number or an
# object in them into text, so their JSON type is checked as well.
STRING_WIRE = [f.name for f in TRIP_WIRE_SCHEMA.fields if isinstance(f.dataType, T.StringType)]


LAST = "cabflow-end"


def json_value(raw: Column) -> Column:
    """The text's JSON value as a variant, which still knows the types of its fields.

    Null unless the text is exactly one value: nothing may precede or follow it. A bare NaN
    counts as a number; a bare infinity does not.
    """
    values = F.from_json(F.concat(F.lit("["), raw, F.lit(f',"{LAST}"]')), "array<variant>", {"allowSingleQuotes": "false"})
    outside_quotes = F.regexp_replace(raw, r'(?s)"(?:[^"\\]++|\\.)*+"', "")
    bare_infinity = raw.contains("I") & outside_quotes.contains("I")  # true, false, null and NaN have no capital I
    return F.when((F.try_variant_get(F.get(values, F.lit(1)), F.lit("$"), "string") == LAST) & ~bare_infinity, values[0])


def is_object_text(raw: Column) -> Column:
    """True when JSON text begins an object."""
    return raw.rlike(r"^[ \t\r\n]*\{")


def field_type(value: Column, name: str) -> Column:
    """JSON type of an object's top-level field, null where it is absent."""
    return F.schema_of_variant(F.try_variant_get(value, F.lit(f"$.{name}"), "variant"))


def not_text(value: Column, name: str) -> Column:
    """True when a field holds something other than text or null, which Spark's JSON reader would turn into text."""
    return F.coalesce(~field_type(value, name).isin("STRING", "VOID"), F.lit(False))


def computed(df: DataFrame, keep: list[str], *columns: Column) -> DataFrame:
    """The kept columns and new ones that are evaluated once per row.

    Spark would copy the expression of a plain column into every later filter and expression that
    names it, and parse a message dozens of times. It does not look through a generator.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*columns))))


# --- trip messages -----------------------------------------------------------------

def decode_trip_json(messages: DataFrame, value_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Decode each message into wire-typed trip fields and flag those that cannot be decoded.

    A message is corrupt unless its text is a JSON object whose trip fields (exact
    names) are each absent, null or of their wire type; unknown fields are ignored.
    Null, empty or blank text and `{}` decode to all-null fields and are not corrupt.
    The fields of a corrupt message are all null.
    """
    keep = MESSAGE_KEYS if keep is None else keep
    schema = T.StructType(TRIP_WIRE_SCHEMA.fields + [T.StructField(CORRUPT, T.StringType(), True)])
    raw = _text(value_col)
    parsed = F.from_json(raw, schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})
    staged = computed(messages, keep, raw.alias("raw_value"), parsed.alias("_m"), json_value(raw).alias("_json"))
    one_object = F.col("_json").isNotNull() & is_object_text(F.col("raw_value"))
    # the reader takes quoted NaN as a number
    wrong_types = [not_text(F.col("_json"), n) for n in STRING_WIRE] + [
        F.coalesce(field_type(F.col("_json"), n) == "STRING", F.lit(False)) for n in _NUMERIC_WIRE]
    corrupt = F.col("raw_value").rlike(r"\S") & (
        ~one_object | F.col(f"_m.{CORRUPT}").isNotNull() | reduce(lambda a, b: a | b, wrong_types))
    judged = computed(staged, [*keep, "raw_value", "_m"], F.coalesce(corrupt, F.lit(False)).alias("is_corrupt"))
    fields = [F.when(~F.col("is_corrupt"), F.col(f"_m.{f.name}")).alias(f.name) for f in TRIP_WIRE_SCHEMA.fields]
    return judged.select(*keep, "raw_value", "is_corrupt", *fields)


def split_valid_corrupt(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid wire rows, raw texts of corrupt messages): two complementary filters."""
    valid = decoded.where(~F.col("is_corrupt")).select(*[f.name for f in TRIP_WIRE_SCHEMA.fields])
    corrupt = decoded.where(F.col("is_corrupt")).select(F.col("raw_value").alias("value"))
    return valid, corrupt


def wire_castable(df: DataFrame | None = None) -> Column:
    """True when every present time text parses and every count converts to a long."""
    conds = []
    for name in TIME_COLUMNS:
        c = F.col(name)
        conds.append(c.isNull() | parse_time_text(c).isNotNull())
    for name in COUNT_COLUMNS:
        c = F.col(name)
        conds.append(c.isNull() | F.isnan(c) | c.try_cast("long").isNotNull())
    return reduce(lambda a, b: a & b, conds)


def stored_trip_columns() -> list[Column]:
    """Wire trip fields converted to stored types, in stored order."""
    out = []
    for name, dtype in TRIP_FIELDS:
        c = F.col(name)
        if name in TIME_COLUMNS:
            c = parse_time_text(c)
        elif name in COUNT_COLUMNS:
            c = c.try_cast("long")  # toward zero; NaN becomes null
        else:
            c = c.cast(dtype)
        out.append(c.alias(name))
    return out


def restore_wire_types(valid: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(stored-type rows with their pickup date, wire rows that cannot be converted).

    A time text of another shape or an infinite or out-of-range count sends the row to
    the second output instead of failing the job.
    """
    ok = wire_castable()
    typed = valid.where(ok).select(*stored_trip_columns())
    typed = typed.withColumn(PICKUP_DATE, utc_date("tpep_pickup_datetime"))
    rejected = valid.where(~ok)
    return typed, rejected


def route_trip_messages(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Decode and classify every message in one projection.

    Adds `is_dead_letter` (corrupt, or valid but not convertible) next to the
    stored-type trip columns, their pickup date and the original text in `value`.
    """
    decoded = decode_trip_json(messages, value_col, keep=[])
    dead = F.col("is_corrupt") | ~F.coalesce(wire_castable(), F.lit(False))
    return decoded.select(
        F.col("raw_value").alias("value"),
        dead.alias("is_dead_letter"),
        *stored_trip_columns(),
    ).withColumn(PICKUP_DATE, utc_date("tpep_pickup_datetime"))


def bronze_rows(routed: DataFrame) -> DataFrame:
    """Trips to land: stored trip columns and the pickup date."""
    return routed.where(~F.col("is_dead_letter")).select(*TRIP_COLUMNS, PICKUP_DATE)


def dead_letters(routed: DataFrame) -> DataFrame:
    """Original text of each message that could not be landed."""
    return routed.where(F.col("is_dead_letter")).select("value")


def encode_trip_json(trips: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One unkeyed JSON message per trip: every field present, nulls as null, times as text.

    Times are written 'yyyy-MM-dd HH:mm:ss' in UTC; passenger_count and RatecodeID
    travel as doubles; NaN travels as the bare token NaN, and an infinity as a number too
    large for a double. The decoder reads both back.
    """
    fields = []
    for name, _ in TRIP_FIELDS:
        c = F.col(name)
        if name in COUNT_COLUMNS:
            c = c.cast("double")
        fields.append(c.alias(name))
    text = F.to_json(
        F.struct(*fields),
        {"ignoreNullFields": "false", "timestampFormat": TRIP_TIME_FORMAT, "timeZone": "UTC"},
    )
    # to_json quotes non-finite numbers. The rewrite runs only on rows holding such a
    # value, so the common row skips the regex.
    names = "|".join(_NUMERIC_WIRE)
    present = set(trips.columns)
    wire = [F.col(n).cast("double") for n in _NUMERIC_WIRE if n in present]
    non_finite = [F.isnan(c) | (F.abs(c) == F.lit(float("inf"))) for c in wire]
    if non_finite:
        unquote = F.regexp_replace(text, f'"({names})":"NaN"', '"$1":NaN')
        unquote = F.regexp_replace(unquote, f'"({names})":"(?<sign>-?)Infinity"', '"$1":${sign}1e999')
        text = F.when(reduce(lambda a, b: a | b, non_finite), unquote).otherwise(text)
    return trips.select(*(keep or []), F.lit(None).cast("string").alias("key"), text.alias("value"))


# --- trip times and zones only ------------------------------------------------------

FLOW_FIELD_SCHEMA = T.StructType([
    T.StructField("tpep_pickup_datetime", T.StringType(), True),
    T.StructField("tpep_dropoff_datetime", T.StringType(), True),
    T.StructField("PULocationID", T.IntegerType(), True),
    T.StructField("DOLocationID", T.IntegerType(), True),
])


def decode_flow_fields(messages: DataFrame, value_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Only the two times and two zones of each trip message, tolerating any other damage.

    A field of the wrong JSON type is null while the others still count; a value that
    is not a JSON object gives all nulls. Reading four fields keeps the parse narrow.
    """
    keep = MESSAGE_KEYS if keep is None else keep
    raw = _text(value_col)
    parsed = F.from_json(raw, FLOW_FIELD_SCHEMA, {"mode": "PERMISSIVE"})
    staged = computed(messages, keep, raw.alias("_raw"), json_value(raw).alias("_json"), parsed.alias("_f"))
    one_object = F.col("_json").isNotNull() & is_object_text(F.col("_raw"))

    def field(f: T.StructField) -> Column:
        c = F.when(one_object, F.col(f"_f.{f.name}"))
        if isinstance(f.dataType, T.StringType):
            c = F.when(~not_text(F.col("_json"), f.name), c)
        return c.alias(f.name)

    fields = staged.select(*keep, *[field(f) for f in FLOW_FIELD_SCHEMA.fields])
    return fields.select(
        *keep,
        *[f.name for f in FLOW_FIELD_SCHEMA.fields],
        parse_time_text(F.col("tpep_pickup_datetime")).alias("pickup_time"),
        parse_time_text(F.col("tpep_dropoff_datetime")).alias("dropoff_time"),
    )


# --- net-flow update messages ---------------------------------------------------------

def decode_flow_updates(messages: DataFrame, value_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Typed fields of each update whose value is a JSON object; window times stay text.

    Broken or truncated JSON and non-object values are skipped. A field absent or not
    an integer is null.
    """
    keep = MESSAGE_KEYS if keep is None else keep
    raw = _text(value_col)
    parsed = F.from_json(raw, FLOW_UPDATE_WIRE_SCHEMA, {"mode": "PERMISSIVE"})
    kept = messages.where(json_value(raw).isNotNull() & is_object_text(raw))
    staged = kept.select(*keep, parsed.alias("_u"))
    return staged.select(
        *keep, *[F.col(f"_u.{f.name}").alias(f.name) for f in FLOW_UPDATE_WIRE_SCHEMA.fields]
    )


def parse_window_times(updates: DataFrame) -> DataFrame:
    """Window bounds from ISO-8601 (or plain) text to timestamps; other text gives null."""
    return updates.withColumn("window_start", parse_time_text("window_start")).withColumn(
        "window_end", parse_time_text("window_end"))


def encode_flow_json(net_flow: DataFrame) -> DataFrame:
    """Keyed JSON update per (window, zone): key = zone id as text; a null zone is left out."""
    value = F.to_json(
        F.struct("window_start", "window_end", "zone_id", "taxi_net_flow"),
        {"ignoreNullFields": "true", "timestampFormat": FLOW_TIME_FORMAT, "timeZone": "UTC"},
    )
    return net_flow.select(F.col("zone_id").cast("string").alias("key"), value.alias("value"))
