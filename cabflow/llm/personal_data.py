"""Personal data in texts: exact patterns, and identifiers learned from the contexts those appear in.

E-mail addresses, IP addresses, card and phone numbers are found by their form. They are seeds: the
word before a seed together with the seed's make (letters, or about how many digits) is a lexical pattern. A
pattern is as trustworthy as the things it finds, and a thing as the patterns that find it; a few rounds over
the graph of both settle the scores. Patterns that prove themselves then mark identifiers that no exact form
describes, such as an address written with "(at)" or a local phone number.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.llm.staging import staged

KINDS = ("email", "ip", "card", "phone")
# Stands for a dot or blank that joins two parts, so that long chains need no nested repetition.
JOINT = "\ue000"
LOCAL = rf"[A-Za-z0-9._%+{JOINT}-]"
EMAIL = rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]+{JOINT}[A-Za-z0-9{JOINT}-]*"
IP = r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+"
CARD = rf"[0-9][0-9{JOINT}]+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# Groups of digits joined by blanks, or a word with a digit, an @ or another symbol between letters.
DIGIT_GROUPS = r"[+(]?[0-9][0-9().+-]*+(?:\x20[(]?[0-9][0-9().+-]*+)*+(?![^\s,;:!?])"
ODD_WORD = r"(?=[^\s0-9@]*+[0-9@]|\S*?\p{L}[^\p{L}\s'\u2019-]++\p{L})\S*[\p{L}0-9]"
IDENTIFIER = rf"(?<!\S)(?:{DIGIT_GROUPS}|{ODD_WORD})"


@dataclass(frozen=True)
class Bootstrap:
    """When a context is trusted: `seeds` different known values, and a score of `trust` after `rounds`."""

    seeds: int = 5
    trust: float = 0.9
    rounds: int = 3


def _last_word(gap: Column) -> Column:
    return F.lower(F.substring_index(F.rtrim(F.translate(gap, "\n\r\t", "   ")), " ", -1))


def _spans(text: Column, pattern: str, with_word_before: bool = False) -> Column:
    """Every match as (start, end, value, before) in code points, from the match lengths and the gaps between.

    `before` is the last word of the gap in front, empty if a match follows another directly; null unless asked for.
    """
    def gap(piece: Column) -> Column:
        word = _last_word(piece) if with_word_before else F.lit(None).cast("string")
        return F.struct(F.length(piece).alias("length"), word.alias("word"))

    pieces = F.arrays_zip(F.transform(F.split(text, pattern), gap).alias("gap"),
                          F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string,before:string>>").alias("found"))

    def place(state: Column, piece: Column) -> Column:
        begin = state["at"] + piece["gap"]["length"]
        end = begin + F.coalesce(F.length(piece["value"]), F.lit(0))
        span = F.struct(begin.alias("start"), end.alias("end"), piece["value"].alias("value"), piece["gap"]["word"].alias("before"))
        return F.struct(end.alias("at"), F.when(piece["value"].isNull(), state["found"]).otherwise(
            F.array_append(state["found"], span)).alias("found"))

    return F.aggregate(pieces, start, place, lambda s: s["found"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    digits = F.reverse(_digits(value))

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, i + 1, F.lit(1)).cast("int") * (1 + i % 2)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _base_spans(body: str) -> Column:
    """All spans of the four exact kinds, by start and then in the order of KINDS."""
    text = F.col(body)
    plain = F.translate(text, JOINT, "\ue001")
    dotted = F.regexp_replace(plain, r"(?<=[A-Za-z0-9-])\.(?=[A-Za-z0-9-])", JOINT)
    joined = F.regexp_replace(plain, r"(?<=[0-9])[\x20-](?=[0-9])", JOINT)
    found = {
        "email": F.when(F.contains(text, F.lit("@")), _spans(dotted, EMAIL)),
        "ip": F.when(text.rlike(r"[0-9]\.[0-9]"), F.filter(_spans(text, IP), lambda s: F.forall(
            F.split(s["value"], r"\."), lambda part: part.cast("double") <= 255))),
        "card": F.when(text.rlike(r"[0-9][\x20-]?[0-9][\x20-]?[0-9]"), F.filter(_spans(joined, CARD), lambda s: F.when(
            F.length(_digits(s["value"])).between(14, 19), _passes_luhn(s["value"])).otherwise(False))),
        "phone": F.when(text.rlike(r"\+[0-9]"), F.filter(_spans(text, PHONE), lambda s: F.length(_digits(s["value"])).between(10, 15))),
    }

    def ranked(rank: int, kind: str) -> Column:
        return F.transform(F.coalesce(found[kind], F.array()), lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), s["end"].alias("end")))

    return F.array_sort(F.concat(*(ranked(rank, kind) for rank, kind in enumerate(KINDS))))


def _sightings(body: str) -> Column:
    """Words and digit groups that may identify someone, each with its context: the word before and its own make."""
    text = F.col(body)

    def sight(found: Column) -> Column:
        digits = F.length(_digits(found["value"]))
        make = F.when(found["value"].rlike(r"\p{L}"), -1).otherwise(F.ceil(F.log2(digits)).cast("int"))
        return F.struct(found["start"].alias("start"), found["end"].alias("end"), F.xxhash64(found["value"]).alias("value"),
                        F.xxhash64(found["before"], make).alias("context"))

    return F.transform(F.filter(_spans(text, IDENTIFIER, with_word_before=True), lambda s: s["before"] != ""), sight)


def _trusted(sightings: DataFrame, rule: Bootstrap) -> DataFrame:
    """(context, kind) of the patterns whose finds are nearly all identifiers of one kind."""
    graph = staged(sightings.groupBy("context", "value").agg(F.max("seed").alias("seed")), "contexts")
    known = graph.where("seed IS NOT NULL").groupBy("value").agg(F.max("seed").alias("kind")).withColumn("score", F.lit(1.0))
    for _ in range(rule.rounds):
        finds = graph.join(known, "value", "left")
        totals = finds.groupBy("context").agg(F.count("*").alias("finds"))
        patterns = finds.where("kind IS NOT NULL").groupBy("context", "kind").agg(
            F.sum("score").alias("mass"), F.count("seed").alias("seeds")).join(totals, "context").where(
            F.col("seeds") >= rule.seeds).select("context", "kind", (F.col("mass") / F.col("finds")).alias("trust"))
        patterns = staged(patterns, "patterns")
        # a value found by several patterns is doubted by all of them together
        scored = graph.join(patterns, "context").groupBy("value", "kind").agg(
            (1 - F.exp(F.sum(F.log(F.greatest(1 - F.col("trust"), F.lit(1e-9)))))).alias("score"))
        seeds = graph.where("seed IS NOT NULL").select("value", F.col("seed").alias("kind"), F.lit(1.0).alias("score"))
        known = staged(scored.unionByName(seeds).groupBy("value").agg(
            F.max_by("kind", F.struct("score", "kind")).alias("kind"), F.max("score").alias("score")), "values")
    return patterns.where(F.col("trust") >= rule.trust).groupBy("context").agg(F.max_by("kind", F.struct("trust", "kind")).alias("kind"))


def find_personal_data(docs: DataFrame, text: str = "text", key: str = "doc_id", rule: Bootstrap = Bootstrap()) -> DataFrame:
    """One row per document: key, `base` spans of the exact kinds and `learned` spans from contexts.

    A span is (start, rank, kind, end) in code points, end exclusive. Null texts have none. Learned
    spans never overlap base spans. Keys should be unique: rows that repeat one share learned spans.
    """
    body = docs.select(key, F.coalesce(text, F.lit("")).alias("body"))
    found = staged(body.select(key, _base_spans("body").alias("base"), _sightings("body").alias("seen")), "personal-data")

    sightings = staged(found.where(F.size("seen") > 0).select(key, F.inline(F.transform("seen", lambda w: F.struct(
        w["start"].alias("start"), w["end"].alias("end"), w["value"].alias("value"), w["context"].alias("context"),
        F.try_element_at(F.transform(F.filter("base", lambda b: (b["start"] < w["end"]) & (w["start"] < b["end"])), lambda b: b["kind"]),
                         F.lit(1)).alias("seed"))))), "sightings")
    learned = sightings.where("seed IS NULL").join(_trusted(sightings, rule), "context").groupBy(F.col(key).alias("_key")).agg(
        F.array_sort(F.collect_set(F.struct("start", (F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")) - 1).cast("int").alias("rank"), "kind", "end"))).alias("learned"))
    return found.join(learned, F.col(key).eqNullSafe(F.col("_key")), "left").select(
        key, "base", F.coalesce("learned", F.array()).alias("learned"))


def mask(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; of overlapping spans the first counts."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def cut(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.when(span["start"] < state["at"], state).otherwise(
            F.struct(span["end"].alias("at"), F.concat(state["out"], gap, F.lit("["), span["kind"], F.lit("]")).alias("out")))

    rest = lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, cut, rest)).otherwise(text)


def mask_personal_data(docs: DataFrame, text: str = "text", key: str = "doc_id", rule: Bootstrap = Bootstrap()) -> DataFrame:
    """All documents, with personal data in their texts masked."""
    found = find_personal_data(docs, text, key, rule).select(F.col(key).alias("_key"), F.array_sort(F.concat("base", "learned")).alias("_spans"))
    touched = found.where(F.size("_spans") > 0).dropDuplicates(["_key"])
    return docs.join(touched, F.col(key).eqNullSafe(F.col("_key")), "left").withColumn(text, mask(F.col(text), F.col("_spans"))).select(*docs.columns)
