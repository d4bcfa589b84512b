"""Quality filter by how many documents of a host share a line.

Navigation bars, notices and other templates repeat across a host's pages, while prose does not.
Lines are normalised and hashed, each line's distinct documents are counted per host, lines above
the limit are removed, and documents that lose most of their words with them are rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.llm.staging import staged

WORD_BREAK = r"[\x20\x09-\x0D]+"
WINDOW = 8  # words in a window that must not repeat


@dataclass(frozen=True)
class LineLimits:
    """When a line is a template, and when a document is depleted.

    A line is removed if more than `max_share` of the host's distinct texts hold it, and at least
    `min_documents` do. A document is rejected if fewer than `min_words` words or less than
    `min_left` of its words remain.
    """

    min_documents: int = 10
    max_share: float = 0.02
    min_words: int = 20
    min_left: float = 0.3


def text_profile(docs: DataFrame, text: str, host: str, keep: list[str]) -> DataFrame:
    """Per document: word, symbol and repetition counts, and its distinct lines as hashes with word counts.

    A null text has no words and no lines; a null host is a host of its own.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    split = docs.select(
        *keep,
        F.xxhash64(F.lit("host"), host).alias("host_key"),
        F.xxhash64(body).alias("text_key"),
        F.array_remove(F.split(body, WORD_BREAK), "").alias("words"),
        F.length(F.regexp_replace(body, WORD_BREAK, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(body, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.split(F.lower(F.regexp_replace(body, r"[^\p{L}\n]+", " ")), "\n").alias("plain_lines"),
    )
    hashed = split.select(
        *keep, "host_key", "text_key", "word_chars", "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("words") > WINDOW, F.transform(
            F.slice("words", F.lit(1), F.size("words") - (WINDOW - 1)),
            lambda _, i: F.xxhash64(F.slice("words", i + 1, F.lit(WINDOW))),
        )).alias("windows"),
        F.transform(
            F.filter(F.transform("plain_lines", lambda line: F.trim(line)), lambda line: line != ""),
            lambda line: F.struct(F.xxhash64("host_key", line).alias("line_key"),
                                  F.size(F.split(line, " ")).alias("line_words")),
        ).alias("line_keys"),
    )
    # only texts with an equal pair of windows pay for sorting them
    has_repeat = F.size("windows") > F.size(F.array_distinct("windows"))
    ordered = hashed.withColumn("by_hash", F.when(has_repeat, F.array_sort(
        F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))

    def repeated(entry: Column, i: Column) -> Column:
        before = F.get("by_hash", i - 1)["h"]
        after = F.get("by_hash", i + 1)["h"]
        return F.coalesce(before == entry["h"], F.lit(False)) | F.coalesce(after == entry["h"], F.lit(False))

    places = F.array_sort(F.transform(F.filter("by_hash", repeated), lambda e: e["i"]))
    covered = F.aggregate(
        places, F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("long").alias("n")),
        lambda a, p: F.struct(p.alias("last"), (a["n"] + F.least(F.lit(WINDOW), p - a["last"])).alias("n")),
        lambda a: a["n"],
    )
    return ordered.select(
        *keep, "host_key", "text_key", "n_words", "word_chars", "n_symbols", "n_dup_lines",
        F.coalesce(covered, F.lit(0).cast("long")).alias("n_repeat_words"), "line_keys",
    )


def template_lines(profile: DataFrame, limits: LineLimits) -> DataFrame:
    """Keys of the lines that too many distinct texts of their host hold. Copies of a text count once."""
    lines = profile.select("host_key", "text_key", F.explode("line_keys.line_key").alias("line_key"))
    held = lines.groupBy("host_key", "line_key").agg(F.countDistinct("text_key").alias("held_by"))
    hosts = profile.groupBy("host_key").agg(F.countDistinct("text_key").alias("texts"))
    return (
        held.where(F.col("held_by") >= limits.min_documents)
        .join(hosts, "host_key")
        .where(F.col("held_by") > limits.max_share * F.col("texts"))
        .select("line_key")
    )


def judge_lines(docs: DataFrame, text: str = "text", host: str = "source", key: str = "doc_id",
                limits: LineLimits = LineLimits()) -> DataFrame:
    """One row per document: its counts, words lost with template lines, and `depleted`.

    `key` identifies a document. Rows with a null or repeated key share what their key lost, so keys
    should be unique. An empty table gives an empty result.
    """
    profile = staged(text_profile(docs, text, host, [key]), "line-profile")
    lines = profile.select(key, F.inline("line_keys"))
    lost = lines.join(template_lines(profile, limits), "line_key").groupBy(F.col(key).alias("_key")).agg(
        F.sum("line_words").alias("lost"), F.collect_set("line_key").alias("template_keys"))
    judged = profile.join(lost, F.col(key).eqNullSafe(F.col("_key")), "left")
    all_words = F.aggregate("line_keys.line_words", F.lit(0).cast("long"), lambda a, x: a + x)
    left = all_words - F.coalesce("lost", F.lit(0))
    return judged.select(
        key, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.coalesce("lost", F.lit(0)).cast("long").alias("n_template_words"), "template_keys",
        (F.col("lost").isNotNull() & ((left < limits.min_words) | (left < limits.min_left * all_words))).alias("depleted"),
    )


def remove_template_lines(docs: DataFrame, text: str = "text", host: str = "source", key: str = "doc_id",
                          limits: LineLimits = LineLimits()) -> DataFrame:
    """The documents that are not depleted, with template lines cut out of their texts. Other columns stay as they are."""
    verdict = judge_lines(docs, text, host, key, limits).select(
        F.col(key).alias("_judged_key"), F.col("template_keys").alias("_judged_lines"), F.col("depleted").alias("_judged_depleted"))

    def normal(line: Column) -> Column:
        return F.trim(F.lower(F.regexp_replace(line, r"[^\p{L}\n]+", " ")))

    host_key = F.xxhash64(F.lit("host"), host)
    stays = F.filter(F.split(text, "\n"), lambda line: ~F.coalesce(
        F.array_contains("_judged_lines", F.xxhash64(host_key, normal(line))), F.lit(False)))
    joined = docs.join(verdict, F.col(key).eqNullSafe(F.col("_judged_key"))).where(~F.col("_judged_depleted"))
    cleaned = F.when(F.col("_judged_lines").isNull(), F.col(text)).otherwise(F.array_join(stays, "\n"))
    return joined.withColumn(text, cleaned).select(*docs.columns)
