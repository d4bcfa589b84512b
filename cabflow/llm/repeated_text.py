"""Removes long stretches of text that occur more than once in a corpus, byte for byte.

Every stretch of `length` bytes is labelled with the smallest hash among the short runs of bytes in
it, so equal stretches carry equal labels wherever they are. Only labels seen twice matter; their
different texts are gathered by label and put into suffix order in two stages: suffixes smaller than the one
after them are sorted directly, the others follow from them in one scan over the buckets of first
bytes. Equal stretches are then neighbours, which comparing adjacent suffixes shows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from cabflow.llm.shingles import mixed
from cabflow.llm.staging import staged

RUN = 48  # bytes hashed for a label
FACTOR = 0x9E3779B97F4A7C15
TEXT_AT_ONCE = 4_000_000
STRETCHES_AT_ONCE = 100_000
MOST_TOGETHER = 50_000  # different pieces of one label that one task puts in order


def _run_hashes(text: np.ndarray) -> np.ndarray:
    """A hash of the RUN bytes from each position on."""
    total = mixed(np.arange(1, 257, dtype=np.uint64))[text]
    by_size, size = {}, 1
    while size * 2 <= RUN:
        if RUN & size:
            by_size[size] = total
        total = total[:-size] * np.uint64(pow(FACTOR, size, 1 << 64)) + total[size:]
        size *= 2
    done = size
    for part in sorted(by_size, reverse=True):
        n = len(text) - done - part + 1
        total = total[:n] * np.uint64(pow(FACTOR, part, 1 << 64)) + by_size.pop(part)[done : done + n]
        done += part
    return mixed(total)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def labelled_runs(texts: list[bytes], length: int) -> list[tuple[int, int, int, int, bool]]:
    """(text number, label, first, last, twice) for each run of positions whose stretches share a label.

    `twice` says that the label's bytes may occur twice within the run, as in text of a short period.
    """
    whole = np.frombuffer(b"".join(texts), np.uint8)
    if len(whole) < length:
        return []
    width = length - RUN + 1
    hashes = _run_hashes(whole)
    labels = _sliding_minimum(hashes, width)
    highest = ~_sliding_minimum(~np.pad(labels, width - 1), width)  # of the labels of all stretches around a hash
    labelling = np.flatnonzero(hashes == highest)
    del highest
    close = (np.diff(labelling) <= width) & (np.diff(hashes[labelling]) == 0)
    doubled = np.unique(hashes[labelling[:-1][close]])
    del hashes
    ends = np.cumsum([len(t) for t in texts])
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(ends, prepend=0))[: len(labels)]
    inside = np.arange(len(labels)) + length <= ends[owner]
    change = np.ones(len(labels), bool)
    change[1:] = (labels[1:] != labels[:-1]) | (owner[1:] != owner[:-1]) | ~inside[:-1]
    first = np.flatnonzero(change & inside)
    last = np.searchsorted(np.flatnonzero(change | ~inside), first, side="right")
    stops = np.append(np.flatnonzero(change | ~inside), len(labels))
    begin = (ends - [len(t) for t in texts])[owner[first]]
    return list(zip(owner[first].tolist(), labels.view(np.int64)[first].tolist(), (first - begin).tolist(), (stops[last] - 1 - begin).tolist(),
                    np.isin(labels[first], doubled).tolist()))


def suffix_order(text: np.ndarray, wanted: np.ndarray, depth: int) -> np.ndarray:
    """The wanted positions, ordered by the `depth` bytes from each on (equal ones in any order)."""
    n = len(text)
    padded = np.concatenate([text, np.zeros(depth + 16, np.uint8)])
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)
    # a suffix compares with the next one as their first differing bytes do
    differs = np.append(np.flatnonzero(text[:-1] != text[1:]), n - 1)
    at = differs[np.searchsorted(differs, np.arange(n))]
    smaller = np.append(text[:-1] < text[1:], False)[at]
    # suffixes to induce need all that follow them, up to the next directly sorted one
    direct = np.append(np.flatnonzero(smaller), n)
    needed = np.zeros(n + 1, np.int64)
    chosen = np.flatnonzero(wanted)
    np.add.at(needed, chosen, 1)
    np.add.at(needed, np.minimum(direct[np.searchsorted(direct, chosen)] + 1, n), -1)
    needed = np.cumsum(needed)[:n] > 0

    order = np.flatnonzero(smaller & needed)
    tied, group = np.arange(len(order)), np.zeros(len(order), np.int64)
    for offset in range(0, depth, 8):
        if not len(tied):
            break
        own = order[tied]
        key = np.ascontiguousarray(words[own + offset]).view(">u8").ravel().astype(np.uint64)
        by = np.lexsort((key, group))
        order[tied], key, group = own[by], key[by], group[by]
        new = np.append(True, (key[1:] != key[:-1]) | (group[1:] != group[:-1]))
        group = np.cumsum(new)
        still = np.bincount(group)[group] > 1
        tied, group = tied[still], group[still]

    induced = needed & ~smaller
    firsts = np.searchsorted(text[order], np.arange(257))  # directly sorted suffixes by first byte
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]

    def hand_on(suffixes: np.ndarray) -> None:
        """Put the suffixes one byte longer into the buckets of their first bytes, in order."""
        longer = suffixes[suffixes > 0] - 1
        longer = longer[induced[longer]]
        longer = longer[np.argsort(text[longer], kind="stable")]
        for part in np.split(longer, np.flatnonzero(np.diff(text[longer])) + 1):
            if len(part):
                waiting[text[part[0]]].append(part)

    hand_on(np.array([n]))
    out = []
    for byte in range(256):
        while waiting[byte]:  # runs of one byte come back to their own bucket
            part = waiting[byte].pop(0)
            out.append(part)
            hand_on(part)
        part = order[firsts[byte] : firsts[byte + 1]]
        out.append(part)
        hand_on(part)
    ordered = np.concatenate(out)
    return ordered[wanted[ordered]]


def repeated_starts(pieces: list[bytes], length: int) -> list[np.ndarray]:
    """For each piece, the positions whose `length` bytes occur again in any of the pieces."""
    sizes = np.array([len(p) for p in pieces])
    ends = np.cumsum(sizes)
    text = np.frombuffer(b"".join(pieces), np.uint8)
    starts = np.arange(len(text)) + length <= np.repeat(ends, sizes)
    order = suffix_order(text, starts, length)
    equal = np.ones(max(len(order) - 1, 0), bool)
    words = np.lib.stride_tricks.sliding_window_view(text, 8)
    for offset in [*range(0, length - 8, 8), length - 8]:
        left = np.flatnonzero(equal)
        equal[left] = (words[order[left] + offset] == words[order[left + 1] + offset]).all(axis=1)
    found = np.zeros(len(text), bool)
    found[order[:-1][equal]] = found[order[1:][equal]] = True
    return [np.flatnonzero(f) for f in np.split(found, ends[:-1])]


def _intervals(starts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """The bytes covered from these starts on, as (start, end) without overlaps."""
    if not len(starts):
        return []
    cut = np.flatnonzero(np.diff(starts) > length) + 1
    return [(int(part[0]), int(part[-1]) + length) for part in np.split(starts, cut)]


def _in_order(pieces: DataFrame, length: int) -> DataFrame:
    """Repeated stretches (id, start, end) of single pieces, among different pieces (label, id, first, single, piece)."""
    def search(held: list[pd.DataFrame]) -> pd.DataFrame:
        rows = pd.concat(held)
        starts = repeated_starts(list(rows["piece"]), length)
        out = [(key, first + a, first + b) for key, first, single, own in zip(rows["id"], rows["first"], rows["single"], starts) if single
               for a, b in _intervals(own, length)]
        return pd.DataFrame(out, columns=["id", "start", "end"])

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            edges = np.flatnonzero(np.diff(batch["label"], prepend=batch["label"].iloc[0] - 1 if len(batch) else 0))
            for a, b in zip(edges, [*edges[1:], len(batch)]):
                part = batch.iloc[a:b]
                if held and size > TEXT_AT_ONCE and held[-1]["label"].iloc[-1] != part["label"].iloc[0]:
                    yield search(held)
                    held, size = [], 0
                held.append(part)
                size += int(part["piece"].str.len().sum())
        if held:
            yield search(held)

    return pieces.repartition("label").sortWithinPartitions("label").mapInPandas(gather, "id long, start int, end int")


def _by_hash(rows: DataFrame, places: DataFrame, length: int) -> DataFrame:
    """What _in_order finds, for labels with too many different pieces: stretches are counted by a 128-bit hash."""
    columns = ["id", "start", "single", "stretch"]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for key, text, own in zip(batch["id"], batch["text"], batch["runs"]):
                out += [(key, i, run["single"], xxh3_128_digest(text[i : i + length])) for run in own for i in range(run["first"], run["last"] + 1)]
                if len(out) > STRETCHES_AT_ONCE:
                    yield pd.DataFrame(out, columns=columns)
                    out = []
            yield pd.DataFrame(out, columns=columns)

    stretches = staged(rows.join(places, "id").mapInPandas(cut, "id long, start int, single boolean, stretch binary"), "stretches")
    again = stretches.groupBy("stretch").count().where("count > 1").select("stretch")
    return stretches.where("single").join(again, "stretch").select("id", "start", (F.col("start") + length).alias("end"))


def repeated_stretches(rows: DataFrame, length: int = 200, most_together: int = MOST_TOGETHER) -> DataFrame:
    """(id, start, end) in bytes, for rows of (id, text as bytes); stretches of one id may overlap.

    Runs with equal text are counted, not gathered: they are repeated as a whole, and one of them stands
    for all when different texts of a label are compared. Labels with more than `most_together`
    different texts would not fit one task, so their stretches are counted by hash.
    """
    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            part = np.cumsum([len(t) for t in batch["text"]]) // TEXT_AT_ONCE
            for own in (batch[part == p] for p in np.unique(part)):
                texts = list(own["text"])
                runs = labelled_runs(texts, length)
                found = pd.DataFrame(runs, columns=["id", "label", "first", "last", "twice"])
                content = [xxh3_64_intdigest(texts[i][first : last + length]) for i, _, first, last, _ in runs]
                yield found.assign(id=own["id"].to_numpy()[found["id"].to_numpy(np.int64)], content=np.array(content, np.uint64).view(np.int64))

    runs = staged(rows.where(F.octet_length("text") >= length).mapInPandas(
        label, "id long, label long, first int, last int, twice boolean, content long"), "labelled-runs")
    seen = runs.groupBy("label").agg(F.count("*").alias("count"), F.max("twice").alias("twice")).where("count > 1 OR twice")
    shared = staged(runs.drop("twice").join(seen.select("label", "twice"), "label"), "shared-runs")
    texts = staged(shared.groupBy("label", "content").agg(
        F.count("*").alias("copies"), F.max("twice").alias("twice"), F.min(F.struct("id", "first", "last")).alias("run")), "shared-texts")
    copied = shared.join(texts.where("copies > 1").select("label", "content"), ["label", "content"]).select(
        "id", F.col("first").alias("start"), (F.col("last") + length).alias("end"))

    # texts that occur once may still share stretches with others of their label, or within themselves
    mixed_labels = texts.groupBy("label").agg(F.count("*").alias("texts"), F.min("copies").alias("fewest"), F.max("twice").alias("twice")).where(
        "fewest = 1 AND (texts > 1 OR twice)").select("label", (F.col("texts") > most_together).alias("crowded"))
    compared = staged(texts.drop("twice").join(mixed_labels, "label").select("label", "run.*", (F.col("copies") == 1).alias("single"), "crowded"), "compared-texts")

    def places(which: str) -> DataFrame:
        return compared.where(which).groupBy("id").agg(F.collect_list(F.struct("label", "first", "last", "single")).alias("runs"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = [(run["label"], key, run["first"], run["single"], text[run["first"] : run["last"] + length])
                   for key, text, own in zip(batch["id"], batch["text"], batch["runs"]) for run in own]
            yield pd.DataFrame(out, columns=["label", "id", "first", "single", "piece"])

    pieces = rows.join(places("NOT crowded"), "id").mapInPandas(cut, "label long, id long, first int, single boolean, piece binary")
    found = copied.unionAll(_in_order(pieces, length))
    return found if compared.where("crowded").isEmpty() else found.unionAll(_by_hash(rows, places("crowded"), length))


def merged(spans: Column) -> Column:
    """Sorted, non-touching (start, end) pairs that cover the same bytes."""
    empty = F.array().cast("array<struct<start:int,end:int>>")

    def add(done: Column, span: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        joined = F.array_append(F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0))),
                                F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end")))
        return F.when(span["start"] <= last["end"], joined).otherwise(F.array_append(done, span))

    return F.aggregate(F.array_sort(spans), empty, add)


def remove_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id", length: int = 200) -> DataFrame:
    """One row per document: key, n_bytes, removed (start, end pairs) and kept (the remaining bytes).

    A stretch counts as repeated if its bytes start anywhere else in the corpus, the same document
    included. Every occurrence goes. Null texts are empty. Keys must be unique.
    """
    rows = docs.select(F.col(key).alias("id"), F.coalesce(text, F.lit("")).cast("binary").alias("text"))
    spans = repeated_stretches(rows, length).groupBy("id").agg(merged(F.collect_set(F.struct("start", "end"))).alias("removed"))

    @F.pandas_udf("binary")
    def remaining(texts: pd.Series, removed: pd.Series) -> pd.Series:
        def left(whole: bytes, gone: list) -> bytes:
            starts = [0, *(s["end"] for s in gone)]
            return b"".join(whole[a:b] for a, b in zip(starts, [*(s["start"] for s in gone), len(whole)]))
        return pd.Series([left(t, [] if r is None else r) for t, r in zip(texts, removed)], dtype=object)

    joined = rows.join(spans, "id", "left")
    return joined.select(
        F.col("id").alias(key), F.octet_length("text").cast("long").alias("n_bytes"),
        F.coalesce("removed", F.array()).alias("removed"),
        F.when(F.col("removed").isNull(), F.col("text")).otherwise(remaining("text", "removed")).alias("kept"))
