"""Finds benchmark items that leaked into documents, verbatim or nearly so.

Every stretch of a document that is as long as an item gets a SimHash fingerprint, as every item
has. Similar texts have fingerprints that differ in few bits: fingerprints are cut into blocks, and
two that differ in at most `RADIUS` bits must have a block that differs in two bits at most, so
looking each block up among the items' blocks and their neighbours finds all of them. The pairs
found are then compared exactly, shingle by shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.llm.shingles import plain_words, shingle_hashes

SHINGLE = 5  # words
BLOCKS = 8  # of 8 bits each
RADIUS = 3 * BLOCKS - 1
NEIGHBOURS = [change for change in range(256) if change.bit_count() <= 2]
ITEMS_AT_ONCE = 20_000
LEAKS = "array<struct<item_id: bigint, first_word: int, n_words: int, similarity: double>>"


def _hashed(text: str | None) -> np.ndarray:
    """One hash per word, which holds within this process only; items and texts are hashed in the same one."""
    words = plain_words(text)
    return np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)


def _votes(shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Running sums of the shingles' votes: for each bit its weight, or less its weight where unset."""
    bits = np.unpackbits(shingles[:, None].view(np.uint8), axis=1)
    return np.concatenate([np.zeros((1, 64)), np.cumsum(np.where(bits == 1, weights[:, None], -weights[:, None]), axis=0)])


def _fingerprints(votes: np.ndarray) -> np.ndarray:
    return np.packbits(votes > 1e-9, axis=1).view(np.uint64).ravel()


class SameSizeItems:
    """Items of one length, found by any block of their fingerprint."""

    def __init__(self, numbers: np.ndarray, prints: np.ndarray):
        self.numbers, self.prints = numbers, prints
        self.near = np.zeros((BLOCKS, 256, len(numbers)), bool)
        for change in NEIGHBOURS:
            for b, keys in enumerate(prints[:, None].view(np.uint8).T):
                self.near[b, keys ^ np.uint8(change), np.arange(len(numbers))] = True

    def close_to(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All (position in `prints`, item) whose fingerprints differ in RADIUS bits at most."""
        keys = prints[:, None].view(np.uint8)
        which, own = np.nonzero(np.logical_or.reduce([self.near[b, keys[:, b]] for b in range(BLOCKS)]))
        close = np.bitwise_count(prints[which] ^ self.prints[own]) <= RADIUS
        return which[close], self.numbers[own[close]]


class ItemIndex:
    """Benchmark items by length and fingerprint. A shingle weighs less the more items hold it."""

    def __init__(self, ids: list[int], texts: list[str], similarity: float):
        runs = [shingle_hashes(_hashed(t), SHINGLE) for t in texts]
        self.ids, self.similarity = ids, similarity
        self.shingles, held_by = np.unique(np.concatenate([np.unique(r) for r in runs]), return_counts=True)
        self.weights = 1.0 / held_by
        self.items = [dict(zip(u.tolist(), self._weigh(u))) for u in map(np.unique, runs)]
        self.mass = [sum(i.values()) for i in self.items]
        prints = np.array([_fingerprints(_votes(r, self._weigh(r))[-1:])[0] for r in runs])
        sizes = np.array([len(r) for r in runs])
        self.by_size = {int(n): SameSizeItems(np.flatnonzero(sizes == n), prints[sizes == n]) for n in np.unique(sizes)}
        self.filter = np.zeros(1 << 20, bool)
        self.filter[self.shingles & np.uint64((1 << 20) - 1)] = True

    def _known(self, shingles: np.ndarray) -> np.ndarray:
        return self.shingles[np.minimum(np.searchsorted(self.shingles, shingles), len(self.shingles) - 1)] == shingles

    def _weigh(self, shingles: np.ndarray) -> np.ndarray:
        """The weight of each of the items' shingles."""
        return self.weights[np.searchsorted(self.shingles, shingles)]

    def leaks(self, words: np.ndarray) -> list[tuple[int, int, int, float]]:
        """(item, first word, words, similarity) of the most similar stretch for each leaked item."""
        if len(words) < SHINGLE:
            return []
        runs = shingle_hashes(words, SHINGLE)
        likely = np.flatnonzero(self.filter[runs & np.uint64((1 << 20) - 1)])
        likely = likely[self._known(runs[likely])]
        if not len(likely):
            return []
        weights, shared = np.ones(len(runs)), np.zeros(len(runs))
        weights[likely] = shared[likely] = self._weigh(runs[likely])
        mass, hits = (np.concatenate([[0], np.cumsum(x)]) for x in (weights, shared))
        votes = _votes(runs, weights)
        best: dict[int, tuple[float, int, int]] = {}
        for size, items in self.by_size.items():
            if size > len(runs):
                continue
            # a stretch can only be similar enough if items hold most of its weight
            starts = np.flatnonzero(hits[size:] - hits[:-size] >= self.similarity * (mass[size:] - mass[:-size]) - 1e-9)
            if not len(starts):
                continue
            for which, i in zip(*items.close_to(_fingerprints(votes[starts + size] - votes[starts]))):
                start = int(starts[which])
                own = dict(zip(runs[start : start + size].tolist(), weights[start : start + size].tolist()))
                common = sum(w for s, w in own.items() if s in self.items[i])
                alike = common / (sum(own.values()) + self.mass[i] - common)
                if alike >= self.similarity - 1e-9 and alike > best.get(i, (0,))[0]:
                    best[i] = (alike, start, size)
        return [(int(self.ids[i]), start, size + SHINGLE - 1, float(alike)) for i, (alike, start, size) in sorted(best.items())]


def leaked_items(text: Column, benchmark: DataFrame, similarity: float = 0.8) -> Column:
    """The benchmark items that a text holds, as an array; empty for null texts.

    `benchmark` has item_id and text. It is read in slices of about ITEMS_AT_ONCE items, each sent
    to the tasks on its own. Items of fewer than five words prove nothing and are left out.
    """
    n_slices = -(-benchmark.count() // ITEMS_AT_ONCE)
    found = [F.array().cast(LEAKS)]
    for part in range(n_slices):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_slices)) == part).select(
            "item_id", "text").where("item_id IS NOT NULL").toPandas()
        rows = rows[[len(plain_words(t)) >= SHINGLE for t in rows["text"]]]
        if len(rows):
            found.append(_matcher(list(rows["item_id"]), list(rows["text"]), similarity)(text))
    return F.concat(*found)


def _matcher(ids: list[int], texts: list[str], similarity: float):
    @F.pandas_udf(LEAKS)
    def match(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = ItemIndex(ids, texts, similarity)
        names = ("item_id", "first_word", "n_words", "similarity")
        for batch in batches:
            yield pd.Series([[dict(zip(names, leak)) for leak in index.leaks(_hashed(t))] for t in batch], dtype=object)

    return match


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """One row for each document and item leaked into it: where the stretch starts and how similar it is."""
    found = docs.select("doc_id", leaked_items(F.col("text"), benchmark, similarity).alias("leaks"))
    return found.select("doc_id", F.inline("leaks"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The documents that hold no benchmark item."""
    return docs.where(F.size(leaked_items(F.col("text"), benchmark, similarity)) == 0)
