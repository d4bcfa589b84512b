"""Toxicity scores from a small convolutional text classifier, trained in numpy.

A word's embedding is the sum of the rows its hashed parts (the whole word and its beginnings) point
to, so inflected and made-up forms share what their stem has learned. Filters over one, two and
three words slide over the text; each keeps its highest response, and a logistic layer weighs them.
The maximum makes a single insult count the same in a short note and in a long page.

The classifier is fitted on a bounded sample of labelled documents. Part of that sample only sets
the thresholds, one per language where it holds enough toxic documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import count
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.llm.shingles import plain_words

BUCKETS = 1 << 16  # rows of the embedding table; row 0 stays zero
PREFIXES = (3, 4, 5, 6, 7)  # bytes of a word's beginning that are hashed besides the whole word
DIMENSIONS = 8
FILTERS = 8  # per width
WIDTHS = (1, 2, 3)
PAD = WIDTHS[-1] - 1
WORDS_AT_ONCE = 400_000


@dataclass(frozen=True)
class FitSample:
    """How many labelled documents the fit may use, and the longest text among them (characters).

    Documents are taken in the order of a hash of their key, so the sample is random but repeatable.
    """

    toxic: int = 1500
    clean: int = 3000
    longest: int = 100_000


def hashed_parts(word: bytes) -> list[int]:
    """Embedding rows of a word; beginnings that it does not have point to the zero row."""
    return [1 + crc32(word) % (BUCKETS - 1)] + [
        1 + crc32(word[:n], n) % (BUCKETS - 1) if len(word) > n else 0 for n in PREFIXES]


@dataclass
class Batch:
    """Texts as one sequence of word numbers, each text followed by blanks the filters may run into."""

    parts: np.ndarray  # word number -> embedding rows; word 0 is the blank
    words: np.ndarray
    bounds: np.ndarray  # start and end of each text's words

    @staticmethod
    def of(texts: list[list[bytes]]) -> Batch:
        numbers: defaultdict[bytes, int] = defaultdict(count(1).__next__)
        words, bounds, at = [], [], 0
        for text in texts:
            own = np.fromiter(map(numbers.__getitem__, text), np.int64, len(text))
            own = np.concatenate([own, np.zeros(PAD + (not len(text)), np.int64)])
            words.append(own)
            bounds += [at, at + len(own) - PAD]
            at += len(own)
        parts = np.array([[0] * (1 + len(PREFIXES)), *map(hashed_parts, numbers)], np.int64)
        return Batch(parts, np.concatenate(words), np.array(bounds))


@dataclass
class ToxicityModel:
    embedding: np.ndarray
    filters: list[np.ndarray]  # per width: (word in window, dimension, filter)
    shifts: list[np.ndarray]
    weights: np.ndarray
    bias: float = 0.0
    scale: float = 1.0
    thresholds: dict[str, float] = field(default_factory=dict)  # by language; others use 0.5

    def responses(self, batch: Batch) -> list[np.ndarray]:
        vectors = self.embedding[batch.parts].sum(axis=1)
        out = []
        for kernel, shift in zip(self.filters, self.shifts):
            width, n = len(kernel), len(batch.words)
            heard = np.full((n, FILTERS), -1e9, np.float32)
            heard[: n - width + 1] = shift
            for k in range(width):
                heard[: n - width + 1] += (vectors @ kernel[k])[batch.words[k : n - width + 1 + k]]
            out.append(heard)
        return out

    def raw_scores(self, texts: list[list[bytes]]) -> np.ndarray:
        """Logits, before calibration."""
        batch = Batch.of(texts)
        pooled = [np.maximum.reduceat(heard, batch.bounds)[::2] for heard in self.responses(batch)]
        return np.maximum(np.hstack(pooled), 0) @ self.weights

    def scores(self, raw: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * (raw - self.bias), -30, 30)))


def _telling_parts(batch: Batch, toxic: np.ndarray) -> np.ndarray:
    """How surely each embedding row's presence in a text speaks for toxicity: a signed root of the
    log-likelihood ratio between its counts in toxic and in all texts."""
    seen = np.zeros((2, BUCKETS))
    for i, label in enumerate(toxic):
        seen[int(label), np.unique(batch.parts[np.unique(batch.words[batch.bounds[2 * i] : batch.bounds[2 * i + 1]])])] += 1
    bad, total, share = seen[1], seen.sum(axis=0), toxic.mean()
    expected = np.maximum(total * share, 1e-9)
    ratio = np.where(bad > expected, bad * np.log(np.maximum(bad, 1e-9) / expected), 0)
    good, rest = seen[0], np.maximum(total * (1 - share), 1e-9)
    ratio += np.where(bad > expected, good * np.log(np.maximum(good, 1e-9) / rest), 0)
    telling = np.sqrt(np.maximum(2 * ratio, 0))
    telling[0] = 0
    return telling / max(telling.max(), 1e-9)


def fit_model(texts: list[list[bytes]], toxic: np.ndarray, langs: list[str | None],
              epochs: int = 6, rate: float = 0.05, seed: int = 7) -> ToxicityModel:
    """Train on seven tenths of the sample and calibrate on the rest.

    The first embedding dimension and filter start from the words' own statistics, which lets a few
    dozen toxic texts suffice. With only one kind of label every score is that label's share.
    """
    rng = np.random.default_rng(seed)
    model = ToxicityModel(
        rng.normal(0, 0.01, (BUCKETS, DIMENSIONS)).astype(np.float32),
        [rng.normal(0, 0.3, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS],
        [np.zeros(FILTERS, np.float32) for _ in WIDTHS],
        rng.normal(0, 0.1, FILTERS * len(WIDTHS)).astype(np.float32),
    )
    model.embedding[0] = 0
    toxic = np.asarray(toxic, np.float32)
    if not len(toxic) or toxic.min() == toxic.max():
        model.weights[:] = 0
        model.bias = -1.0 if len(toxic) and toxic.max() == 1 else 1.0
        return model
    fitting = rng.random(len(texts)) < 0.7
    for label in (0, 1):  # both parts need both labels
        own = np.flatnonzero(toxic == label)
        fitting[own[0]], fitting[own[-1]] = True, len(own) == 1
    train = np.flatnonzero(fitting)
    whole = Batch.of([texts[i] for i in train])
    model.embedding[:, 0] = _telling_parts(whole, toxic[train])
    for kernel in model.filters:
        kernel[:, 0, 0] = 1 / len(kernel)
        kernel[:, 1:, 0] = 0
    model.weights[::FILTERS] = 4.0
    bias = -4.0

    params = [model.embedding, *model.filters, *model.shifts, model.weights]
    squares = [np.full_like(p, 1e-4) for p in params]
    balance = np.where(toxic == 1, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean()))
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(train), max(1, len(train) // 64)):
            batch = Batch.of([texts[i] for i in rows])
            heard = model.responses(batch)
            at = [np.stack([s + h[s:e].argmax(axis=0) for s, e in batch.bounds.reshape(-1, 2)]) for h in heard]
            pooled = np.hstack([np.maximum(np.take_along_axis(h, a, axis=0), 0) for h, a in zip(heard, at)])
            error = balance[rows] * (1 / (1 + np.exp(-np.clip(pooled @ model.weights + bias, -30, 30))) - toxic[rows]) / len(rows)
            grads = [np.zeros_like(p) for p in params]
            grads[-1] += (error @ pooled).astype(np.float32)
            back = (error[:, None] * model.weights) * (pooled > 0)
            for j, kernel in enumerate(model.filters):
                own = back[:, j * FILTERS : (j + 1) * FILTERS].astype(np.float32)
                grads[1 + len(WIDTHS) + j] += own.sum(axis=0)
                for k in range(len(kernel)):
                    parts = batch.parts[batch.words[at[j] + k]]
                    vectors = model.embedding[parts].sum(axis=2)
                    grads[1 + j][k] += np.einsum("nf,nfd->df", own, vectors)
                    into = own[..., None] * kernel[k].T[None]
                    np.add.at(grads[0], parts, into[:, :, None, :])
            grads[0][0] = 0
            for p, g, s in zip(params, grads, squares):
                s += g * g
                p -= rate * g / np.sqrt(s)
            bias -= rate * float(error.sum())

    aside = np.flatnonzero(~fitting)
    _calibrate(model, model.raw_scores([texts[i] for i in aside]), toxic[aside] == 1, [langs[i] for i in aside])
    return model


def _best_cut(values: np.ndarray, toxic: np.ndarray) -> float:
    """The cut with the best F1, in the middle of the gap it falls into."""
    order = np.argsort(-values, kind="stable")
    hits = np.cumsum(toxic[order])
    f1 = 2 * hits / (np.arange(1, len(order) + 1) + toxic.sum())
    f1[:-1][values[order][:-1] == values[order][1:]] = -1  # equal values cannot be parted
    best = int(f1.argmax())
    return float(values[order[best : best + 2]].mean())


def _calibrate(model: ToxicityModel, raw: np.ndarray, toxic: np.ndarray, langs: list[str | None], enough: int = 15) -> None:
    model.bias = _best_cut(raw, toxic)
    model.scale = 4 / max(float(np.median(np.abs(raw - model.bias))), 1e-6)
    scores = model.scores(raw)
    for lang in {x for x in langs if x is not None}:
        own = np.array([x == lang for x in langs])
        if enough <= toxic[own].sum() < own.sum():
            model.thresholds[lang] = min(max(_best_cut(scores[own], toxic[own]), 0.2), 0.8)


def labelled_sample(docs: DataFrame, labels: DataFrame, sample: FitSample = FitSample()) -> pd.DataFrame:
    """The documents to fit on: (text, lang, toxic). Rows without a label or a text are left out."""
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id IS NOT NULL AND toxic IN (0, 1)")
    wanted = docs.select("doc_id", "text", "lang").where(F.length("text").between(1, sample.longest))

    def drawn(label: int, n: int) -> DataFrame:
        return known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)

    chosen = drawn(1, sample.toxic).unionAll(drawn(0, sample.clean))
    rows = wanted.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "lang", "toxic").toPandas()
    return rows.sort_values(["doc_id", "text"], ignore_index=True)  # the fit does not depend on task order


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: FitSample = FitSample()) -> ToxicityModel:
    rows = labelled_sample(docs, labels, sample)
    return fit_model([plain_words(t) for t in rows["text"]], rows["toxic"].to_numpy(),
                     [x if isinstance(x, str) else None for x in rows["lang"]])


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """A score from 0 to 1 for each whole text; null and empty texts are scored as texts without words."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            raw, waiting, n_words = [], [], 0
            for text in batch:
                words = plain_words(text)
                if waiting and n_words + len(words) > WORDS_AT_ONCE:
                    raw.append(model.raw_scores(waiting))
                    waiting, n_words = [], 0
                # a very long text is read in overlapping parts; its score is that of the highest
                if len(words) > WORDS_AT_ONCE:
                    parts = [words[i : i + WORDS_AT_ONCE + PAD] for i in range(0, len(words), WORDS_AT_ONCE)]
                    raw.append(np.max([model.raw_scores([p]) for p in parts], axis=0))
                    continue
                waiting.append(words)
                n_words += len(words)
            if waiting:
                raw.append(model.raw_scores(waiting))
            yield pd.Series(model.scores(np.concatenate(raw)) if raw else [], dtype="float64")

    return scored(text)


def is_toxic(score: Column, lang: Column, model: ToxicityModel) -> Column:
    """Whether a score reaches the threshold of the document's language (0.5 if it has none of its own)."""
    limit = F.lit(0.5)
    for name, value in sorted(model.thresholds.items()):
        limit = F.when(lang == name, F.lit(value)).otherwise(limit)
    return score >= limit
