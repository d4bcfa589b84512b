"""Distinct random segmentations of texts into vocabulary pieces, and back.

A text's segmentations are the paths of a lattice. Each gets its log-probability plus Gumbel noise,
and the k highest are k draws without replacement. They are found without listing paths: the noise
of a whole bundle of paths has a known highest value, so a best-first search opens only the bundles
that hold the next draw. No piece continues past a blank that follows another character, so the
lattice is a chain of one small lattice per word.
"""

from __future__ import annotations

import math
import os
from collections.abc import Generator, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cabflow.llm.shingles import STEP, mixed
from cabflow.llm.token_counts import BLANK, split_chunks

TEXT_AT_ONCE = 1_000_000  # characters of texts that share a table of lattices
PAST_ALL_STEPS = np.iinfo(np.int64).max
NO_CHARACTER = (1 << 21) - 1  # ends a word
UNKNOWN = 1e-9  # weight of a character without a piece
NEXT_EDGE = np.uint64(0xD1342543DE82EF95)
SCHEMA = "{key} long, draw int, n_pieces int, log_probability double, inclusion double, pieces array<int>, decodes boolean"


@dataclass(frozen=True)
class PieceVocabulary:
    """Pieces by number, found character by character in a prefix tree.

    `step` holds the tree's edges in order, each as parent node times 2^21 plus character, and a last one
    that no character takes; edge i leads to node i + 1, where piece `piece[i]` ends (-1: none). Characters outside the vocabulary are written
    as one byte piece per UTF-8 byte. Merge vocabularies are sorted by how early a piece was formed, not
    by probability; Zipf's law turns that order into weights.
    """

    step: np.ndarray
    piece: np.ndarray
    texts: pa.LargeBinaryArray
    log_weight: np.ndarray
    first_byte: int

    @staticmethod
    def load(model_file: str) -> PieceVocabulary:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        first = next(i for i in range(len(names)) if model.is_byte(i))
        texts = [bytes([i - first]) if model.is_byte(i) else n.replace(BLANK, " ").encode() for i, n in enumerate(names)]
        plain = {n: i for i, n in enumerate(names) if i >= first + 256}
        nodes, steps, pieces = {"": 0}, [], []
        level = {""}
        prefixes = {n[:size] for n in plain for size in range(1, len(n) + 1)}
        while level:  # numbering the tree level by level keeps its edges in order
            found = sorted((nodes[p[:-1]], ord(p[-1]), p) for p in prefixes if len(p) == len(next(iter(level))) + 1)
            for parent, char, prefix in found:
                nodes[prefix] = len(nodes)
                steps.append(parent << 21 | char)
                pieces.append(plain.get(prefix, -1))
            level = {p for _, _, p in found}
        weights = -np.log(np.maximum(np.arange(len(names)) - first - 254.0, 1))
        return PieceVocabulary(np.array([*steps, PAST_ALL_STEPS]), np.array([*pieces, -1]), pa.array(texts, pa.large_binary()), weights, first)

    def decode(self, pieces: np.ndarray, starts: np.ndarray) -> list[bytes]:
        """The texts of many segmentations that follow each other, each without the blank put in front."""
        found = self.texts.take(pa.array(pieces))
        _, places, letters = found.buffers()
        cuts = np.frombuffer(places, np.int64)[found.offset + starts].tolist()
        joined = letters.to_pybytes() if letters else b""
        return [joined[a + 1 : b] for a, b in zip(cuts, cuts[1:])]


class WordLattices:
    """The lattices of many words as one table of edges, sorted by the node they lead into.

    A node is a place after a character. Nodes are numbered by place, then by word, longest words first,
    so each place is one slice and the sums over paths advance in all words together. `chance` is how
    often a random path into a node takes the edge, `running` its sum up to there.
    """

    def __init__(self, vocabulary: PieceVocabulary, words: list[str]):
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        order = np.argsort(-sizes, kind="stable")
        ordered, sizes = [words[i] for i in order.tolist()], sizes[order]
        depth = int(sizes[0]) if len(sizes) else 0
        longer = len(sizes) - np.searchsorted(sizes[::-1], np.arange(depth), side="right")  # words that reach a place
        begin = np.concatenate([[0], np.cumsum(longer)])
        self.last = np.empty(len(sizes), np.int64)  # the node that ends each word
        self.last[order] = begin[sizes - 1] + np.arange(len(sizes))

        chars = np.frombuffer("".join([BLANK + w for w in ordered]).encode("utf-32-le", "surrogatepass"), np.uint32)
        offset = np.arange(len(chars)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        code = np.full(len(chars) + 1, NO_CHARACTER)
        code[begin[offset] + np.repeat(np.arange(len(sizes)), sizes)] = chars

        place = np.repeat(np.arange(depth), longer)
        at = np.arange(len(chars))
        after = at + longer[place]
        after[at - begin[place] >= np.append(longer[1:], 0)[place]] = len(chars)  # the word ends here
        before = np.where(place > 0, at - longer[place - 1], -1)
        state, ends, sources, pieces = np.zeros(len(at), np.int64), [], [], []
        while len(at):
            key = state << 21 | code[at]
            edge = np.searchsorted(vocabulary.step, key)
            known = np.flatnonzero(vocabulary.step[edge] == key)
            if ends:
                at, before, edge = at[known], before[known], edge[known]
                piece = vocabulary.piece[edge]
                taken = np.flatnonzero(piece >= 0)
                ends.append(at[taken])
                sources.append(before[taken])
                pieces.append(piece[taken])
            else:  # here a character without a piece of its own counts as well
                piece = -1 - code[at]
                own = vocabulary.piece[edge[known]]
                piece[known] = np.where(own < 0, piece[known], own)
                ends.append(at)
                sources.append(before)
                pieces.append(piece)
                at, before, edge = at[known], before[known], edge[known]
            at, state = after[at], edge + 1
        # the longest piece, most often the likeliest, comes first in its node
        end = np.concatenate(ends[::-1]) if ends else np.zeros(0, np.int64)
        order = np.argsort(end, kind="stable")
        self.node = end[order]
        self.source = np.concatenate(sources[::-1])[order] if ends else end
        self.piece = np.concatenate(pieces[::-1])[order] if ends else end
        self.first = np.searchsorted(self.node, np.arange(len(code)))
        self._weigh(np.where(self.piece >= 0, vocabulary.log_weight[np.maximum(self.piece, 0)], math.log(UNKNOWN)), begin)

    def _weigh(self, log_weight: np.ndarray, begin: np.ndarray) -> None:
        reach = np.zeros(len(self.first))  # log of the summed weights of all paths to a node; the last one is the start
        self.chance = np.empty(len(self.node))
        for low, high in zip(begin[:-1].tolist(), begin[1:].tolist()):
            a, b = self.first[low], self.first[high]
            starts, counts = self.first[low:high] - a, np.diff(self.first[low : high + 1])
            value = reach[self.source[a:b]] + log_weight[a:b]
            top = np.maximum.reduceat(value, starts)
            share = np.exp(value - np.repeat(top, counts))
            total = np.add.reduceat(share, starts)
            reach[low:high] = top + np.log(total)
            self.chance[a:b] = share / np.repeat(total, counts)
        self.running, edges, stop = self.chance.copy(), self.first[:-1] + 1, self.first[1:]
        while len(edges):
            inside = edges < stop
            edges, stop = edges[inside], stop[inside]
            self.running[edges] += self.running[edges - 1]
            edges = edges + 1
        self.running[self.first[1:] - 1] = 1.0

    def walk(self, nodes: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A random path from each node back to its word's start: all edges, node by node, and their number for each."""
        taken, of, which = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], np.flatnonzero(nodes >= 0)
        counts, nodes, seeds = np.zeros(len(nodes), np.int64), nodes[which], seeds[which]
        while len(which):
            chance, edges = _uniform(seeds), self.first[nodes]
            later = np.flatnonzero(chance >= self.running[edges])
            while len(later):
                edges[later] += 1
                later = later[chance[later] >= self.running[edges[later]]]
            taken.append(edges)
            of.append(which)
            counts[which] += 1
            nodes = self.source[edges]
            inside = nodes >= 0
            which, nodes, seeds = which[inside], nodes[inside], seeds[inside] + NEXT_EDGE
        begin, out = np.cumsum(counts) - counts, np.empty(int(counts.sum()), np.int64)
        for step, (edges, which) in enumerate(zip(taken[1:], of[1:])):
            out[begin[which] + step] = edges
        return out, counts


def _uniform(seeds: np.ndarray) -> np.ndarray:
    return ((mixed(seeds) >> np.uint64(12)) + 0.5) * 2.0**-52


@dataclass
class Path:
    """One segmentation: edges word by word, each word from its end to its start.

    `open` holds, for each edge from `first` on, the highest noisy value among the paths that leave
    this one there; `closed` holds the edges at `first` that earlier draws took.
    """

    edges: np.ndarray
    words: np.ndarray
    log_probability: float
    first: int
    closed: list[int]
    open: np.ndarray


Walks = Generator[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray], tuple[list[Path], float]]


class Sampler:
    """Draws segmentations of one text. All randomness comes from the seed."""

    def __init__(self, lattices: WordLattices, ends: np.ndarray, seed: int):
        self.lattices, self.ends, self.seed, self.used = lattices, ends, np.uint64(seed), 0

    def _seeds(self, n: int) -> np.ndarray:
        at = np.arange(self.used + 1, self.used + n + 1, dtype=np.uint64)
        self.used += n
        return self.seed + at * STEP

    def _path(self, edges: np.ndarray, words: np.ndarray, first: int, closed: list[int], value: float) -> Path:
        chances = self.lattices.chance[edges]
        sums = np.concatenate([[0.0], np.cumsum(np.log(np.maximum(chances, 1e-300)))])
        left = 1 - chances[first:]
        if closed and len(left):
            left[0] = 1 - self.lattices.chance[closed].sum()
        mass = np.where(left > 1e-12, sums[first:-1] + np.log(np.maximum(left, 1e-12)), -np.inf)
        with np.errstate(over="ignore"):  # the highest of Gumbel values with this mass, given that it is below `value`
            highest = mass - np.log(np.exp(mass - value) - np.log(_uniform(self._seeds(len(mass)))))
        return Path(edges, words, float(sums[-1]), first, closed, np.where(np.isneginf(mass), -np.inf, highest))

    def draw(self, k: int) -> Walks:
        """Up to k distinct segmentations, and the noisy value of the next one (minus infinity if none is left).

        Asks for random walks by yielding nodes and seeds, so that many texts can walk at once.
        """
        value = float(-np.log(-np.log(_uniform(self._seeds(1))[0])))
        edges, counts = yield self.ends, self._seeds(len(self.ends))
        paths = [self._path(edges, np.repeat(np.arange(len(counts)), counts), 0, [], value)]
        while True:
            tops = [float(p.open.max()) if len(p.open) else -np.inf for p in paths]
            value, path = max(tops), paths[int(np.argmax(tops))]
            if len(paths) == k or value == -np.inf:
                return paths, value
            place = int(path.open.argmax())
            path.open[place] = -np.inf
            at = path.first + place
            closed = path.closed if place == 0 and path.closed else [int(path.edges[at])]
            # another edge into the same node, then a fresh path for the rest of the text
            node, word = self.lattices.node[path.edges[at]], int(path.words[at])
            rivals = [e for e in range(self.lattices.first[node], self.lattices.first[node + 1]) if e not in closed]
            chances = np.cumsum(self.lattices.chance[rivals])
            pick = np.searchsorted(chances, _uniform(self._seeds(1))[0] * chances[-1], side="right")
            edge = rivals[min(pick, len(rivals) - 1)]
            nodes = self.ends[word:].copy()
            nodes[0] = self.lattices.source[edge]
            edges, counts = yield nodes, self._seeds(len(nodes))
            paths.append(self._path(np.concatenate([path.edges[:at], [edge], edges]),
                                    np.concatenate([path.words[:at], [word], np.repeat(np.arange(word, len(self.ends)), counts)]),
                                    at, [*closed, edge], value))


def _draw_together(lattices: WordLattices, draws: list[Walks]) -> list[tuple[list[Path], float]]:
    """Run the draws of many texts side by side, with one walk for all of them at a time."""
    results: list = [None] * len(draws)
    wanted = {i: next(d) for i, d in enumerate(draws)}
    while wanted:
        edges, counts = lattices.walk(*map(np.concatenate, zip(*wanted.values())))
        cuts = np.cumsum([len(nodes) for nodes, _ in wanted.values()])[:-1]
        own_counts = np.split(counts, cuts)
        own_edges = np.split(edges, np.cumsum([c.sum() for c in own_counts])[:-1])
        asking, wanted = wanted, {}
        for i, *answer in zip(asking, own_edges, own_counts):
            try:
                wanted[i] = draws[i].send(tuple(answer))
            except StopIteration as end:
                results[i] = end.value
    return results


def _in_reading_order(paths: list[Path], piece: np.ndarray, first_byte: int) -> tuple[np.ndarray, np.ndarray]:
    """The pieces of many paths that follow each other, and where each path starts, with the end of the last."""
    counts = [np.bincount(p.words) for p in paths]  # edges by word
    starts = np.concatenate([[0], np.cumsum([len(p.edges) for p in paths])]).astype(np.int64)
    if not starts[-1]:
        return np.zeros(0, np.int32), starts
    by_word = np.concatenate(counts)
    stop = np.cumsum(by_word)
    pieces = piece[np.concatenate([p.edges for p in paths])[np.repeat(2 * stop - by_word - 1, by_word) - np.arange(starts[-1])]]
    pieces = np.where((pieces < 0) & (pieces >= -128), first_byte - 1 - pieces, pieces)
    wide = pieces < 0
    if wide.any():  # characters that are several bytes
        written = [chr(-1 - p).encode("utf-8", "replace") for p in pieces[wide].tolist()]
        sizes = np.ones(len(pieces), np.int64)
        sizes[wide] = [len(w) for w in written]
        starts = np.concatenate([[0], np.cumsum(sizes)])[starts]
        pieces, wide = np.repeat(pieces, sizes), np.repeat(wide, sizes)
        pieces[wide] = first_byte + np.frombuffer(b"".join(written), np.uint8).astype(np.int64)
    return pieces.astype(np.int32), starts


def _encoded(texts: list[str | None], seeds: list[int], vocabulary: PieceVocabulary, k: int) -> list[pa.Array]:
    """The draws of all texts as columns: place of the text, then those of SCHEMA after the key."""
    chunks = [split_chunks(t) for t in texts]
    every = np.empty(sum(map(len, chunks)), object)
    every[:] = list(chain.from_iterable(chunks))
    numbers, words = pd.factorize(every)
    lattices = WordLattices(vocabulary, words.tolist())
    ends = np.split(lattices.last[numbers], np.cumsum([len(c) for c in chunks])[:-1])
    drawn = _draw_together(lattices, [Sampler(lattices, e, s).draw(k) for e, s in zip(ends, seeds)])
    paths = [p for own, _ in drawn for p in own]
    of = np.repeat(np.arange(len(texts)), [len(own) for own, _ in drawn])
    inclusion = [-math.expm1(-math.exp(min(p.log_probability - after, 700.0))) if after > -math.inf else 1.0
                 for own, after in drawn for p in own]
    pieces, starts = _in_reading_order(paths, lattices.piece, vocabulary.first_byte)
    whole = [(t or "").encode("utf-8", "replace") for t in texts]
    return [
        pa.array(of),
        pa.array([i for own, _ in drawn for i in range(len(own))], pa.int32()),
        pa.array(np.diff(starts).astype(np.int32)),
        pa.array([p.log_probability for p in paths], pa.float64()),
        pa.array(inclusion, pa.float64()),
        pa.ListArray.from_arrays(starts.astype(np.int32), pieces),
        pa.array([spelt == whole[i] for spelt, i in zip(vocabulary.decode(pieces, starts), of.tolist())], pa.bool_()),
    ]


def _cut_by_size(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Slices (from, to) of neighbouring texts that hold about TEXT_AT_ONCE characters each."""
    part = np.cumsum(texts.fill_null("").to_pandas().str.len().to_numpy(np.int64)) // TEXT_AT_ONCE
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    return zip(cuts, cuts[1:])


def sample_pieces(docs: DataFrame, k: int = 2, text: str = "text", key: str = "doc_id", model_file: str | None = None) -> DataFrame:
    """Up to k different segmentations of every whole text, one row each.

    Columns: key, draw (from 0), n_pieces, log_probability, inclusion (the chance to be among the
    draws, given the best one left out), pieces, and decodes (whether they spell the text again; a
    text that holds the blank sign itself gets blanks instead). Draws depend on the key and the text
    only. Null and empty texts have one segmentation, without pieces.
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary = PieceVocabulary.load(path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in _cut_by_size(batch.column(1)) if batch.num_rows else []:
                rows = batch.slice(start, end - start)
                keys, texts = rows.column(0), rows.column(1).to_pylist()
                seeds = [xxh3_64_intdigest(str(i)) for i in keys.to_pylist()]
                of, *columns = _encoded(texts, seeds, vocabulary, k)
                yield pa.RecordBatch.from_arrays([keys.take(of), *columns], [f.split()[0] for f in SCHEMA.format(key=key).split(", ")])

    return docs.select(F.col(key).cast("long").alias(key), text).mapInArrow(encode, SCHEMA.format(key=key))
