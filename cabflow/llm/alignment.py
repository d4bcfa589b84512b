"""Alignment of two tokenizers over the same texts, in Arrow tables.

Both tokenizers cut a text into runs of bytes. Where a token of each ends at the same byte, a group closes:
the tokens inside cover the same bytes. Each pair of tokens that share a group is linked.

A task encodes documents in slices. Token lengths summed up along a slice give the places where tokens end,
each of which belongs to one document; a hash join of both sides on that place finds the common ends.
How many documents hold a pair is first counted within a part, a bounded stretch of documents of one task, and
then over all parts by Spark. Each part receives the totals of its own pairs only, so no table of all pairs
has to fit into one place.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.staging import staged

SLICE_BYTES = 1 << 21  # texts encoded at once
PART_PAIRS = 1_000_000  # pairs of documents after which a part closes
LONG_GROUP = 4096  # links of a group above which equal tokens are first counted
IDS = 1 << 20  # a pair of ids (a, b) is the number a * IDS + b
# how byte-level vocabularies cut a text into words before they merge bytes
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

ALIGNED = ("part string, id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "pairs array<int>, links array<long>, part_pairs array<long>, part_documents array<long>")


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@dataclass
class Vocabulary:
    """An encoder of texts and, for each of its ids, the bytes it stands for and its number as text."""

    encode: callable
    pieces: pa.Array

    def __post_init__(self):
        self.lengths = pc.binary_length(self.pieces).to_numpy().astype(np.int64)


def byte_level(path: str) -> Vocabulary:
    """A byte-level vocabulary; each text is read with a space before it.

    Its ids are also the order in which tokens are merged, so the file can drive the faster of two encoders.
    """
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    alphabet, special = byte_alphabet(), {t["content"]: t["id"] for t in model["added_tokens"]}
    ids = {bytes(map(alphabet.__getitem__, name)): i for name, i in model["model"]["vocab"].items() if name not in special}
    encoder = tiktoken.Encoding(os.path.basename(path), pat_str=WORDS, mergeable_ranks=ids, special_tokens={})
    pieces = [b""] * (max([*ids.values(), *special.values()]) + 1)
    for piece, i in ids.items():
        pieces[i] = piece
    return Vocabulary(lambda texts: [encoder.encode_ordinary(" " + t) for t in texts], pa.array(pieces, pa.large_binary()))


def piece_level(path: str) -> Vocabulary:
    """A vocabulary of pieces that marks spaces and itself puts one before each text."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
              for i in range(len(model))]
    return Vocabulary(lambda texts: model.encode(texts, num_threads=1), pa.array(pieces, pa.large_binary()))


def _flat(rows: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """(ids, document of each id)."""
    column = pa.array(rows, pa.large_list(pa.int64()))
    return pc.list_flatten(column).to_numpy(), pc.list_parent_indices(column).to_numpy()


def _joined(pieces: pa.Array) -> np.ndarray:
    """The bytes of all values, one after the other."""
    offsets = np.frombuffer(pieces.buffers()[1], np.int64, len(pieces) + 1, pieces.offset * 8)
    data = pieces.buffers()[2]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None and data.size else np.empty(0, np.uint8)


def _faithful(vocabulary: Vocabulary, ids: np.ndarray, parents: np.ndarray, texts: pa.Array) -> np.ndarray:
    """For each document, whether its tokens' bytes are exactly its text."""
    wanted = pc.binary_length(texts).to_numpy()
    same = np.bincount(parents, vocabulary.lengths[ids], len(texts)).astype(np.int64) == wanted
    chosen = same[parents]
    tokens, text = _joined(vocabulary.pieces.take(pa.array(ids[chosen]))), _joined(texts.filter(pa.array(same)))
    owner = np.repeat(np.flatnonzero(same), wanted[same])
    same[owner[tokens != text]] = False
    return same


@dataclass
class Side:
    """One tokenizer's tokens of a slice: their ids, documents, and groups as `start` and `size` for each group."""

    ids: np.ndarray
    parents: np.ndarray
    ends: np.ndarray
    group: np.ndarray = None
    size: np.ndarray = None
    start: np.ndarray = None

    def divide(self, group_of_byte: np.ndarray, groups: int) -> None:
        self.group = group_of_byte[self.ends - 1]
        self.size = np.bincount(self.group, minlength=groups)
        self.start = np.cumsum(self.size) - self.size

    def tokens(self, group: int) -> np.ndarray:
        return self.ids[self.start[group] : self.start[group] + self.size[group]]


def _side(vocabulary: Vocabulary, ids: np.ndarray, parents: np.ndarray, good: np.ndarray) -> Side:
    ids, parents = ids[good[parents]], parents[good[parents]]
    return Side(ids, parents, np.cumsum(vocabulary.lengths[ids]))


def _written(a: Side, b: Side, names: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All groups written as `a1,a2|b1;...`: (the written tokens in this order, the document of each).

    `names` holds every id four times: followed by `,`, `|`, `;` and nothing.
    """
    count = len(names) // 4
    last_a, last_b = (np.diff(s.group, append=-1) != 0 for s in (a, b))
    final = np.diff(b.parents, append=-1) != 0
    written = np.empty(len(a.ids) + len(b.ids), np.int64)
    parents = np.empty_like(written)
    at_a = np.arange(len(a.ids)) + b.start[a.group]
    at_b = np.arange(len(b.ids)) + (a.start + a.size)[b.group]
    written[at_a] = a.ids + count * last_a
    written[at_b] = b.ids + count * np.where(final, 3, np.where(last_b, 2, 0))
    parents[at_a], parents[at_b] = a.parents, b.parents
    return names.take(pa.array(written)), parents


def _linked(a: Side, b: Side) -> pa.Table:
    """(document, pair, links): the distinct linked pairs of each document, in order."""
    long = a.size * b.size > LONG_GROUP
    left = np.flatnonzero(~long[a.group])
    times = b.size[a.group[left]]
    places = np.arange(times.sum()) + np.repeat(b.start[a.group[left]] - (np.cumsum(times) - times), times)
    span = IDS * IDS
    keys = np.sort(np.repeat(a.parents[left] * span + a.ids[left] * IDS, times) + b.ids[places])
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    keys, links = [keys[first]], [np.diff(first, append=len(keys))]
    for group in np.flatnonzero(long):
        (a_ids, n_a), (b_ids, n_b) = (np.unique(s.tokens(group), return_counts=True) for s in (a, b))
        keys.append((a.parents[a.start[group]] * span + a_ids[:, None] * IDS + b_ids).ravel())
        links.append((n_a[:, None] * n_b).ravel())
    keys, links = np.concatenate(keys), np.concatenate(links)
    if long.any():
        keys, place = np.unique(keys, return_inverse=True)
        total = np.zeros(len(keys), np.int64)
        np.add.at(total, place, links)
        links = total
    return pa.table({"document": keys // span, "pair": keys % span, "links": links})


def align(texts: list[str], a_words: Vocabulary, b_words: Vocabulary, names: pa.Array) -> tuple[pa.Table, pa.Table]:
    """(one row per text, the distinct linked pairs of each text) of a slice of documents."""
    spaced = pa.array([(" " + t).encode() for t in texts], pa.large_binary())
    (a_ids, a_of), (b_ids, b_of) = _flat(a_words.encode(texts)), _flat(b_words.encode(texts))
    good = _faithful(a_words, a_ids, a_of, spaced) & _faithful(b_words, b_ids, b_of, spaced)
    good &= np.array([bool(t) for t in texts], bool)
    a, b = _side(a_words, a_ids, a_of, good), _side(b_words, b_ids, b_of, good)

    common = pa.table({"end": a.ends, "document": a.parents}).join(pa.table({"end": b.ends}), "end", join_type="left semi", use_threads=False)
    closes = np.zeros(int(a.ends[-1]) + 1 if len(a.ends) else 1, np.int64)
    closes[common["end"].to_numpy()] = 1
    group_of_byte = np.cumsum(closes)
    for side in (a, b):
        side.divide(group_of_byte, common.num_rows)
    pairs = _linked(a, b)

    written, owner = _written(a, b, names)
    sizes, text = pc.binary_length(written).to_numpy(), _joined(written).tobytes()
    stops = np.cumsum(np.bincount(owner, sizes, len(texts)).astype(np.int64))
    digests = [hashlib.sha256(text[start:stop]).hexdigest() if stop > start else "" for start, stop in zip([0, *stops[:-1]], stops)]
    rows = pa.table({
        "n_a": np.bincount(a.parents, minlength=len(texts)), "n_b": np.bincount(b.parents, minlength=len(texts)),
        "n_groups": np.bincount(common["document"].to_numpy(), minlength=len(texts)),
        "n_links": np.bincount(pairs["document"].to_numpy(), pairs["links"].to_numpy(), len(texts)).astype(np.int64),
        "groups_sha256": digests,
    })
    return rows, pairs


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, list[str]]]:
    """Stretches of a batch with about SLICE_BYTES of text, or a single longer document."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(sizes):
        stop = max(start + 1, int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + SLICE_BYTES, side="right")))
        yield batch["id"][start:stop], [t or "" for t in batch["text"][start:stop].to_pylist()]
        start = stop


def _part(name: str, ids: list[pa.Array], rows: list[pa.Table], pairs: list[pa.Table]) -> pa.Table:
    """The rows of a part: its documents, which name their pairs by place, and one with the part's own pairs."""
    rows, starts = pa.concat_tables(rows), np.cumsum([0, *(r.num_rows for r in rows)])
    document = np.concatenate([p["document"].to_numpy() + s for p, s in zip(pairs, starts)])
    pairs = pa.concat_tables(pairs)
    held = pairs.group_by("pair", use_threads=False).aggregate([([], "count_all")])
    codes = pc.index_in(pairs["pair"].combine_chunks(), held["pair"].combine_chunks())
    offsets = pa.array(np.searchsorted(document, np.arange(rows.num_rows + 1)).astype(np.int32))
    schema = pa.schema([("part", pa.string()), ("id", pa.int64()), *((n, pa.int64()) for n in ("n_a", "n_b", "n_groups", "n_links")),
                        ("groups_sha256", pa.string()), ("pairs", pa.list_(pa.int32())), ("links", pa.list_(pa.int64())),
                        ("part_pairs", pa.list_(pa.int64())), ("part_documents", pa.list_(pa.int64()))])
    documents = {
        "part": pa.array([name] * rows.num_rows), "id": pa.concat_arrays(ids), **{n: rows[n] for n in rows.column_names},
        "pairs": pa.ListArray.from_arrays(offsets, codes),
        "links": pa.ListArray.from_arrays(offsets, pairs["links"].combine_chunks()),
        "part_pairs": pa.nulls(rows.num_rows), "part_documents": pa.nulls(rows.num_rows),
    }
    own = {n: [None] for n in schema.names} | {"part": [name], "part_pairs": [held["pair"].to_numpy()], "part_documents": [held["count_all"].to_numpy()]}
    return pa.concat_tables([pa.table(documents).select(schema.names).cast(schema), pa.table(own, schema=schema)])


def align_tokenizers(docs: DataFrame, a_path: str | None = None, b_path: str | None = None, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: its tokens by both vocabularies, their groups and links, and how common those are.

    `a_path` names a byte-level vocabulary (.json), which reads each text with a space before it, `b_path` one of
    pieces (.model). Special tokens inside texts are plain text. `n_best` counts links whose pair is in as many
    documents as any pair of its A token, `count_sum` adds up the documents of all links. Null and empty texts,
    and those that a vocabulary does not give back byte for byte, have no tokens. Each row counts as a document,
    also where keys repeat or are null.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    a_path, b_path = a_path or os.path.join(folder, "byte_bpe_50k.json"), b_path or os.path.join(folder, "piece_bpe_32k.model")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a_words, b_words = byte_level(a_path), piece_level(b_path)
        largest = max(len(a_words.pieces), len(b_words.pieces))
        names = pa.array([f"{i}{mark}".encode() for mark in (",", "|", ";", "") for i in range(largest)], pa.large_binary())
        task, turn, held, kept = TaskContext.get().partitionId(), 0, 0, ([], [], [])
        for batch in batches:
            for ids, texts in _slices(batch):
                rows, pairs = align(texts, a_words, b_words, names)
                for column, value in zip(kept, (ids, rows, pairs)):
                    column.append(value)
                held += pairs.num_rows
                if held >= PART_PAIRS:
                    yield from _part(f"{task}-{turn}", *kept).combine_chunks().to_batches()
                    turn, held, kept = turn + 1, 0, ([], [], [])
        if kept[0]:
            yield from _part(f"{task}-{turn}", *kept).combine_chunks().to_batches()

    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    aligned = staged(rows.mapInArrow(encode, ALIGNED), "aligned")
    own = aligned.where("part_pairs IS NOT NULL").select(
        "part", F.posexplode(F.arrays_zip("part_pairs", "part_documents")).alias("place", "p")).select(
        "part", "place", F.col("p.part_pairs").alias("pair"), F.col("p.part_documents").alias("documents"))
    totals = staged(own.groupBy("pair").agg(F.sum("documents").alias("documents")), "pair-totals")
    first = F.floor(F.col("pair") / IDS).alias("a")
    most = totals.groupBy(first).agg(F.max("documents").alias("most"))  # one row per token of a vocabulary
    known = totals.select("pair", "documents", first).join(F.broadcast(most), "a").select(
        "pair", F.col("documents").alias("total"), (F.col("documents") == F.col("most")).alias("best"))
    needed = own.select(F.col("part").alias("for_part"), "place", "pair").join(known, "pair").select("for_part", "place", "total", "best")

    def count(documents: pa.Table, needed: pa.Table) -> pa.Table:
        total, best = np.zeros(needed.num_rows, np.int64), np.zeros(needed.num_rows, np.int64)
        place = needed["place"].to_numpy()
        total[place], best[place] = needed["total"].to_numpy(), needed["best"].to_numpy()
        pairs, links = documents["pairs"].combine_chunks(), documents["links"].combine_chunks().flatten().to_numpy()
        parents, codes = pc.list_parent_indices(pairs).to_numpy(), pairs.flatten().to_numpy()
        sums = []
        for value in (best, total):
            running = np.concatenate([[0], np.cumsum(links * value[codes])])
            edges = np.searchsorted(parents, np.arange(documents.num_rows + 1))
            sums.append(running[edges[1:]] - running[edges[:-1]])
        return documents.select(["id", "n_a", "n_b", "n_groups", "n_links"]).append_column("n_best", pa.array(sums[0])).append_column(
            "count_sum", pa.array(sums[1])).append_column("groups_sha256", documents["groups_sha256"])

    texts = aligned.where("part_pairs IS NULL").select("part", "id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "links")
    counted = texts.groupBy("part").cogroup(needed.groupBy("for_part")).applyInArrow(
        count, "id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
    return counted.withColumnRenamed("id", key)
