"""Nearest neighbours by vantage-point trees, one for each shard of the vectors.

A tree node holds a vector and splits the rest by their angle to it. When a query's angle to that
vector differs from all angles on one side by more than the angle of its k-th best find, the triangle
inequality rules that side out. Dividing the latter angle by `relax` rules out more: 1 gives the exact
result, larger factors save time where vectors form no clusters, and lose some neighbours.

All queries visit every shard, in blocks that walk its tree together. Each shard returns its own k
best for each query, and Spark merges them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabflow.llm.staging import staged

EQUAL = 12  # decimals of a cosine up to which two candidates count as equally near during the search


@dataclass(frozen=True)
class TreeSearch:
    """`relax` divides the radius within which a tree is searched.

    A shard holds up to `shard_bytes` of vectors. There are at least `least_shards`, so that small tables
    use all cores too.
    """

    k: int = 5
    relax: float = 2.0
    leaf: int = 256
    queries_at_once: int = 4096
    shard_bytes: int = 256 << 20
    least_shards: int = 32


class VantageTree:
    """A tree over the rows of `vectors` (unit length after division by `norms`)."""

    def __init__(self, vectors: np.ndarray, norms: np.ndarray, leaf: int):
        self.vectors, self.norms, self.leaf = vectors, norms, leaf
        self.root = self._build(np.arange(len(vectors)))

    def unit(self, rows: np.ndarray) -> np.ndarray:
        return self.vectors[rows].astype(np.float64) / self.norms[rows, None]

    def _angles(self, rows: np.ndarray, to: np.ndarray) -> np.ndarray:
        found = np.empty(len(rows))
        for at in range(0, len(rows), 65536):
            found[at : at + 65536] = angle(self.unit(rows[at : at + 65536]) @ to)
        return found

    def _build(self, rows: np.ndarray):
        """A leaf is an array of rows; other nodes are (vantage vector, [(lowest angle, highest angle, child), ...])."""
        if len(rows) <= self.leaf:
            return rows
        vantage = self.unit(rows[:1])[0]
        angles = self._angles(rows, vantage)
        order = np.argpartition(angles, len(rows) // 2)
        halves = order[: len(rows) // 2], order[len(rows) // 2 :]
        return vantage, [(angles[h].min(), angles[h].max(), self._build(rows[np.sort(h)])) for h in halves]


def angle(cosine: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosine, -1.0, 1.0))


class Search:
    """The k best finds of a block of queries, best first and ties by smaller id."""

    def __init__(self, tree: VantageTree, ids: np.ndarray, own: np.ndarray, queries: np.ndarray, rule: TreeSearch):
        self.tree, self.ids, self.own, self.queries, self.rule = tree, ids, own, queries, rule
        self.score = np.full((len(queries), rule.k), -np.inf)
        self.row = np.full((len(queries), rule.k), -1)
        self.homes: dict[int, np.ndarray] = {}  # by a leaf's first row: the queries compared with it on the way home
        everyone = np.arange(len(queries))
        self._visit(tree.root, everyone, home=True)
        self._visit(tree.root, everyone, home=False)

    def _visit(self, node, active: np.ndarray, home: bool) -> None:
        """Walk down with the queries that need this node. On the way home each takes only the likelier side."""
        if not len(active):
            return
        if isinstance(node, np.ndarray):
            if home:
                self.homes[node[0]] = active
            else:
                active = np.setdiff1d(active, self.homes.get(node[0], []), assume_unique=True)
            self._compare(node, active)
            return
        vantage, sides = node
        angles = angle(self.queries[active] @ vantage)
        if home:
            near = angles <= sides[0][1]
            self._visit(sides[0][2], active[near], home)
            self._visit(sides[1][2], active[~near], home)
            return
        for low, high, child in sides:
            reach = angle(self.score[active, -1]) / self.rule.relax + 1e-7
            reach[np.isneginf(self.score[active, -1])] = np.inf
            self._visit(child, active[(angles - high <= reach) & (low - angles <= reach)], home)

    def _compare(self, rows: np.ndarray, active: np.ndarray) -> None:
        cosines = np.round(self.queries[active] @ self.tree.unit(rows).T, EQUAL)
        q, c = np.nonzero(cosines >= self.score[active, -1:])
        fresh = self.ids[rows[c]] != self.own[active[q]]
        q, c = q[fresh], c[fresh]
        if not len(q):
            return
        changed = np.unique(q)
        kept = self.row[active[changed]] >= 0
        query = np.concatenate([active[q], np.repeat(active[changed], self.rule.k)[kept.ravel()]])
        row = np.concatenate([rows[c], self.row[active[changed]][kept]])
        score = np.concatenate([cosines[q, c], self.score[active[changed]][kept]])
        order = np.lexsort((self.ids[row], -score, query))
        query, row, score = query[order], row[order], score[order]
        starts = np.flatnonzero(np.diff(query, prepend=-1))
        place = np.arange(len(query)) - np.repeat(starts, np.diff(starts, append=len(query)))
        best = place < self.rule.k
        self.score[query[best], place[best]] = score[best]
        self.row[query[best], place[best]] = row[best]


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    flat = vectors.combine_chunks().flatten()
    return flat.to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))


def nearest(vectors: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding",
            rule: TreeSearch = TreeSearch()) -> DataFrame:
    """(query_id, rank, key, score): for each row of `queries`, the k rows of `vectors` with the largest cosine.

    Both tables have the columns `key` and `vector`. A row is no candidate for a query with its own key.
    Vectors take part only if they are not null or all zero and hold finite numbers; a query compares with
    vectors of its own length. Where there are fewer than k candidates, all are returned.
    Equally near ones are ordered by key.
    """
    def usable(rows: DataFrame) -> DataFrame:
        good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))) & F.exists(vector, lambda x: x != 0)
        return rows.where(good & F.col(key).isNotNull()).select(
            F.col(key).cast("long").alias("id"), F.col(vector).alias("v"), F.size(vector).alias("n"))

    candidates, asked = usable(vectors), usable(queries)
    wide = F.sum(F.col("n").cast("long")).alias("numbers")
    numbers = candidates.agg(wide).first()["numbers"] or 0
    shards = max(rule.least_shards, -(-4 * numbers // rule.shard_bytes))

    def search(own: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if own.num_rows and asked.num_rows:
            own = own.sort_by("id")  # the same tree whatever order rows arrive in
            ids, values = own["id"].to_numpy(), _matrix(own["v"])
            tree = VantageTree(values, _lengths(values), rule.leaf)
            for at in range(0, asked.num_rows, rule.queries_at_once):
                block = asked.slice(at, rule.queries_at_once)
                raw, names = _matrix(block["v"]).astype(np.float64), block["id"].to_numpy()
                lengths = _lengths(raw)
                best = Search(tree, ids, names, raw / lengths[:, None], rule).row
                q, place = np.nonzero(best >= 0)
                rows = best[q, place]
                score = (raw[q] * values[rows].astype(np.float64)).sum(axis=1) / (lengths[q] * tree.norms[rows])
                found.append(pa.table({"query_id": names[q], "id": ids[rows], "score": score}))
        return pa.concat_tables(found) if found else pa.table(
            {"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})

    placed = candidates.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
    everywhere = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(int(shards) - 1))))
    finds = placed.groupBy("n", "shard").cogroup(everywhere.groupBy("n", "shard")).applyInArrow(search, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return staged(finds, "nearest").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= rule.k).select(
        "query_id", "rank", F.col("id").alias(key), "score")
