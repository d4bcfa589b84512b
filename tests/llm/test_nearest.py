"""Nearest neighbours against a comparison of all pairs, on vectors made up for these tests."""

import numpy as np
import pytest

from cabflow.llm.nearest import TreeSearch, nearest

SCHEMA = "vec_id long, embedding array<float>, rank string"


def brute_force(ids, vectors, queries, k):
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    out = {}
    for q in queries:
        score = unit @ unit[q]
        order = [i for i in np.lexsort((ids, -score.round(12))) if i != q][:k]
        out[int(ids[q])] = [(int(ids[i]), round(float(score[i]), 9)) for i in order]
    return out


@pytest.fixture(scope="module")
def points():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    clustered = centres[rng.integers(0, 12, 900)] + 0.2 * rng.normal(size=(900, 16))
    loose = rng.normal(size=(300, 16))
    vectors = np.concatenate([clustered, loose, clustered[:20]]).astype(np.float32)  # the last 20 are copies
    return rng.permutation(len(vectors)) * 3, vectors


def found(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r["rank"])):
        out.setdefault(r.query_id, []).append((r.vec_id, round(r.score, 9)))
    return out


def test_factor_one_gives_the_exact_result(spark, points):
    ids, vectors = points
    table = spark.createDataFrame([(int(i), v.tolist(), "x") for i, v in zip(ids, vectors)], SCHEMA)
    rule = TreeSearch(relax=1.0, leaf=8, queries_at_once=50, least_shards=3)
    got = found(nearest(table, table.where("vec_id % 10 = 0"), rule=rule))
    assert got == brute_force(ids, vectors, [i for i, name in enumerate(ids) if name % 10 == 0], 5)


def test_default_factor_finds_nine_in_ten(spark, points):
    ids, vectors = points
    table = spark.createDataFrame([(int(i), v.tolist(), "x") for i, v in zip(ids, vectors)], SCHEMA)
    got = found(nearest(table, table.where("vec_id % 10 = 0"), rule=TreeSearch(leaf=16, least_shards=2)))
    exact = brute_force(ids, vectors, [i for i, name in enumerate(ids) if name % 10 == 0], 5)
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in best}) for q, best in exact.items())
    assert hits >= 0.9 * 5 * len(exact)


def test_unusable_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.0, 0.0]), (2, None), (3, [float("nan"), 1.0]), (4, [None, 1.0]), (5, [1.0, 1.0]),
            (6, [float("inf"), 1.0]), (7, [1.0, 0.0, 0.0]), (8, []), (None, [1.0, 0.0])]
    table = spark.createDataFrame([(i, v, None) for i, v in rows], SCHEMA)
    got = found(nearest(table, table))
    assert {q: [i for i, _ in best] for q, best in got.items()} == {0: [5], 5: [0]}
    assert nearest(table.where("false"), table).count() == nearest(table, table.where("false")).count() == 0
