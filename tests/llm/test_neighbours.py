"""Nearest vectors against all distances, over small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from helioflux.llm import neighbours
from helioflux.llm.neighbours import Index, differing_bits, nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, vector string, rank string"


def table(spark, vectors: dict):
    return spark.createDataFrame([(i, v, "clash", "clash") for i, v in vectors.items()], SCHEMA)


def exact(vectors: dict, query: int, k: int) -> list[tuple]:
    own = np.array(vectors[query], np.float32).astype(float)
    return sorted((float(np.sqrt(((np.array(v, np.float32).astype(float) - own) ** 2).sum())), i)
                  for i, v in vectors.items() if i != query)[:k]


def test_every_code_within_the_radius_is_found():
    rng = np.random.default_rng(5)
    rows = rng.integers(0, 256, (400, 16), np.uint8)
    queries = rows[:40] ^ (rng.random((40, 16)) < 0.3).astype(np.uint8) * rng.integers(0, 256, (40, 16), np.uint8)
    index = Index(rows)
    for radius in (0, 7, 16, 37, 58, 64, 127, 128):
        want = {(q, r) for q in range(40) for r in range(400) if differing_bits(queries[q:q + 1], rows[r:r + 1])[0] <= radius}
        assert set(zip(*(x.tolist() for x in index.within(queries, radius)))) == want


@pytest.mark.parametrize("size", [5, 64, 200])
def test_recall_against_all_distances(spark, size, monkeypatch):
    monkeypatch.setattr(neighbours, "QUERY_BYTES", 5 * size * 4)  # several blocks of queries
    rng = np.random.default_rng(size)
    centres = rng.standard_normal((12, size))
    vectors = {i: (centres[i % 12] + rng.standard_normal(size)).tolist() for i in range(3000)}
    got: dict = {}
    for r in nearest_vectors(table(spark, vectors), F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
    assert got.keys() == {*range(0, 3000, 100)}
    hits = 0
    for query, found in got.items():
        want = exact(vectors, query, 10)
        assert len(found) == 10 and found == sorted(found)
        hits += len({i for _, i in want} & {i for _, i in found})
        everything = {i: s for s, i in exact(vectors, query, 3000)}
        assert all(everything[i] == pytest.approx(s, abs=1e-12) for s, i in found)
    assert hits / 300 >= 0.9


def test_odd_vectors_and_ties(spark):
    good = {0: [1.0, 0.0], 1: [0.0, 1.0], 2: [0.0, 1.0], 3: [5.0, 5.0]}
    odd = {4: None, 5: [0.0, 0.0], 6: [None, 1.0], 7: [float("nan"), 1.0], 8: [float("inf"), 1.0], 9: [1.0, 2.0, 3.0],
           100: None, None: [1.0, 0.0]}
    got = nearest_vectors(table(spark, good | odd), F.col("vec_id") % 100 == 0).orderBy("rank").collect()
    assert [(r.query_id, r["rank"], r.vec_id) for r in got] == [(0, 1, 1), (0, 2, 2), (0, 3, 3)]


def test_repeated_rows_few_rows_and_empty_table(spark):
    rows = table(spark, {0: [1.0, 0.0], 1: [0.0, 1.0]})
    asked = F.col("vec_id") == 0
    assert [(r["rank"], r.vec_id) for r in nearest_vectors(rows.union(rows), asked).collect()] == [(1, 1), (2, 1)]
    assert nearest_vectors(rows.filter(asked), asked).count() == 0
    assert nearest_vectors(rows.filter("false"), asked).count() == 0
