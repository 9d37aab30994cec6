"""Embedding operators against brute force on small made-up vectors, odd ones included."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from querela.llm.near_vectors import near_vector_groups
from querela.llm.top_k import top_k

COLUMNS = "vec_id long, embedding array<float>, label int, copies string, filter int, links string"


def table(spark, vectors):
    return spark.createDataFrame([(k, v, 1, "x", 2, None) for k, v in enumerate(vectors)], COLUMNS)


def odd_vectors():
    return [None, [], [None] * 8, [0.0] * 8, [float("nan")] + [1.0] * 7, [float("inf")] + [1.0] * 7, [1.0, 0.0], [2.0, 0.0]]


def test_near_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr("querela.llm.near_vectors.BLOCK", 16)  # so that filters span several blocks
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(30, 8))
    near = (centres[:, None] + 0.25 * rng.normal(size=(30, 6, 8))).reshape(-1, 8)
    hot = centres[0] + 0.1 * rng.normal(size=(60, 8))
    vectors = [v.astype("f4").tolist() for v in [*near, *hot, *[centres[1]] * 40, centres[1] * 3, -centres[1]]]
    usable = len(vectors)
    vectors += odd_vectors()
    found = {r.vec_id: r for r in near_vector_groups(table(spark, vectors)).collect()}
    unit = np.array(vectors[:usable], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    group = np.arange(usable)
    for _ in range(usable):
        group = np.minimum(group, np.where(linked, group, usable).min(axis=1))
    assert [found[k].n_links for k in range(usable)] == linked.sum(axis=1).tolist()
    assert [found[k].component_id for k in range(usable)] == group.tolist()
    rest = [(found[k].n_links, found[k].component_id) for k in range(usable, len(vectors))]
    assert rest == [(0, usable + k) for k in range(6)] + [(1, usable + 6)] * 2


@pytest.mark.parametrize("scale", [50, 2**30])
def test_top_k_matches_brute_force(spark, monkeypatch, scale):
    monkeypatch.setattr("querela.llm.top_k.CANDIDATES_PER_BLOCK", 40)
    monkeypatch.setattr("querela.llm.top_k.QUERIES_PER_BLOCK", 5)
    monkeypatch.setattr("querela.llm.top_k.SCORED_AT_ONCE", 16)
    rng = np.random.default_rng(7)
    vectors = rng.integers(-scale, scale, (200, 4))
    vectors[50:120] = vectors[50]  # ties
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(900, None), (910, [1, None, 2, 3]), (None, [1, 2, 3, 4]), (920, [5, 5]), (921, [1, 1]), (930, [7])]
    data = spark.createDataFrame(rows, "id long, vector array<long>")
    found = {}
    for r in top_k(data.where("id % 10 = 0"), data, 5).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    want = {920: [(1, 921, 10)]}
    for q in range(0, 200, 10):
        scores = {k: int(v @ vectors[q]) for k, v in enumerate(vectors) if k != q}
        want[q] = [(n + 1, k, scores[k]) for n, k in enumerate(sorted(scores, key=lambda k: (-scores[k], k))[:5])]
    assert {q: sorted(v) for q, v in found.items()} == want


def test_empty_tables(spark):
    assert near_vector_groups(table(spark, [None]).where("vec_id < 0")).count() == 0
    none = spark.createDataFrame([], "id long, vector array<long>")
    assert top_k(none, none, 5).count() == 0
