"""Near vectors against brute force. All vectors are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from ballotbox.llm import vector_join
from tests.llm.test_ngram_join import groups_of

SCHEMA = "vec_id long, embedding array<float>, label int, row string"


def brute_force(vectors, cosine=0.9):
    x = np.array(vectors, np.float32).astype(np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    return np.argwhere(np.triu(x @ x.T >= cosine, 1))


@pytest.mark.parametrize("block", [2048, 7])
def test_links_equal_brute_force_for_clear_clusters(spark, monkeypatch, block):
    monkeypatch.setattr(vector_join, "BLOCK_VECTORS", block)
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(12, 24))
    vectors = [(centres[i % 12] + 0.02 * draw.normal(size=24)).tolist() for i in range(90)] + draw.normal(size=(60, 24)).tolist()
    vectors += vectors[:5]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [None] * 24, vectors[0][:20]]
    rows = [(i, v, 1, "r") for i, v in enumerate([*vectors, *odd])]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_join.near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    links = brute_force(vectors)
    root = groups_of(links.tolist(), range(len(rows)))
    count = np.bincount(links.ravel(), minlength=len(rows))
    assert got == {i: (count[i], root[i], root[i] == i) for i in range(len(rows))}


def test_chains_in_one_bucket_stay_connected(spark):
    draw = np.random.default_rng(6)
    vectors = np.column_stack([draw.uniform(0, 0.3, (600, 2)), np.ones(600)]).tolist()
    rows = [(i, v, 0, "") for i, v in enumerate(vectors)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_join.near_vectors(spark.createDataFrame(rows, SCHEMA), cosine=0.9999).collect()}
    links = brute_force(vectors, 0.9999)
    root = groups_of(links.tolist(), range(len(rows)))
    count = np.bincount(links.ravel(), minlength=len(rows))
    assert got == {i: (count[i], root[i]) for i in range(len(rows))}


def test_recall_close_to_the_threshold(spark):
    draw = np.random.default_rng(4)
    first = draw.normal(size=(1500, 64))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    other = draw.normal(size=first.shape)
    other -= (other * first).sum(axis=1, keepdims=True) * first
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    c = draw.uniform(0.9, 0.95, (1500, 1))
    vectors = np.concatenate([first, c * first + np.sqrt(1 - c * c) * other]).tolist()
    rows = [(i, v, 0, "") for i, v in enumerate(vectors)]
    got = vector_join.near_vectors(spark.createDataFrame(rows, SCHEMA)).agg({"n_links": "sum"}).first()[0] / 2
    expected = len(brute_force(vectors))
    assert 0.93 * expected <= got <= expected


def test_empty_table_and_repeated_rows(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0], 0, ""), (1, [1.0, 2.0], 0, "")], SCHEMA)
    assert vector_join.near_vectors(rows.limit(0)).count() == 0
    assert [(r.n_links, r.component_id) for r in vector_join.near_vectors(rows).collect()] == [(1, 1), (1, 1)]


def test_equal_vectors_are_counted_without_comparing_them(spark):
    rows = spark.range(100_000).selectExpr("id AS vec_id", "array(1F, 2F, IF(id % 50000 = 7, 2.1F, 2F)) AS embedding")
    got = vector_join.near_vectors(rows).groupBy("n_links", "component_id", "kept").count().collect()
    assert {tuple(r) for r in got} == {(99_999, 0, False, 99_999), (99_999, 0, True, 1)}


def test_plan_keeps_recall_and_bucket_sizes():
    for n in (1, 10_000, 100_000, 10**9):
        tables, projections = vector_join.plan(n)
        assert n * vector_join.same_step(2 ** 0.5, 2.0) ** projections < 3
        assert 1 - (1 - vector_join.same_step(0.2 ** 0.5, 2.0) ** projections) ** tables >= 0.93
