"""Whitening and nearest neighbours against plain numpy, on small tables that include odd vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from branchwise.llm import nearest, whitening

ODD = [None, [], [1.0, 2.0], [math.nan] * 6, [math.inf] + [1.0] * 5, [None] + [1.0] * 5]


def table_of(spark, vectors, ids=None):
    """Vectors with their ids, and columns named like those of the operators."""
    rows = [(i, v, "x", 0.5) for i, v in zip(ids or range(len(vectors)), vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, vector string, score double").repartition(3)


@pytest.fixture(scope="module")
def vectors():
    return np.random.default_rng(3).normal(size=(300, 6)) * [9, 5, 5, 2, 1, 1]


def test_whitened_vectors_match_numpy(spark, vectors):
    given = [*vectors.tolist(), vectors[0].tolist(), *ODD]
    table = table_of(spark, given).select("vec_id", whitening.to_fixed_point(F.col("embedding"), offset=1_000_000).alias("vector"))
    model = whitening.fit_whitening(table, components=4)
    found = {r.vec_id: r for r in whitening.whiten(table, model, "vec_id").collect()}
    assert set(found) == set(range(301))
    fixed = np.floor(64 * np.array(given[:301])).astype(np.int64) + 1_000_000
    centred = fixed - fixed.mean(axis=0)
    values, components = np.linalg.eigh(centred.T @ centred / 301)
    expected = centred @ components[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    white = np.array([found[i].whitened for i in range(301)])
    assert np.abs(white * np.sign((white * expected).sum(axis=0)) - expected).max() < 1e-8
    assert [found[i].deviation for i in range(301)] == ((301 * fixed - fixed.sum(axis=0))**2).sum(axis=1).tolist()
    assert np.allclose(model.explained, values[::-1][:4] / values.sum())
    assert whitening.identity_error(table, model) < 1e-9


def test_whitening_without_variance_or_rows(spark):
    flat = spark.createDataFrame([(i, [5, 5 + i, 7]) for i in range(4)], "vec_id long, vector array<long>")
    model = whitening.fit_whitening(flat)
    found = whitening.whiten(flat, model, "vec_id").collect()
    assert all(r.whitened[0] is not None and r.whitened[1:] == [None, None] for r in found)
    assert whitening.identity_error(flat, model) < 1e-9
    empty = flat.limit(0)
    model = whitening.fit_whitening(empty)
    assert model.n == 0 and whitening.whiten(empty, model, "vec_id").count() == 0 and whitening.identity_error(empty, model) == 0


@pytest.mark.parametrize("values", [np.linspace(1, 50, 40), np.r_[np.full(10, 5.0), 5 + 1e-9 * np.arange(10), np.linspace(1, 3, 20)],
                                    np.r_[np.ones(5), np.zeros(35)], np.exp(-np.arange(40.0))])
def test_eigenvectors_reach_double_precision(values):
    basis, _ = np.linalg.qr(np.random.default_rng(1).normal(size=(40, 40)))
    matrix = (basis * values) @ basis.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.eigenvectors(matrix)
    assert np.abs(found - np.sort(values)[::-1]).max() < 1e-13 * values.max()
    assert np.abs(vectors.T @ vectors - np.eye(40)).max() < 1e-14
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-14 * values.max()


def nearest_by_brute_force(ids, vectors, query, k):
    scores = (vectors * query[1]).sum(axis=1)
    return [(int(ids[i]), scores[i]) for i in np.lexsort((ids, -scores)) if ids[i] != query[0]][:k]


def test_neighbours_with_ties_and_odd_vectors(spark, vectors):
    # 60 copies of one vector are more than any list holds; one row occurs twice.
    given = [*vectors[:200].tolist(), *[vectors[0].tolist()] * 60, *ODD, [0.0] * 6]
    table = table_of(spark, [*given, given[7]], [*range(len(given)), 7]).unionByName(table_of(spark, [given[3]], [None]))
    found = nearest.nearest_neighbours(table, table.where("vec_id % 5 = 0"), k=8).orderBy("query_id", "rank").collect()
    ids, rows = np.arange(260), np.array(given[:260])
    for query in range(0, 260, 5):
        expected = nearest_by_brute_force(ids, rows, (query, rows[query]), 8)
        got = [r for r in found if r.query_id == query]
        assert [(r.rank, r.vec_id) for r in got] == [(n + 1, i) for n, (i, _) in enumerate(expected)]
        assert np.allclose([r.score for r in got], [score for _, score in expected], rtol=1e-14)
    assert len(found) == 52 * 8


def test_few_or_no_candidates(spark, vectors):
    table = table_of(spark, vectors[:3].tolist())
    assert nearest.nearest_neighbours(table, table, k=8).groupBy("query_id").count().collect() == [(i, 2) for i in range(3)]
    assert nearest.nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


def test_trees_exclude_most_rows_and_keep_recall(spark, monkeypatch):
    """Unit vectors near a space of three dimensions, cut into many cells."""
    monkeypatch.setattr(nearest, "BLOCK", 256)
    rng = np.random.default_rng(8)
    rows = rng.normal(size=(6000, 3)) @ rng.normal(size=(3, 24)) + rng.normal(size=(6000, 24)) * 0.01
    rows /= np.linalg.norm(rows, axis=1)[:, None]
    table = spark.createDataFrame([(i, v) for i, v in enumerate(rows.tolist())], "vec_id long, embedding array<float>")
    visited = spark.sparkContext.accumulator(0)
    search = nearest.search_block

    def counted(block, ids, *others):
        visited.add(len(block.ids) * len(ids))
        return search(block, ids, *others)

    monkeypatch.setattr(nearest, "search_block", counted)
    found = nearest.nearest_neighbours(table, table.where("vec_id % 50 = 0"), k=10).collect()
    rows, hits = rows.astype(np.float32).astype(np.float64), 0
    for query in range(0, 6000, 50):
        expected = {i for i, _ in nearest_by_brute_force(np.arange(6000), rows, (query, rows[query]), 10)}
        hits += len(expected & {r.vec_id for r in found if r.query_id == query})
    assert hits >= 0.95 * 1200
    assert visited.value < 0.4 * 6000 * 120
