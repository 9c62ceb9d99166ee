"""Whitened components against a direct eigendecomposition in exact integers."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

from sparkfold.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, label int, n int"


def table(spark, rows):
    return spark.createDataFrame([(i, v, 0, 1) for i, v in rows], SCHEMA).repartition(3)


def check(spark, vectors: np.ndarray, odd=()):
    found = whiten(table(spark, [*enumerate(vectors.tolist()), *odd])).collect()
    x = np.floor(1024 * vectors.astype(np.float32).astype(float)).astype(int) + 100_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    order = np.argsort(-values)
    values, directions = values[order], directions[:, order]
    k = min(8, int((values > values[0] * 1e-12).sum()))
    by_component = defaultdict(dict)
    for r in found:
        by_component[r.component][r.vec_id] = r
    assert sorted(by_component) == list(range(1, k + 1)) and len(found) == n * k
    for c in range(k):
        own = [by_component[c + 1][i] for i in range(n)]
        exact = centred @ directions[:, c] / np.sqrt(values[c])
        got = np.array([r.whitened for r in own])
        assert np.allclose(got * np.sign(got @ exact), exact, atol=1e-7)
        assert all(r.n == n and r.identity_error < 1e-9 for r in own)
        assert all(abs(r.explained - values[c] / values.sum()) < 1e-9 for r in own)
        assert [r.deviation for r in own] == [sum((n * int(v) - int(s)) ** 2 for v, s in zip(row, sums)) for row in x]


def test_equals_eigenvectors(spark):
    make = np.random.default_rng(4)
    vectors = make.standard_normal((700, 12)) * np.geomspace(1, 1e-3, 12) @ make.standard_normal((12, 12))
    odd = [(900, None), (901, []), (902, [float("nan")] * 12), (903, [None] * 12), (904, [float("inf")] * 12), (905, [1.0])]
    check(spark, vectors, odd)


def test_constant_and_repeated_dimensions(spark):
    own = np.random.default_rng(5).standard_normal((200, 3)).astype(np.float32)
    check(spark, np.column_stack([own, own[:, 0], np.full(200, 0.25), own[:, 1]]))


def test_tables_without_variance(spark):
    assert whiten(table(spark, [])).count() == 0
    assert whiten(table(spark, [(1, None)])).count() == 0
    assert whiten(table(spark, [(1, [float("nan")])])).count() == 0
    assert whiten(table(spark, [(1, [0.5, 0.1]), (2, [0.5, 0.1])])).count() == 0
    huge = whiten(table(spark, [(1, [3e38, 0.1]), (1, [-3e38, 0.1]), (None, [0.5, 0.3])])).collect()
    assert {r.vec_id for r in huge} == {1, None} and all(r.n == 3 for r in huge)
