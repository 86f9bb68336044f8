"""Whitened coordinates equal those of a full eigendecomposition on small made-up vectors."""

from __future__ import annotations

import math

import numpy as np

from starloom.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string"


def _table(spark, rows):
    return spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA).repartition(4)


def test_whitening_equals_eigenvectors(spark):
    rng = np.random.default_rng(3)
    made = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))).astype(np.float32)
    made[:, 4] = 0.5  # a dimension that never varies
    rows = [(i, v.tolist()) for i, v in enumerate(made)]
    rows += [(900 + i, made[0].tolist()) for i in range(50)]
    rows += [(990, None), (991, [1.0] * 5 + [None]), (992, [float("nan")] * 6), (993, [float("inf")] + [0.0] * 5), (994, []), (995, [1.0])]
    found = whitening.whiten_vectors(_table(spark, rows), components=16).collect()
    steps = {i: np.array([math.floor(64 * float(c)) + 1_000_000 for c in v]) for i, v in rows if i < 990}
    fit = np.unique(np.array(list(steps.values())), axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    assert len(found) == 350 * 5 and {r["component"] for r in found} == {1, 2, 3, 4, 5}
    signs = {}
    for r in found:
        k, x = r["component"] - 1, steps[r["vec_id"]]
        assert r["n"] == len(fit)
        assert r["deviation"] == sum((len(fit) * int(a) - int(s)) ** 2 for a, s in zip(x, fit.sum(axis=0)))
        assert abs(r["explained"] / (values[k] / values.sum()) - 1) < 1e-6 and r["identity_error"] < 1e-8
        own = (x - fit.mean(axis=0)) @ vectors[:, k] / math.sqrt(values[k])
        sign = signs.setdefault(k, 1 if own * r["whitened"] > 0 else -1)
        assert abs(own * sign - r["whitened"]) < 1e-6


def test_without_variance(spark):
    table = _table(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])
    assert whitening.whiten_vectors(table).count() == 0
    assert whitening.whiten_vectors(table.limit(0)).count() == 0
