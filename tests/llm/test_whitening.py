"""Whitened embeddings against numpy over all rows at once."""

from __future__ import annotations

import math
import random

import numpy as np

from shelfmark.llm.whitening import whiten

SCHEMA = "vec_id bigint, embedding array<float>, weight string"


def made_up(rng: random.Random) -> list[tuple]:
    rows = [(i, [rng.gauss(0, 1 + d) + (d and 0.5) for d in range(5)], "w") for i in range(300)]
    rows += [(400 + i, rows[3][1], "same vector") for i in range(150)]
    return rows + [(7, rows[8][1], "same id"), (None, rows[9][1], "no id"), (900, None, ""), (901, [1.0, None, 1.0, 1.0, 1.0], ""),
                   (902, [math.nan] * 5, ""), (903, [math.inf, 0.0, 0.0, 0.0, 0.0], ""), (904, [], ""), (905, [1.0, 2.0], "short")]


def check(rows: list[tuple], found: list, fit: np.ndarray, components: int) -> None:
    usable = [r for r in rows if r[1] and len(r[1]) == 5 and all(c is not None and math.isfinite(c) for c in r[1])]
    x = lambda v: np.floor(64 * np.float32(v).astype(float)).astype(np.int64) + 1_000_000
    n, sums = len(fit), fit.sum(axis=0)
    covariance = np.cov(fit.T, bias=True)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1], vectors[:, ::-1]
    assert len(found) == components * len(usable)
    assert sorted((r.vec_id or -1, r.component) for r in found) == sorted(
        (r[0] or -1, c + 1) for r in usable for c in range(components))
    by_id = {}
    for r in found:
        by_id.setdefault((r.vec_id, r.component), []).append(r)
    for c in range(components):
        expected = {r[0]: float((x(r[1]) - sums / n) @ vectors[:, c]) / values[c] ** 0.5 for r in usable}
        sign = 1 if expected[0] * by_id[0, c + 1][0].whitened > 0 else -1
        for r in usable:
            if r[0] == 7:
                continue
            (row,) = by_id[r[0], c + 1]
            assert abs(row.whitened * sign - expected[r[0]]) < 1e-6
            assert row.n == n and row.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x(r[1]), sums))
            assert abs(row.explained - values[c] / values.sum()) < 1e-9 and row.identity_error < 1e-8


def test_equals_numpy_over_all_rows(spark):
    rows = made_up(random.Random(4))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    x = np.array([np.floor(64 * np.float32(r[1]).astype(float)).astype(np.int64) + 1_000_000 for r in rows
                  if r[1] and len(r[1]) == 5 and None not in r[1] and all(map(math.isfinite, r[1]))])
    check(rows, whiten(docs).collect(), x, 5)
    check(rows, whiten(docs, 3).collect(), x, 3)
    check(rows, whiten(docs, weighted=False).collect(), np.unique(x, axis=0), 5)


def test_without_variance_there_are_no_components(spark):
    docs = spark.createDataFrame([(1, [1.0, 2.0], ""), (2, [1.0, 2.0], ""), (3, None, "")], SCHEMA)
    assert whiten(docs).count() == 0
    assert whiten(docs.limit(0)).count() == 0
    varied = spark.createDataFrame([(1, [1.0, 2.0], ""), (2, [1.0, 4.0], ""), (3, [1.0, 3e38], "")], SCHEMA)
    assert {r.component for r in whiten(varied).collect()} == {1}
