"""Whitening against a plain NumPy computation over small vectors that the tests make up."""

from __future__ import annotations

import math

import numpy as np
import pytest

from worldtone.llm.whitening import whiten


def frame(spark, vectors, name="embedding"):
    return spark.createDataFrame(list(enumerate(vectors)), f"vec_id long, {name} array<float>").repartition(3)


def expected(vectors, components=4):
    x = [tuple(math.floor(256 * float(np.float32(c))) for c in v) for v in vectors]
    different = np.array(sorted(set(x)), float)
    n, sums = len(different), [sum(int(v) for v in column) for column in different.T]
    centred = different - different.mean(axis=0)
    e, components_ = np.linalg.eigh(centred.T @ centred / n)
    deviation = [sum((n * a - s) ** 2 for a, s in zip(row, sums)) for row in x]
    white = (np.array(x) - different.mean(axis=0)) @ components_[:, ::-1] / np.sqrt(e[::-1])
    return n, deviation, white[:, :components], (e[::-1] / e.sum())[:components]


def test_whitening_equals_numpy_and_leaves_out_unusable_vectors(spark):
    rng = np.random.default_rng(1)
    good = (rng.normal(size=(60, 6)) * [5, 3, 2, 1, 0.5, 0.1] + 7).tolist()
    good += good[:20] + [good[0]] * 30
    bad = [None, [], [1.0] * 5 + [None], [1.0] * 5 + [math.nan], [1.0] * 5 + [-math.inf], [1.0] * 5]
    got = {(r.vec_id, r.component): r for r in whiten(frame(spark, good + bad)).collect()}
    n, deviation, white, explained = expected(good)
    assert len(got) == 4 * len(good) and n == 60
    signs = np.sign([got[0, k + 1].whitened * white[0, k] for k in range(4)])
    for i in range(len(good)):
        for k in range(4):
            r = got[i, k + 1]
            assert (r.n, r.deviation) == (n, deviation[i])
            assert r.whitened == pytest.approx(white[i, k] * signs[k], abs=1e-8)
            assert r.explained == pytest.approx(explained[k], rel=1e-9)
            assert r.identity_error < 1e-9


def test_covariances_are_exact_far_from_zero(spark):
    """Small differences on a large offset would drown in rounding if squares were added up as doubles."""
    vectors = [[30000.0 + i / 256, 30000.0 - (i % 7) / 256, -30000.0 + (i % 3) / 256] for i in range(40)]
    rows = whiten(frame(spark, vectors)).collect()
    n, deviation, white, explained = expected(vectors)
    assert {(r.vec_id, r.deviation) for r in rows} == set(enumerate(deviation))
    assert all(abs(r.whitened) == pytest.approx(abs(white[r.vec_id, r.component - 1]), abs=1e-7) for r in rows)


def test_vectors_without_variance_and_empty_tables(spark):
    rows = whiten(frame(spark, [[1.0, 2.0]] * 3)).collect()
    assert {(r.vec_id, r.component, r.n, r.deviation, r.whitened, r.explained, r.identity_error) for r in rows} == {
        (i, k, 1, 0, None, None, None) for i in range(3) for k in (1, 2)}
    rows = whiten(frame(spark, [[1.0, 2.0], [3.0, 2.0]])).collect()
    assert {(r.component, r.whitened is None, r.explained) for r in rows} == {(1, False, 1.0), (2, True, 0.0)}
    assert whiten(frame(spark, [])).collect() == []
    assert whiten(frame(spark, [None, []])).collect() == []


def test_huge_entries_and_other_columns(spark):
    df = spark.createDataFrame([(1, [3e38, 1.0], "a", 5), (2, [-3e38, 1.0], None, 6), (None, [0.0, 2.0], "c", None)],
                               "vec_id long, embedding array<float>, numbers string, n int")
    rows = whiten(df).collect()
    assert {(r.vec_id, r.numbers, r.n) for r in rows} == {(1, "a", 3), (2, None, 3), (None, "c", 3)}
    assert all(r.whitened is None or math.isfinite(r.whitened) for r in rows)
    assert all(r.deviation is None for r in rows if r.vec_id)
