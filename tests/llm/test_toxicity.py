"""The toxicity network: derivatives against differences, windows against plain slices, and held-out accuracy.

All texts are made up for the tests; "vile" and "rotten" stand for toxic words.
"""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from worldtone.llm import toxicity as T
from worldtone.llm.text_arrays import utf8


def words_of(texts):
    return T.Words(*utf8(pa.array(texts, pa.string())))


def made_texts(n, seed=0):
    rng = random.Random(seed)
    syllables = ["ba", "ke", "li", "mo", "nu", "ra", "so", "ti"]
    texts, toxic = [], []
    for _ in range(n):
        words = ["".join(rng.choices(syllables, k=rng.randrange(1, 4))) for _ in range(rng.randrange(3, 150))]
        toxic.append(float(rng.random() < 0.4))
        if toxic[-1]:
            words[rng.randrange(len(words))] = rng.choice(["vile", "Rotten"])
        texts.append(" ".join(words))
    return texts, np.array(toxic, np.float32)


@pytest.fixture(scope="module")
def trained():
    return T.train_network(*made_texts(800))


def test_derivatives_equal_differences():
    texts, toxic = made_texts(6)
    words = words_of([*texts, "ba"])
    row, start, length = T.windows(words.before)
    labels = np.append(toxic, 1)[row].astype(np.float64)
    net = {k: v if k == "known" else v.astype(np.float64) for k, v in T.new_network(np.sort(words.hash)[::2]).items()}
    rng = np.random.default_rng(3)
    net["words"][1:] = rng.normal(size=net["words"][1:].shape)
    _, slope = T.gradients(net, words, start, length, labels)
    for name, derivative in slope.items():
        for place in np.argsort(-np.abs(derivative).ravel())[:5]:
            losses = []
            for change in (1e-2, -1e-2):
                moved = net | {name: net[name].copy()}
                moved[name].ravel()[place] += change
                losses.append(T.gradients(moved, words, start, length, labels)[0])
            assert derivative.ravel()[place] == pytest.approx((losses[0] - losses[1]) / 2e-2, rel=0.02, abs=1e-4), name


def test_windows_cover_every_word_and_overlap():
    for size in [*range(0, 70), 500]:
        _, start, length = T.windows(np.array([7, 7 + size]))
        spans = [(a - 7, a - 7 + n) for a, n in zip(start.tolist(), length.tolist())]
        assert spans[0][0] == 0 and spans[-1][1] == size
        assert all(b[0] - a[0] <= T.STEP and a[1] - b[0] >= T.WINDOW - T.STEP for a, b in zip(spans, spans[1:]))


def test_held_out_accuracy_and_position(trained):
    texts, toxic = made_texts(300, seed=5)
    scores = T.text_scores(trained, pa.array(texts))
    assert np.mean((scores >= 0.5) == (toxic == 1)) >= 0.97
    clean = " ".join(t for t, y in zip(texts, toxic) if not y)
    long = [clean * 40, clean * 20 + " you vile " + clean * 20, clean * 40 + " rotten"]
    assert (T.text_scores(trained, pa.array(long)) >= 0.5).tolist() == [False, True, True]


def test_long_texts_score_like_their_windows(trained, monkeypatch):
    """However a long text is cut into blocks, its score is that of its worst window."""
    texts, _ = made_texts(40, seed=9)
    whole = T.text_scores(trained, pa.array([" ".join(texts)]))
    monkeypatch.setattr(T, "BLOCK", 700)
    assert T.text_scores(trained, pa.array([" ".join(texts)]))[0] == pytest.approx(whole[0], abs=0.02)


def test_tables(spark, trained):
    rows = [(1, None, None, "x", 0.0), (2, "", 1, None, 0.0), (3, "!?", 0, "x", 0.0), (None, "so vile", 1, "x", 5.0), (5, "so vile", 1, "x", 5.0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int, body string, toxicity double")
    scored = T.score_toxicity(df, trained)
    assert scored.columns == ["doc_id", "toxic", "body", "toxicity"]
    got = {(r.doc_id, r.body): r.toxicity for r in scored.collect()}
    assert got[1, "x"] == got[2, None] == got[3, "x"] == 0 and got[5, "x"] == got[None, "x"] > 0.5
    assert T.score_toxicity(df.limit(0), T.fit_toxicity(df.limit(0))).collect() == []
    assert all(0 <= r.toxicity <= 1 for r in T.score_toxicity(df, T.fit_toxicity(df)).collect())
