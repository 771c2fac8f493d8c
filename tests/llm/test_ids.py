"""Documents without ids, with repeated ids and with very large ones, against plain restatements. All texts are made up."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from worldtone.llm import fingerprints, lines, substrings

SCHEMA = "doc_id long, text string"


def made(ids, seed):
    """Texts of random lines; some lines and one passage of 300 characters are shared."""
    rng = random.Random(seed)
    passage = "".join(rng.choices("abcdefgh ", k=300))
    rows = []
    for k, doc_id in enumerate(ids):
        own = ["".join(rng.choices("ijklmnop ", k=40)) for _ in range(3)]
        rows.append((doc_id, "\n".join([*own, *(["a common line"] if k % 100 == 0 else []), *([passage] if k % 500 == 7 else [])])))
    return rows, passage


@pytest.mark.parametrize("ids", [[None] * 3000, [7] * 1500 + list(range(2**60, 2**60 + 500))], ids=["without", "repeated_and_large"])
def test_lines_and_substrings(spark, ids):
    rows, passage = made(ids, 1)
    docs = spark.createDataFrame(rows, SCHEMA)
    frequent = {line for line, n in Counter(line for _, t in rows for line in set(t.split("\n"))).items() if n >= 10}
    want = Counter((i, "\n".join(x for x in t.split("\n") if x not in frequent)) for i, t in rows)
    assert Counter((r.doc_id, r.kept) for r in lines.drop_frequent_lines(docs).collect()) == want
    removed = {(r.doc_id, r.n_bytes, bytes(r.kept)): r.n_removed for r in substrings.remove_repeats(docs).collect()}
    for i, t in rows:
        kept = t.replace("\n" + passage, "\n").encode() if passage in t else t.encode()
        near = [n for (d, size, k), n in removed.items() if d == i and size == len(t.encode()) and k in (kept, kept[:-1])]
        assert near and (near[0] >= 300) == (passage in t)


def test_next_document_by_large_id(spark):
    rows, _ = made(list(range(2**60, 2**60 + 50)), 2)
    got = {r.doc_id: r.edited_sha256 for r in fingerprints.fingerprint_edits(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()}
    for (i, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        half = len(text) // 2
        assert got[i] == hashlib.sha256((text[:len(text) - half] + following[:half]).encode()).hexdigest()
