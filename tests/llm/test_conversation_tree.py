"""The tree of shared beginnings against a plain dictionary of all beginnings; conversations are made up."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from worldtone.llm.conversation_tree import TURN_BYTES, prefix_tree, turn_sequences

SCHEMA = "conv_id long, turn long, role string, text string"


def expected(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    children = {node: [c for c in members if len(c) == len(node) + 1 and c[:len(node)] == node] for node in members}

    def subtree(node):
        yield node
        for child in children[node]:
            yield from subtree(child)

    rows = set()
    for node, ids in members.items():
        below = list(subtree(node))
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        rows.add((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]),
                  sum(not children[c] for c in below), sum((len(members[c]) - 1) * len(c[-1][1].encode()) for c in below if c),
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def rows_of(conversations):
    return [(c, k, *turn) for c, turns in conversations.items() for k, turn in enumerate(turns)]


@pytest.mark.parametrize("ranges", [1, 2, 7, 40])
def test_equals_all_beginnings_however_ranges_are_cut(spark, ranges):
    rng = random.Random(ranges)
    made: dict[int, list] = {}
    for i in range(-20, 200):
        old = rng.choice(list(made.values())) if made else []
        made[i] = old[:rng.randrange(len(old) + 1)] + [(rng.choice("ua"), rng.choice(["", "é", "yes", "no no"])) for _ in range(rng.randrange(1, 5))]
    made |= {i: made[3] for i in range(1000, 1600)}  # one conversation many times
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    try:
        got = prefix_tree(turn_sequences(spark.createDataFrame(rows_of(made), SCHEMA).repartition(3))).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    want = expected(made)
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_conversations_without_turns_end_at_the_root(spark):
    made = {1: [("user", "a"), ("bot", "b")], 2: [("user", "a")], 3: [("user", "a")]}
    whole = turn_sequences(spark.createDataFrame(rows_of(made), SCHEMA))
    cut = whole.select("conv_id", F.when(F.col("conv_id") == 2, F.expr("substring(turns, 1, 0)")).otherwise(F.col("turns")).alias("turns"))
    assert {tuple(r) for r in prefix_tree(cut).collect()} == expected(made | {2: []})
    assert prefix_tree(whole.where("conv_id > 9")).collect() == []


def test_order_nulls_and_repeated_rows(spark):
    rows = [(1, 2, "b", "x"), (1, None, None, "first"), (1, 1, "a", None), (None, 1, "a", "nowhere"), (2, 5, "", "first"), (2, 5, "", "first")]
    sequences = {r.conv_id: bytes(r.turns) for r in turn_sequences(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {k: len(v) // TURN_BYTES for k, v in sequences.items()} == {1: 3, 2: 2}
    got = {tuple(r) for r in prefix_tree(turn_sequences(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert got == expected({1: [("", "first"), ("a", ""), ("b", "x")], 2: [("", "first"), ("", "first")]})


def test_a_very_long_conversation(spark):
    turns = spark.range(30_000).select(F.lit(7).cast("long").alias("conv_id"), F.col("id").alias("turn"), F.lit("user").alias("role"), (F.col("id") % 10).cast("string").alias("text"))
    both = turns.union(turns.where("turn < 20000").withColumn("conv_id", F.lit(8).cast("long")))
    found = prefix_tree(turn_sequences(both))
    assert found.agg(F.count("*"), F.max("depth"), F.sum("n_convs")).first()[:] == (30_001, 30_000, 50_002)
    assert found.where("depth = 0").first().saved_tokens == 20_000
