"""The tree of all beginnings that conversations share.

A conversation is the sequence of its turns, each as a digest. Different sequences are sorted and dealt
out in ranges. Within a range, the turns that neighbours share are edges between them; taken from the
deepest to the shallowest, a union-find joins ranges of sequences, and every join is a node where
conversations part. Only beginnings that reach over the edge of a range stay open. Each range hands
these on as partial sums, which are added up across the ranges.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import sized, staged

#: A turn in a sequence: 16 bytes of digest and 8 of its text's length in UTF-8 bytes.
TURN_BYTES = 24
#: A range of sequences has about this many bytes.
RANGE_BYTES = 16 << 20
#: Conversation ids are joined to texts in groups of 2**8 neighbouring numbers, before they are hashed in order.
ID_GROUP_BITS = 8

NODES = ("key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved_tokens long, ends_sha256 string")
NO_ENDS = hashlib.sha256().hexdigest()


def turn_sequences(turns: DataFrame) -> DataFrame:
    """(``conv_id``, ``turns``): the turns of each conversation in order, ``TURN_BYTES`` each.

    Null turn numbers come first, equal ones in the order of their digests. Null roles and texts are empty;
    rows without a conversation are left out. Texts are digested before the shuffle.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat_ws(":", F.length(role).cast("string"), role, text).cast("binary"))
    turn = F.unhex(F.concat(digest, F.lpad(F.hex(F.octet_length(text)), 16, "0")))
    rows = turns.where("conv_id is not null").select("conv_id", F.struct("turn", turn.alias("digest")).alias("turn"))
    ordered = F.transform(F.sort_array(F.collect_list("turn")), lambda t: F.hex(t["digest"]))
    return rows.groupBy("conv_id").agg(F.unhex(F.array_join(ordered, "")).alias("turns"))


def digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted (turns, id group, ids, n, conv_id) to one row per sequence: the SHA-256 of all ids in order, as a stream."""
    turns = None
    for batch in batches:
        out = []
        for row in zip(*(batch[name].to_pylist() for name in ("turns", "ids", "n", "conv_id"))):
            if row[0] != turns:
                if turns is not None:
                    out.append((turns, n, first, ids.hexdigest()))
                turns, n, first, ids = row[0], 0, row[3], hashlib.sha256()
            else:
                ids.update(b",")
            ids.update(row[1].encode())
            n += row[2]
        yield sequence_rows(out)
    if turns is not None:
        yield sequence_rows([(turns, n, first, ids.hexdigest())])


def sequence_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, (pa.binary(), pa.int64(), pa.int64(), pa.string()))],
                                      names=["turns", "n", "conv_id", "ends"])


def different_sequences(conversations: DataFrame) -> DataFrame:
    """(``turns``, ``n``, ``conv_id``, ``ends``): each sequence once, with its number of conversations, the smallest id and all ids' digest."""
    group = F.shiftright("conv_id", ID_GROUP_BITS).alias("id_group")
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    groups = conversations.groupBy("turns", group).agg(ids.alias("ids"), F.count("*").alias("n"), F.min("conv_id").alias("conv_id"))
    return (groups.repartition("turns").sortWithinPartitions("turns", "id_group").drop("id_group")
            .mapInArrow(digest_ids, "turns binary, n long, conv_id long, ends string"))


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two sequences have in common at their start."""
    both = min(len(a), len(b)) // 8
    differ = np.frombuffer(a, np.int64, both) != np.frombuffer(b, np.int64, both)
    return (int(differ.argmax()) if differ.any() else both) * 8 // TURN_BYTES


def sorted_ranges(sequences: DataFrame) -> DataFrame:
    """The written ``sequences`` in sorted ranges, numbered by ``range``, with the turns shared over each edge (``left``, ``right``; -1: none)."""
    size = sequences.agg(F.sum(F.length("turns"))).first()[0] or 0
    ranges = max(int(sequences.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // RANGE_BYTES)
    ordered = staged(sequences.repartitionByRange(ranges, "turns").sortWithinPartitions("turns").withColumn("range", F.spark_partition_id()), "sorted_sequences")

    @F.pandas_udf("int")
    def shared(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([-1 if x is None or y is None else shared_turns(x, y) for x, y in zip(a, b)], dtype="int32")

    neighbours = Window.orderBy("range")  # over one row for each range
    edges = (ordered.groupBy("range").agg(F.min("turns").alias("low"), F.max("turns").alias("high"))
             .select("range", "low", "high", F.lag("high").over(neighbours).alias("before"), F.lead("low").over(neighbours).alias("after"))
             .select("range", shared("before", "low").alias("left"), shared("high", "after").alias("right")))
    return (ordered.join(F.broadcast(staged(edges, "range_edges")), "range").repartitionByRange(ranges, "range")
            .sortWithinPartitions("range", "turns"))


class Forest:
    """The nodes of one range of sorted, different sequences.

    ``left`` and ``right`` are the turns that the first and the last sequence share with their neighbours
    outside. Sequences are joined from the deepest shared turns on. A part of the range that is not joined
    further for several turns is a chain of nodes; ``chains`` has one row for each.
    """

    def __init__(self, turns: list[bytes], n: list[int], first: list[int], left: int, right: int):
        count = len(turns)
        self.turns, self.left, self.right, self.last = turns, left, right, count - 1
        lengths = np.frombuffer(b"".join(turns), ">i8").reshape(-1, 3)[:, 2].astype(np.int64)
        self.bytes = np.concatenate([[0], np.cumsum(lengths)])
        self.size = np.array([len(t) // TURN_BYTES for t in turns])
        self.at = np.concatenate([[0], np.cumsum(self.size)])
        self.shared = np.array([left] + [shared_turns(a, b) for a, b in zip(turns, turns[1:])])
        new = self.bytes[self.at[1:]] - self.bytes[self.at[:-1] + self.shared.clip(0)]
        total = (self.bytes[self.at[1:]] - self.bytes[self.at[:-1]]) * np.array(n)
        leaf = np.append(self.shared[1:], right) != self.size
        self.chains: list[tuple] = []
        self.parent: list[int] = []
        # of each joined part, at its first sequence: last sequence, depth, conversations, smallest id, leaves, all bytes, new bytes, children and their chains
        self.parts = [[i, *x, 0, []] for i, x in enumerate(zip(self.size.tolist(), n, first, leaf.tolist(), total.tolist(), new.tolist()))]
        self.up = list(range(count))
        for i in (np.argsort(-self.shared[1:], kind="stable") + 1).tolist():
            self.join(i, int(self.shared[i]))
        self.close(0, 0)

    def find(self, i: int) -> int:
        while self.up[i] != i:
            self.up[i] = i = self.up[self.up[i]]
        return i

    def close(self, i: int, depth: int) -> None:
        """End the chain of the part at ``i`` with the node at ``depth``; its parent is the node above."""
        last, deepest, n, first, leaves, total, new, children, below = self.parts[i]
        for chain in below:
            self.parent[chain] = len(self.chains)
        self.chains.append((i, last, deepest, depth, n, first, leaves, total, new, children))
        self.parent.append(-1)

    def join(self, i: int, depth: int) -> None:
        """Join the parts on both sides of sequence ``i``'s start, which share ``depth`` turns."""
        a, b = self.find(i - 1), self.find(i)
        for k in (a, b):
            part = self.parts[k]
            if part[1] > depth:
                self.close(k, depth + 1)
                part[1], part[7], part[8] = depth, int(k > 0 or depth >= self.left), [len(self.chains) - 1]
        x, y = self.parts[a], self.parts[b]
        long, short = (x[8], y[8]) if len(x[8]) > len(y[8]) else (y[8], x[8])
        long.extend(short)
        self.parts[a] = [y[0], depth, x[2] + y[2], min(x[3], y[3]), *(x[k] + y[k] for k in range(4, 8)), long]
        self.parts[b], self.up[b] = [], a

    def keys(self, turns: bytes, most: int) -> list[bytes]:
        """Digests of the sequence's first 0, 1, ... ``most`` turns: names of nodes that several ranges share."""
        digest, out = hashlib.md5(), []
        for depth in range(most + 1):
            digest.update(turns[(depth - 1) * TURN_BYTES:depth * TURN_BYTES] if depth else b"")
            out.append(digest.digest())
        return out

    def nodes(self, ends: list[str]) -> pa.RecordBatch:
        """One row per node. Open nodes have a ``key`` and partial sums, their children a ``parent_key``."""
        chains = np.array(self.chains, np.int64)
        count = chains[:, 2] - chains[:, 3] + 1
        chain = np.repeat(np.arange(len(chains)), count)
        i, last, deepest, top, n, first, leaves, total, new, children = chains[chain].T
        depth = deepest - (np.arange(len(chain)) - np.repeat(np.cumsum(count) - count, count))
        before = self.bytes[self.at[i] + (depth - 1).clip(0)] - self.bytes[self.at[i]]
        known = self.bytes[self.at[i] + np.maximum(depth - 1, self.shared[i]).clip(0)] - self.bytes[self.at[i] + self.shared[i].clip(0)]
        saved = total - n * before - (new - known)
        children = np.where(depth == deepest, children, (i > 0) | (depth >= self.left))
        # the parent: the next node of the chain, or the deepest of the parent chain
        up = np.where(depth > top, chain, np.array(self.parent)[chain])
        parent = chains[up]
        low, high = self.keys(self.turns[0], self.left), self.keys(self.turns[-1], self.right)

        def names(start: np.ndarray, end: np.ndarray, at: np.ndarray) -> list[bytes | None]:
            out: list[bytes | None] = [None] * len(at)
            for k in np.flatnonzero((start == 0) & (at <= self.left) & (at >= 0)).tolist():
                out[k] = low[at[k]]
            for k in np.flatnonzero((end == self.last) & (at <= self.right) & (at >= 0)).tolist():
                out[k] = high[at[k]]
            return out

        key, parent_key = names(i, last, depth), names(parent[:, 0], parent[:, 1], depth - 1)
        is_end = depth == self.size[i]
        columns = [pa.array(key, pa.binary()), pa.array(parent_key, pa.binary()), first, depth,
                   pa.array(parent[:, 5], mask=(depth == 0) | np.array([k is not None for k in parent_key])), n, children, leaves, saved,
                   pa.array(ends, pa.string()).take(pa.array(i, mask=~is_end))]
        return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c.astype(np.int64)) for c in columns],
                                          names=[x.split()[0] for x in NODES.split(", ")])


def range_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows of whole ranges to the nodes of each."""
    rows: list[list] = []
    number = edges = None
    names = ("turns", "n", "conv_id", "ends")

    def finish() -> Iterator[pa.RecordBatch]:
        if rows and rows[0]:
            nodes = Forest(*rows[:3], *edges).nodes(rows[3])
            yield from (nodes.slice(lo, 10_000) for lo in range(0, len(nodes), 10_000))

    for batch in batches:
        starts = np.flatnonzero(np.diff(batch["range"].to_numpy(), prepend=-1 if number is None else number))
        for lo, hi in zip(np.append(0, starts), np.append(starts, len(batch))):
            part = batch.slice(lo, hi - lo)
            if len(part) and part["range"][0].as_py() != number:
                yield from finish()
                number, edges = part["range"][0].as_py(), (part["left"][0].as_py(), part["right"][0].as_py())
                rows = [[] for _ in names]
            for column, name in zip(rows, names):
                column.extend(part[name].to_pylist())
    yield from finish()


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """One row per different beginning of any of the ``conversations`` (``conv_id``, ``turns`` as ``turn_sequences`` makes them).

    ``depth`` is its number of turns; the root has none, and conversations without turns end there. ``conv_id`` is
    the smallest id of the ``n_convs`` conversations that start so, ``parent_conv_id`` that of the beginning one turn
    shorter (null for the root), ``n_children`` the number of different next turns. ``n_leaves`` counts the longest
    beginnings in its subtree, itself included. ``saved_tokens`` are the UTF-8 bytes that storing every turn of its
    subtree once would save. ``ends_sha256`` is the SHA-256 of the ids of all conversations that end here,
    ascending and joined by commas. No conversations give no rows.
    """
    nodes = staged(sorted_ranges(staged(different_sequences(conversations), "sequences")).mapInArrow(range_nodes, NODES), "nodes")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    open_nodes = staged(nodes.where("key is not null").groupBy("key", "depth").agg(
        F.first("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.lit(None).cast("long").alias("parent_conv_id"),
        *sums, F.max("ends_sha256").alias("ends_sha256")), "open_nodes")
    parents = open_nodes.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("open_parent"))
    whole = nodes.where("key is null").unionByName(open_nodes).drop("key").join(sized(parents), "parent_key", "left")
    return whole.select("conv_id", "depth", F.coalesce("parent_conv_id", "open_parent").alias("parent_conv_id"), "n_convs", "n_children",
                        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"))
