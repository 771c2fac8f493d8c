"""Line deduplication that returns bitmaps instead of texts.

Line hashes are range-partitioned and sorted by document and position, so equal lines stand
together in reading order, and a very frequent line spreads over several partitions. What
comes back per document is a compressed bitmap of the lines to keep.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import document_key, staged, with_notes

WHITE = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """The line without ASCII white space at both ends and with A-Z lower-cased."""
    return F.translate(F.btrim(line, F.lit(WHITE)), string.ascii_uppercase, string.ascii_lowercase)


def judge_lines(least_docs: int, keep_first: bool):
    """Sorted (h1, h2, doc, line) to the lines that go. Lines whose run may go on in the next partition come as ``open``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if len(batch)]
        if not held:
            return
        h1, h2, doc, line = (np.concatenate([b[name].to_numpy() for b in held]) for name in ("h1", "h2", "doc", "line"))
        new_run = np.append(True, (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1]))
        new_doc = new_run | np.append(True, doc[1:] != doc[:-1])
        number = np.cumsum(new_run) - 1
        docs = np.bincount(number, new_doc)
        outer = (number == 0) | (number == number[-1])
        rows = np.flatnonzero(outer | ((docs[number] >= least_docs) & ~(new_run & keep_first)))
        for lo in range(0, len(rows), 1 << 16):
            k = rows[lo:lo + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(x[k]) for x in (h1, h2, doc, line, outer)], names=["h1", "h2", "doc", "line", "open"])
    return run


def bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc, n_lines, gone) to (doc, n_lines, n_dropped, keep): bit i, from the highest bit of byte 0 on, keeps line i."""
    for batch in batches:
        dropped, keep = [], []
        for n, gone in zip(batch["n_lines"].to_pylist(), batch["gone"]):
            bits = np.ones(n, bool)
            if gone.is_valid:
                bits[gone.values.to_numpy()] = False
            dropped.append(n - int(bits.sum()))
            keep.append(zlib.compress(np.packbits(bits).tobytes()))
        yield pa.RecordBatch.from_arrays([batch["doc"], batch["n_lines"], pa.array(dropped, pa.int64()), pa.array(keep, pa.binary())],
                                         names=["doc", "n_lines", "n_dropped", "keep"])


def keep_bitmaps(docs: DataFrame, least_docs: int = 2, least_chars: int = 1, keep_first: bool = True) -> DataFrame:
    """Decide for each line of ``docs`` (``doc``, ``text``) whether it stays.

    A line goes if at least ``least_docs`` documents have its key (see ``line_key``) and the key has at
    least ``least_chars`` characters; with ``keep_first``, its first occurrence by document and
    position stays. Returns one row per document: ``doc``, ``n_lines``, ``n_dropped``, ``keep`` (the
    compressed bitmap). Null and empty texts have one empty line, which stays.
    """
    split = docs.select("doc", F.split(F.coalesce("text", F.lit("")), "\n").alias("lines"))
    # Lower-casing is costly and keeps the length, so short lines go before it. Range partitioning reads its input twice, so the keys are written.
    key = line_key(F.col("value"))
    keys = staged(split.select("doc", F.posexplode("lines").alias("line", "value"))
                  .where(F.length(F.btrim("value", F.lit(WHITE))) >= least_chars)
                  .select(F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2"), "doc", "line"), "line_keys")
    order, parts = ["h1", "h2", "doc", "line"], int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    judged = staged(keys.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                    .mapInArrow(judge_lines(least_docs, keep_first), "h1 long, h2 long, doc long, line int, open boolean"), "lines")
    # At most two runs per partition are open, so their sums are few.
    unclear = judged.where("open")
    runs = (unclear.groupBy("h1", "h2", "doc").agg(F.min("line").alias("line")).groupBy("h1", "h2")
            .agg(F.count("*").alias("docs"), F.min(F.struct("doc", "line")).alias("first")).where(F.col("docs") >= least_docs))
    settled = unclear.join(F.broadcast(runs), ["h1", "h2"])
    if keep_first:
        settled = settled.where(F.struct("doc", "line") != F.col("first"))
    gone = judged.where("not open").select("doc", "line").union(settled.select("doc", "line")).groupBy("doc").agg(F.collect_set("line").alias("gone"))
    return split.select("doc", F.size("lines").cast("long").alias("n_lines")).join(gone, "doc", "left").mapInArrow(
        bitmaps, "doc long, n_lines long, n_dropped long, keep binary")


def kept_text(text: str | None, keep: bytes | None) -> str:
    """The lines of ``text`` that a bitmap keeps, joined again; all of them without one."""
    if keep is None:
        return text or ""
    rows = (text or "").split("\n")
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), count=len(rows))
    return "\n".join(row for row, bit in zip(rows, bits) if bit)


def apply_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept = [kept_text(text.as_py(), keep.as_py()) for text, keep in zip(batch["text"], batch["keep"])]
        yield pa.RecordBatch.from_arrays([
            batch["doc_id"], batch["n_lines"], batch["n_dropped"], pa.array(kept, pa.string())], names=["doc_id", "n_lines", "n_dropped", "kept"])


def drop_frequent_lines(docs: DataFrame, least_docs: int = 10, least_chars: int = 1, keep_first: bool = False) -> DataFrame:
    """Apply ``keep_bitmaps`` to the texts: ``doc_id``, ``n_lines``, ``n_dropped`` and the ``kept`` text.

    Equal rows count as one document and lose the same lines.
    """
    keyed = docs.select("doc_id", "text", document_key(docs).alias("doc"))
    marks = staged(keep_bitmaps(keyed, least_docs, least_chars, keep_first).dropDuplicates(["doc"]), "bitmaps")
    notes = marks.where("n_dropped > 0")
    lines = F.size(F.split(F.coalesce("text", F.lit("")), "\n")).cast("long")
    return (with_notes(keyed, notes, "doc").select("doc_id", "text", F.coalesce("n_lines", lines).alias("n_lines"), F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"), "keep")
            .mapInArrow(apply_bitmaps, "doc_id long, n_lines long, n_dropped long, kept string"))
