"""Document fingerprints: quartile digests of byte triplet counts.

Byte triplets are hashed into 256 buckets. A digest says for each bucket in which quartile of
all buckets its count lies, and adds the text's length on a logarithmic scale. Similar texts
have similar counts, so digests compare without the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import staged
from .text_arrays import BLOCK

BUCKETS = 256
#: Lengths differ by steps of a factor of 1.25; each step counts this much, up to eight of them.
LENGTH_STEP, LENGTH_STEPS = 8, 8


def digest(text: bytes) -> np.ndarray:
    """Bucket quartiles (0 to 3) and then the length code, as bytes."""
    counts = np.zeros(BUCKETS, np.int64)
    data = np.frombuffer(text, np.uint8)
    for lo in range(0, max(len(data) - 2, 0), BLOCK):
        part = data[lo:lo + BLOCK + 2].astype(np.uint32)
        key = (part[:-2] << np.uint32(16)) | (part[1:-1] << np.uint32(8)) | part[2:]
        counts += np.bincount((key * np.uint32(2654435761)) >> np.uint32(24), minlength=BUCKETS)
    cuts = np.partition(counts, [63, 127, 191])[[63, 127, 191]]
    quartiles = np.searchsorted(cuts, counts, "left")
    return np.append(quartiles, min(255, round(np.log(len(data) + 1) / np.log(1.25)))).astype(np.uint8)


def encode(code: np.ndarray) -> str:
    """Hexadecimal text of a digest: two length digits, then four quartiles per byte."""
    four = code[:-1].reshape(-1, 4)
    return (bytes([code[-1]]) + (four << np.array([6, 4, 2, 0], np.uint8)).sum(axis=1).astype(np.uint8).tobytes()).hex()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """1 for equal digests down to 0 for the greatest possible difference.

    Each bucket adds the distance of its two quartiles, but 6 for the lowest against the highest; the lengths add a bounded difference.
    """
    apart = np.abs(a[:-1].astype(int) - b[:-1])
    difference = apart.sum() + 3 * (apart == 3).sum() + LENGTH_STEP * min(abs(int(a[-1]) - int(b[-1])), LENGTH_STEPS)
    return 1 - float(difference) / (6 * BUCKETS + LENGTH_STEP * LENGTH_STEPS)


def followed_by_next(docs: DataFrame) -> DataFrame:
    """Rows (``doc_id``, ``text``, ``visitor``) in partitions where each row stands before its successor by ``doc_id``.

    Partitions are ranges of ``doc_id`` with about as many rows each. The first row of each comes
    once more, as a visitor, at the end of the one before, and the first of all at the end of the
    last. Texts are shuffled once. Null ids come first, equal ids in the order of their texts' hashes.
    """
    slices = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    number = F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf")))  # large ids share one, but only in their slice
    place = {"known": F.col("doc_id").isNotNull(), "id": F.coalesce("doc_id", F.lit(0)).cast("long"), "tie": F.xxhash64("text")}
    cuts = docs.select(number.alias("n")).approxQuantile("n", [k / slices for k in range(1, slices)], 0.1 / slices) if slices > 1 else []
    splits = [float("-inf"), *sorted({c for c in cuts if c > float("-inf")}), float("inf")]
    rows = docs.select("doc_id", "text", number.alias("number")).withColumns(place)
    if len(splits) > 2:
        rows = Bucketizer(splits=splits, inputCol="number", outputCol="slice").transform(rows)
    else:
        rows = rows.withColumn("slice", F.lit(0.0))
    order = Window.orderBy("slice")  # one row per slice
    firsts = staged(rows.groupBy("slice").agg(F.min(F.struct(*place)).alias("first")).select(
        "slice", "first.*", F.coalesce(F.lag("slice").over(order), F.max("slice").over(Window.partitionBy())).alias("home")), "firsts")
    visitors = (rows.join(F.broadcast(firsts), ["slice", *place])
                .select("doc_id", "text", *place, F.col("home").alias("slice"), F.lit(True).alias("visitor")))
    return (rows.select("doc_id", "text", *place, "slice", F.lit(False).alias("visitor")).union(visitors)
            .repartitionById(slices, F.col("slice").cast("int")).sortWithinPartitions("slice", "visitor", *place)
            .select("doc_id", "text", "visitor"))


def edited_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each text with an edited version, whose last half comes from the next text, and with the next text."""
    before = None
    for batch in batches:
        out = []
        for doc_id, text, visitor in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), batch["visitor"].to_pylist()):
            text = text or ""
            own = digest(text.encode())
            if before:
                last_id, last, last_own = before
                kept = len(last) - len(last) // 2
                edited = (last[:kept] + text[:len(last) // 2]).encode()
                new = digest(edited)
                out.append((last_id, len(last), hashlib.sha256(edited).hexdigest(), encode(last_own), encode(new),
                            likeness(last_own, new), likeness(last_own, own)))
            before = None if visitor else (doc_id, text, own)
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(column) if k else pa.array(column, pa.int64()) for k, column in enumerate(zip(*out))], names=COLUMNS)


COLUMNS = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, an edited version of it and its successor, and say how alike they are.

    The edited text keeps the first half (rounded up, in code points) and goes on with as many code
    points of the next document by ``doc_id``, or all it has. Null texts are empty; the document
    after the last is the first; a single document is followed by itself.
    """
    return followed_by_next(docs).mapInArrow(edited_pairs, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                             "edited_fingerprint string, near_edited double, near_next double")
