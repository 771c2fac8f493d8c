"""Joins against small derived tables whose size is checked before broadcasting.

A derived table (per-country ranges, a nearest-place lookup) is usually tiny, but
its size is only known once it exists. ``join_checked`` materialises it as a
written table, counts it, and broadcasts it only under the row limit.
Above the limit both sides are shuffled. The few keys that hold a large share of the
rows (one country may hold a third) are salted and replicated on the small side, so they
spread over many tasks; all other rows are joined plainly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_dir

DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024
DEFAULT_SALTS = 64
#: A key is hot if it holds more than this share of the rows, so there are at most 1000 hot keys.
HOT_SHARE = 0.001


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Cut lineage by writing a Parquet table under the session's shared checkpoint folder.

    Unlike ``DataFrame.checkpoint``, which computes its input once to count and
    again to save it, the table is computed once, stored columnar, and survives
    the loss of any executor. Each call writes a fresh folder.
    """
    spark = df.sparkSession
    path = work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)


def measure(df: DataFrame) -> tuple[int, int]:
    """(rows, bytes) of a written table; bytes are its rows' JSON text, a close upper bound."""
    row = df.agg(F.count(F.lit(1)).alias("n"),
                 F.sum(F.octet_length(F.to_json(F.struct(*[F.col(c) for c in df.columns])))).alias("b")).first()
    return int(row["n"]), int(row["b"] or 0)


def is_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
             max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """True when ``df`` is within both broadcast limits."""
    rows, size = measure(df)
    return rows <= max_rows and size <= max_bytes


def hot_keys(df: DataFrame, on: list[str]) -> DataFrame:
    """The keys that each hold more than ``HOT_SHARE`` of the rows."""
    counts = materialize(df.groupBy(*on).agg(F.count(F.lit(1)).alias("_rows")), "key_rows")
    total = counts.agg(F.sum("_rows")).first()[0] or 0
    return counts.filter(F.col("_rows") > total * HOT_SHARE).select(*on)


def join_checked(big: DataFrame, small: DataFrame, on: list[str], how: str = "inner",
                 max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS, salts: int = DEFAULT_SALTS,
                 materialized: bool = False, max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Join ``big`` to ``small`` on ``on``; broadcast only when ``small`` is proven small.

    ``small`` is written first (unless ``materialized``), then its rows and bytes
    are measured; above either limit it is a shuffle join with salted hot keys.
    """
    if not materialized:
        small = materialize(small)
    if is_small(small, max_broadcast_rows, max_broadcast_bytes):
        return big.join(F.broadcast(small), on, how)
    hot = F.broadcast(materialize(hot_keys(big, on), "hot_keys").withColumn("_hot", F.lit(True)))
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(salts))
    no_key = F.array_contains(F.array(*[F.col(c).isNull() for c in on]), True)  # matches nothing, wherever it goes
    salted_big = big.join(hot, on, "left").withColumn("_salt", F.when(F.col("_hot") | no_key, spread).otherwise(0)).drop("_hot")
    copies = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    salted_small = small.join(hot, on, "left").withColumn("_salt", F.explode(copies)).drop("_hot")
    return salted_big.join(salted_small, on + ["_salt"], how).drop("_salt")
