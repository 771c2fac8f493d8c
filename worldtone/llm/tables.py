"""Table helpers of this subpackage: reading inputs, staged tables and exact running totals."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.joins import materialize as staged

__all__ = ["staged", "table", "document_key", "drop_ids", "join_ids", "sized", "with_notes", "drop_repeated_rows", "unused_name", "hash_fraction", "running_totals", "BROADCAST_IDS"]

#: An id list is broadcast only up to this many rows (16 bytes each in memory, about 32 MB).
BROADCAST_IDS = 2_000_000


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_key(docs: DataFrame) -> Column:
    """A number for each document of ``docs``: its ``doc_id``, if every row has one of its own.

    If any id is null or repeated, it is a 64-bit hash of id and text instead, so that only equal rows share it.
    """
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        return F.col("doc_id").cast("long")
    return F.xxhash64("doc_id", "text")


def sized(notes: DataFrame) -> DataFrame:
    """A written table of few narrow columns for a join: broadcast only if its counted rows are few."""
    return F.broadcast(notes) if notes.count() <= BROADCAST_IDS else notes


def join_ids(df: DataFrame, ids: DataFrame, how: str, key: str = "doc_id") -> DataFrame:
    """Semi or anti join with a written id table, broadcast only when its counted rows are few."""
    return df.join(sized(ids.select(key)), key, how)


def drop_ids(df: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """``df`` without the rows whose key is in ``ids``; columns and their order stay. Null keys stay."""
    return join_ids(df, ids, "left_anti", key).select(*df.columns)


def drop_repeated_rows(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``df`` with one row for each key and text. Only rows whose key occurs more than once are shuffled; null keys stay."""
    repeated = staged(df.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1").select(key), "repeated")
    if repeated.isEmpty():
        return df
    return drop_ids(df, repeated, key).union(join_ids(df, repeated, "left_semi", key).select(*df.columns).dropDuplicates([key, text]))


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def with_notes(df: DataFrame, notes: DataFrame, key: str) -> DataFrame:
    """``df`` left-joined with a written table of one row per ``key`` that few rows may have.

    While the keys are few enough to broadcast, only the rows that have notes are shuffled; no key may be null.
    """
    if notes.count() > BROADCAST_IDS:
        return df.join(notes, key, "left")
    keys = F.broadcast(notes.select(key))
    rest = df.join(keys, key, "left_anti")
    return df.join(keys, key, "left_semi").join(notes.hint("shuffle_merge"), key).unionByName(rest, allowMissingColumns=True)


def hash_fraction(*cols: Column) -> Column:
    """A reproducible number in [0, 1), evenly spread over the values of ``cols``."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / F.lit(float(1 << 53))


def running_totals(df: DataFrame, groups: list[str], place: Column, ties: list[str],
                   totals: dict[str, Column], rows: int) -> DataFrame:
    """Add, per name in ``totals``, the sum of its column over all earlier rows of the same group.

    Rows are ordered by ``place``, a number from 0 to 1 that is spread over that range, then
    by ``ties``. The range is cut into about sqrt(``rows``) slices. Slice sums are added up
    first, so no task has to hold a whole group, however large, and totals stay exact.
    """
    slices = 1 << math.ceil(math.log2(max(rows, 1)) / 2)
    values = {f"_{name}": value for name, value in totals.items()}
    df = (df.withColumns(values | {"_place": place})
          .withColumn("_slice", F.least(F.floor(F.col("_place") * slices), F.lit(slices - 1))))
    keys = [*groups, "_slice"]
    before = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = (df.groupBy(*keys).agg(*[F.sum(v).alias(v) for v in values])
            .select(*keys, *[F.coalesce(F.sum(v).over(before), F.lit(0)).alias(f"{v}_slices") for v in values]))
    inside = Window.partitionBy(*keys).orderBy("_place", *ties).rowsBetween(Window.unboundedPreceding, -1)
    out = df.join(sums, keys).withColumns({f"{v}_inside": F.coalesce(F.sum(v).over(inside), F.lit(0)) for v in values})
    return (out.withColumns({name: F.col(f"_{name}_slices") + F.col(f"_{name}_inside") for name in totals})
            .drop("_place", "_slice", *[f"{v}{end}" for v in values for end in ("", "_slices", "_inside")]))
