"""Spreading narrow inputs over the available cores.

A scan's parallelism comes from its input splits. A small table stored as one
Parquet row group (or a handful of archives) is a single split, so the CPU-heavy
steps after it (splitting lines, unzipping) would run in one task. ``spread``
adds a round-robin repartition only in that case; a large input, already read in
many splits, is returned untouched and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` unchanged when it already has ``min_partitions`` splits, else round-robin repartitioned."""
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
