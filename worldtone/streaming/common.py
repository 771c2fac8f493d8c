"""Shared pieces of the streaming jobs: snapshot folders and running to completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

EVENT_LINES_SCHEMA = "file string, line_no bigint, line string"
MANIFEST_SCHEMA = "line_no bigint, line string"


def snapshot_path(root: str, batch_id: int) -> str:
    """Folder of one micro-batch's output under ``root``."""
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The table written by the most recent micro-batch under ``root``."""
    snaps = spark.read.parquet(root)
    last = snaps.agg(F.max("batch_id")).first()[0]
    return snaps.filter(F.col("batch_id") == last).drop("batch_id")


def all_batches(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """Union of every micro-batch's output under ``root`` (empty with ``schema`` if none yet)."""
    try:
        return spark.read.parquet(root).drop("batch_id")
    except AnalysisException:
        if schema is None:
            raise
        return spark.createDataFrame([], schema)


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Wait for an ``availableNow`` query to drain its input, re-raising a failure."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
    return query
