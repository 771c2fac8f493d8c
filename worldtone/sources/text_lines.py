"""Numbered lines of text files, read in parallel splits.

Line numbers need the count of lines before each split. Each split is read by
one task in file order, so a line's number is the number of lines in earlier
splits of its file plus its position in the split. The per-split line counts
form a small table (one row per split), whose running totals are computed on
that table alone and joined back. The files are scanned once and written, since a
second scan may split them otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import strip_one_cr
from ..operators.joins import join_checked, materialize


def numbered_lines(spark: SparkSession, paths: str | list[str], file_col: str = "file") -> DataFrame:
    """(file, line_no, line): 1-based numbers, terminators \\n or \\r\\n removed, no row after a final newline."""
    raw = (spark.read.option("lineSep", "\n").text(paths)
           .select(F.col("_metadata.file_path").alias(file_col),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_pos"),
                   strip_one_cr("value").alias("line")))
    raw = materialize(raw, "lines")
    splits = raw.groupBy(file_col, "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    w = Window.partitionBy(file_col).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(file_col, "_block", "_first",
                            F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_before"))
    out = join_checked(raw, offsets, [file_col, "_block"])
    return out.select(file_col, (F.col("_before") + F.col("_pos") - F.col("_first") + 1)
                      .cast("bigint").alias("line_no"), "line")
