"""Feed manifest: selecting event-archive URLs and checking archives against it.

A manifest line is ``<size> <md5 hex> <url>``. Lines containing ``export``
(case-sensitively, anywhere) name event archives; the URL is the third
space-separated token. Lines with fewer tokens give no URL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import long_field, strip_one_cr, url_basename
from .joins import join_checked

EXPORT_MARK = "export"


def manifest_tokens(manifest: DataFrame, line_col: str = "line") -> DataFrame:
    """Export lines with their space-separated tokens (one trailing \\r removed first)."""
    keys = [c for c in manifest.columns if c != line_col]
    clean = strip_one_cr(line_col)
    return (manifest.select(*keys, clean.alias("_line"))
            .filter(F.col("_line").contains(EXPORT_MARK))
            .select(*keys, F.split(F.col("_line"), " ", -1).alias("tokens")))


def manifest_filter(manifest: DataFrame, line_col: str = "line") -> DataFrame:
    """(line_no, url) of every export line with at least three tokens, repeats kept."""
    keys = [c for c in manifest.columns if c != line_col]
    return (manifest_tokens(manifest, line_col)
            .select(*keys, F.get("tokens", 2).alias("url")).filter(F.col("url").isNotNull()))


def url_names(urls: DataFrame) -> DataFrame:
    """Add the archive file name (text after the last '/') of each URL."""
    return urls.withColumn("name", url_basename("url"))


def manifest_head(urls: DataFrame, n: int = 10, order_col: str = "line_no") -> DataFrame:
    """The first ``n`` URLs in manifest order."""
    return urls.orderBy(order_col).limit(n)


def manifest_count(urls: DataFrame, max_files: int = 100) -> DataFrame:
    """Listed URLs (repeats included) and how many a cap of ``max_files`` admits."""
    return urls.agg(F.count(F.lit(1)).alias("total")).select(
        "total", F.least(F.col("total"), F.lit(max_files).cast("bigint")).alias("selected"))


def selected_names(urls: DataFrame) -> DataFrame:
    """Distinct archive names of the selected URLs (a URL listed twice counts once)."""
    return urls.select(url_basename("url").alias("archive")).distinct()


def checksum_check(manifest: DataFrame, archives: DataFrame, line_col: str = "line") -> DataFrame:
    """Status of every export line: missing, size_mismatch, checksum_mismatch or ok."""
    keys = [c for c in manifest.columns if c != line_col]
    listed = (manifest_tokens(manifest, line_col).filter(F.size("tokens") >= 3)
              .select(*keys, F.get("tokens", 0).alias("size"), F.get("tokens", 1).alias("hash"),
                      F.get("tokens", 2).alias("url"))
              .withColumn("archive", url_basename("url")))
    names = listed.select("archive").distinct()
    # Checksums come first, so that no archive bytes are shuffled.
    facts = (archives.select(url_basename("path").alias("archive"), F.col("length").alias("_length"), F.md5("content").alias("_md5"))
             .join(names, "archive", "left_semi"))
    joined = join_checked(listed, facts, ["archive"], "left")
    size_ok = long_field("size") == F.col("_length")
    status = (F.when(F.col("_length").isNull(), F.lit("missing"))
              .when(~F.coalesce(size_ok, F.lit(False)), F.lit("size_mismatch"))
              .when(F.lower("hash") != F.col("_md5"), F.lit("checksum_mismatch"))
              .otherwise(F.lit("ok")))
    return joined.select(*keys, "url", status.alias("status"))
