"""Band summaries stored as tuple text, one folder per band: lines ``(CC,tone,impact)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_TUPLE = "^\\(([^,]*),([^,]*),(.*)\\)\\z"


def parse_summary_lines(lines: DataFrame, band_col: str = "band", text_col: str = "value") -> DataFrame:
    """(band, country, tone, impact); the country may be '' and numbers may be Infinity."""
    return lines.select(
        band_col,
        F.regexp_extract(text_col, _TUPLE, 1).alias("country"),
        F.regexp_extract(text_col, _TUPLE, 2).try_cast("double").alias("tone"),
        F.regexp_extract(text_col, _TUPLE, 3).try_cast("double").alias("impact"))


def read_summary_text(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``<folder>/<band>/part-*`` text, every line included; the band is the folder name."""
    raw = (spark.read.text(f"{folder.rstrip('/')}/*/")
           .select(F.regexp_extract(F.col("_metadata.file_path"), "/([^/]+)/[^/]+\\z", 1).alias("band"),
                   "value"))
    return parse_summary_lines(raw)


def read_summary_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(band, line) of the stored tuple text, for inspecting what was written."""
    return (spark.read.text(f"{folder.rstrip('/')}/*/")
            .select(F.regexp_extract(F.col("_metadata.file_path"), "/([^/]+)/[^/]+\\z", 1).alias("band"),
                    F.col("value").alias("line")))
