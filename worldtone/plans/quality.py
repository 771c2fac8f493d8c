"""The job that splits enriched records into clean and quarantined ones."""

from __future__ import annotations

from pyspark.sql import SparkSession

from ..operators.validation import quarantine_split


def run_quarantine(spark: SparkSession, input_path: str, output_path: str) -> dict[str, str]:
    """Write ``clean`` (valid rows unchanged) and ``quarantine`` (invalid rows and reason)."""
    out = output_path.rstrip("/")
    lines = spark.read.parquet(input_path).select("file", "line_no", "line")
    clean, bad = quarantine_split(lines)
    clean.write.mode("overwrite").parquet(f"{out}/clean")
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    return {"clean": f"{out}/clean", "quarantine": f"{out}/quarantine"}
