"""Selecting export URLs from manifest lines as they are appended."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..operators.manifest import manifest_filter
from .common import MANIFEST_SCHEMA


def start_manifest_stream(spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str,
                          max_files_per_trigger: int | None = None, fmt: str = "parquet",
                          available_now: bool = True) -> StreamingQuery:
    """(line_no, url) of every export line, appended once through the exactly-once file sink."""
    reader = spark.readStream.schema(MANIFEST_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    urls = manifest_filter(reader.load(source_dir).select("line_no", "line"))
    writer = (urls.writeStream.format("parquet").outputMode("append")
              .option("path", output_dir).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
