"""Ingesting archives as they arrive in a folder.

The ``binaryFile`` stream lists new ZIP files; each micro-batch runs the batch
ingest (manifest selection, extraction, geocoding) on its archives and writes
records and the unreadable-archive report under ``batch_id=N``, overwriting on
replay. The manifest and gazetteer are static tables read per batch, so an
archive arriving after its manifest line is processed and an unlisted one is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.joins import materialize
from ..plans.ingest import enrich_records, raw_records, selected_archives
from ..sources.archives import archive_rows
from .common import snapshot_path

RECORD_SCHEMA = "archive string, member string, line_no int, line string"
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
#: Zipped bytes in a micro-batch. Each batch has a fixed cost (its archives are matched, unzipped and geocoded in jobs of their own).
BATCH_BYTES = 256 * 1024 * 1024


def start_archive_stream(spark: SparkSession, archive_dir: str, manifest: DataFrame, places: DataFrame,
                         output_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None,
                         skip_lines: int = 1, available_now: bool = True,
                         max_bytes_per_trigger: int = BATCH_BYTES) -> StreamingQuery:
    """Start ingesting ZIP files arriving in ``archive_dir``; returns the running query.

    A micro-batch takes waiting archives up to ``max_bytes_per_trigger`` (at least one), so the number of batches
    grows with the bytes, not with the number of small archives. ``max_files_per_trigger`` limits their number instead.
    """
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("pathGlobFilter", "*.zip"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    arrivals = reader.load(archive_dir).select("path", "content")
    out = output_dir.rstrip("/")

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = materialize(archive_rows(selected_archives(manifest, batch)))
        lines = rows.filter(F.col("error").isNull()).select("archive", "member", "line_no", "line")
        records = enrich_records(raw_records(lines, skip_lines), places)
        records.write.mode("overwrite").parquet(snapshot_path(f"{out}/records", batch_id))
        (rows.filter(F.col("error").isNotNull()).select("archive", "member", "error")
         .write.mode("overwrite").parquet(snapshot_path(f"{out}/report", batch_id)))

    writer = arrivals.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
