"""Upserting enriched records into an event store keyed by event id.

The store is split into parts by event id. A merge reads only the parts that its lines
touch, writes them anew into a folder of its own, and then lists, for the next version,
the folder of every part in ``<store>_versions``. A version counts once it is listed, which
happens last, so what an interrupted merge left behind is never read.
Ineligible lines (no 64-bit integer id or no 14-digit DATEADDED) are appended to
a quarantine folder tagged with the same version, unless it holds them already.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import materialize
from ..operators.store import STORE_COLUMNS, merge_events, store_candidates

STORE_SCHEMA = "event_id bigint, date_added bigint, line string"
VERSION_SCHEMA = "version int, part int, folder string"
#: Runs of 2**17 ids share one of 1024 parts. The feed's ids ascend, so news of one day touch few parts.
ID_BITS, PARTS = 17, 1024


def part_of(event_id: str = "event_id") -> Column:
    """The part of the store that holds an event."""
    return F.shiftright(event_id, ID_BITS).bitwiseAND(F.lit(PARTS - 1)).cast("int")


def _read(spark: SparkSession, paths: str | list[str], schema: str) -> DataFrame:
    """Parquet folders, or an empty table where there are none yet."""
    try:
        return spark.read.schema(schema).parquet(*([paths] if isinstance(paths, str) else paths))
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND" or not isinstance(paths, str):
            raise
    return spark.createDataFrame([], schema)


def latest_parts(spark: SparkSession, store_path: str) -> tuple[dict[int, str], int]:
    """The folder of every part in the newest version, and that version (nothing and 0 before the first merge)."""
    versions = _read(spark, f"{store_path.rstrip('/')}_versions", VERSION_SCHEMA)
    version = versions.agg(F.max("version")).first()[0]
    listed = versions.filter(F.col("version") == version).collect() if version else []  # up to PARTS rows
    return {row["part"]: row["folder"] for row in listed}, version or 0


def read_parts(spark: SparkSession, store_path: str, parts: dict[int, str]) -> DataFrame:
    """The events of some parts."""
    paths = [f"{store_path.rstrip('/')}/{folder}/part={part}" for part, folder in sorted(parts.items())]
    return _read(spark, paths, STORE_SCHEMA) if paths else spark.createDataFrame([], STORE_SCHEMA)


def read_store(spark: SparkSession, store_path: str) -> DataFrame:
    """All events of the newest version; the store's folders also hold older ones."""
    return read_parts(spark, store_path, latest_parts(spark, store_path)[0])


def written_parts(spark: SparkSession, store_path: str, folder: str) -> set[int]:
    """The parts that a merge wrote into its folder, by the names of their files."""
    files = _read(spark, f"{store_path.rstrip('/')}/{folder}", STORE_SCHEMA).inputFiles()
    return {int(file.split("/")[-2].removeprefix("part=")) for file in files}


def merge_into_store(spark: SparkSession, lines: DataFrame, store_path: str,
                     quarantine_path: str) -> DataFrame:
    """Merge ``lines`` (with a ``line`` column) and return all events of the new version as written."""
    parts, version = latest_parts(spark, store_path)
    parsed = materialize(store_candidates(lines), "parsed_lines")
    stored = None
    if parts:  # what the store holds of the lines' parts is merged with them
        touched = {row["part"] for row in parsed.filter("eligible").select(part_of().alias("part")).distinct().collect()}
        stored = read_parts(spark, store_path, {part: folder for part, folder in parts.items() if part in touched})
    events, quarantine = merge_events(stored, parsed, parsed=True)
    folder = f"merge-{uuid.uuid4().hex}"
    (events.withColumn("part", part_of()).hint("rebalance", F.col("part"))
     .write.partitionBy("part").parquet(f"{store_path.rstrip('/')}/{folder}"))
    parts |= dict.fromkeys(written_parts(spark, store_path, folder), folder)
    known = _read(spark, quarantine_path, "line string")
    quarantine = quarantine.join(known, quarantine["line"].eqNullSafe(known["line"]), "left_anti")
    (quarantine.withColumn("version", F.lit(version + 1)).write.mode("append").partitionBy("version")
     .parquet(quarantine_path))
    if parts:
        rows = [(version + 1, part, name) for part, name in parts.items()]
        (spark.createDataFrame(rows, VERSION_SCHEMA).coalesce(1)  # one file, so that a version is listed whole or not at all
         .write.mode("append").parquet(f"{store_path.rstrip('/')}_versions"))
    return read_parts(spark, store_path, parts).select(*STORE_COLUMNS)
