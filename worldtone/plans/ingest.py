"""Ingest: from the feed manifest and zipped archives to enriched event records.

1. export URLs are selected from the manifest (a URL listed twice counts once);
2. archives whose file name matches a selected URL are opened in tasks;
3. each member loses its first line; records with under 61 fields are dropped and
   only fields 0-60 are kept;
4. the three (lat, lon) pairs take the code of their exact nearest place, and
   the codes are appended as fields 61-63.

Archives that are listed but missing, or cannot be opened, are reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import TAB, double_field, field, split_fields, url_basename
from ..operators.geocode import geocode_records
from ..operators.joins import join_checked, materialize
from ..operators.manifest import manifest_filter, manifest_head, selected_names
from ..operators.members import skip_first_lines
from ..sinks.text import write_event_tsv
from ..sources.archives import archive_rows
from ..sources.events import RAW_FIELDS, ROLES

RECORD_KEYS = ["archive", "member", "line_no"]


def selected_archives(manifest: DataFrame, archives: DataFrame) -> DataFrame:
    """Stored archives whose file name matches a selected export URL."""
    names = selected_names(manifest_filter(manifest))
    listed = archives.withColumn("archive", F.substring_index("path", "/", -1))
    return join_checked(listed, names, ["archive"], "left_semi").drop("archive")


def missing_archives(manifest: DataFrame, archives: DataFrame) -> DataFrame:
    """Selected archive names with no stored archive."""
    names = selected_names(manifest_filter(manifest))
    stored = archives.select(F.substring_index("path", "/", -1).alias("archive"))
    return names.join(stored, "archive", "left_anti")


def raw_records(lines: DataFrame, skip_lines: int = 1) -> DataFrame:
    """Member lines as records with at least 61 fields (fields 0-60 kept)."""
    rec = skip_first_lines(lines, skip_lines).select(*RECORD_KEYS, split_fields("line").alias("fields"))
    return (rec.filter(F.size("fields") >= RAW_FIELDS)
            .select(*RECORD_KEYS, F.slice("fields", 1, RAW_FIELDS).alias("fields")))


def enrich_records(records: DataFrame, places: DataFrame) -> DataFrame:
    """Append the three nearest-place codes to each record's 61 fields, as one line."""
    coords = []
    for role, la, lo, _ in ROLES:
        coords += [double_field(field("fields", la)).alias(f"{role}_lat"),
                   double_field(field("fields", lo)).alias(f"{role}_lon")]
    rec = records.select(*RECORD_KEYS, "fields", *coords)
    coded = geocode_records(rec, places)
    full = F.concat(F.col("fields"), F.array("actor1_cc", "actor2_cc", "action_cc"))
    return coded.select(*RECORD_KEYS, F.array_join(full, TAB, "").alias("line"))


def first_archives(manifest: DataFrame, most: int) -> DataFrame:
    """``manifest`` up to the line of its ``most``-th export URL; repeated URLs count each time."""
    last = manifest_head(manifest_filter(manifest).select("line_no"), most).agg(F.max("line_no")).first()[0]
    return manifest.limit(0) if last is None else manifest.filter(F.col("line_no") <= last)


def ingest_events(manifest: DataFrame, archives: DataFrame, places: DataFrame,
                  skip_lines: int = 1) -> DataFrame:
    """(archive, member, line_no, line) of every enriched record."""
    rows = archive_rows(selected_archives(manifest, archives))
    rows = materialize(rows)
    lines = rows.filter(F.col("error").isNull()).select(*RECORD_KEYS, "line")
    return enrich_records(raw_records(lines, skip_lines), places)


def reconcile_archives(manifest: DataFrame, archives: DataFrame, skip_lines: int = 1) -> DataFrame:
    """What became of every listed archive and of its lines.

    One row per archive name: ``status`` ('missing', 'unreadable' or 'ok'), ``n_lines`` and
    their split into ``n_skipped`` (first of a member), ``n_short`` (too few fields) and ``n_kept``.
    """
    names = selected_names(manifest_filter(manifest))
    stored = archives.groupBy(url_basename("path").alias("archive")).agg(F.count(F.lit(1)).alias("n_stored"))
    first, short = F.col("line_no") <= skip_lines, F.size(split_fields("line")) < RAW_FIELDS
    lines = archive_rows(selected_archives(manifest, archives)).groupBy("archive").agg(
        F.count(F.when(F.col("member").isNull(), F.lit(1))).alias("n_unreadable"),
        F.count("line_no").alias("n_lines"), F.count(F.when(first, F.lit(1))).alias("n_skipped"),
        F.count(F.when(~first & short, F.lit(1))).alias("n_short"))
    status = (F.when(F.col("n_stored").isNull(), F.lit("missing"))
              .when(F.col("n_unreadable") == F.col("n_stored"), F.lit("unreadable")).otherwise(F.lit("ok")))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_lines", "n_skipped", "n_short")]
    return (names.join(stored, "archive", "left").join(lines, "archive", "left")
            .select("archive", status.alias("status"), *counts)
            .withColumn("n_kept", F.col("n_lines") - F.col("n_skipped") - F.col("n_short")))


def run_ingest(spark: SparkSession, manifest_path: str, archives_path: str, places_path: str,
               output_path: str, skip_lines: int = 1, max_archives: int | None = None) -> dict[str, str]:
    """Job entry point.

    ``manifest_path``: a Parquet table (line_no, line) or a text file; ``archives_path``:
    a folder of ZIP files or a Parquet table (path, content); ``places_path``: Parquet
    gazetteer; ``max_archives``: only the first so many export URLs. Writes ``records`` (Parquet), ``tsv`` (gzip text), ``report`` (missing
    and unreadable archives).
    """
    from ..sources.text_lines import numbered_lines
    out = output_path.rstrip("/")
    if manifest_path.endswith(".parquet"):
        manifest = spark.read.parquet(manifest_path).select("line_no", "line")
    else:
        manifest = numbered_lines(spark, manifest_path).select("line_no", "line")
    if max_archives is not None:
        manifest = first_archives(manifest, max_archives)
    if archives_path.endswith(".parquet"):
        archives = spark.read.parquet(archives_path).select("path", "content")
    else:
        archives = spark.read.format("binaryFile").load(archives_path).select("path", "content")
    places = spark.read.parquet(places_path)
    rows = archive_rows(selected_archives(manifest, archives))
    rows.write.mode("overwrite").parquet(f"{out}/extracted")
    rows = spark.read.parquet(f"{out}/extracted")
    lines = rows.filter(F.col("error").isNull()).select(*RECORD_KEYS, "line")
    records = enrich_records(raw_records(lines, skip_lines), places)
    records.write.mode("overwrite").parquet(f"{out}/records")
    written = spark.read.parquet(f"{out}/records")
    write_event_tsv(written.select(split_fields("line").alias("fields")), f"{out}/tsv")
    report = (rows.filter(F.col("error").isNotNull()).select("archive", "member", "error")
              .unionByName(missing_archives(manifest, archives)
                           .select("archive", F.lit(None).cast("string").alias("member"),
                                   F.lit("listed but missing").alias("error"))))
    report.write.mode("overwrite").parquet(f"{out}/report")
    return {"records": f"{out}/records", "tsv": f"{out}/tsv", "report": f"{out}/report"}
