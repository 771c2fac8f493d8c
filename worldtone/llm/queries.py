"""Results over a folder of Parquet tables (``documents``, ``pages``, ``benchmark``); each takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir
from . import decontamination, fingerprints, language, lines, mixing, near_duplicates, sharding, substrings, toxicity, url_filter, warc, whitening
from .tables import table

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
SHARDS = 24
SOURCE_WEIGHTS, MIX_SHARE, MIX_REPEATS = [3.0, 1.0, 2.0], 1.5, 2


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, read these back, and list each page's record."""
    path = work_dir(spark, "archives")
    warc.write_archives(table(spark, folder, "pages"), path)
    page_id = [F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).try_cast("long") for c in ("record_id", "refers_to")]
    revisit = F.col("record_type") == "revisit"
    return warc.read_chunks(spark, path).where("last").select(
        page_id[0].alias("page_id"), F.when(revisit, F.col("stated_bytes")).otherwise(F.col("bytes_so_far")).alias("payload_bytes"),
        F.when(revisit, F.col("stated_digest")).otherwise(F.col("digest_so_far")).alias("payload_digest"), "record_type", page_id[1].alias("refers_to"))


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the strings of 200 bytes that occur more than once."""
    return substrings.remove_repeats(table(spark, folder, "documents")).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def frequent_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the lines that ten or more documents have."""
    return lines.drop_frequent_lines(table(spark, folder, "documents")).select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold benchmark items, with the items."""
    return decontamination.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page's URL."""
    return url_filter.filter_urls(table(spark, folder, "pages"), URL_RULES)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates.near_duplicate_classes(table(spark, folder, "documents"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, and how alike they are."""
    return fingerprints.fingerprint_edits(table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of the sources takes that is half as large again as the input."""
    mix = mixing.mix_sources(table(spark, folder, "documents"), SOURCE_WEIGHTS, MIX_SHARE, MIX_REPEATS)
    keys = ["doc_id", "source", "size", "source_size", "target", "row_in_source"]
    return mix.groupBy(*keys).agg(F.sum("taken").alias("taken")).select("doc_id", "size", "source_size", "target", "taken")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones."""
    docs = table(spark, folder, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    model = language.fit_languages(docs.where(~held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, and its shard if there were one more."""
    placed = sharding.shard_records(table(spark, folder, "documents"), [1.0] * SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding along the four components of most variance, scaled to variance 1."""
    return whitening.whiten(table(spark, folder, "embeddings").select("vec_id", "embedding"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is, learnt from four fifths of the labelled ones."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    labels = table(spark, folder, "labels").where(~held_out).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    net = toxicity.fit_toxicity(docs.join(labels, "doc_id"))
    score = F.col("toxicity")
    return toxicity.score_toxicity(docs, net).select("doc_id", held_out.alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))
