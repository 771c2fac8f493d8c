"""From raw documents to training shards, stage by stage.

Each stage takes (spark, documents so far, folder of tables) and returns a DataFrame. All stages but the
last keep the columns of ``documents``, whatever other columns there are. Decisions hold for rows, by a hash
of id and text: a text that shares its id with a rejected one stays, and rows without an id are judged like
all others. ``run`` writes each result under
the session's checkpoint folder and hands it to the next stage, so a lost executor never costs more than
one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from worldtone.llm import decontamination, language, mixing, near_duplicates, sharding
from worldtone.llm.queries import MIX_REPEATS, MIX_SHARE, SHARDS, SOURCE_WEIGHTS
from worldtone.llm.tables import drop_ids, drop_repeated_rows, sized, staged, table, unused_name


def row_key() -> Column:
    """The same for repeated rows only."""
    return F.xxhash64("doc_id", "text")


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with the key of each row as its ``doc_id``, as the operators are to judge rows."""
    return docs.withColumn("doc_id", row_key())


def drop_rows(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rows whose key is among the ``doc_id`` of ``rejected``."""
    key = unused_name(docs, "row_key")
    return drop_ids(docs.withColumn(key, row_key()), staged(rejected.select(F.col("doc_id").alias(key)), "rejected"), key).select(*docs.columns)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no known language: null texts and texts without letters, also if no document has a label."""
    model = language.fit_languages(docs)
    if not model[0]:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return drop_rows(docs, language.identify(keyed(docs), model).where("lang_pred = 'und'"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class, once if its row is repeated."""
    classes = near_duplicates.near_duplicate_classes(keyed(docs))
    kept = drop_rows(docs, classes.where("doc_id != class_id"))
    key = unused_name(docs, "row_key")
    return drop_repeated_rows(kept.withColumn(key, row_key()), key).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_rows(docs, decontamination.find_leaks(keyed(docs), table(spark, sf_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources to their target shares: a document comes once for each pass that takes any of it."""
    mix = mixing.mix_sources(keyed(docs), SOURCE_WEIGHTS, MIX_SHARE, MIX_REPEATS)
    key, last, number = (unused_name(docs, name) for name in ("mixed_id", "last_pass", "pass"))
    passes = staged(mix.where("taken > 0").groupBy(F.col("doc_id").alias(key)).agg(F.max("pass").alias(last)), "passes")
    taken = docs.withColumn(key, row_key()).join(sized(passes), key)
    return taken.withColumn(number, F.explode(F.sequence(F.lit(0), F.col(last)))).select(*docs.columns)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in a shard; a repeated document stays in its shard, in slots of its own."""
    return sharding.shard_records(docs, [1.0] * SHARDS)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
