"""Every stage from documents to shards, over whole small tables and over odd rows made up for the tests."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from worldtone.llm import decontamination, near_duplicates, tables

WORDS = "the quick brown fox jumps over the lazy dog while seven old wizards drink hot tea near a quiet river and nobody minds them at all"
#: Made up for the tests: nulls, no letters, copies, a repeated row, and columns named like those that stages add.
ODD = [(1, None, "en", "a", 0), (2, "", "en", "a", 0), (3, "123 !", "en", "a", 0), (4, WORDS, "en", "a", 1), (5, WORDS, "en", "b", 2),
       (6, f"{WORDS} indeed", None, None, 3), (7, "ein ganz anderer Text", "de", "b", 4), (7, "ein ganz anderer Text", "de", "b", 4),
       (7, "same id but other words", "en", "b", 5), (None, "no id here at all", "en", None, 6), (8, "long " * 100_000, "en", "b", 7)]
SCHEMA = "doc_id long, text string, lang string, source string, pass long"


@pytest.fixture
def folder(spark, sf001, tmp_path):
    spark.read.parquet(f"{sf001}/benchmark.parquet").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


@pytest.fixture
def odd_rows(spark):
    return spark.createDataFrame(ODD, SCHEMA)


def test_unknown_languages_go(spark, folder, odd_rows):
    kept = corpus_pipeline.identify_language(spark, odd_rows, folder)
    assert kept.columns == odd_rows.columns
    assert Counter(r.doc_id for r in kept.collect()) == {4: 1, 5: 1, 6: 1, 7: 3, None: 1, 8: 1}


def test_unlabelled_documents_stay(spark, folder, odd_rows):
    docs = odd_rows.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.identify_language(spark, docs, folder)
    assert Counter(r.doc_id for r in kept.collect()) == {4: 1, 5: 1, 6: 1, 7: 3, None: 1, 8: 1}


def test_one_document_of_each_class_stays(spark, folder, odd_rows):
    kept = corpus_pipeline.drop_near_duplicates(spark, odd_rows, folder)
    assert kept.columns == odd_rows.columns
    ids = Counter(r.doc_id for r in kept.collect())
    assert sum(ids.pop(k, 0) for k in (4, 5, 6)) == 1 and ids == {1: 1, 2: 1, 3: 1, 7: 2, None: 1, 8: 1}


def test_rows_are_judged_not_ids(spark, folder):
    """Clean texts under the id of a rejected one stay; rows without an id go like all others."""
    item = tables.table(spark, folder, "benchmark").where("length(text) > 100").first().text
    rows = [(1, WORDS, "en", "a", 0), (None, f"{WORDS} indeed", "en", "a", 0), (None, f"so {WORDS}", "en", "a", 0), (2, "987", "en", "a", 0), (2, "clean words here", "en", "a", 0),
            (None, "987 654", "en", "a", 0), (3, f"well {item} yes", "en", "a", 0), (3, "other clean words", "en", "a", 0), (None, f"{item} again", "en", "a", 0), (None, None, "en", "a", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert {r.text for r in docs.collect()} - {r.text for r in corpus_pipeline.identify_language(spark, docs, folder).collect()} == {"987", "987 654", None}
    assert len([r for r in corpus_pipeline.drop_near_duplicates(spark, docs, folder).collect() if WORDS in (r.text or "")]) == 1
    assert {r.text for r in docs.collect()} - {r.text for r in corpus_pipeline.drop_benchmark_leaks(spark, docs, folder).collect()} == {rows[6][1], rows[8][1]}


def test_benchmark_items_go(spark, folder, odd_rows):
    item = tables.table(spark, folder, "benchmark").where("length(text) > 100").first().text
    docs = odd_rows.union(spark.createDataFrame([(9, f"before it {item} and after", "en", "a", 9)], SCHEMA))
    assert sorted(map(str, corpus_pipeline.drop_benchmark_leaks(spark, docs, folder).collect())) == sorted(map(str, odd_rows.collect()))


def test_mix_repeats_whole_rows(spark, folder, odd_rows):
    docs = odd_rows.where("doc_id is null or doc_id != 7")
    mixed = corpus_pipeline.mix_sources(spark, docs, folder).collect()
    assert set(mixed) <= set(docs.collect()) and max(Counter(mixed).values()) == 2
    assert None in {r.doc_id for r in mixed}


def test_no_documents(spark, folder, odd_rows):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, odd_rows.limit(0), folder).count() == 0


def test_all_stages(spark, sf001):
    docs = tables.table(spark, sf001, "documents")
    shards = corpus_pipeline.run(spark, sf001)
    ids = shards.select("doc_id").distinct()
    kept = tables.staged(docs.join(ids, "doc_id", "left_semi"))
    assert 0 < kept.count() < docs.count()
    assert near_duplicates.near_duplicate_classes(kept).where("doc_id != class_id").count() == 0
    assert decontamination.find_leaks(kept, tables.table(spark, sf001, "benchmark")).count() == 0
    slots = [(r.shard, r.slot) for r in shards.collect()]
    assert len(set(slots)) == len(slots)
