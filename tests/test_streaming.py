"""Streams fed in two waves with a stop and restart equal the batch results."""

import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from worldtone import warehouse as W
from worldtone.operators.bands import band_means
from worldtone.streaming.archive_stream import start_archive_stream
from worldtone.streaming.common import latest_snapshot, run_to_end, snapshot_path
from worldtone.streaming.event_streams import (BINS_SCHEMA, _snapshot_before, start_country_mood_stream, start_tone_range_stream,
                                               summary_from_bins, tone_bin)
from worldtone.streaming.manifest_stream import start_manifest_stream
from tests.compare import same_rows
from tests.records import record


def _waves(df):
    return df.randomSplit([0.5, 0.5], seed=3)


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="worldtone-stream-")


def test_tone_range_stream_restart(spark, sf001, scratch):
    src, ckpt, out = (os.path.join(scratch, x) for x in ("in", "ckpt", "out"))
    for wave in _waves(W.event_lines(spark, sf001)):
        wave.repartition(2).write.mode("append").parquet(src)
        run_to_end(start_tone_range_stream(spark, src, out, ckpt, max_files_per_trigger=1))
    # a restart with no new files must not change the result
    run_to_end(start_tone_range_stream(spark, src, out, ckpt, max_files_per_trigger=1))
    got = latest_snapshot(spark, out).select("country", "lo", "hi", "n").collect()
    ok, a, b = same_rows(got, W.country_tone_range(spark, sf001).collect())
    assert ok, (a, b)


def test_country_mood_stream_restart(spark, sf001, scratch):
    src, ckpt, out, store = (os.path.join(scratch, x) for x in ("in", "ckpt", "out", "store"))
    for wave in _waves(W.event_lines(spark, sf001)):
        wave.repartition(2).write.mode("append").parquet(src)
        run_to_end(start_country_mood_stream(spark, src, store, out, ckpt, max_files_per_trigger=1))
    got = latest_snapshot(spark, out).select("band", "country", "n", "tone", "impact").collect()
    ok, a, b = same_rows(got, W.country_mood(spark, sf001).collect(), digits=8)
    assert ok, (a, b)


def test_summary_reads_only_rows_at_cut_offs(spark):
    obs = spark.range(4000).select(F.when(F.col("id") % 3 == 0, "B").otherwise("").alias("country"),
                                   ((F.col("id") * 7919 % 4001) / 20 - 100).alias("tone"), F.col("id").cast("double").alias("impact"))
    rows = obs.groupBy("country", "tone").agg(F.count("*").alias("n"), F.sum("tone").alias("tone_sum"), F.sum("impact").alias("impact_sum")).withColumn("bin", tone_bin())
    bins = rows.groupBy("country", "bin").agg(*[F.sum(c).alias(c) for c in ("n", "tone_sum", "impact_sum")], F.min("tone").alias("lo"), F.max("tone").alias("hi"))
    needed = rows.where("bin < -85 or bin > 85")  # the cut-offs lie near -90 and 90
    columns = ["band", "country", "n", "tone", "impact"]
    ok, a, b = same_rows(summary_from_bins(bins, needed).select(*columns).collect(), band_means(obs).select(*columns).collect(), digits=8)
    assert ok, (a, b)


def test_a_batch_opens_only_the_last_table_of_bins(spark, scratch):
    assert _snapshot_before(spark, scratch, 0) is None
    for batch in (0, 1, 2):
        bins = spark.createDataFrame([("US", 1, batch + 1, 1.5, 2.0, 1.5, 1.5)], BINS_SCHEMA)
        bins.write.parquet(snapshot_path(scratch, batch))
    last = _snapshot_before(spark, scratch, 3)
    assert {file.split("/")[-2] for file in last.inputFiles()} == {"batch_id=2"}
    assert last.first()["n"] == 3 and last.columns == bins.columns
    assert _snapshot_before(spark, scratch, 9).collect() == last.collect()  # batches between them left no table
    assert _snapshot_before(spark, scratch, 0) is None


def test_manifest_stream_emits_each_line_once(spark, sf001, scratch):
    src, ckpt, out = (os.path.join(scratch, x) for x in ("in", "ckpt", "out"))
    for wave in _waves(W.feed_manifest(spark, sf001)):
        wave.write.mode("append").parquet(src)
        run_to_end(start_manifest_stream(spark, src, out, ckpt))
    run_to_end(start_manifest_stream(spark, src, out, ckpt))
    got = spark.read.parquet(out).select("line_no", "url").collect()
    assert sorted(got) == sorted(W.manifest_filter(spark, sf001).collect())


def test_archive_stream_takes_small_archives_together(spark, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    for i in range(5):  # made-up archives
        with zipfile.ZipFile(f"{src}/{i}.export.CSV.zip", "w") as archive:
            archive.writestr(f"{i}.export.CSV", "header\n" + record(cc=None, event_id=str(i)) + "\n")
    manifest = spark.createDataFrame([(i, f"1 x http://feed.example/{i}.export.CSV.zip") for i in range(5)], "line_no bigint, line string")
    places = spark.createDataFrame([(1, 1.0, 1.0, "AA"), (2, 3.0, 3.0, "BB")], "place_id bigint, lat double, lon double, country_code string")
    for name, limit, n_batches in (("together", {}, 1), ("apart", {"max_bytes_per_trigger": 1}, 5)):
        out = os.path.join(scratch, name)
        run_to_end(start_archive_stream(spark, src, manifest, places, out, f"{out}-ckpt", **limit))
        rows = spark.read.parquet(f"{out}/records")
        assert sorted(r.archive for r in rows.collect()) == [f"{i}.export.CSV.zip" for i in range(5)]
        assert rows.select("batch_id").distinct().count() == n_batches
