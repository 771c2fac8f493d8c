"""Paths taken only on large inputs, forced here with small limits."""

import os
import tempfile

import numpy as np
from pyspark.sql import functions as F

from worldtone.operators.geocode import nearest_places
from worldtone.operators.joins import join_checked
from worldtone.sources.text_lines import numbered_lines


def test_salted_join_equals_broadcast_join(spark):
    # one hot key holds most rows, as a blank country code would
    big = spark.createDataFrame([("" if i % 3 else f"K{i % 7}", i) for i in range(3000)], "k string, v int")
    small = spark.createDataFrame([("", 1.0)] + [(f"K{i}", float(i)) for i in range(7)], "k string, w double")
    salted = join_checked(big, small, ["k"], max_broadcast_rows=0)
    plain = join_checked(big, small, ["k"])
    assert sorted(salted.collect()) == sorted(plain.collect())
    assert "_salt" in salted._jdf.queryExecution().executedPlan().toString()
    left = join_checked(big, small.filter(F.col("k") != ""), ["k"], "left", max_broadcast_rows=0)
    assert left.count() == 3000


def test_nearest_without_broadcast_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    plc = np.vstack([rng.normal([0, 0], 0.1, size=(80, 2)), rng.uniform(-60, 60, size=(40, 2))]).round(3)
    places = spark.createDataFrame([(int(i), float(a), float(b), f"C{i}") for i, (a, b) in enumerate(plc)],
                                   "place_id bigint, lat double, lon double, country_code string")
    pts = rng.uniform(-80, 80, size=(300, 2)).round(2)
    got = {(r.lat, r.lon): r.place_id for r in nearest_places(
        spark.createDataFrame([tuple(map(float, p)) for p in pts], "lat double, lon double"), places,
        max_broadcast_rows=0).collect()}
    for a, b in {tuple(map(float, p)) for p in pts}:
        d = np.sqrt((plc[:, 0] - a) ** 2 + (plc[:, 1] - b) ** 2)
        assert got[(a, b)] == int(np.flatnonzero(d == d.min())[0])


def test_line_numbers_across_many_splits(spark):
    folder = tempfile.mkdtemp(prefix="worldtone-lines-")
    expected = []
    for name, n in (("a.txt", 3000), ("b.txt", 1)):
        lines = [f"{name} line {i} " + "x" * (i % 37) for i in range(1, n + 1)]
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("\r\n".join(lines) + "\n")
        expected += [(name, i + 1, s) for i, s in enumerate(lines)]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = numbered_lines(spark, folder)
        assert df.rdd.getNumPartitions() > 10
        got = sorted((os.path.basename(r.file), r.line_no, r.line) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == sorted(expected)


def test_code_attachment_without_broadcast(spark, sf001):
    from worldtone import warehouse as W
    from worldtone.operators.geocode import attach_codes, nearest_places, role_coordinates
    from worldtone.sources.events import with_fields
    rec = (with_fields(W.event_lines(spark, sf001)).filter(F.size("fields") >= 61)
           .select("file", "line_no", *role_coordinates()))
    pts = rec.select(F.col("action_lat").alias("lat"), F.col("action_lon").alias("lon"))
    lookup = nearest_places(pts, W.places(spark, sf001))
    cols = ["file", "line_no", "actor1_cc", "actor2_cc", "action_cc"]
    wide = attach_codes(rec, lookup, max_broadcast_rows=0).select(*cols).collect()
    small = attach_codes(rec, lookup).select(*cols).collect()
    assert sorted(wide) == sorted(small)


def test_line_numbers_survive_another_split_size(spark, tmp_path):
    (tmp_path / "lines.txt").write_text("".join(f"line {i}\n" for i in range(1, 20001)))
    lines = numbered_lines(spark, str(tmp_path))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
        got = lines.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(got) == 20000 and all(r.line == f"line {r.line_no}" for r in got)
