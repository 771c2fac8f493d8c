from pyspark.sql import functions as F

from worldtone.operators import buckets


def _summary(spark, tones, band="avg"):
    return spark.createDataFrame([(band, f"C{i}", float(t), float(i + 1)) for i, t in enumerate(tones)],
                                 "band string, country string, tone double, impact double")


def test_absolute_edges(spark):
    df = _summary(spark, [-100, -50, -1e-20, 0, 50, 100, -100.5, 100.5, float("nan")])
    got = {r.country: r.bucket for r in buckets.bucket_absolute(df).collect()}
    assert got == {"C0": 0, "C1": 1, "C2": 1, "C3": 2, "C4": 3, "C5": 3}


def test_blank_country_dropped(spark):
    df = spark.createDataFrame([("avg", "", 1.0, 1.0)], "band string, country string, tone double, impact double")
    assert buckets.bucket_absolute(df).count() == 0


def test_relative_buckets_drop_the_maximum_unless_asked(spark):
    df = _summary(spark, [0, 1, 2, 3, 4])
    got = {r.country: r.bucket for r in buckets.bucket_relative(df).collect()}
    assert got == {"C0": 0, "C1": 1, "C2": 2, "C3": 3}
    with_max = {r.country: r.bucket for r in buckets.bucket_relative(df, include_max=True).collect()}
    assert with_max["C4"] == 3


def test_relative_zero_range(spark):
    df = _summary(spark, [2, 2])
    assert buckets.bucket_relative(df).count() == 0
    assert {r.bucket for r in buckets.bucket_relative(df, include_max=True).collect()} == {3}


def test_edges_and_color_stops(spark):
    df = _summary(spark, [0, 10])
    edges = buckets.relative_edges(df).first().edges
    assert edges == [0.0, 2.5, 5.0, 7.5, 10.0]
    bucketed = spark.createDataFrame([("avg", 0, 1.0), ("avg", 0, 11.0), ("avg", 1, float("inf"))],
                                     "band string, bucket int, impact double")
    stops = {r.bucket: r.stops for r in buckets.color_stops(bucketed).collect()}
    assert stops[0] == [1.0, 3.0, 5.0, 7.0, 9.0, 11.0]
    assert stops[1] is None


def test_threshold_split(spark):
    df = spark.createDataFrame([("A", 1.0), ("B", 1.5), ("C", None), ("D", float("nan")), ("usa", 0.2), ("A", 1.0)],
                               "state string, unemployment double")
    got = sorted((r.state, r.layer) for r in buckets.threshold_split(df).collect())
    assert got == [("A", 2), ("A", 2), ("B", 1), ("usa", 2)]


def test_country_sum_is_numeric(spark):
    df = _summary(spark, [10, 20]).withColumn("country", F.lit("XX"))
    got = buckets.bucket_country_sum(df).first()
    assert got.value == 3.0
