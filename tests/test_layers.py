import json

from pyspark.sql import functions as F

from worldtone import warehouse as W
from worldtone.operators.layers import parse_features, unparsable_features


def test_features_parse_and_bad_json_is_dropped(spark):
    df = spark.createDataFrame([(1, '{"type":"Feature","id":"USA","properties":{"name":"U","ISO_A3":"USA"},'
                                    '"geometry":{"type":"Polygon","coordinates":[[[0,0],[1,1],[0,0]]]}}'),
                                (2, '{"type":"Feature","id":-99,"properties":{},"geometry":{"type":"Polygon","coordinates":[]}}'),
                                # deliberately broken JSON, made up for the test
                                (3, '{"type":"Feature","id":"GBR","geometry":{"coordinates":[[bad(1)]]}}')],
                               "feature_no int, feature string")
    got = {r.feature_no: r for r in parse_features(df).collect()}
    assert set(got) == {1, 2} and got[2].id == "-99"
    assert json.loads(got[1].geometry) == {"type": "Polygon", "coordinates": [[[0, 0], [1, 1], [0, 0]]]}


def test_absolute_layers_properties(spark, sf001):
    rows = W.absolute_layers(spark, sf001).collect()
    shapes = {r.id for r in W.shape_features(spark, sf001).collect()}
    assert rows
    for r in rows:
        assert r.alpha3 in shapes
        assert r.legend.startswith(r.band + " ")
        assert r.palette == ["OrRd", "YlGn", "PuBu", "RdPu"][r.bucket]
    assert len({(r.band, r.alpha3) for r in rows}) == len(rows)


def test_relative_layers_with_max_keeps_the_top_country(spark, sf001):
    plain = {(r.band, r.alpha3) for r in W.relative_layers(spark, sf001).collect()}
    with_max = W.relative_layers_with_max(spark, sf001)
    extra = {(r.band, r.alpha3) for r in with_max.collect()} - plain
    assert all(r.bucket == 3 for r in with_max.collect() if (r.band, r.alpha3) in extra)
    stops = with_max.filter(F.col("stops").isNotNull()).first().stops
    assert len(stops) == 6 and stops == sorted(stops)


def test_unmapped_codes_are_reported(spark, sf001):
    iso = W.iso_alpha3_join(spark, sf001)
    assert iso.filter(F.col("country") == "XK").filter(F.col("alpha3").isNull()).count() == \
        iso.filter(F.col("country") == "XK").count()
