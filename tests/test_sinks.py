import json
import math
import os
import tempfile

from pyspark.sql import functions as F

from worldtone.functions.text import split_fields
from worldtone.sinks.csv import read_bucket_csv, write_bucket_csv
from worldtone.sinks.geojson import read_layer_summary, write_layers
from worldtone.sinks.text import write_event_tsv, write_summary_text, write_url_list
from worldtone.sources.summary import read_summary_lines, read_summary_text
from worldtone.sources.text_lines import numbered_lines


def _tmp():
    return tempfile.mkdtemp(prefix="worldtone-test-")


def test_summary_text_round_trip(spark):
    rows = [("avg", "", -2.2, 15.63), ("avg", "US", 1.0, 3.17e69), ("best5", "NA", 66.5, math.inf),
            ("worst5", "FR", -1e-4, 1e7)]
    df = spark.createDataFrame(rows, "band string, country string, tone double, impact double")
    out = os.path.join(_tmp(), "text")
    write_summary_text(df, out)
    lines = {(r.band, r.line) for r in read_summary_lines(spark, out).collect()}
    assert ("avg", "(,-2.2,15.63)") in lines and ("avg", "(US,1.0,3.17E69)") in lines
    assert ("best5", "(NA,66.5,Infinity)") in lines and ("worst5", "(FR,-1.0E-4,1.0E7)") in lines
    back = sorted(tuple(r) for r in read_summary_text(spark, out).collect())
    assert back == sorted(rows)


def test_bucket_csv_round_trip(spark):
    rows = [("avg", 1, "US", 2.5), ("avg", 1, "FR", math.inf), ("best5", 3, "NA", 1.0)]
    df = spark.createDataFrame(rows, "band string, bucket int, country string, value double")
    out = os.path.join(_tmp(), "csv")
    write_bucket_csv(df, out)
    assert sorted(tuple(r) for r in read_bucket_csv(spark, out).collect()) == sorted(rows)
    header = open([os.path.join(dp, f) for dp, _, fs in os.walk(out) for f in fs if f.endswith(".csv")][0]).readline()
    assert header.strip() == "CODE_COUNTRY,VAL"


def test_geojson_layers_are_valid_documents(spark):
    geo_a = '{"type":"Polygon","coordinates":[[[0,0],[1,0],[1,1],[0,0]]]}'
    geo_b = '{"type":"MultiPolygon","coordinates":[[[[0,0],[2,0],[2,2],[0,0]]]]}'
    rows = [("absolute", "avg", 1, "USA", 2.0, geo_a), ("absolute", "avg", 1, "FRA", 3.0, geo_b),
            ("relative", "best5", 0, "USA", 1.0, geo_a)]
    df = spark.createDataFrame(rows, "kind string, band string, bucket int, alpha3 string, value double, geometry string")
    out = os.path.join(_tmp(), "layers")
    write_layers(df, out, ["kind", "band", "bucket"], props=["value"])
    docs = [os.path.join(dp, f) for dp, _, fs in os.walk(out) for f in fs if f.startswith("part-")]
    parsed = [json.loads(open(d).read()) for d in docs if os.path.getsize(d)]
    assert len(parsed) == 2
    for doc in parsed:
        assert doc["type"] == "FeatureCollection"
        for feat in doc["features"]:
            assert feat["geometry"] == json.loads(geo_a if feat["id"] == "USA" else geo_b)
    summary = {(r.kind, r.band, r.bucket): (r.n_features, r.ids) for r in read_layer_summary(spark, out).collect()}
    assert summary == {("absolute", "avg", 1): (2, ["FRA", "USA"]), ("relative", "best5", 0): (1, ["USA"])}


def test_event_tsv_keeps_columns(spark):
    lines = ["a\t\tb\t", "\t\t", "x"]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    nulled = df.select(F.transform(split_fields("line"), lambda x: F.when(x != "", x)).alias("fields"))
    out = os.path.join(_tmp(), "tsv")
    write_event_tsv(nulled, out)
    assert any(f.endswith(".gz") for f in os.listdir(out))
    assert sorted(r.value for r in spark.read.text(out).collect()) == sorted(lines)


def test_url_list_and_numbered_lines(spark):
    urls = spark.createDataFrame([(3, "u3"), (1, "u1"), (2, "u2")], "line_no bigint, url string")
    out = os.path.join(_tmp(), "urls")
    write_url_list(urls, out)
    assert [(r.line_no, r.line) for r in numbered_lines(spark, out).orderBy("line_no").collect()] == \
        [(1, "u1"), (2, "u2"), (3, "u3")]
    path = os.path.join(_tmp(), "m.txt")
    with open(path, "wb") as fh:
        fh.write(b"a b c\r\n\nlast")
    assert [(r.line_no, r.line) for r in numbered_lines(spark, path).orderBy("line_no").collect()] == \
        [(1, "a b c"), (2, ""), (3, "last")]
