"""Queries without reference SQL checked against direct single-machine restatements."""

import hashlib
import io
import json
import re
import zipfile
from collections import Counter

import duckdb
import numpy as np
import pytest

from worldtone import warehouse as W


class Gazetteer:
    def __init__(self, folder):
        con = duckdb.connect()
        self.rows = con.execute(f"select place_id, lat, lon, country_code from '{folder}/places.parquet'").fetchall()
        self.pid = np.array([r[0] for r in self.rows])
        self.lat = np.array([r[1] for r in self.rows])
        self.lon = np.array([r[2] for r in self.rows])
        self.cache = {}

    def code(self, a, b):
        if (a, b) not in self.cache:
            d = np.sqrt((self.lat - a) ** 2 + (self.lon - b) ** 2)
            c = np.flatnonzero(d == d.min())
            self.cache[(a, b)] = self.rows[c[np.argmin(self.pid[c])]][3]
        return self.cache[(a, b)]


def _num(s):
    try:
        return float(s)
    except ValueError:
        return None


def _records(folder):
    con = duckdb.connect()
    for file, ln, line in con.execute(f"select file, line_no, line from '{folder}/event_lines.parquet'").fetchall():
        yield file, ln, (line[:-1] if line.endswith("\r") else line).split("\t")


@pytest.fixture(scope="module")
def expected(sf001):
    gz = Gazetteer(sf001)
    enrich, audit, points = Counter(), {}, {"actor1": set(), "actor2": set(), "action": set()}
    for file, ln, fs in _records(sf001):
        if len(fs) >= 61:
            codes = []
            for role, (i, j) in zip(points, ((40, 41), (48, 49), (56, 57))):
                a, b = _num(fs[i]), _num(fs[j])
                codes.append(gz.code(a, b) if a is not None and b is not None else "")
                if a is not None and b is not None:
                    points[role].add((a, b))
            enrich[(file, ln, *codes)] += 1
        if len(fs) >= 64:
            a, b = _num(fs[56]), _num(fs[57])
            if a is not None and b is not None:
                n, d = audit.get(fs[63], (0, 0))
                audit[fs[63]] = (n + 1, d + (fs[63] != gz.code(a, b)))
    return {"enrich": enrich, "audit": audit, "points": points}


def test_enrich_countries(spark, sf001, expected):
    assert Counter(tuple(r) for r in W.enrich_countries(spark, sf001).collect()) == expected["enrich"]


def test_geocode_audit(spark, sf001, expected):
    got = {r.stored: (r.n, r.n_disagree) for r in W.geocode_audit(spark, sf001).collect()}
    assert got == expected["audit"]


def test_approx_distinct_points_within_five_percent(spark, sf001, expected):
    got = {r.role: r.points for r in W.approx_distinct_points(spark, sf001).collect()}
    for role, pts in expected["points"].items():
        assert abs(got[role] - len(pts)) <= 0.05 * len(pts)


def test_manifest_checksum_check(spark, sf001):
    con = duckdb.connect()
    arcs = {p.rsplit("/", 1)[-1]: (n, c) for p, n, c in
            con.execute(f"select path, length, content from '{sf001}/event_archives.parquet'").fetchall()}
    exp = {}
    for no, line in con.execute(f"select line_no, line from '{sf001}/feed_manifest.parquet'").fetchall():
        line = line[:-1] if line.endswith("\r") else line
        t = line.split(" ")
        if "export" not in line or len(t) < 3:
            continue
        name = t[2].rsplit("/", 1)[-1]
        if name not in arcs:
            status = "missing"
        elif not t[0].isdigit() or int(t[0]) != arcs[name][0]:
            status = "size_mismatch"
        elif hashlib.md5(arcs[name][1]).hexdigest() != t[1].lower():
            status = "checksum_mismatch"
        else:
            status = "ok"
        exp[no] = (t[2], status)
    got = {r.line_no: (r.url, r.status) for r in W.manifest_checksum_check(spark, sf001).collect()}
    assert got == exp


def test_sinks_read_back_what_the_summary_holds(spark, sf001):
    summary = {(r.band, r.country): (r.tone, r.impact) for r in W.country_mood(spark, sf001).collect()}
    back = {(r.band, r.country): (r.tone, r.impact) for r in W.summary_text_scan(spark, sf001).collect()}
    assert back == summary
    lines = W.summary_text_sink(spark, sf001).collect()
    assert len(lines) == len(summary) and all(r.line.startswith("(") and r.line.endswith(")") for r in lines)
    csv = {(r.band, r.bucket, r.code_country): r.val for r in W.bucket_csv_sink(spark, sf001).collect()}
    sums = {(r.band, r.bucket, r.country): r.value for r in W.bucket_country_sum(spark, sf001).collect()}
    assert csv == sums


def test_geojson_sink_matches_layer_rows(spark, sf001):
    absolute = W.absolute_layers(spark, sf001).collect()
    docs = {(r.kind, r.band, r.bucket): (r.n_features, r.ids) for r in W.geojson_sink(spark, sf001).collect()}
    want = {}
    for r in absolute:
        want.setdefault(("absolute", r.band, r.bucket), []).append(r.alpha3)
    for key, ids in want.items():
        assert docs[key] == (len(ids), sorted(ids))


def test_merged_files_hold_every_line_but_the_first(spark, sf001):
    want = Counter()
    for path, content in duckdb.sql(f"select path, content from '{sf001}/event_archives.parquet'").fetchall():
        try:
            archive = zipfile.ZipFile(io.BytesIO(content))
        except zipfile.BadZipFile:
            continue
        for member in archive.namelist():
            text = archive.read(member).decode("utf-8", "ignore")
            lines = text.removesuffix("\n").split("\n") if text else []
            want.update((path.rsplit("/", 1)[-1], member, k, line.removesuffix("\r")) for k, line in enumerate(lines, 1) if k > 1)
    assert want and Counter(tuple(r) for r in W.merge_files(spark, sf001).collect()) == want


def test_layer_rows_carry_their_countries_shapes(spark, sf001):
    alpha3 = dict(duckdb.sql(f"select alpha2, alpha3 from '{sf001}/country_codes.parquet'").fetchall())
    shapes = {}
    for (text,) in duckdb.sql(f"select feature from '{sf001}/country_shapes.parquet'").fetchall():
        try:
            feature = json.loads(re.sub(r"np\.float64\(([^)]*)\)", r"\1", text))
        except ValueError:
            continue
        shapes[feature["id"]] = (feature["properties"]["name"], feature["geometry"])
    want = {(r.band, alpha3[r.country]): (r.impact, r.tone, *shapes[alpha3[r.country]])
            for r in W.country_mood(spark, sf001).collect() if alpha3.get(r.country) in shapes}
    got = W.layer_join(spark, sf001).collect()
    assert len(got) == len(want) > 0
    for r in got:
        impact, tone, name, geometry = want[r.band, r.alpha3]
        assert (r.value, r.tone) == (pytest.approx(impact), pytest.approx(tone))
        assert (r.name, json.loads(r.geometry)) == (name, geometry)
