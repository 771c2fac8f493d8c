"""Hotspots against a comparison of all events, and fair tones against one dense system of equations."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.records import latest_valid, number
from worldtone import warehouse as W
from worldtone.operators.fair_mood import fair_tones
from worldtone.operators.hotspots import hotspots

EVENTS = "event_id long, lat double, lon double, tone double, impact double"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def brute_force(events):
    """(lowest id, n, mean lat, lon, tone, impact) per hotspot, from all pairs of events."""
    at = np.array([e[1:3] for e in events]).reshape(-1, 2)
    near = [np.flatnonzero(np.sqrt((at[:, 0] - a) ** 2 + (at[:, 1] - b) ** 2) <= 0.5) for a, b in at]
    dense = {i for i, found in enumerate(near) if len(found) >= 3 and len(found) * 1000 >= len(events)}
    while dense:
        reached, queue = set(), [dense.pop()]
        while queue:
            i = queue.pop()
            reached.add(i)
            new = dense.intersection(near[i].tolist())
            dense -= new
            queue += new
        rows = np.array([events[i][1:] for i in reached])
        yield min(events[i][0] for i in reached), len(reached), *rows.mean(axis=0)


def check(got, want):
    want = {row[0]: row[1:] for row in want}
    assert {r.hotspot for r in got} == set(want)
    for r in got:
        assert tuple(r)[1:] == pytest.approx(want[r.hotspot], rel=1e-9, abs=1e-9)


def test_hotspots_equal_a_comparison_of_all_events(spark, folder):
    events = [(i, number(f[56]), number(f[57]), number(f[34])) for i, f in latest_valid(folder)]
    events = [e for e in events if math.isfinite(e[1]) and math.isfinite(e[2])]
    got = W.news_hotspots(spark, folder).drop("impact").collect()
    check(got, brute_force(events))
    assert got


@pytest.mark.parametrize("few_pairs", [0, 5_000_000])
def test_boxes_are_split_down_to_single_points(spark, few_pairs):
    rng = np.random.default_rng(3)
    points = [*rng.normal(0, 0.6, (900, 2)), *rng.uniform(-8, 8, (500, 2)), *[(5.0, 5.0)] * 3, *[(5.5, 5.0)] * 3, *[(6.0, 5.0 + 1e-12)] * 3,
              (-0.0, 20.0), (0.0, 20.5), (0.25, 20.25), (1e13, 1.0), (1e13, 1.0), (1e13, 1.0)]
    events = [(i, float(a), float(b), float(i % 7), float(i % 5)) for i, (a, b) in enumerate(points)]
    want = [row for row in brute_force(events) if row[2] < 1e12]  # what lies beyond is no place
    check(hotspots(spark.createDataFrame(events, EVENTS), few_pairs).collect(), want)
    assert len(want) > 3


def test_no_events_have_no_hotspots(spark):
    assert hotspots(spark.createDataFrame([], EVENTS)).collect() == []


def dense_solution(events):
    """country: fair tone, from one equation for every country, kind and source."""
    names = sorted({(k, e[k]) for e in events for k in range(3)})
    at = {name: i for i, name in enumerate(names, 1)}
    x = np.zeros((len(events), len(at) + 1))
    x[:, 0] = 1
    for row, e in enumerate(events):
        x[row, [at[k, e[k]] for k in range(3)]] = 1
    effects = np.linalg.solve(x.T @ x + np.diag([0.0] + [1.0] * len(at)), x.T @ np.array([e[3] for e in events]))
    return {value: effects[0] + effects[i] for (k, value), i in at.items() if k == 0}


def test_fair_tones_equal_one_dense_system(spark, folder):
    def host(url):
        rest = url.partition("://")[2]
        return min((rest.partition(mark)[0] for mark in "/?#"), key=len).lower()

    events = [(f[63], f[26], host(f[60]), number(f[34])) for _, f in latest_valid(folder)]
    want = dense_solution(events)
    got = {r.country: r for r in W.fair_country_mood(spark, folder).collect()}
    assert set(got) == set(want)
    for country, fair in want.items():
        tones = [e[3] for e in events if e[0] == country]
        assert got[country].fair_tone == pytest.approx(fair, rel=1e-6, abs=1e-9)
        assert (got[country].n, got[country].tone) == (len(tones), pytest.approx(np.mean(tones), abs=1e-9))


def test_a_harsh_outlet_does_not_count_against_a_country(spark):
    # Made-up tones: both countries are the same, but one is mostly covered by an outlet 10 points harsher.
    rows = [("AA", "1", "mild", 2.0)] * 90 + [("AA", "1", "harsh", -8.0)] * 10 + [("BB", "1", "mild", 2.0)] * 10 + [("BB", "1", "harsh", -8.0)] * 90
    fair = {r.country: r for r in fair_tones(spark.createDataFrame(rows, "country string, kind string, source string, tone double")).collect()}
    assert fair["AA"].tone - fair["BB"].tone == pytest.approx(8)
    assert abs(fair["AA"].fair_tone - fair["BB"].fair_tone) < 0.5
    assert fair_tones(spark.createDataFrame([], "country string, kind string, source string, tone double")).collect() == []
