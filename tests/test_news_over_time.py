"""Answers to hostile acts and percentiles of weeks, against plain restatements over the stored event lines."""

from __future__ import annotations

import datetime
import math

import pytest
from pyspark.sql import functions as F

from tests.records import latest_valid, lines_df, number, record
from worldtone import warehouse as W
from worldtone.plans import tone_percentiles


def date(text):
    try:
        return datetime.datetime.strptime(text, "%Y%m%d").date()
    except ValueError:
        return None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_responses_equal_a_search_of_all_events(spark, folder):
    events = [(i, f[61], f[62], date(f[1]), number(f[30])) for i, f in latest_valid(folder) if f[61] and f[62] and f[61] != f[62] and date(f[1])]
    by_pair: dict[tuple, list] = {}
    for e in events:
        by_pair.setdefault(e[1:3], []).append(e)
    want = set()
    for i, source, target, day, score in events:
        if math.isfinite(score) and score < 0:
            answers = [(e[3], e[0], e[4]) for e in by_pair.get((target, source), []) if 1 <= (e[3] - day).days <= 7]
            when, who, how = min(answers, default=(None,) * 3)
            want.add((i, source, target, day, score, who, when, how if how is not None and math.isfinite(how) else None))
    assert want and {tuple(r) for r in W.conflict_responses(spark, folder).collect()} == want


def test_percentiles_are_within_a_hundredth_of_the_ranks(spark, folder):
    tones: dict[tuple, list[float]] = {}
    for _, f in latest_valid(folder):
        for country in f[61:64]:
            if country and date(f[59][:8]):
                tones.setdefault((country, date(f[59][:8])), []).append(float(f[34]))
    rows = {(r.country, r.day): r for r in W.tone_percentile_bands(spark, folder).collect()}
    assert rows.keys() == tones.keys()
    for (country, day), r in rows.items():
        week = [t for k in range(7) for t in tones.get((country, day - datetime.timedelta(k)), [])]
        assert r.n == len(week) and r.p05 <= r.p50 <= r.p95
        for q, v in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            assert sum(t < v for t in week) <= (q + 0.01) * len(week) and sum(t <= v for t in week) >= (q - 0.01) * len(week)


def test_any_period_comes_from_merged_sketches_of_many_tones(spark):
    """Far more observations than a sketch holds, in a made-up country, over ten days."""
    rows = spark.range(200_000).selectExpr("'XX' as country", "date_add(date'2026-03-01', cast(id % 10 as int)) as day", "cast(id * 7919 % 200000 as double) as tone")
    sketches = rows.groupBy("country", "day").agg(F.count("*").alias("n"), F.kll_sketch_agg_double("tone", F.lit(tone_percentiles.SKETCH_SIZE)).alias("sketch"))
    whole = tone_percentiles.period_percentiles(sketches, "2026-03-01", "2026-03-10").first()
    assert whole.n == 200_000 and all(abs(v / 200_000 - q) < 0.01 for q, v in ((0.05, whole.p05), (0.5, whole.p50), (0.95, whole.p95)))
    assert tone_percentiles.period_percentiles(sketches, "2026-03-02", "2026-03-03").first().n == 40_000


def impact(fields):
    """The impact score by its published formula."""
    try:
        r, m, s, a = (int(fields[i]) if fields[i].lstrip("+-").isdigit() else None for i in (25, 31, 32, 33))
        g = float(fields[30])
    except ValueError:
        return 0.0
    if None in (r, m, s, a) or math.isnan(g):
        return 0.0
    import numpy as np
    with np.errstate(all="ignore"):
        value = float((1.8 * (np.float64(m) / np.float64(a)) ** (1.2 * s)) ** np.float64(g) + 1.0)
    return 0.0 if math.isnan(value) else value


def test_every_zoom_level_equals_a_direct_sum(spark, folder):
    want: dict[tuple, list] = {}
    for _, f in latest_valid(folder):
        lat, lon = number(f[56]), number(f[57])
        if not (-90 <= lat <= 90 and -180 <= lon <= 180):
            continue
        p = math.radians(lat)
        up = math.tan(p) + 1 / math.cos(p)
        for z in range(9):
            x, y = (lon + 180) / 360 * 2 ** z, (1 - math.log(up) / math.pi) / 2 * 2 ** z if up > 0 else math.inf
            tile = (z, *(int(min(max(v, 0), 2 ** z - 1)) for v in (x, y)))
            want.setdefault(tile, []).append((float(f[34]), impact(f)))
    got = {(r.zoom, r.x, r.y): r for r in W.tone_tiles(spark, folder).collect()}
    assert want and got.keys() == want.keys()
    for key, events in want.items():
        tone, score = (sum(v) / len(v) for v in zip(*events))
        assert got[key].n == len(events) and got[key].tone == pytest.approx(tone, rel=1e-9, abs=1e-9) and got[key].impact == pytest.approx(score, rel=1e-9)


def test_poles_and_date_line_are_in_the_outermost_tiles(spark):
    from worldtone.operators.tiles import tile_xy
    points = spark.createDataFrame([(90.0, 180.0), (-90.0, -180.0), (0.0, 0.0), (-89.9999999, 179.9999)], "lat double, lon double")
    assert [tuple(r) for r in points.select(*tile_xy()).collect()] == [(255, 0), (0, 255), (128, 128), (255, 255)]


def test_top_sources_equal_counters(spark, folder):
    import re
    counts: dict[str, dict[str, list[float]]] = {}
    for _, f in latest_valid(folder):
        host = re.match("(?s).*?://([^/?#]*)", f[60])
        for country in {c for c in f[61:64] if c} if host and host[1] else ():
            counts.setdefault(country, {}).setdefault(host[1].lower(), []).append(float(f[34]))
    want = {}
    for country, sources in counts.items():
        every = [t for tones in sources.values() for t in tones]
        for rank, source in enumerate(sorted(sources, key=lambda s: (-len(sources[s]), s))[:10], 1):
            tones = sources[source]
            want[country, rank] = (source, len(tones), len(tones) / len(every), sum(tones) / len(tones), sum(every) / len(every))
    got = {(r.country, r.rank): tuple(r)[2:] for r in W.top_sources(spark, folder).collect()}
    assert want and got.keys() == want.keys()
    assert all(got[k][:2] == want[k][:2] and got[k][2:] == pytest.approx(want[k][2:], rel=1e-9, abs=1e-9) for k in want)


def test_influence_equals_a_dense_solution(spark, folder):
    import numpy as np
    pairs = [(f[5], f[15]) for _, f in latest_valid(folder) if f[5] and f[15] and f[5] != f[15]]
    actors = sorted({a for pair in pairs for a in pair})
    place = {a: k for k, a in enumerate(actors)}
    moves = np.zeros((len(actors), len(actors)))
    for source, target in pairs:
        moves[place[target], place[source]] += 1
    sent, got_events = moves.sum(axis=0), moves.sum(axis=1)
    moves = np.where(sent > 0, moves / np.maximum(sent, 1), 1 / len(actors))
    solution = np.linalg.solve(np.eye(len(actors)) - 0.85 * moves, np.full(len(actors), 0.15 / len(actors)))
    rows = {r.actor: r for r in W.actor_influence(spark, folder).collect()}
    assert sorted(rows) == actors and sum(r.influence for r in rows.values()) == pytest.approx(1)
    for k, actor in enumerate(actors):
        assert (rows[actor].n_from, rows[actor].n_to) == (sent[k], got_events[k]) and rows[actor].influence == pytest.approx(solution[k], rel=2e-5)


def test_shifts_equal_an_exhaustive_search():
    """Short made-up histories: every possible cut is tried."""
    import itertools
    import random

    import numpy as np

    from worldtone.operators.shifts import best_starts
    rng = random.Random(3)
    for _ in range(60):
        days = [[rng.choice([0, 1, 5, 5.5]) for _ in range(rng.randrange(1, 5))] for _ in range(rng.randrange(1, 9))]
        every = [t for day in days for t in day]
        mean = sum(every) / len(every)
        price = 2 * np.var(every) * math.log(len(every))

        def cost(starts):
            parts = [sum(days[a:b], []) for a, b in zip(starts, [*starts[1:], len(days)])]
            return sum(np.var(p) * len(p) + price for p in parts)

        cuts = [[0, *c] for k in range(len(days)) for c in itertools.combinations(range(1, len(days)), k)]
        least = min(map(cost, cuts))
        want = min((c for c in cuts if cost(c) <= least + 1e-9), key=lambda c: (len(c), c))
        off = [[t - mean for t in day] for day in days]
        assert best_starts(np.array([len(d) for d in days], float), np.array([sum(d) for d in off]), np.array([sum(t * t for t in d) for d in off])) == want


def test_planted_shift_is_found(spark):
    lines = [record(event_id=str(100 * day + i), tone=str((2 if day < 8 else -3) + i / 10), cc=("", "", "US"), date_added=f"202603{day:02}000000") for day in range(1, 15) for i in range(5)]
    from worldtone.operators.shifts import mood_shifts
    rows = sorted(mood_shifts(lines_df(spark, lines)).collect())
    assert [(r.start_day.day, r.end_day.day, r.n) for r in rows] == [(1, 7, 35), (8, 14, 35)]
    assert rows[0].change is None and rows[1].change == pytest.approx(-5)
