"""The daily band summary against a full recomputation by the plain band summary, day by day."""

from __future__ import annotations

import datetime
import random

from tests.compare import same_rows
from tests.records import record
from worldtone.plans.country_mood import country_mood
from worldtone.plans.mood_refresh import refresh_mood


def result(df):
    return [tuple(r) for r in df.select("day", "band", "country", "n", "tone", "impact").collect()]


def test_whole_table_at_once_ends_like_the_event_store(spark, sf001):
    from worldtone import warehouse as W
    rows = W.country_mood_refresh(spark, sf001)
    last = rows.agg({"day": "max"}).first()[0]
    store = W.enriched_events_merge(spark, sf001)
    dated = store.filter("try_cast(concat_ws('-', substring(date_added, 1, 4), substring(date_added, 5, 2), substring(date_added, 7, 2)) as date) is not null")
    want = [tuple(r) for r in country_mood(dated.select("line")).collect()]
    got = [(r.band, r.country, r.n, r.tone, r.impact) for r in rows.filter(rows.day == last).collect()]
    same, left, right = same_rows(got, want)
    assert same, (left, right)


def test_observations_are_not_stored_again_for_each_day(spark, monkeypatch):
    from worldtone.plans import mood_refresh as plan
    stored, materialize = [], plan.materialize

    def counted(df, label="stage"):
        table = materialize(df, label)
        stored.append(table.count())
        return table

    monkeypatch.setattr(plan, "materialize", counted)
    days = [datetime.date(2026, 3, d) for d in range(1, 21)]
    rows = [(days[0], "FR", float(k), 1.0, 1) for k in range(50)] + [(days[10], "FR", 49.0, 1.0, -1)]
    changes = spark.createDataFrame(rows, "day date, country string, tone double, impact double, n bigint")
    got = {(r.day, r.band): r.n for r in plan.summaries_from(changes, days).collect()}
    assert all(sum(n for (d, _), n in got.items() if d == day) == (50 if day < days[10] else 49) for day in days)
    assert max(stored) <= 50
