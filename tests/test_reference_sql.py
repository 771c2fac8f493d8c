"""Spark results equal the reference SQL run by DuckDB over the same tables."""

import pytest

from worldtone import warehouse as W
from worldtone.operators.reference_sql import REFERENCE_SQL
from tests.compare import duck, run_sql, same_rows


FUNCTIONS = {"event_projection": "event_projection_rows"}


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_query_equals_reference_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    expected = run_sql(duck(folder), REFERENCE_SQL[name])
    got = getattr(W, FUNCTIONS.get(name, name))(spark, folder).collect()
    ok, extra, missing = same_rows(got, expected)
    assert ok, (name, extra, missing)


@pytest.mark.parametrize("name", ["impact_score", "validation_report", "country_mood", "event_projection",
                                  "enriched_events_merge"])
def test_same_results_without_ansi_mode(spark, sf001, name):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        got = getattr(W, FUNCTIONS.get(name, name))(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    ok, extra, missing = same_rows(got, run_sql(duck(sf001), REFERENCE_SQL[name]))
    assert ok, (name, extra, missing)
