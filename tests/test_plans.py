"""Plan checks: the flagship stays JVM-side, needs no window and gathers no per-country lists."""

from worldtone import warehouse as W


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_country_mood_plan(spark, sf001):
    df = W.country_mood(spark, sf001)
    plan = _plan(df)
    for banned in ("BatchEvalPython", "ArrowEvalPython", "Window", "collect_list", "CartesianProduct",
                   "BroadcastNestedLoopJoin"):
        assert banned not in plan, banned
    assert "HashAggregate" in plan


def test_event_scan_reads_only_the_line(spark, sf001):
    from worldtone.operators.observations import observations
    staged = observations(W.event_lines(spark, sf001)).select("country", "tone", "impact")
    plan = _plan(staged)
    assert "ReadSchema: struct<line:string>" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_geocoding_has_no_cross_join(spark, sf001):
    plan = _plan(W.nearest_country(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
