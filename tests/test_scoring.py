import math

import pytest

from worldtone.operators.observations import scored_events, with_mention_weight, event_projection
from tests.records import lines_df, record

# (is_root, goldstein, mentions, sources, articles) -> impact
CASES = [
    (("1", "0", "1", "1", "1"), 2.0),
    (("0", "0", "1", "1", "1"), 2.0),
    (("1", "2", "10", "2", "5"), 91.25868240254214),
    (("1", "2", "5", "1", "0"), math.inf),
    (("1", "-2", "5", "1", "0"), 1.0),
    (("1", "2", "0", "1", "0"), 0.0),
    (("1", "0", "0", "1", "0"), 2.0),
    (("1", "-2", "0", "1", "5"), math.inf),
    (("1", "2", "-5", "1", "5"), 0.0),
    (("1", "10", "100", "50", "1"), math.inf),
    (("1", "2", "1.5", "1", "1"), 0.0),
    (("1", "2", " 1", "1", "1"), 0.0),
    (("x", "2", "1", "1", "1"), 0.0),
    (("1", "-10", "1", "1", "1"), 1.0028007538972583),
    (("1", "-5", "1", "1", "1"), 1.0529221494013445),
    (("1", "-2", "1", "1", "1"), 1.308641975308642),
    (("1", "3", "1", "1", "1"), 6.832000000000001),
    (("1", "3.4", "1", "1", "1"), 8.377793872572752),
    (("+1", "abc", "1", "1", "1"), 0.0),
    (("1", "NaN", "1", "1", "1"), 0.0),
    (("1", "2", "99999999999", "1", "1"), 0.0),
]


def test_impact_score_cases(spark):
    lines = [record(is_root=r, gold=g, mentions=m, sources=s, articles=a)
             for (r, g, m, s, a), _ in CASES]
    got = {r.line_no: r.impact for r in scored_events(lines_df(spark, lines)).collect()}
    for i, (_, expected) in enumerate(CASES):
        assert got[i + 1] == expected, (CASES[i], got[i + 1])


def test_mention_weight_nulls_and_ieee(spark):
    lines = [record(mentions="5", articles="0"), record(mentions="0", articles="0"),
             record(mentions="abc"), record(mentions="4", articles="2", sources="1")]
    ev = with_mention_weight(event_projection(lines_df(spark, lines)))
    got = {r.line_no: r.weight for r in ev.collect()}
    assert got[1] == math.inf
    assert math.isnan(got[2])
    assert got[3] is None
    assert got[4] == pytest.approx(2.0 ** 1.2, rel=0, abs=0)


def test_projection_types(spark):
    ev = event_projection(lines_df(spark, [record(is_root="+1", mentions=" 1", gold="1e1")])).first()
    assert ev.is_root == 1 and ev.num_mentions is None and ev.goldstein == 10.0
