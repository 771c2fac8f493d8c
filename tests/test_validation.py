from collections import Counter

from worldtone.operators.validation import quarantine_split, shape_filter, validation_report
from tests.records import lines_df, record


def test_validation_edge_cases(spark):
    lines = [
        record(),                                   # 1 valid
        record(cc=("US", "FR", "")),                # 2 action country empty -> arity
        record(cc=("", "", "DE")),                  # 3 valid, two blank countries
        record(extra="\t\t"),                       # 4 trailing tabs are fine
        record(extra="\tX"),                        # 5 non-empty 65th field -> arity
        record(mentions=""),                        # 6 empty scoring field
        record(mentions="abc"),                     # 7 valid, scores 0.0
        record(tone="abc"),                         # 8 bad tone
        record(tone="NaN"),                         # 9 bad tone
        record(tone="1,5"),                         # 10 bad tone
        record(n_feed=60),                          # 11 too short
        record(extra="\r"),                         # 12 one trailing \r removed
        record(is_root=""),                         # 13 empty root flag
    ]
    df = lines_df(spark, lines)
    reasons = {r.line_no: r.reason for r in quarantine_split(df)[1].collect()}
    assert reasons == {2: "arity", 5: "arity", 6: "empty_field", 8: "bad_tone", 9: "bad_tone",
                       10: "bad_tone", 11: "arity", 13: "empty_field"}
    kept = sorted(r.line_no for r in shape_filter(df).collect())
    assert kept == [1, 3, 4, 7, 8, 9, 10, 12]
    report = {r.reason: r.n for r in validation_report(df).collect()}
    assert report == dict(Counter(["ok"] * 5 + ["arity"] * 3 + ["empty_field"] * 2 + ["bad_tone"] * 3))


def test_repeated_lines_count_each_time(spark):
    df = lines_df(spark, [record(), record()])
    assert {r.reason: r.n for r in validation_report(df).collect()} == {"ok": 2}
