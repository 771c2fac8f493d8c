import pytest

from worldtone.operators.bands import band_means, band_means_from_counts, with_cutoffs


def _obs(spark, pairs, country="AA"):
    return spark.createDataFrame([(country, float(t), float(i)) for t, i in pairs],
                                 "country string, tone double, impact double")


def _summary(df):
    return {r.band: (r.n, r.tone, r.impact) for r in df.collect()}


def test_value_range_bands_with_shared_cutoffs(spark):
    got = _summary(band_means(_obs(spark, [(0, 1), (1, 2), (10, 3), (19, 4), (20, 5)])))
    assert got == {"best5": (2, 19.5, 4.5), "worst5": (2, 0.5, 1.5), "avg": (3, 10.0, 3.0)}


def test_zero_range_puts_everything_in_all_bands(spark):
    got = _summary(band_means(_obs(spark, [(3, 7)])))
    assert got == {"best5": (1, 3.0, 7.0), "worst5": (1, 3.0, 7.0), "avg": (1, 3.0, 7.0)}


def test_empty_middle_band_is_zero(spark):
    got = _summary(band_means(_obs(spark, [(-4, 2), (4, 6)])))
    assert got == {"best5": (1, 4.0, 6.0), "worst5": (1, -4.0, 2.0), "avg": (0, 0.0, 0.0)}


def test_blank_country_is_a_group_and_infinity_survives(spark):
    df = spark.createDataFrame([("", 1.0, float("inf")), ("", 2.0, 1.0), ("BB", 5.0, 1.0)],
                               "country string, tone double, impact double")
    got = {(r.band, r.country): r.impact for r in band_means(df).collect()}
    assert got[("best5", "")] == 1.0 and got[("worst5", "")] == float("inf")
    assert len(got) == 6


def test_cutoff_arithmetic_order(spark):
    row = with_cutoffs(_obs(spark, [(-3.3, 0), (7.7, 0)])).first()
    m = (7.7 - -3.3) * 0.05
    assert row.low_cut == -3.3 + m and row.high_cut == 7.7 - m


def test_counts_form_matches_rows_form(spark):
    pairs = [(0, 1), (1, 2), (1, 2), (10, 3), (19, 4), (20, 5), (20, 1)]
    rows = _summary(band_means(_obs(spark, pairs)))
    grouped = (_obs(spark, pairs).groupBy("country", "tone")
               .agg({"*": "count", "impact": "sum"})
               .withColumnRenamed("count(1)", "n").withColumnRenamed("sum(impact)", "impact_sum"))
    counts = _summary(band_means_from_counts(grouped))
    for band in rows:
        assert counts[band][0] == rows[band][0]
        assert counts[band][1] == pytest.approx(rows[band][1])
        assert counts[band][2] == pytest.approx(rows[band][2])


def test_sampled_preview_is_a_tenth(spark, sf001):
    from worldtone import warehouse as W
    full = W.country_tone_range(spark, sf001).collect()
    sampled = W.sampled_country_mood(spark, sf001).collect()
    assert {r.country for r in sampled} <= {r.country for r in full}
    total = sum(r.n for r in full)
    # the middle and outer bands overlap only at cut-offs, so the avg band carries most observations
    sampled_avg = sum(r.n for r in sampled if r.band == "avg")
    assert 0.06 * total <= sampled_avg <= 0.14 * total
    again = W.sampled_country_mood(spark, sf001).collect()
    assert sorted((r.band, r.country, r.n) for r in again) == sorted((r.band, r.country, r.n) for r in sampled)
