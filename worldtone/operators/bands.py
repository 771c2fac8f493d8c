"""Tone ranges and the three tone bands of each country.

For a country with lowest tone ``lo`` and highest ``hi`` and ``m = (hi - lo) * f``
(``f = 0.05``), the bands are value-range bands, not ranks or percentiles:

* ``best5``  tone >= hi - m
* ``worst5`` tone <= lo + m
* ``avg``    lo + m <= tone <= hi - m

All bounds are inclusive, so a tone on a cut-off belongs to two bands and, when
``lo == hi``, every observation belongs to all three.

Plan: per-country ranges come from one partial/final aggregate (fixed-size
state, so a hot country does not concentrate rows), are checkpointed and joined
back with a size-checked broadcast, and the band means are one conditional
aggregate. No window sends a country's rows to a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .joins import join_checked

BAND_FRACTION = 0.05
BEST, WORST, MIDDLE = "best5", "worst5", "avg"
BANDS = (BEST, WORST, MIDDLE)


def tone_ranges(obs: DataFrame, key: str = "country") -> DataFrame:
    """lo, hi and n per country."""
    return obs.groupBy(key).agg(F.min("tone").alias("lo"), F.max("tone").alias("hi"),
                                F.count(F.lit(1)).alias("n"))


def cutoffs(ranges: DataFrame, key: str = "country", fraction: float = BAND_FRACTION) -> DataFrame:
    """lo, hi, low_cut and high_cut per country."""
    m = (F.col("hi") - F.col("lo")) * F.lit(fraction)
    return ranges.select(key, "lo", "hi", (F.col("lo") + m).alias("low_cut"), (F.col("hi") - m).alias("high_cut"))


def with_cutoffs(obs: DataFrame, key: str = "country", fraction: float = BAND_FRACTION,
                 ranges: DataFrame | None = None) -> DataFrame:
    """Attach lo, hi, low_cut = lo + (hi-lo)*f and high_cut = hi - (hi-lo)*f to each observation."""
    if ranges is None:
        ranges = tone_ranges(obs, key)
    return join_checked(obs, cutoffs(ranges, key, fraction), [key])


def in_best() -> F.Column:
    """tone >= high_cut."""
    return F.col("tone") >= F.col("high_cut")


def in_worst() -> F.Column:
    """tone <= low_cut."""
    return F.col("tone") <= F.col("low_cut")


def in_middle() -> F.Column:
    """low_cut <= tone <= high_cut."""
    return (F.col("tone") >= F.col("low_cut")) & (F.col("tone") <= F.col("high_cut"))


BAND_RULES = {BEST: in_best, WORST: in_worst, MIDDLE: in_middle}


def band_rows(obs: DataFrame, band: str, key: str = "country",
              fraction: float = BAND_FRACTION) -> DataFrame:
    """Observations that fall in ``band`` of their country."""
    return with_cutoffs(obs, key, fraction).filter(BAND_RULES[band]())


def band_means(obs: DataFrame, key: str = "country", fraction: float = BAND_FRACTION,
               value: str = "impact") -> DataFrame:
    """One row per band and country: n, mean tone and mean ``value`` (sum / max(1, n)).

    An empty band gives 0.0 and 0.0 with n = 0; an infinite value keeps the mean infinite.
    """
    cut = with_cutoffs(obs, key, fraction)
    aggs = []
    for band in BANDS:
        flag = BAND_RULES[band]()
        aggs += [F.count(F.when(flag, F.lit(1))).alias(f"n_{band}"),
                 F.sum(F.when(flag, F.col("tone"))).alias(f"t_{band}"),
                 F.sum(F.when(flag, F.col(value))).alias(f"v_{band}")]
    per_country = cut.groupBy(key).agg(*aggs)
    stacked = ", ".join(f"'{b}', n_{b}, t_{b}, v_{b}" for b in BANDS)
    long = per_country.select(key, F.expr(f"stack({len(BANDS)}, {stacked}) as (band, n, t, v)"))
    denom = F.greatest(F.col("n"), F.lit(1))
    return long.select(
        "band", key, F.col("n").cast("bigint").alias("n"),
        (F.coalesce(F.col("t"), F.lit(0.0)) / denom).alias("tone"),
        (F.coalesce(F.col("v"), F.lit(0.0)) / denom).alias(value))


def band_means_from_counts(grouped: DataFrame, key: str = "country", fraction: float = BAND_FRACTION,
                           ranges: DataFrame | None = None) -> DataFrame:
    """Band means from rows pre-aggregated per (country, tone): ``n`` and ``impact_sum``.

    Equal to ``band_means`` over the expanded observations. With a ``tone_sum`` column, a row may
    also stand for several tones that lie in the same bands; ``ranges`` then gives lo and hi.
    """
    tone_sum = F.col("tone_sum") if "tone_sum" in grouped.columns else F.col("tone") * F.col("n")
    if ranges is None:
        ranges = grouped.groupBy(key).agg(F.min("tone").alias("lo"), F.max("tone").alias("hi"))
    cut = with_cutoffs(grouped, key, fraction, ranges=ranges)
    aggs = []
    for band in BANDS:
        flag = BAND_RULES[band]()
        aggs += [F.sum(F.when(flag, F.col("n"))).alias(f"n_{band}"),
                 F.sum(F.when(flag, tone_sum)).alias(f"t_{band}"),
                 F.sum(F.when(flag, F.col("impact_sum"))).alias(f"v_{band}")]
    per_country = cut.groupBy(key).agg(*aggs)
    stacked = ", ".join(f"'{b}', coalesce(n_{b}, 0), t_{b}, v_{b}" for b in BANDS)
    long = per_country.select(key, F.expr(f"stack({len(BANDS)}, {stacked}) as (band, n, t, v)"))
    denom = F.greatest(F.col("n"), F.lit(1))
    return long.select(
        "band", key, F.col("n").cast("bigint").alias("n"),
        (F.coalesce(F.col("t"), F.lit(0.0)) / denom).alias("tone"),
        (F.coalesce(F.col("v"), F.lit(0.0)) / denom).alias("impact"))


def observation_counts(obs: DataFrame, key: str = "country") -> DataFrame:
    """Each country's distinct (tone, impact) observations with their multiplicity.

    The inspection view of a country's observations as a distributed long table:
    repeats are kept as counts, so no country's history is gathered into one row.
    """
    return obs.groupBy(key, "tone", "impact").agg(F.count(F.lit(1)).alias("n"))
