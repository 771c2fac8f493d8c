"""Tone buckets of the band summary: fixed (absolute) and band-relative, plus colour stops.

Absolute buckets: 0 [-100, -50), 1 [-50, 0), 2 [0, 50), 3 [50, 100]; anything
else (NaN included) is dropped. Relative buckets split each band's range of
mapped country tones into four equal half-open intervals; the band's highest
tone falls outside them unless ``include_max`` is set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .joins import join_checked

# Edges of the four absolute tone buckets; the last interval is closed.
ABSOLUTE_EDGES = (-100.0, -50.0, 0.0, 50.0, 100.0)
STOP_COUNT = 6


def absolute_bucket(tone: str = "tone", edges=ABSOLUTE_EDGES) -> Column:
    """Bucket 0-3 of a tone between fixed edges (last interval closed), null outside or NaN."""
    t = F.col(tone)
    e = [F.lit(float(x)) for x in edges]
    expr = None
    for i in range(4):
        upper_ok = (t <= e[i + 1]) if i == 3 else (t < e[i + 1])
        cond = (t >= e[i]) & upper_ok & ~F.isnan(t)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def drop_blank_country(summary: DataFrame, key: str = "country") -> DataFrame:
    """Summary rows of real country codes (the blank code cannot be mapped)."""
    return summary.filter(F.col(key) != "")


def bucket_absolute(summary: DataFrame, edges=ABSOLUTE_EDGES) -> DataFrame:
    """(band, country, tone, impact, bucket) for countries other than '' inside the edges."""
    return (drop_blank_country(summary)
            .withColumn("bucket", absolute_bucket("tone", edges))
            .filter(F.col("bucket").isNotNull()))


def bucket_country_sum(summary: DataFrame, edges=ABSOLUTE_EDGES, value: str = "impact") -> DataFrame:
    """Sum of ``value`` per band, absolute bucket and country."""
    return (bucket_absolute(summary, edges).groupBy("band", "bucket", "country")
            .agg(F.sum(value).alias("value")))


def edges_array(lo: Column, hi: Column) -> Column:
    """[lo, lo + d/4, lo + d*2/4, lo + d*3/4, hi] with d = hi - lo, in that order of arithmetic."""
    d = hi - lo
    return F.array(lo, lo + d / F.lit(4.0), lo + d * F.lit(2.0) / F.lit(4.0),
                   lo + d * F.lit(3.0) / F.lit(4.0), hi)


def relative_edges(mapped: DataFrame, tone: str = "tone") -> DataFrame:
    """Five equally spaced tone edges per band over its mapped countries."""
    return (mapped.groupBy("band").agg(F.min(tone).alias("lo"), F.max(tone).alias("hi"))
            .select("band", edges_array(F.col("lo"), F.col("hi")).alias("edges")))


def relative_bucket(tone: str = "tone", edges: str = "edges", include_max: bool = False) -> Column:
    """Bucket 0-3 of a tone between a row's five edges; the top edge only with ``include_max``."""
    t = F.col(tone)
    e = [F.get(F.col(edges), i) for i in range(5)]
    expr = None
    for i in range(4):
        upper_ok = (t <= e[i + 1]) if (include_max and i == 3) else (t < e[i + 1])
        cond = (t >= e[i]) & upper_ok
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def bucket_relative(mapped: DataFrame, include_max: bool = False, tone: str = "tone") -> DataFrame:
    """Mapped summary rows with their relative bucket; rows in no interval are dropped."""
    edges = relative_edges(mapped, tone)
    return (join_checked(mapped, edges, ["band"])
            .withColumn("bucket", relative_bucket(tone, "edges", include_max))
            .filter(F.col("bucket").isNotNull()))


def stops_array(lo: Column, hi: Column, count: int = STOP_COUNT) -> Column:
    """``count`` equally spaced stops lo + (hi-lo)*k/(count-1), the last exactly hi; null unless finite."""
    steps = count - 1
    vals = [lo + (hi - lo) * F.lit(float(k)) / F.lit(float(steps)) for k in range(steps)] + [hi]
    finite = (F.abs(lo) < F.lit(float("inf"))) & (F.abs(hi) < F.lit(float("inf")))
    return F.when(finite, F.array(*vals))


def color_stops(bucketed: DataFrame, value: str = "impact") -> DataFrame:
    """Colour stops per band and non-empty bucket over the bucket's values."""
    return (bucketed.groupBy("band", "bucket").agg(F.min(value).alias("lo"), F.max(value).alias("hi"))
            .select("band", "bucket", stops_array(F.col("lo"), F.col("hi")).alias("stops")))


def threshold_split(table: DataFrame, value: str = "unemployment", threshold: float = 1.0) -> DataFrame:
    """layer 1 for values above ``threshold``, 2 at or below; null and NaN values dropped."""
    v = F.col(value)
    return (table.filter(v.isNotNull() & ~F.isnan(v))
            .withColumn("layer", F.when(v > F.lit(threshold), F.lit(1)).otherwise(F.lit(2))))
