"""Tone percentiles of any period from stored daily sketches.

Each country and day has one quantile sketch: a few kilobytes at most, however many observations there are.
Sketches of several days merge into one of their period, so any period is answered without the events. Up to
``SKETCH_SIZE`` observations a sketch is exact; beyond, ranks are off by about 0.2% of all observations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.news import WEEK, daily_tones

SKETCH_SIZE = 2000
SHARES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def daily_sketches(lines: DataFrame) -> DataFrame:
    """(``country``, ``day``, ``n``, ``sketch``) of the tones of all observations."""
    return daily_tones(lines).groupBy("country", "day").agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("tone", F.lit(SKETCH_SIZE)).alias("sketch"))


def percentiles(sketches: DataFrame, keys: list[str]) -> DataFrame:
    """``n`` and the tones at the ``SHARES`` of all observations of each of ``keys``, in rising order."""
    merged = sketches.groupBy(*keys).agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
    return merged.select(*keys, "n", *[F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in SHARES.items()])


def weekly_percentiles(sketches: DataFrame, days: int = WEEK) -> DataFrame:
    """For each country and day with observations: the percentiles of the ``days`` calendar days up to it."""
    shown = sketches.select("country", "day")
    window = F.explode(F.sequence("day", F.date_add("day", days - 1)))
    spread = sketches.select("country", window.alias("day"), "n", "sketch").join(shown, ["country", "day"], "left_semi")
    return percentiles(spread, ["country", "day"])


def period_percentiles(sketches: DataFrame, first: str, last: str) -> DataFrame:
    """The percentiles of each country from the ``first`` to the ``last`` day (YYYY-MM-DD), both included."""
    return percentiles(sketches.filter(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date"))), ["country"])


def run_daily_sketches(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Write the sketches of all days to the new folder ``out`` and return them as stored."""
    daily_sketches(lines).write.parquet(out)
    return spark.read.parquet(out)
