"""When the news about a country turned: its history cut into periods of steady tone.

Each country and day shrinks to three sums first: the number of observations, their distances from the country's
mean, and these distances squared. The best cut is then searched exactly over these few rows per country.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .joins import join_checked, materialize
from .news import daily_tones

PERIODS = "country string, start_day date, end_day date, n bigint, tone double, change double"


def best_starts(n: np.ndarray, off: np.ndarray, square: np.ndarray) -> list[int]:
    """The first day of each period of the cut that costs least.

    A period costs the squared distances of its observations from their mean, plus a fixed price. Of cuts that
    cost the same, the one with the fewest periods wins, then the one with the earliest starts.
    """
    total = [np.concatenate([[0.0], np.cumsum(x)]) for x in (n, off, square)]
    spread = max(total[2][-1] - total[1][-1] ** 2 / total[0][-1], 0.0)
    price = 2 * spread / total[0][-1] * math.log(total[0][-1])
    same = 1e-10 * spread
    cost, cuts = np.zeros(len(n) + 1), [()]  # of the first days; cuts have the number of periods, then their starts
    for end in range(1, len(n) + 1):
        count, distance, squares = (t[end] - t[:end] for t in total)
        costs = cost[:end] + np.maximum(squares - distance ** 2 / count, 0) + price
        close = np.flatnonzero(costs <= costs.min() + same)
        cost[end] = costs[close].min()
        cuts.append(min(((len(cuts[k]) + 1, *cuts[k][1:], int(k)) if k else (1, 0) for k in close), key=lambda c: (len(c), c)))
    return list(cuts[-1][1:])


def cut_history(days: pd.DataFrame) -> pd.DataFrame:
    """The periods of one country from its daily sums."""
    days = days.sort_values("day", ignore_index=True)
    starts = best_starts(*(days[c].to_numpy(float) for c in ("n", "off", "square")))
    ends = [*starts[1:], len(days)]
    n = np.add.reduceat(days["n"].to_numpy(), starts)
    tone = days["mean"].iloc[0] + np.add.reduceat(days["off"].to_numpy(), starts) / n
    return pd.DataFrame({"country": days["country"].iloc[0], "start_day": days["day"].iloc[starts].to_numpy(), "end_day": days["day"].iloc[[e - 1 for e in ends]].to_numpy(),
                         "n": n, "tone": tone, "change": np.diff(tone, prepend=np.nan)}).astype({"change": object}).replace({"change": {np.nan: None}})


def mood_shifts(lines: DataFrame) -> DataFrame:
    """Each country's periods of steady tone: first and last day, number and mean tone of observations, and change from the period before."""
    tones = materialize(daily_tones(lines), "tones")
    means = tones.groupBy("country").agg(F.avg("tone").alias("mean"))
    off = F.col("tone") - F.col("mean")
    days = join_checked(tones, means, ["country"]).groupBy("country", "mean", "day").agg(
        F.count(F.lit(1)).alias("n"), F.sum(off).alias("off"), F.sum(off * off).alias("square"))
    return days.groupBy("country").applyInPandas(cut_history, PERIODS)
