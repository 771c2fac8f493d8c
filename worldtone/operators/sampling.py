"""Quick previews from a sample of the event lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_lines(lines: DataFrame, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """About ``fraction`` of the lines, chosen by their hash: the same ones however the table is split."""
    return lines.where(F.pmod(F.xxhash64(F.lit(seed), *lines.columns), F.lit(1_000_000)) < fraction * 1_000_000)
