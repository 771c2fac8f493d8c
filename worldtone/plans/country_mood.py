"""Country mood: per country, mean tone and impact of its best, worst and middle coverage.

Validated enriched records are scored, fanned out to their three countries and
summarised per tone band (see ``operators.bands``). The summary is tiny (three
rows per country); the work is two scans of the events with partial aggregates
on both shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.bands import BAND_FRACTION, band_means
from ..operators.joins import materialize
from ..operators.observations import observations
from ..operators.partitioning import spread
from ..sinks.text import write_summary_text

SUMMARY_COLUMNS = ["band", "country", "n", "tone", "impact"]


def country_mood(lines: DataFrame, line_col: str = "line", fraction: float = BAND_FRACTION,
                 stage: bool = True, **score_params) -> DataFrame:
    """(band, country, n, tone, impact) from event lines with a ``line`` text column.

    With ``stage`` (the default) the scored observations, three small rows per
    valid event, are written once as a table; the range pass and the band pass
    both read it, so each line is parsed and scored once instead of twice.
    """
    obs = observations(lines, line_col, **score_params).select("country", "tone", "impact")
    if stage:
        obs = materialize(obs, "observations")
    return band_means(obs, fraction=fraction).select(*SUMMARY_COLUMNS)


def read_lines(spark: SparkSession, input_path: str, fmt: str = "parquet") -> DataFrame:
    """Event lines from a Parquet table with a ``line`` column, or from TSV text files."""
    if fmt == "parquet":
        return spread(spark.read.parquet(input_path))
    from ..sources.events import read_event_text
    return read_event_text(spark, input_path)


def run_country_mood(spark: SparkSession, input_path: str, output_path: str,
                     fmt: str = "parquet", fraction: float = BAND_FRACTION) -> DataFrame:
    """Job entry point: write ``<output>/summary`` (Parquet) and ``<output>/text/<band>`` folders.

    The summary is written once and the text folders are made from the written
    table, so the events are not scanned again for the second output.
    """
    summary = country_mood(read_lines(spark, input_path, fmt), fraction=fraction)
    table = f"{output_path.rstrip('/')}/summary"
    summary.write.mode("overwrite").parquet(table)
    written = spark.read.parquet(table)
    write_summary_text(written, f"{output_path.rstrip('/')}/text")
    return written
