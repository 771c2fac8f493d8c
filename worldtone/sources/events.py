"""Event records: tab-separated feed lines addressed by zero-based field position.

An enriched record holds the feed's 61 fields (0-60) followed by three ISO
alpha-2 country codes (61 actor 1, 62 actor 2, 63 action location). Lines are
never parsed with CSV rules: quotes and backslashes are ordinary characters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import split_fields, strip_one_cr

# Field positions used downstream.
EVENT_ID = 0
EVENT_DATE = 1
ACTOR1, ACTOR2 = 5, 15
IS_ROOT = 25
GOLDSTEIN = 30
NUM_MENTIONS = 31
NUM_SOURCES = 32
NUM_ARTICLES = 33
TONE = 34
ACTOR1_LAT, ACTOR1_LON = 40, 41
ACTOR2_LAT, ACTOR2_LON = 48, 49
ACTION_LAT, ACTION_LON = 56, 57
DATE_ADDED = 59
SOURCE_URL = 60
ACTOR1_CC, ACTOR2_CC, ACTION_CC = 61, 62, 63

RAW_FIELDS = 61
ENRICHED_FIELDS = 64
SCORING_FIELDS = (IS_ROOT, GOLDSTEIN, NUM_MENTIONS, NUM_SOURCES, NUM_ARTICLES, TONE)

# (role, lat field, lon field, code field) of the three located actors.
ROLES = (
    ("actor1", ACTOR1_LAT, ACTOR1_LON, ACTOR1_CC),
    ("actor2", ACTOR2_LAT, ACTOR2_LON, ACTOR2_CC),
    ("action", ACTION_LAT, ACTION_LON, ACTION_CC),
)


def with_fields(lines: DataFrame, line_col: str = "line", out: str = "fields") -> DataFrame:
    """Add the field list of each line, after dropping one trailing carriage return.

    The list is produced by a generator over a one-element array. Filters on the
    fields then stay above the generator, so each line is split exactly once;
    written as a plain column, the optimizer would inline the split into every
    field test of a filter (measured 4x slower on validation).
    """
    return lines.select("*", F.explode(F.array(split_fields(strip_one_cr(line_col)))).alias(out))


def tsv_scan(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Field lists of event lines: ``n_fields`` is always the tab count plus one."""
    keys = [c for c in lines.columns if c != line_col]
    rec = with_fields(lines, line_col)
    return rec.select(*keys, F.size("fields").alias("n_fields"), "fields")


def read_event_text(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read plain or gzip event text files as (file, line_no, line), line by line.

    Plain files are read in parallel splits and numbered from per-split counts;
    a gzip file cannot be split and is read by one task, streaming its lines.
    """
    from .text_lines import numbered_lines
    return numbered_lines(spark, paths)
