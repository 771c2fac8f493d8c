"""Validation of enriched event records before scoring.

A record is valid when, once trailing empty fields are removed, it has exactly
64 fields (so the action country, field 63, is present), the root flag and the
five scoring fields (25, 30-34) are non-empty, and the tone is a finite number.
The first failing rule names the record's reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import double_field, field, is_finite, trimmed_arity_is
from ..sources.events import ENRICHED_FIELDS, SCORING_FIELDS, TONE, with_fields

REASON_OK = "ok"
REASON_ARITY = "arity"
REASON_EMPTY = "empty_field"
REASON_TONE = "bad_tone"


def shape_ok(fields: str = "fields") -> Column:
    """Exactly 64 fields after trailing empties are dropped, and scoring fields present."""
    present = [F.coalesce(field(fields, i), F.lit("")) != "" for i in SCORING_FIELDS]
    cond = trimmed_arity_is(fields, ENRICHED_FIELDS)
    for p in present:
        cond = cond & p
    return cond


def tone_ok(fields: str = "fields") -> Column:
    """Field 34 parses as a finite number."""
    return is_finite(double_field(field(fields, TONE)))


def reason(fields: str = "fields") -> Column:
    """'arity', 'empty_field', 'bad_tone' or 'ok', the first rule that applies."""
    empty = F.lit(False)
    for i in SCORING_FIELDS:
        empty = empty | (F.coalesce(field(fields, i), F.lit("")) == "")
    return (F.when(~trimmed_arity_is(fields, ENRICHED_FIELDS), F.lit(REASON_ARITY))
            .when(empty, F.lit(REASON_EMPTY))
            .when(~tone_ok(fields), F.lit(REASON_TONE))
            .otherwise(F.lit(REASON_OK)))


def shape_filter(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Records passing the field-count and empty-field rules; content is not checked."""
    return with_fields(lines, line_col).filter(shape_ok())


def valid_records(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Records that may be scored: shape rules plus a finite tone."""
    return with_fields(lines, line_col).filter(shape_ok() & tone_ok())


def with_reason(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines with their field list and validation reason."""
    return with_fields(lines, line_col).withColumn("reason", reason())


def validation_report(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Number of input rows per validation reason (only reasons that occur)."""
    return (with_reason(lines, line_col).groupBy("reason")
            .agg(F.count(F.lit(1)).alias("n")))


def quarantine_split(lines: DataFrame, line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """(clean rows unchanged, invalid rows with their reason)."""
    tagged = with_reason(lines, line_col)
    clean = tagged.filter(F.col("reason") == REASON_OK).select(*lines.columns)
    bad = tagged.filter(F.col("reason") != REASON_OK).select(
        *[c for c in lines.columns if c != line_col], "reason", line_col)
    return clean, bad
