"""Typed events, impact scores and the fan-out of each event to its three countries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import scoring
from ..functions.text import double_field, field, int_field
from ..sources.events import (ACTION_CC, ACTOR1_CC, ACTOR2_CC, GOLDSTEIN, IS_ROOT,
                              NUM_ARTICLES, NUM_MENTIONS, NUM_SOURCES, TONE)
from .validation import valid_records


def project_events(records: DataFrame, keys: list[str | Column], fields: str = "fields") -> DataFrame:
    """Type the measures of valid records; malformed integers and doubles become null."""
    return records.select(
        *keys,
        int_field(field(fields, IS_ROOT)).alias("is_root"),
        double_field(field(fields, GOLDSTEIN)).alias("goldstein"),
        int_field(field(fields, NUM_MENTIONS)).alias("num_mentions"),
        int_field(field(fields, NUM_SOURCES)).alias("num_sources"),
        int_field(field(fields, NUM_ARTICLES)).alias("num_articles"),
        double_field(field(fields, TONE)).alias("tone"),
        field(fields, ACTOR1_CC).alias("actor1_cc"),
        field(fields, ACTOR2_CC).alias("actor2_cc"),
        field(fields, ACTION_CC).alias("action_cc"),
    )


def event_projection(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Typed measures of the valid records of ``lines``."""
    keys = [c for c in lines.columns if c != line_col]
    return project_events(valid_records(lines, line_col), keys)


def with_impact(events: DataFrame, **params) -> DataFrame:
    """Add the impact score of each typed event."""
    return events.withColumn("impact", scoring.impact_score(
        "is_root", "goldstein", "num_mentions", "num_sources", "num_articles", **params))


def with_mention_weight(events: DataFrame, **params) -> DataFrame:
    """Add the mention weight of each typed event."""
    return events.withColumn("weight", scoring.mention_weight(
        "num_mentions", "num_articles", "num_sources", **params))


def scored_events(lines: DataFrame, line_col: str = "line", **params) -> DataFrame:
    """Valid records typed and scored."""
    return with_impact(event_projection(lines, line_col), **params)


def fan_out(events: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """One row per event and role: actor1, actor2 and action with their country codes.

    Empty codes stay as the country '' and an event located three times in one
    country counts three times.
    """
    pairs = ", ".join(f"'{role}', {c}" for role, c in
                      (("actor1", "actor1_cc"), ("actor2", "actor2_cc"), ("action", "action_cc")))
    return events.select(*keys, F.expr(f"stack(3, {pairs}) as (role, country)"), *values)


def observations(lines: DataFrame, line_col: str = "line", with_scores: bool = True,
                 **params) -> DataFrame:
    """(keys..., role, country, tone[, impact]) for every valid record, three rows each."""
    keys = [c for c in lines.columns if c != line_col]
    events = event_projection(lines, line_col)
    values = ["tone"]
    if with_scores:
        events = with_impact(events, **params)
        values.append("impact")
    return fan_out(events, keys, values)
