"""Impact scoring of an event from its mentions, sources, articles and conflict score.

    weight = (scale * mentions / articles) ^ (sources * factor)
    root   = root_base ^ is_root
    impact = (weight * base) ^ goldstein + root

Arithmetic is IEEE: a zero article count gives an infinite (or NaN) ratio rather
than an error, even in ANSI mode, and a NaN or unparsable input scores 0.0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of

# Constants of the published score: mention scale, source exponent factor,
# impact base and root-weight base.
MENTION_SCALE = 1.0
SOURCE_FACTOR = 1.2
IMPACT_BASE = 1.8
ROOT_BASE = 1.0

_INF = float("inf")


def ieee_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den with IEEE results for a zero denominator (x/0 = +-inf, 0/0 = NaN)."""
    num, den = col_of(num).cast("double"), col_of(den).cast("double")
    return F.when(den == 0.0, num * F.lit(_INF)).otherwise(F.try_divide(num, den))


def mention_weight(mentions: str | Column, articles: str | Column, sources: str | Column,
                   scale: float = MENTION_SCALE, factor: float = SOURCE_FACTOR) -> Column:
    """(scale * mentions / articles) ^ (sources * factor); null if any input is null."""
    ratio = ieee_ratio(mentions, articles)
    return F.pow(F.lit(scale) * ratio, col_of(sources) * F.lit(factor))


def root_weight(is_root: str | Column, root_base: float = ROOT_BASE) -> Column:
    """root_base ^ is_root; with the published base of 1 this is always 1.0."""
    return F.pow(F.lit(root_base), col_of(is_root))


def impact_score(is_root: str | Column, goldstein: str | Column, mentions: str | Column,
                 sources: str | Column, articles: str | Column, base: float = IMPACT_BASE,
                 scale: float = MENTION_SCALE, factor: float = SOURCE_FACTOR,
                 root_base: float = ROOT_BASE) -> Column:
    """Impact of one event; 0.0 when an input is missing or the result is NaN."""
    weight = mention_weight(mentions, articles, sources, scale, factor)
    result = F.pow(weight * F.lit(base), col_of(goldstein)) + root_weight(is_root, root_base)
    return F.coalesce(F.nanvl(result, F.lit(0.0)), F.lit(0.0))
