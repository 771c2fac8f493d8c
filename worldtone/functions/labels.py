"""Legend labels and colour palettes of the four tone buckets, worst to best."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of

# Bucket labels (Spanish, as published: very bad, bad, good, very good).
BUCKET_LABELS = ["muy malo", "malo", "bueno", "muy bueno"]
# Colour-brewer palette names for buckets 0-3.
BUCKET_PALETTES = ["OrRd", "YlGn", "PuBu", "RdPu"]


def bucket_label(bucket: str | Column) -> Column:
    """Legend label of a bucket number."""
    return F.get(F.array(*[F.lit(x) for x in BUCKET_LABELS]), col_of(bucket))


def bucket_palette(bucket: str | Column) -> Column:
    """Colour palette name of a bucket number."""
    return F.get(F.array(*[F.lit(x) for x in BUCKET_PALETTES]), col_of(bucket))


def legend(band: str | Column, bucket: str | Column) -> Column:
    """'<band> <label>', the map legend of a layer."""
    return F.concat_ws(" ", col_of(band), bucket_label(bucket))
