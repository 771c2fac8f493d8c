"""The news as a zoomable heat map: events summed up per web map tile.

Every event is put into its tile of the finest zoom level once. Coarser levels are sums of the tiles below
them, so they never touch the events: a tile's parent has half its x and y.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import double_field, field
from ..sources.events import ACTION_LAT, ACTION_LON
from .news import latest_events

FINEST_ZOOM = 8


def tile_xy(lat: str = "lat", lon: str = "lon", zoom: int = FINEST_ZOOM) -> tuple[Column, Column]:
    """x and y of the Web Mercator tile, y from the north; poles and the date line belong to the outermost tiles."""
    tiles = float(1 << zoom)
    p = F.radians(lat)
    north = F.coalesce(F.log(F.tan(p) + 1 / F.cos(p)), F.lit(-math.inf))  # no logarithm at the south pole
    places = (F.col(lon) + 180) / 360 * tiles, (1 - north / math.pi) / 2 * tiles
    x, y = (F.floor(F.greatest(F.lit(0.0), F.least(F.lit(tiles - 1), place))).cast("int") for place in places)
    return x, y


def roll_up(tiles: DataFrame, sums: list[str], finest: int = FINEST_ZOOM) -> DataFrame:
    """All zoom levels of a table of sums per (``x``, ``y``) of the finest one."""
    up = F.lit(finest) - F.col("zoom")
    levels = tiles.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(finest))))
    shifted = levels.select("zoom", F.call_function("shiftright", "x", up).alias("x"), F.call_function("shiftright", "y", up).alias("y"), *sums)
    return shifted.groupBy("zoom", "x", "y").agg(*[F.sum(c).alias(c) for c in sums])


def tone_tiles(lines: DataFrame) -> DataFrame:
    """Number, mean tone and mean impact of the events in each tile of zoom levels 0 to ``FINEST_ZOOM``."""
    events = latest_events(lines, lat=double_field(field("fields", ACTION_LAT)), lon=double_field(field("fields", ACTION_LON)))
    x, y = tile_xy()
    finest = (events.filter(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)).groupBy(x.alias("x"), y.alias("y"))
              .agg(F.count(F.lit(1)).alias("n"), F.sum("tone").alias("tone"), F.sum("impact").alias("impact")))
    return roll_up(finest, ["n", "tone", "impact"]).select("zoom", "x", "y", "n", (F.col("tone") / F.col("n")).alias("tone"), (F.col("impact") / F.col("n")).alias("impact"))
