"""Which countries have good or bad press once differences between outlets and kinds of event are allowed for.

The tone of an event is explained by a constant and one effect each for its country, kind and source (ridge
regression, in which the constant is free). There may be millions of sources, but given all other effects, that of a
source follows from its own events alone. So the sources are eliminated where their events are summed up, and what is
left is one small system of equations for countries and kinds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import field
from ..sources.events import ACTION_CC, SOURCE_URL
from .joins import materialize
from .news import latest_events, source_of

#: Place of the event code in a record.
KIND = 26
#: Sources whose counts are held as one matrix at a time.
BLOCK = 1000


def source_products(size: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Sums, over sources, the products of each two of their ``size`` totals, divided by the source's events plus 1."""
    def products(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for frame in frames:
            for lo in range(0, len(frame), BLOCK):
                part = frame.iloc[lo:lo + BLOCK]
                totals = np.zeros((len(part), size))
                totals[np.repeat(np.arange(len(part)), part["places"].map(len)), np.concatenate(part["places"].to_list())] = np.concatenate(part["totals"].to_list())
                total += totals.T @ (totals / (totals[:, :1] + 1))
        yield pd.DataFrame({"place": np.arange(size), "products": list(total)})
    return products


def fair_tones(events: DataFrame) -> DataFrame:
    """``country``, ``n``, ``tone`` (mean) and ``fair_tone`` (constant plus the country's effect) of ``events``
    (``country``, ``kind``, ``source``, ``tone``; none null).

    Effects are shrunk by the sum of their squares, so that few events prove little. Countries and kinds come
    from code lists of a few hundred entries; the driver solves one equation for each of them.
    """
    spark = events.sparkSession
    counts = materialize(events.groupBy("country", "kind", "source").agg(F.count(F.lit(1)).alias("n"), F.sum("tone").alias("tone")), "tone_counts")
    cells = counts.groupBy("country", "kind").agg(F.sum("n").alias("n"), F.sum("tone").alias("tone")).toPandas()
    countries, kinds = (sorted(cells[c].unique()) for c in ("country", "kind"))
    # Totals in this order: all events, events per country, events per kind, tone.
    place = {("country", c): i for i, c in enumerate(countries, 1)} | {("kind", k): i for i, k in enumerate(kinds, 1 + len(countries))}
    last = 1 + len(place)
    places = F.broadcast(spark.createDataFrame([(*key, i) for key, i in place.items()], "factor string, code string, place int"))
    coded = counts.select("source", F.inline(F.array(*[F.struct(F.lit(c).alias("factor"), F.col(c).alias("code"), F.col("n").cast("double").alias("total")) for c in ("country", "kind")])))
    whole = counts.select("source", F.inline(F.array(F.struct(F.lit(0).alias("place"), F.col("n").cast("double").alias("total")), F.struct(F.lit(last).alias("place"), F.col("tone").alias("total")))))
    totals = coded.join(places, ["factor", "code"]).select("source", "place", "total").union(whole).groupBy("source", "place").agg(F.sum("total").alias("total"))
    vectors = totals.groupBy("source").agg(F.sort_array(F.collect_list(F.struct("place", "total"))).alias("v")).select("v.place", "v.total").toDF("places", "totals")
    sums = (vectors.mapInPandas(source_products(last + 1), "place int, products array<double>")
            .select("place", F.posexplode("products").alias("other", "product")).groupBy("place", "other").agg(F.sum("product").alias("product")).toPandas())

    products = np.zeros((last + 1, last + 1))
    for row in cells.itertuples():
        at = [0, place["country", row.country], place["kind", row.kind]]
        products[np.ix_(at, at)] += row.n
        products[at, last] += row.tone
    means = products[:last, last] / np.maximum(products[:last, 0], 1)
    n = products[:last, 0].copy()
    products[sums["place"], sums["other"]] -= sums["product"]
    shrink = np.diag([0.0] + [1.0] * (last - 1))
    effects = np.linalg.solve(products[:last, :last] + shrink, products[:last, last]) if len(cells) else np.zeros(1)
    rows = [(c, int(n[i]), float(means[i]), float(effects[0] + effects[i])) for i, c in enumerate(countries, 1)]
    return spark.createDataFrame(rows, "country string, n long, tone double, fair_tone double")


def fair_country_mood(lines: DataFrame) -> DataFrame:
    """Mean and fair tone of the news about each country in which events take place."""
    events = latest_events(lines, country=field("fields", ACTION_CC), kind=field("fields", KIND), source=source_of(field("fields", SOURCE_URL)))
    return fair_tones(events.select("country", "kind", "source", "tone"))
