"""Who matters in the news: actors ranked by how much other influential actors turn to them.

An event leads from actor 1 to actor 2. Events are counted per pair once; each step then moves every actor's
influence along these counts. Steps are joins and partial sums over the pairs, so a busy actor is never
gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import field
from ..sources.events import ACTOR1, ACTOR2
from .joins import join_checked, materialize
from .news import latest_events

#: The share of influence that is handed on; the rest is spread over all actors.
HANDED_ON = 0.85
#: Steps are taken until no value changes by more than this share of it.
TOLERANCE = 1e-6
#: Steps between two looks at the change.
STEPS = 3


def influence(pairs: DataFrame, handed_on: float = HANDED_ON, tolerance: float = TOLERANCE) -> DataFrame:
    """(``actor``, ``n_from``, ``n_to``, ``influence``) of all actors in ``pairs`` (``source``, ``target``, ``n``); influences add up to 1."""
    pairs = materialize(pairs, "actor_pairs")
    ends = F.inline(F.array(F.struct(F.col("source").alias("actor"), F.col("n").alias("n_from"), F.lit(0).cast("long").alias("n_to")),
                            F.struct(F.col("target").alias("actor"), F.lit(0).cast("long").alias("n_from"), F.col("n").alias("n_to"))))
    actors = materialize(pairs.select(ends).groupBy("actor").agg(F.sum("n_from").alias("n_from"), F.sum("n_to").alias("n_to")), "actors")
    count = actors.count()
    shares = join_checked(pairs, actors.select(F.col("actor").alias("source"), "n_from"), ["source"], materialized=True)
    shares = materialize(shares.select("source", "target", (F.col("n") / F.col("n_from")).alias("share")), "shares")
    ranks = actors.select("actor", F.when(F.col("n_from") == 0, 1).otherwise(0).alias("silent"), F.lit(1 / max(count, 1)).alias("influence"))
    while True:
        before = ranks.select("actor", F.col("influence").alias("before"))
        for _ in range(STEPS):
            handed = (shares.join(ranks.select(F.col("actor").alias("source"), "influence"), "source").groupBy(F.col("target").alias("actor"))
                      .agg(F.sum(F.col("influence") * F.col("share")).alias("handed")))
            silent = ranks.agg(F.sum(F.col("influence") * F.col("silent"))).first()[0] or 0.0  # of those whose events lead nowhere
            value = F.coalesce("handed", F.lit(0.0)) * handed_on + (1 - handed_on + handed_on * silent) / max(count, 1)
            ranks = materialize(ranks.select("actor", "silent").join(handed, "actor", "left").select("actor", "silent", value.alias("influence")), "influence")
        change = ranks.join(before, "actor").agg(F.max(F.abs(F.col("influence") / F.col("before") - 1))).first()[0]
        if change is None or change <= tolerance:
            return actors.join(ranks, "actor").select("actor", "n_from", "n_to", "influence")


def actor_influence(lines: DataFrame) -> DataFrame:
    """The influence of every actor that acts towards another one, or is acted on by one."""
    events = latest_events(lines, source=field("fields", ACTOR1), target=field("fields", ACTOR2))
    return influence(events.filter("source != '' and target != '' and source != target").groupBy("source", "target").agg(F.count(F.lit(1)).alias("n")))
