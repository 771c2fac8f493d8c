"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of shuffled documents. A document's virtual finish time is the number
of its source's words up to its end, divided by the source's target. All queues are merged in
the order of these times, so every prefix of the mix holds the sources in about their target
shares, and the mix ends when the total budget is used up. A source whose target exceeds its
size is queued again from its start, up to ``max_repeats`` times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import hash_fraction, running_totals, staged

#: Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, weights: list[float], total_share: float, max_repeats: int) -> DataFrame:
    """Target words per source: shares by weight, none above ``max_repeats`` times the source's size.

    ``sources`` has one row per source (``source``, ``source_size``). Weights go to the sources
    in code point order, null last, and start over at the end of the list. What a capped source
    leaves is shared among the others by weight until none is above its cap: sources are taken
    in the order in which a rising water level (words per unit of weight) reaches their caps.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights))
    capped = (sources.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
              .withColumn("full_at", F.col("cap") / F.col("weight")))
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    earlier, later = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(total_share))
    levels = capped.withColumn("level", (total - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))) / F.sum("weight").over(later))
    # Taking out a source below the level raises it, taking out one above lowers it: the highest is the final one.
    final = F.max("level").over(Window.partitionBy())
    return levels.select("source", "source_size", "weight",
                         F.least(F.col("cap"), final * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, weights: list[float], total_share: float = 1.0, max_repeats: int = 2,
                key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mix as a queue: one row per document and pass over its source, in part or not taken included.

    Columns: the key, ``source``, ``size`` (words), ``source_size``, ``target``, ``row_in_source``
    (tells repeated rows apart), ``pass`` (0 for the first), ``finish`` (virtual finish time),
    ``mix_offset`` (words of the mix before this row, null if it is not taken) and ``taken``.
    The document in which a source's target lies is taken in part. Null texts have no words and
    are never taken; a null source is a source of its own; the order only depends on keys and sizes.
    """
    sizes = staged(docs.select(
        F.col(key), F.col(source).alias("source"), F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    rows = sizes.count()
    targets = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, total_share, max_repeats)
    targets = staged(targets, "targets")
    budget = targets.agg(F.coalesce(F.sum(F.floor("target")), F.lit(0))).first()[0]
    same = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("null")).alias("queue")
    queued = running_totals(sizes.select("*", same), ["queue"], hash_fraction(F.lit("mix"), F.col(key), F.col("size")), [key, "size"],
                            {"before": F.col("size"), "row_in_source": F.lit(1)}, rows)
    queued = queued.join(targets.select(same, "source_size", "target"), "queue")

    start = F.col("before") + F.col("pass") * F.col("source_size")
    served: Column = F.greatest(F.lit(0), F.least(F.col("size"), F.floor("target") - start))
    passes = (queued.withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
              .withColumn("finish", F.try_divide(start + F.col("size"), F.col("target"))).withColumn("served", served))
    # A document taken in part ends at virtual time 1. Those not taken count for nothing, wherever they stand.
    place = F.when(F.col("served") > 0, F.least(F.col("finish"), F.lit(1.0))).otherwise(hash_fraction(F.lit("rest"), F.col(key), F.col("size"), F.col("row_in_source")))
    merged = running_totals(passes, [], place, ["finish", key, "row_in_source", "queue"],
                            {"mix_offset": F.col("served")}, rows * max_repeats)
    taken = F.greatest(F.lit(0), F.least(F.col("served"), F.lit(budget) - F.col("mix_offset"))).cast("long")
    return merged.withColumn("taken", taken).select(
        key, "source", "size", "source_size", "target", "row_in_source", "pass", "finish",
        F.when(F.col("taken") > 0, F.col("mix_offset")).alias("mix_offset"), "taken")
