"""Sharding by rendezvous hashing: every record goes to the shard that draws the best score for its key.

A shard's score for a key is ``-ln(u) / weight`` with ``u`` a hash of key and shard number,
and the smallest score wins. Shards thus fill in proportion to their weights, and a new
shard only takes the records for which its own score is now the smallest: no record moves
between the shards that were there before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import hash_fraction, running_totals, staged


def rendezvous_shard(key: Column, weights: list[float]) -> Column:
    """The shard number (0 to ``len(weights) - 1``) of ``key``. Equal keys, null included, share a shard."""
    weight = F.array(*[F.lit(float(w)) for w in weights])

    def score(shard: Column) -> Column:
        drawn = hash_fraction(F.coalesce(key.cast("string"), F.lit("\0")), shard)
        return F.struct((-F.log(drawn + F.lit(2.0 ** -54)) / F.get(weight, shard)).alias("score"), shard.alias("shard"))

    return F.array_min(F.transform(F.sequence(F.lit(0), F.lit(len(weights) - 1)), score))["shard"]


def shard_records(docs: DataFrame, weights: list[float], key: str = "doc_id", text: str = "text",
                  next_weight: float = 1.0) -> DataFrame:
    """Place every record in a shard and give it a slot there.

    Returns one row per record: the key, ``size`` (UTF-8 bytes of the text plus 8 for its key),
    ``text_crc32``, ``shard``, ``slot`` (0, 1, 2, ... without gaps in each shard, in hash order)
    and ``grown_shard``, its shard once a shard of ``next_weight`` is added. Null texts count as
    empty; repeated rows each get a slot; an empty table gives an empty result.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    placed = staged(docs.select(
        F.col(key), (F.octet_length(content) + 8).cast("long").alias("size"), F.crc32(content.cast("binary")).alias("text_crc32"),
        rendezvous_shard(F.col(key), weights).cast("int").alias("shard"),
        rendezvous_shard(F.col(key), [*weights, next_weight]).cast("int").alias("grown_shard")), "shards")
    return (running_totals(placed, ["shard"], hash_fraction(F.lit("slot"), F.col(key), F.col("text_crc32")), [key, "text_crc32"],
                           {"slot": F.lit(1)}, placed.count())
            .select(key, "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard"))
