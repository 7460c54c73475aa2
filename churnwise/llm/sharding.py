"""Rendezvous hashing of records over weighted shards, in DataFrame functions alone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.totals import hash_cells, rank_in_groups


def rendezvous(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 to n - 1) that wins the draw for ``key``.

    Every shard draws an exponential waiting time from a hash of key and
    shard, divided by its weight, and the shortest wins.  A new shard changes
    no other draw, so it only takes records, in proportion to its weight.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above 0")
    draws = []
    for shard, weight in enumerate(weights):
        # The upper 53 bits of the hash as a number strictly between 0 and 1.
        u = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        draws.append(F.struct((-F.ln(u) / F.lit(float(weight))).alias("wait"), F.lit(shard).alias("shard")))
    return (F.least(*draws) if len(draws) > 1 else draws[0])["shard"]


def assign_shards(records: DataFrame, weights: Sequence[float], key: str = "doc_id",
                  grown: Sequence[float] | None = None) -> DataFrame:
    """Add ``shard``, ``slot`` and ``grown_shard`` to every record.

    ``slot`` numbers the records of a shard from 0 without gaps, in the order
    of a hash part and the key.  ``grown_shard`` is the shard under the
    weights ``grown``, by default one more shard of the mean weight.  The key
    alone decides, so records that repeat a key, or have none, share a shard.
    Columns of these three names are replaced, all others stay.
    """
    grown = grown or [*weights, sum(weights) / len(weights)]
    row = F.struct(*[F.col(c) for c in records.columns if c.lower() not in ("shard", "slot", "grown_shard")])
    placed = records.select(F.col(key).alias("key"), row.alias("row"), rendezvous(F.col(key), weights).alias("shard"),
                            rendezvous(F.col(key), grown).alias("grown_shard"),
                            hash_cells(records.count(), key).alias("cell"))
    return rank_in_groups(placed, ["shard"], "cell", [F.col("key")], "slot") \
        .select("row.*", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard")
