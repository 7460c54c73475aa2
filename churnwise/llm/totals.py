"""Running totals and gapless ranks inside groups of any size."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hash_cells(rows: int, *keys: str, rows_per_cell: int = 100_000) -> Column:
    """A hash part of the keys, with as many parts as keep each near ``rows_per_cell`` rows."""
    return F.pmod(F.xxhash64(*keys), F.lit(max(1, math.ceil(rows / rows_per_cell))))


def rank_in_groups(rows: DataFrame, groups: list[str], cell: str, order: list[Column], name: str) -> DataFrame:
    """Add ``name``: the gapless position from 0 of every row in its group.

    A group is never ordered as a whole: its rows are ordered by ``cell``
    first, so one task sorts one cell, and small per-cell counts give every
    cell its starting position.  Null group values form a group of their own.
    """
    # One struct as the key joins null groups too, and the join and the ranking share one shuffle.
    keyed = rows.withColumn("_at", F.struct(*groups, cell))
    sizes = keyed.groupBy("_at").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*[F.col("_at")[g] for g in groups]).orderBy(F.col("_at")[cell]) \
        .rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(F.col("_at").alias("_of"), F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("_at").orderBy(*order)
    return keyed.join(starts, F.col("_at") == F.col("_of")) \
        .withColumn(name, F.col("_start") + F.row_number().over(inside) - 1).drop("_at", "_of", "_start")
