"""Exact ranks and order statistics without a single-partition window.

A global ``row_number`` over millions of rows runs in one task.  Here the
order key is first mapped to a coarse, order-preserving bucket; bucket sizes
are counted (a small table), turned into offsets by a prefix sum over that
small table, and rows are then ranked only inside their bucket.  The result
is exact and the work is spread over as many tasks as there are buckets.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, partition_cols: list[str], order_col: Column, bucket: Column,
                name: str = "_rank") -> DataFrame:
    """Add ``name``: 1-based row number of each row ordered by ``order_col`` within ``partition_cols``.

    ``bucket`` must be non-decreasing in ``order_col`` (e.g. a prefix of a hash
    string, or a range bucket of a number); its cardinality bounds the size of
    the offset table, which is broadcast.
    """
    keyed = df.withColumn("_bucket", bucket).withColumn("_order", order_col)
    sizes = keyed.groupBy(*partition_cols, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*partition_cols).orderBy("_bucket")
    offsets = sizes.withColumn("_offset", F.sum("_n").over(w) - F.col("_n")).drop("_n")
    inner = Window.partitionBy(*partition_cols, "_bucket").orderBy("_order")
    joined = keyed.join(F.broadcast(offsets), [*partition_cols, "_bucket"])
    return (joined.withColumn(name, F.row_number().over(inner) + F.col("_offset"))
            .drop("_bucket", "_order", "_offset"))


def ceil_fraction(n: Column, fraction: float) -> Column:
    """ceil(fraction x n) in exact integer arithmetic (0.2 x 15 is 3, not 4)."""
    frac = Fraction(str(fraction)).limit_denominator(10 ** 9)
    num, den = frac.numerator, frac.denominator
    return F.floor((n * num + (den - 1)) / den).cast("long")


def range_bucket(value: Column, bounds: Column, n: Column, rows_per_bucket: int = 1_000_000) -> Column:
    """Order-preserving bucket of a number between ascending quantile ``bounds`` of ``n`` values.

    Every stretch between two bounds is cut into as many equal ranges as its
    share of the values needs, so buckets grow in number with the data.
    """
    place = F.size(F.filter(bounds, lambda b: b < value))
    low, high = F.get(bounds, place - 1), F.get(bounds, place)
    ranges = F.ceil(n / F.size(bounds) / rows_per_bucket)
    inside = F.ceil(ranges * F.coalesce(F.try_divide(value - low, high - low), F.lit(0.0)))
    return place.cast("long") * F.lit(1 << 32) + inside


def hex_bucket(hex_col: Column, digits: int = 3) -> Column:
    """Order-preserving bucket of a lowercase hex string: its first ``digits`` characters."""
    return F.substring(hex_col, 1, digits)
