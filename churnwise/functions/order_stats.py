"""Exact order statistics per group, computed without collecting a group.

An approximate quantile sketch per group brackets every requested rank between
two values.  Values below a bracket are only counted; those inside it, about a
hundredth of the group, are counted one by one and ordered.  So the exact k-th
smallest value is found without moving most values between tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BUCKETS = 256


def kth_smallest(long: DataFrame, targets: DataFrame, group: str = "column_name",
                 value: str = "value", buckets: int = _BUCKETS) -> DataFrame:
    """For each (group, k) of ``targets``, the k-th smallest ``value`` of that group.

    ``long`` holds one row per observation (group, value), NULLs removed.
    Returns (group, k, value); k outside 1..n gives no row.
    """
    probs = [i / buckets for i in range(buckets + 1)]
    bounds = long.groupBy(group).agg(F.percentile_approx(value, probs, 10 * buckets).alias("_b"),
                                     F.count(F.lit(1)).alias("_size"))
    # The sketch errs by a tenth of a bucket at most, so a whole bucket to spare on both sides is enough.
    place = F.floor(F.col("k") * buckets / F.col("_size")).cast("int")
    brackets = (targets.join(bounds, group).filter(F.col("k").between(1, F.col("_size")))
                .select(group, "k", F.get("_b", place - 1).alias("_low"), F.get("_b", place + 2).alias("_high")))
    v = F.col(value)
    inside = F.when(F.col("_low").isNull() | (v >= F.col("_low")), v)
    counts = (long.join(F.broadcast(brackets), group).filter(F.col("_high").isNull() | (v <= F.col("_high")))
              .groupBy(group, "k", inside.alias(value)).agg(F.count(F.lit(1)).alias("_c")))
    upto = Window.partitionBy(group, "k").orderBy(F.col(value).asc_nulls_first())
    return (counts.withColumn("_cum", F.sum("_c").over(upto)).filter(F.col(value).isNotNull() & (F.col("_cum") >= F.col("k")))
            .groupBy(group, "k").agg(F.min(value).alias(value)))


def to_long(df: DataFrame, cols: list[str], name: str = "column_name", value: str = "value") -> DataFrame:
    """One row per (column, non-NULL value) of the given numeric columns, as doubles."""
    pairs = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).try_cast("double").alias(value)) for c in cols])
    return df.select(F.explode(pairs).alias("_p")).select(f"_p.{name}", f"_p.{value}").filter(
        F.col(value).isNotNull())
