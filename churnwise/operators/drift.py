"""How far the values of features have moved from a baseline period, month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _counts(rows: DataFrame, features: list[str], kind: str) -> DataFrame:
    """Rows per feature, period and value; NaN and infinity count as missing."""
    def value(name: str):
        if kind == "string":
            return F.col(name)
        v = F.col(name).cast("double")
        return F.when(~F.isnan(v) & (F.abs(v) < float("inf")), v)

    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), value(f).cast(kind).alias("value")) for f in features])
    return rows.select("period", F.inline(pairs)).groupBy("feature", "period", "value").agg(F.count(F.lit(1)).alias("n"))


def drift(rows: DataFrame, numeric: list[str], text: list[str]) -> DataFrame:
    """Per feature and compared month: rows, share without a value and distance from the baseline.

    ``rows`` has ``period``: a month, or null for baseline rows.  Numbers are
    compared by the largest gap between the two distribution functions, text by
    half the summed differences in share.  Values are counted first; their
    running sums go by coarse value band and then inside each band, so no task
    sees all values of a feature.
    """
    parts = [(_counts(rows, names, kind), kind) for names, kind in ((numeric, "double"), (text, "string")) if names]
    out = None
    for counts, kind in parts:
        totals = counts.where("period is not null").groupBy("feature", "period").agg(
            F.sum("n").alias("n_rows"), F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("n_month"))
        base = counts.where("period is null and value is not null")
        sizes = base.groupBy("feature").agg(F.sum("n").alias("n_base"))
        both = counts.where("period is not null and value is not null") \
            .select("feature", "period", "value", "n", F.lit(0).cast("long").alias("b")) \
            .union(base.select("feature", "value", F.col("n").alias("b")).join(totals.select("feature", "period"), "feature")
                   .select("feature", "period", "value", F.lit(0).cast("long"), "b")) \
            .groupBy("feature", "period", "value").agg(F.sum("n").alias("n"), F.sum("b").alias("b"))
        shared = totals.join(sizes, "feature", "left")
        gap = F.abs(F.col("n") / F.col("n_month") - F.col("b") / F.col("n_base"))
        if kind == "string":
            found = both.join(shared, ["feature", "period"]).groupBy("feature", "period").agg((F.sum(gap) / 2).alias("distance"))
        else:
            band = F.floor(100 * F.signum("value") * F.log1p(1000 * F.abs("value")))
            banded = both.withColumn("band", band)
            before = Window.partitionBy("feature", "period").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
            offsets = banded.groupBy("feature", "period", "band").agg(F.sum("n").alias("n"), F.sum("b").alias("b")).select(
                "feature", "period", "band", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n0"),
                F.coalesce(F.sum("b").over(before), F.lit(0)).alias("b0"))
            upto = Window.partitionBy("feature", "period", "band").orderBy("value")
            found = banded.join(offsets, ["feature", "period", "band"]).select(
                "feature", "period", (F.col("n0") + F.sum("n").over(upto)).alias("n"),
                (F.col("b0") + F.sum("b").over(upto)).alias("b")) \
                .join(shared, ["feature", "period"]).groupBy("feature", "period").agg(F.max(gap).alias("distance"))
        part = shared.join(found, ["feature", "period"], "left").select(
            "feature", F.col("period").alias("month"), "n_rows",
            (1 - F.coalesce("n_month", F.lit(0)) / F.col("n_rows")).alias("null_share"),
            F.when(F.col("n_month").isNotNull() & F.col("n_base").isNotNull(), F.col("distance")).alias("distance"))
        out = part if out is None else out.union(part)
    return out
