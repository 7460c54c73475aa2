"""Recurring-revenue movements and cohort retention over collapsed panel grains."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.spec import KEY

MOVEMENTS = ("new_customer", "cross_sell", "upsell", "downsell", "downgrade", "churn")


def arr_bridge(grain: DataFrame) -> DataFrame:
    """Opening ARR, its six movements and closing ARR per product family and month.

    Every grain counts in its own month and as last month's revenue in the
    next, so one grouped aggregate pairs the months without a self-join.  A
    customer is a child: what appears or goes is new business or churn only if
    the child has nothing else in the other month.
    """
    newest = grain.agg(F.max("month").alias("_newest"))
    none = F.lit(None).cast("double")
    pairs = F.array(F.struct(F.col("month"), F.col("arr").alias("now"), none.alias("before")),
                    F.struct(F.add_months("month", 1).alias("month"), none.alias("now"), F.col("arr").alias("before")))
    both = (grain.select(*KEY, F.inline(pairs)).join(F.broadcast(newest), F.col("month") <= F.col("_newest"))
            .groupBy(*KEY, "month").agg(F.sum("now").alias("now"), F.sum("before").alias("before")))
    child = Window.partitionBy("child_id", "month")
    kind = (F.when(F.col("before").isNull(), F.when(F.count("before").over(child) == 0, "new_customer").otherwise("cross_sell"))
            .when(F.col("now").isNull(), F.when(F.count("now").over(child) == 0, "churn").otherwise("downgrade"))
            .when(F.col("now") > F.col("before"), "upsell").when(F.col("now") < F.col("before"), "downsell"))
    change = F.coalesce("now", F.lit(0.0)) - F.coalesce("before", F.lit(0.0))
    return both.withColumn("kind", kind).groupBy("product_family", "month").agg(
        F.coalesce(F.sum("before"), F.lit(0.0)).alias("opening"),
        *[F.sum(F.when(F.col("kind") == m, change).otherwise(0.0)).alias(m) for m in MOVEMENTS],
        F.coalesce(F.sum("now"), F.lit(0.0)).alias("closing"))


def cohort_retention(grain: DataFrame) -> DataFrame:
    """Customers and ARR left of each joining month's cohort after every further month, empty months included."""
    first = F.min("month").over(Window.partitionBy("child_id"))
    active = (grain.groupBy("child_id", "month").agg(F.sum("arr").alias("arr")).withColumn("cohort_month", first)
              .groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("n_active"), F.sum("arr").alias("arr")))
    start = active.where("month = cohort_month").select("cohort_month", F.col("n_active").alias("n_customers"),
                                                        F.col("arr").alias("arr_start"))
    newest = active.agg(F.max("month").alias("_newest"))
    months = F.sequence("cohort_month", "_newest", F.expr("INTERVAL 1 MONTH"))
    grid = start.join(F.broadcast(newest)).select("cohort_month", "n_customers", "arr_start",
                                                  F.posexplode(months).alias("age_months", "month"))
    n, arr = F.coalesce("n_active", F.lit(0)), F.coalesce("arr", F.lit(0.0))
    return grid.join(active, ["cohort_month", "month"], "left").select(
        "cohort_month", "age_months", "n_customers", n.alias("n_active"), "arr_start", arr.alias("arr"),
        (n / F.col("n_customers")).alias("customer_retention"), F.try_divide(arr, "arr_start").alias("arr_retention"))
