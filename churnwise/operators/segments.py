"""Churn rate by ARR band and by account-manager interaction band.

Bands are first-match threshold rules; the cross-cut is reported over the
full band grid, empty cells included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.spec import TARGET

# ARR bands, first match on arr < upper bound; larger ARR falls in no band.
ARR_BANDS = (("0-5k", 5000.0), ("5k-10k", 10000.0), ("10k-15k", 15000.0), ("15k-20k", 20000.0),
             ("20k-25k", 25000.0), ("25k-1m", 1000000.0))
# Interaction bands: exactly 1, then first match on interactions < upper bound.
INTERACTION_BANDS = (("1", None), ("<5", 5.0), ("<10", 10.0), ("<15", 15.0), ("<20", 20.0),
                     ("<100", 100.0))
# Pivot column names of the ARR bands.
ARR_BAND_COLUMNS = {"0-5k": "b_0_5k", "5k-10k": "b_5k_10k", "10k-15k": "b_10k_15k",
                    "15k-20k": "b_15k_20k", "20k-25k": "b_20k_25k", "25k-1m": "b_25k_1m"}


def arr_band(col: str = "arr") -> F.Column:
    c = F.col(col)
    expr = None
    for name, upper in ARR_BANDS:
        cond = (c >= 0) & (c < upper)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr


def interaction_band(col: str = "l12m_am_interactions") -> F.Column:
    c = F.col(col)
    expr = F.when(c == 1, "1")
    for name, upper in INTERACTION_BANDS[1:]:
        expr = expr.when(c < upper, name)
    return expr


def churn_by_band(rows: DataFrame, label: str = TARGET) -> DataFrame:
    """Per ARR band: largest ARR, distinct parents, rows and churn rate."""
    banded = rows.withColumn("arr_band", arr_band()).filter(F.col("arr_band").isNotNull())
    return banded.groupBy("arr_band").agg(
        F.max("arr").alias("max_arr"),
        F.countDistinct("parent_id").alias("n_parents"),
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.col(label).cast("double")).alias("churn_rate"),
    )


def band_grid(spark: SparkSession) -> DataFrame:
    """All 36 (ARR band, interaction band) cells."""
    cells = [(a, i) for a, _ in ARR_BANDS for i, _ in INTERACTION_BANDS]
    return spark.createDataFrame(cells, "arr_band string, interaction_band string")


def churn_cross_cut(rows: DataFrame, label: str = TARGET) -> DataFrame:
    """Distinct parents and churn rate in every ARR by interaction cell, empty cells kept."""
    banded = (rows.withColumn("arr_band", arr_band()).withColumn("interaction_band", interaction_band())
              .filter(F.col("arr_band").isNotNull() & F.col("interaction_band").isNotNull()))
    cells = banded.groupBy("arr_band", "interaction_band").agg(
        F.countDistinct("parent_id").alias("n_parents"),
        F.avg(F.col(label).cast("double")).alias("churn_rate"))
    grid = band_grid(rows.sparkSession)
    return (grid.join(cells, ["arr_band", "interaction_band"], "left")
            .select("arr_band", "interaction_band",
                    F.coalesce("n_parents", F.lit(0)).cast("bigint").alias("n_parents"), "churn_rate"))


def churn_pivot(cross_cut: DataFrame) -> DataFrame:
    """The cross-cut as a matrix: one row per interaction band, one column per ARR band."""
    values = [a for a, _ in ARR_BANDS]
    wide = cross_cut.groupBy("interaction_band").pivot("arr_band", values).agg(F.first("churn_rate"))
    return wide.select("interaction_band", *[F.col(f"`{a}`").alias(ARR_BAND_COLUMNS[a]) for a in values])
