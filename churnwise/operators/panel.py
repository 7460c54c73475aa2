"""Revenue panel operators: conform, filter, collapse to the grain, audit.

The panel has one row per billing line of a customer-product-month; a grain
(product family, group, parent, child, month) may span several rows, and a
load may deliver a row twice under the same ``row_id``.  Everything here is a
filter, projection or grouped aggregate, so Catalyst pushes the predicates
into the Parquet scan and aggregates partially before each shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.functions.columns import finite_or_null, not_excluded, round_whole
from churnwise.spec import GRAIN, KEY, PanelSpec

# Source amount columns and the names the matrix uses for them.
AMOUNT_RENAMES = {
    "arr": "arr",
    "arr_lm": "arr_lm",
    "arr_ly": "arr_12mo_ago",
    "arr_vs_lm": "arr_vs_lm",
    "arr_vs_ly": "arr_vs_12mo_ago",
}
# Twelve-month expansion measures summed into the grain.
LTM_EXPANSION = ("ltm_delta_upsell_organic", "ltm_delta_downsell_organic",
                 "ltm_delta_upsell_m_a", "ltm_delta_downsell_m_a")


def conform_revenue_columns(panel: DataFrame) -> DataFrame:
    """Rename the year-ago columns, round the five ARR amounts, NULL non-finite numbers."""
    keep = ["row_id", "month", "product_division", "product_family", "product_group",
            "parent_id", "child_id"]
    amounts = [round_whole(finite_or_null(src)).alias(dst) for src, dst in AMOUNT_RENAMES.items()]
    return panel.select(*keep, *amounts)


def line_filter(spec: PanelSpec):
    """Division, excluded families and known customer ids."""
    return ((F.col("product_division") == spec.division)
            & not_excluded("product_family", spec.excluded_families)
            & F.col("parent_id").isNotNull() & F.col("child_id").isNotNull())


def one_per_row_id(df: DataFrame) -> DataFrame:
    """One row per ``row_id``; a repeated delivery is an identical copy, so it counts once.

    Written as a grouped aggregate with text columns as keys and ``max`` over
    the fixed-width columns, so Spark plans a hash aggregate that drops copies
    on the map side before the shuffle (a sort-based ``first`` per column is
    avoided).
    """
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) or f.name == "row_id"]
    rest = [c for c in df.columns if c not in text]
    return df.groupBy(*text).agg(*[F.max(c).alias(c) for c in rest]).select(*df.columns)


def active_revenue(panel: DataFrame, spec: PanelSpec = PanelSpec()) -> DataFrame:
    """Rows carrying revenue for the division, excluded families left out.

    Unlike the modelling filters, ids may be NULL here and no month limit applies.
    """
    cond = ((F.col("product_division") == spec.division)
            & not_excluded("product_family", spec.excluded_families)
            & (round_whole("arr") != 0))
    return panel.filter(cond).select("row_id", "month", "product_family", "product_group",
                                     "parent_id", "child_id", "arr")


def closed_months(panel: DataFrame, spec: PanelSpec = PanelSpec(), lag: int | None = None) -> DataFrame:
    """Rows of months already closed at the run date, ``lag`` months back."""
    return panel.filter(F.col("month") <= F.lit(spec.cutoff(lag)))


def active_rows(panel: DataFrame, spec: PanelSpec = PanelSpec(), lag: int | None = None,
                dedupe: bool = True) -> DataFrame:
    """Rows that count towards the grain: line filter, closed month, non-zero rounded ARR.

    ``dedupe`` keeps one row per ``row_id`` (a repeated delivery counts once).
    """
    rows = panel.filter(line_filter(spec) & (F.col("month") <= F.lit(spec.cutoff(lag)))
                        & (round_whole("arr") != 0))
    return one_per_row_id(rows) if dedupe else rows


def _sum_whole(col: str, when=None):
    value = F.coalesce(round_whole(col), F.lit(0.0))
    return F.sum(value if when is None else F.when(when, value))


def collapse_to_grain(rows: DataFrame) -> DataFrame:
    """One row per grain: sums of rounded amounts, max of flags and dates, min join month."""
    sums = [_sum_whole(src).alias(dst) for src, dst in AMOUNT_RENAMES.items()]
    sums += [_sum_whole(c).alias(c) for c in LTM_EXPANSION]
    return rows.groupBy(*GRAIN).agg(
        *sums,
        F.max(F.coalesce("monthly_flag_upsell", F.lit(0))).alias("monthly_flag_upsell"),
        F.max(F.coalesce("monthly_flag_downsell", F.lit(0))).alias("monthly_flag_downsell"),
        F.max("customer_churn_month").alias("customer_churn_month"),
        F.max("product_lifetime").alias("product_lifetime"),
        F.min("product_join_month").alias("product_join_month"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def grain_check(panel: DataFrame, spec: PanelSpec = PanelSpec()) -> DataFrame:
    """Row count against distinct grain count of the active rows as loaded."""
    rows = active_rows(panel, spec, dedupe=False)
    per_grain = rows.groupBy(*GRAIN).agg(F.count(F.lit(1)).alias("n"))
    return per_grain.agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_grains"),
        F.count(F.when(F.col("n") > 1, 1)).alias("n_repeated_grains"),
    ).select("n_rows", "n_grains", "n_repeated_grains",
             (F.col("n_rows") == F.col("n_grains")).alias("unique"))


def duplicate_grain_rows(panel: DataFrame, spec: PanelSpec = PanelSpec()) -> DataFrame:
    """Every active row, as loaded, whose grain holds two or more rows."""
    rows = active_rows(panel, spec, dedupe=False).select("row_id", "system", "arr", *GRAIN).alias("r")
    counts = (rows.groupBy(*GRAIN).agg(F.count(F.lit(1)).alias("n_in_grain"))
              .filter("n_in_grain > 1").alias("c"))
    joined = rows.join(counts, [F.col(f"r.{c}").eqNullSafe(F.col(f"c.{c}")) for c in GRAIN], "inner")
    return joined.select("r.row_id", "r.system", "r.arr", "c.n_in_grain", *[F.col(f"r.{c}") for c in GRAIN])


def first_seen(panel: DataFrame, spec: PanelSpec = PanelSpec()) -> DataFrame:
    """First active month of each customer-product over the whole history, and its ARR."""
    grain = active_rows(panel, spec).groupBy(*GRAIN).agg(_sum_whole("arr").alias("arr"))
    return grain.groupBy(*KEY).agg(F.min("month").alias("first_month"),
                                   F.min_by("arr", "month").alias("first_arr"))


def newest_active_rows(panel: DataFrame, spec: PanelSpec = PanelSpec()) -> DataFrame:
    """Active rows of the newest closed month at the scoring lag.

    A small aggregate finds the month; as a literal it then prunes the scan,
    so no older month is read.  Without any active row the result is empty.
    """
    newest = (active_rows(panel, spec, lag=spec.score_lag, dedupe=False)
              .agg(F.max("month").alias("month")).first()["month"])
    return active_rows(panel.filter(F.col("month") == F.lit(newest).cast("date")), spec, lag=spec.score_lag)


def latest_month_rows(panel: DataFrame, spec: PanelSpec = PanelSpec()) -> DataFrame:
    """Grains of the newest closed month at the scoring lag, with their ARR."""
    return newest_active_rows(panel, spec).groupBy(*GRAIN).agg(_sum_whole("arr").alias("arr"))


def mature_window(labelled: DataFrame, start: dt.date, horizon: int = 12, newest: dt.date | None = None) -> DataFrame:
    """Rows from ``start`` up to the latest month minus ``horizon`` months.

    The latest month is looked up in the rows unless ``newest`` gives it, in
    which case both ends of the window reach the scan as plain filters.
    """
    recent = labelled.filter(F.col("month") >= F.lit(start))
    if newest is not None:
        return recent.filter(F.col("month") <= F.add_months(F.lit(newest), -horizon))
    bounds = labelled.agg(F.add_months(F.max("month"), -horizon).alias("_last"))
    return recent.join(F.broadcast(bounds), F.col("month") <= F.col("_last")).drop("_last")


def quarantine(panel: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into (usable, quarantined): quarantined rows lack a customer id."""
    bad = F.col("parent_id").isNull() | F.col("child_id").isNull()
    return panel.filter(~bad), panel.filter(bad)


def assert_unique(df: DataFrame, keys: list[str]) -> None:
    """Fail when any key occurs twice (one grouped count, stopped at the first repeat)."""
    repeated = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").limit(1).count()
    if repeated:
        raise AssertionError(f"rows are not unique at {keys}")
