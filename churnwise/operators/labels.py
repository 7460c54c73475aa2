"""Churn events, label months, blackout and the labelled grain.

A lapse shows as an event row in the month after a customer-product run
ends.  For each key (family, group, parent, child) and event kind, E is the
month of the first event.  Months E-12 to E-3 are labelled positive; months
E-2 to E are too close to act on and are removed for every kind.

``labelled_grain`` computes all of this with one grouped aggregate to the
grain and one window over the key, so no join or generated month rows are
needed at scale; the generator operators below serve audits and reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.columns import month_index, round_whole
from churnwise.operators.panel import AMOUNT_RENAMES, LTM_EXPANSION, line_filter, one_per_row_id
from churnwise.spec import GRAIN, KEY, KIND_LABEL, KINDS, LABELS, PanelSpec


def _flag(col: str):
    return F.coalesce(F.col(col), F.lit(0)) == 1


def event_condition(spec: PanelSpec):
    """A churn or downgrade row from the first event year whose product run has closed."""
    return ((_flag("monthly_flag_churn") | _flag("monthly_flag_downgrade"))
            & (F.col("month") >= F.lit(spec.min_month))
            & (F.col("product_last_month") < F.lit(spec.event_before)))


def event_rows(panel: DataFrame, spec: PanelSpec = PanelSpec()) -> DataFrame:
    """Event rows of the business line, one per ``row_id``."""
    return one_per_row_id(panel.filter(line_filter(spec) & event_condition(spec)))


def churn_events(panel: DataFrame, spec: PanelSpec = PanelSpec()) -> DataFrame:
    """Event rows routed to their kinds: churn, downgrade and any (one row per kind)."""
    kinds = F.array_compact(F.array(
        F.when(_flag("monthly_flag_churn"), F.lit("churn")),
        F.when(_flag("monthly_flag_downgrade"), F.lit("downgrade")),
        F.lit("any"),
    ))
    return (event_rows(panel, spec)
            .select(F.explode(kinds).alias("kind"), "row_id", *GRAIN))


def first_event_month(panel: DataFrame, spec: PanelSpec = PanelSpec()) -> DataFrame:
    """Earliest churn, downgrade and either event month per key."""
    return event_rows(panel, spec).groupBy(*KEY).agg(
        F.min(F.when(_flag("monthly_flag_churn"), F.col("month"))).alias("first_churn"),
        F.min(F.when(_flag("monthly_flag_downgrade"), F.col("month"))).alias("first_downgrade"),
        F.min("month").alias("first_any"),
    )


def _kind_months(first_events: DataFrame, lo: int, hi: int) -> DataFrame:
    """For each key and kind with first month E, one row per month E-hi .. E-lo."""
    stacked = first_events.select(*KEY, F.explode(F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.col(f"first_{kind}").alias("event"))
        for kind in KINDS])).alias("k")).filter(F.col("k.event").isNotNull())
    months = F.sequence(F.add_months("k.event", -hi), F.add_months("k.event", -lo),
                        F.expr("INTERVAL 1 MONTH"))
    return stacked.select(F.col("k.kind").alias("kind"), *KEY, F.explode(months).alias("month"))


def label_months(first_events: DataFrame, spec: PanelSpec = PanelSpec()) -> DataFrame:
    """Months labelled positive per key and kind: E-far to E-near."""
    return (_kind_months(first_events, spec.near, spec.far)
            .select("kind", F.lit(1).alias("label"), *GRAIN))


def blackout_months(first_events: DataFrame, spec: PanelSpec = PanelSpec()) -> DataFrame:
    """Months too near an event to act on, per key and kind: E-(near-1) to E."""
    return _kind_months(first_events, 0, spec.near - 1).select("kind", *GRAIN)


def merge_labels(labels: DataFrame) -> DataFrame:
    """One row per labelled grain with a 0/1 flag per kind, each kind labelled on its own."""
    return labels.groupBy(*GRAIN).agg(*[
        F.max(F.when(F.col("kind") == kind, 1).otherwise(0)).alias(KIND_LABEL[kind])
        for kind in KINDS])


def grain_with_history(panel: DataFrame, spec: PanelSpec = PanelSpec(), lag: int | None = None) -> DataFrame:
    """Collapsed active grains over the whole history, with key-level event and first-seen columns.

    One aggregate to the grain carries both active rows (closed month, non-zero
    rounded ARR) and event rows; a window over the key then adds the first
    event month per kind and the first active month and its ARR.
    """
    active = (F.col("month") <= F.lit(spec.cutoff(lag))) & (round_whole("arr") != 0)
    event = event_condition(spec)
    used = [*GRAIN, "row_id", *AMOUNT_RENAMES, *LTM_EXPANSION, "monthly_flag_upsell", "monthly_flag_downsell",
            "customer_churn_month", "product_lifetime", "product_join_month"]
    # The only shuffle: a child's rows hold all copies of a row id, every grain
    # and key (which contain the child) and every (child, month), so the
    # aggregates and key windows here and the customer totals later need no other.
    rows = one_per_row_id(
        panel.filter(line_filter(spec) & (active | event))
        .select(*used, active.alias("_active"), (event & _flag("monthly_flag_churn")).alias("_churn_ev"),
                (event & _flag("monthly_flag_downgrade")).alias("_down_ev"))
        .repartition("child_id"))

    def total(col: str):
        return F.sum(F.when(F.col("_active"), F.coalesce(round_whole(col), F.lit(0.0))))

    grain = rows.groupBy(*GRAIN).agg(
        F.max("_active").alias("_active"),
        *[total(src).alias(dst) for src, dst in AMOUNT_RENAMES.items()],
        *[total(c).alias(c) for c in LTM_EXPANSION],
        F.max(F.when(F.col("_active"), F.coalesce("monthly_flag_upsell", F.lit(0)))).alias("monthly_flag_upsell"),
        F.max(F.when(F.col("_active"), F.coalesce("monthly_flag_downsell", F.lit(0)))).alias("monthly_flag_downsell"),
        F.max(F.when(F.col("_active"), F.col("customer_churn_month"))).alias("customer_churn_month"),
        F.max(F.when(F.col("_active"), F.col("product_lifetime"))).alias("product_lifetime"),
        F.min(F.when(F.col("_active"), F.col("product_join_month"))).alias("product_join_month"),
        F.count(F.when(F.col("_active"), 1)).alias("n_rows"),
        F.min(F.when(F.col("_churn_ev"), F.col("month"))).alias("_ev_churn"),
        F.min(F.when(F.col("_down_ev"), F.col("month"))).alias("_ev_down"),
    )
    by_key = Window.partitionBy(*KEY)
    active_month = F.when(F.col("_active"), F.col("month"))
    return (grain
            .withColumn("first_churn", F.min("_ev_churn").over(by_key))
            .withColumn("first_downgrade", F.min("_ev_down").over(by_key))
            .withColumn("first_any", F.least("first_churn", "first_downgrade"))
            .withColumn("first_month", F.min(active_month).over(by_key))
            .withColumn("first_arr", F.min_by(F.when(F.col("_active"), F.col("arr")), active_month).over(by_key))
            .filter(F.col("_active"))
            .drop("_active", "_ev_churn", "_ev_down"))


def apply_labels(grain: DataFrame, spec: PanelSpec = PanelSpec()) -> DataFrame:
    """Remove blackout months and add the three labels from the first event months."""
    gaps = {kind: month_index(f"first_{kind}") - month_index("month") for kind in KINDS}
    blackout = None
    for gap in gaps.values():
        near = gap.between(0, spec.near - 1)
        blackout = near if blackout is None else (blackout | near)
    out = grain.filter(~F.coalesce(blackout, F.lit(False)))
    for kind, gap in gaps.items():
        out = out.withColumn(KIND_LABEL[kind],
                             F.coalesce(gap.between(spec.near, spec.far), F.lit(False)).cast("int"))
    return out


def labelled_history(panel: DataFrame, spec: PanelSpec = PanelSpec(), lag: int | None = None) -> DataFrame:
    """Labelled grains from the first event year on, blackout removed; all grain columns kept."""
    grain = grain_with_history(panel, spec, lag).filter(F.col("month") >= F.lit(spec.min_month))
    return apply_labels(grain, spec)


def labelled_grain(panel: DataFrame, spec: PanelSpec = PanelSpec()) -> DataFrame:
    """One row per customer-product-month with its ARR and the three churn labels."""
    return labelled_history(panel, spec).select(*GRAIN, "arr", *LABELS)


def drop_blackout(panel: DataFrame, spec: PanelSpec = PanelSpec()) -> DataFrame:
    """Active grains from the first event year on, without months near a first event."""
    return labelled_history(panel, spec).select(*GRAIN, "arr")
