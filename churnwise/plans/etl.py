"""Panel and label jobs: the revenue panel to the labelled grain and its audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import labels as L
from churnwise.operators import panel as P
from churnwise.sources.publish import fresh_target, latest_commit, measured, publish, read_latest, table_target
from churnwise.sources.tables import inputs_version, read_panel
from churnwise.spec import GRAIN, PanelSpec, SplitSpec

SPEC = PanelSpec()
SPLIT = SplitSpec()


def saved_history(spark: SparkSession, root: str, spec: PanelSpec = SPEC) -> tuple[DataFrame, dt.date | None]:
    """The labelled grain with all its columns and its newest month, saved once for each state of the panel.

    Splits, segment reports and the mature window all read these rows instead
    of collapsing the panel again.  They are sorted by parent inside each
    task's files, so per-parent aggregates combine early, and no task has to
    hold all rows of a large parent.  The newest month is measured on writing.
    """
    target = table_target(spark, root, "labelled_history", inputs_version(spark, root, "revenue_snowball"), repr(spec))
    if latest_commit(spark, target) is None:
        rows = L.labelled_history(read_panel(spark, root), spec).sortWithinPartitions("parent_id", "month")
        publish(rows, target, measures={"newest": F.max("month")})
    newest = measured(spark, target)["newest"]
    return read_latest(spark, target), None if newest is None else dt.date.fromisoformat(newest)


def conform_revenue_columns(spark: SparkSession, root: str) -> DataFrame:
    """Raw panel with year-ago columns renamed and ARR amounts rounded."""
    return P.conform_revenue_columns(read_panel(spark, root))


def active_revenue(spark: SparkSession, root: str) -> DataFrame:
    """HCM panel rows carrying revenue, bureau families left out."""
    return P.active_revenue(read_panel(spark, root), SPEC)


def closed_months(spark: SparkSession, root: str) -> DataFrame:
    """Rows of closed months at the training lag and at the scoring lag, tagged by lag."""
    panel = read_panel(spark, root)
    parts = [P.closed_months(panel, SPEC, lag).select(F.lit(lag).alias("lag"), "row_id", "month")
             for lag in (SPEC.train_lag, SPEC.score_lag)]
    return parts[0].unionByName(parts[1])


def churn_events(spark: SparkSession, root: str) -> DataFrame:
    """Churn and downgrade event rows routed to churn, downgrade and any."""
    return L.churn_events(read_panel(spark, root), SPEC)


def first_event_month(spark: SparkSession, root: str) -> DataFrame:
    """First churn, downgrade and either event month of each customer-product."""
    return L.first_event_month(read_panel(spark, root), SPEC)


def label_months(spark: SparkSession, root: str) -> DataFrame:
    """Positive label months, E-12 to E-3, per key and kind."""
    return L.label_months(L.first_event_month(read_panel(spark, root), SPEC), SPEC)


def blackout_months(spark: SparkSession, root: str) -> DataFrame:
    """Blackout months, E-2 to E, per key and kind."""
    return L.blackout_months(L.first_event_month(read_panel(spark, root), SPEC), SPEC)


def merge_labels(spark: SparkSession, root: str) -> DataFrame:
    """Label months of the three kinds merged to one row per grain."""
    first = L.first_event_month(read_panel(spark, root), SPEC)
    return L.merge_labels(L.label_months(first, SPEC))


def drop_blackout(spark: SparkSession, root: str) -> DataFrame:
    """Active grains with the months just before a first event removed."""
    return L.drop_blackout(read_panel(spark, root), SPEC)


def collapse_to_grain(spark: SparkSession, root: str) -> DataFrame:
    """Active rows collapsed to one row per customer-product-month."""
    grain = L.grain_with_history(read_panel(spark, root), SPEC)
    return grain.select(*[c for c in P.collapse_to_grain(P.active_rows(read_panel(spark, root), SPEC)).columns])


def labelled_grain(spark: SparkSession, root: str) -> DataFrame:
    """The labelled grain: ARR and three churn labels per customer-product-month.

    Rows without a parent or child id are set aside in a quarantine table,
    and the result is checked to hold each grain once.
    """
    from churnwise.session import materialise

    usable, quarantined = P.quarantine(read_panel(spark, root))
    publish(quarantined, table_target(spark, root, "panel_quarantine"))
    out = materialise(L.labelled_grain(usable, SPEC))
    P.assert_unique(out, list(GRAIN))
    return out


def accountancy_labelled_grain(spark: SparkSession, root: str) -> DataFrame:
    """The labelled grain of the Accountancy line, by the same rules."""
    return L.labelled_grain(read_panel(spark, root), PanelSpec(division="Accountancy"))


def first_seen(spark: SparkSession, root: str) -> DataFrame:
    """First active month and its ARR per customer-product."""
    return P.first_seen(read_panel(spark, root), SPEC)


def grain_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether the active panel is unique at its grain."""
    return P.grain_check(read_panel(spark, root), SPEC)


def duplicate_grain_rows(spark: SparkSession, root: str) -> DataFrame:
    """Active rows whose grain repeats."""
    return P.duplicate_grain_rows(read_panel(spark, root), SPEC)


def latest_month_rows(spark: SparkSession, root: str) -> DataFrame:
    """Grains of the newest closed month at the scoring lag."""
    return P.latest_month_rows(read_panel(spark, root), SPEC)


def mature_window(spark: SparkSession, root: str) -> DataFrame:
    """Labelled months whose twelve-month outcome is known, from the training start."""
    rows, newest = saved_history(spark, root)
    return P.mature_window(rows, SPLIT.start, SPLIT.horizon, newest).select(*GRAIN, "customer_or_product_churn")


def upsert_labelled_grain(spark: SparkSession, root: str) -> DataFrame:
    """The stored labelled grain kept current over three monthly runs by keyed merges of the changed months."""
    from churnwise.operators.merge import merge_into

    target = fresh_target(spark, "labelled_grain_store")
    panel = read_panel(spark, root)
    for as_of in (dt.date(2021, 6, 15), dt.date(2021, 7, 15), dt.date(2021, 8, 15)):
        merge_into(spark, target, L.labelled_grain(panel, PanelSpec(as_of=as_of)), list(GRAIN), by="month")
    merge_into(spark, target, L.labelled_grain(panel, PanelSpec(as_of=dt.date(2021, 8, 15))), list(GRAIN), by="month")
    return read_latest(spark, target).select(*GRAIN, "arr", "customer_churn", "product_churn",
                                             "customer_or_product_churn")
