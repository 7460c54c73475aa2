"""Feature-matrix jobs: the labelled grain joined with revenue-change,
lifetime, customer-total and profile features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import features as FT
from churnwise.operators import labels as L
from churnwise.operators import panel as P
from churnwise.sources.publish import publish, read_latest, table_target
from churnwise.sources.tables import read_panel, read_profile
from churnwise.spec import GRAIN, LABELS, PanelSpec, ProfileSpec

SPEC = PanelSpec()
PROFILE = ProfileSpec()


def feature_frame(panel: DataFrame, profile: DataFrame, spec: PanelSpec = SPEC,
                  profile_spec: ProfileSpec = PROFILE) -> DataFrame:
    """Every labelled grain with all its features, as one lazy plan.

    One aggregate collapses the panel to the grain and one window over the
    key adds event and first-seen months; revenue-change and lifetime
    features are column arithmetic on those rows; customer totals are a
    window over (child, month); the profile is one left join.
    """
    grain = L.grain_with_history(panel, spec)
    grain = FT.with_lifetime(FT.with_revenue_change(grain))
    labelled = L.apply_labels(grain.filter(F.col("month") >= F.lit(spec.min_month)), spec)
    labelled = FT.with_customer_totals(labelled)
    return FT.enrich_profile(labelled, FT.profile_of_line(profile, profile_spec))


def model_frame(panel: DataFrame, profile: DataFrame, spec: PanelSpec = SPEC,
                profile_spec: ProfileSpec = PROFILE) -> DataFrame:
    """The modelling matrix before encoding and imputation."""
    return feature_frame(panel, profile, spec, profile_spec).select(*FT.MODEL_COLUMNS)


def revenue_change_features(spark: SparkSession, root: str) -> DataFrame:
    """Decrease flags, growth and expansion ratios of every collapsed grain."""
    grain = P.collapse_to_grain(P.active_rows(read_panel(spark, root), SPEC))
    return FT.with_revenue_change(grain).select(*GRAIN, *FT.REVENUE_CHANGE)


def lifetime_features(spark: SparkSession, root: str) -> DataFrame:
    """Tenure and growth since first seen of every labelled grain."""
    rows = FT.with_lifetime(L.labelled_history(read_panel(spark, root), SPEC))
    return rows.select(*GRAIN, *FT.LIFETIME)


def customer_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each labelled row with its child's total ARR and product row count that month."""
    rows = FT.with_customer_totals(L.labelled_grain(read_panel(spark, root), SPEC))
    return rows.select(*GRAIN, "child_total_arr", "no_of_product_groups")


def customer_totals_before_blackout(spark: SparkSession, root: str) -> DataFrame:
    """Labelled rows with their child's totals over all its products, those about to lapse included."""
    grain = L.grain_with_history(read_panel(spark, root), SPEC).filter(F.col("month") >= F.lit(SPEC.min_month))
    return L.apply_labels(FT.with_customer_totals(grain), SPEC).select(*GRAIN, "child_total_arr", "no_of_product_groups")


def enrich_profile(spark: SparkSession, root: str) -> DataFrame:
    """Each labelled row with its parent's profile of the same month."""
    lg = L.labelled_grain(read_panel(spark, root), SPEC)
    prof = FT.profile_of_line(read_profile(spark, root), PROFILE)
    cols = ["company_size", "nps_classification", "l12m_ticket_count", "l12m_am_interactions",
            "interaction_change"]
    return FT.enrich_profile(lg, prof, cols).select(*GRAIN, *cols)


def join_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Matched and one-sided (parent, month) pairs of labelled panel and profile."""
    lg = L.labelled_grain(read_panel(spark, root), SPEC)
    prof = read_profile(spark, root).filter(F.col("parent_division") == PROFILE.division)
    return FT.join_coverage(lg, prof)


def fill_zero(spark: SparkSession, root: str) -> DataFrame:
    """Labels and revenue-change measures with missing values as zero."""
    grain = FT.with_revenue_change(L.grain_with_history(read_panel(spark, root), SPEC))
    rows = L.apply_labels(grain.filter(F.col("month") >= F.lit(SPEC.min_month)), SPEC)
    zero = list(LABELS) + ["ltm_arr_decrease", "monthly_arr_decrease", "ltm_delta_arr_pct",
                           "monthly_delta_arr_pct", "ltm_upsell_downsell_organic_pct"]
    rows = rows.fillna(0, subset=zero)
    return rows.select(*GRAIN, *zero, "ltm_upsell_organic_pct", "ltm_downsell_organic_pct")


def model_features(spark: SparkSession, root: str) -> DataFrame:
    """The modelling matrix, written partitioned by month and read back."""
    frame = model_frame(read_panel(spark, root), read_profile(spark, root), SPEC)
    target = table_target(spark, root, "model_features")
    publish(frame, target, partition_by=["month"])
    return read_latest(spark, target).select(*FT.MODEL_COLUMNS)


def build_feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    """The full labelled feature matrix the retrain and refresh jobs consume."""
    return feature_frame(read_panel(spark, root), read_profile(spark, root), SPEC)


def row_key_strings(spark: SparkSession, root: str) -> DataFrame:
    """Text row identifiers of the labelled grain and their parsed parts."""
    lg = L.labelled_grain(read_panel(spark, root), SPEC)
    return lg.select(FT.row_key().alias("row_key")).select("row_key", *FT.parse_row_key("row_key"))
