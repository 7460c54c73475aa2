"""Research jobs: time and parent splits, saved stages, segment reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import features as FT
from churnwise.operators import panel as P
from churnwise.operators import segments as SG
from churnwise.operators import splits as SP
from churnwise.plans.etl import saved_history
from churnwise.plans.prep import matrix
from churnwise.sources.publish import publish, read_latest, table_target
from churnwise.sources.tables import read_panel, read_profile
from churnwise.spec import GRAIN, LABELS, TARGET, PanelSpec, ProfileSpec, SplitSpec

SPEC = PanelSpec()
SPLIT = SplitSpec()
PROFILE = ProfileSpec()


def split_rows(spark: SparkSession, root: str, split: SplitSpec = SPLIT) -> DataFrame:
    """Labelled grain rows with their research split (train, test or out_of_time)."""
    rows, _ = saved_history(spark, root)
    return SP.research_split(rows.select(*GRAIN, "arr", *LABELS), split)


def save_stages(rows: DataFrame, target: str) -> int:
    """Write the split matrix as one dataset partitioned by split (a new version)."""
    return publish(rows, target, partition_by=["split"])


def load_stage(spark: SparkSession, target: str, split: str) -> DataFrame:
    """One saved stage; partition pruning reads only that split's files."""
    return read_latest(spark, target).filter(F.col("split") == split)


def research_split_stages(spark: SparkSession, root: str) -> DataFrame:
    """Every labelled month in train, test or out of time, saved as stages and read back."""
    rows = split_rows(spark, root)
    target = table_target(spark, root, "research_stages")
    save_stages(rows.select(*GRAIN, "split"), target)
    stages = read_latest(spark, target)
    overlap = (stages.filter(F.col("split").isin("train", "test")).groupBy("parent_id")
               .agg(F.countDistinct("split").alias("n")).filter("n > 1").limit(1).count())
    if overlap:
        raise AssertionError("a parent has both train and test rows")
    return stages.select(*GRAIN, "split")


def stage_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """The split matrix saved as stages partitioned by split; the train stage loaded back."""
    rows = split_rows(spark, root).select(*GRAIN, "arr", *LABELS, "split")
    target = table_target(spark, root, "stages")
    save_stages(rows, target)
    save_stages(rows, target)
    return load_stage(spark, target, "train").select(*GRAIN, "arr", *LABELS)


def time_split(spark: SparkSession, root: str) -> DataFrame:
    """Modelling rows tagged in_time or out_of_time."""
    return SP.time_split(matrix(spark, root), SPLIT).select(*GRAIN, "period")


def _in_time_model_rows(spark: SparkSession, root: str) -> DataFrame:
    return SP.time_split(matrix(spark, root), SPLIT).filter(F.col("period") == "in_time")


def group_split(spark: SparkSession, root: str) -> DataFrame:
    """In-time parents split into train, validation and test."""
    return SP.group_split(_in_time_model_rows(spark, root), SPLIT)


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Rows of all months whose parent is in the training split, weighted 12 to 1 for churn."""
    rows = matrix(spark, root)
    in_time = SP.time_split(rows, SPLIT).filter(F.col("period") == "in_time")
    parents = SP.group_split(in_time, SPLIT).filter(F.col("split") == "train").select("parent_id")
    train = rows.join(parents, "parent_id", "left_semi")
    return SP.class_weights(train, SPLIT.churn_weight).select(*GRAIN, TARGET, "weight")


def last_row_per_parent(spark: SparkSession, root: str) -> DataFrame:
    """Each parent's latest training row."""
    rows = split_rows(spark, root).filter(F.col("split") == "train")
    return SP.last_row_per_parent(rows, [*GRAIN, "arr", TARGET])


def stack_splits(spark: SparkSession, root: str) -> DataFrame:
    """Train and test rows stacked with a test flag and their labels."""
    return SP.stack_splits(split_rows(spark, root))


def dedupe_grain(spark: SparkSession, root: str) -> DataFrame:
    """One row per grain of the panel joined to the profile, by explicit order."""
    rows = P.active_rows(read_panel(spark, root), SPEC)
    prof = (read_profile(spark, root).filter(F.col("parent_division") == PROFILE.division)
            .select("parent_id", "month", "l12m_ticket_count",
                    F.col("extraction_time").alias("p_extraction_time")))
    joined = rows.select(*GRAIN, "row_id", "arr").join(prof, ["parent_id", "month"], "left")
    return SP.dedupe_grain(joined, ["arr", "l12m_ticket_count"]).select(
        *GRAIN, "row_id", "arr", "l12m_ticket_count")


def _mature(spark: SparkSession, root: str) -> DataFrame:
    rows, newest = saved_history(spark, root)
    return P.mature_window(rows.select(*GRAIN, "arr", *LABELS), SPLIT.start, SPLIT.horizon, newest)


def churn_by_arr_band(spark: SparkSession, root: str) -> DataFrame:
    """Share of mature customer-product months churning 3 to 12 months later, by ARR band."""
    return SG.churn_by_band(_mature(spark, root))


def _cross_cut(spark: SparkSession, root: str) -> DataFrame:
    mature = _mature(spark, root)
    prof = FT.profile_of_line(read_profile(spark, root), PROFILE).select(
        "parent_id", "month", "l12m_am_interactions")
    return SG.churn_cross_cut(mature.join(prof, ["parent_id", "month"], "left"))


def churn_cross_cut(spark: SparkSession, root: str) -> DataFrame:
    """Distinct parents and churn rate per ARR and interaction band, all 36 cells."""
    return _cross_cut(spark, root)


def churn_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Churn rate matrix: interaction bands by ARR bands."""
    return SG.churn_pivot(_cross_cut(spark, root))


def churn_by_tenure(spark: SparkSession, root: str) -> DataFrame:
    """Share of mature customer-product months churning 3 to 12 months later, by whole years since first seen."""
    rows, newest = saved_history(spark, root)
    mature = P.mature_window(FT.with_lifetime(rows), SPLIT.start, SPLIT.horizon, newest)
    return mature.groupBy("years_since_first").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("parent_id").alias("n_parents"),
        F.avg(F.col(TARGET).cast("double")).alias("churn_rate"))
