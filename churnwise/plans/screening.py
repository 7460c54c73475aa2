"""Screening jobs: target tests, pairwise associations, pruning and the
statistics report, on each parent's last training row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import prep as PR
from churnwise.operators import splits as SP
from churnwise.operators import stats as ST
from churnwise.plans import prep as PP
from churnwise.session import materialise
from churnwise.sources.publish import table_target
from churnwise.sources.report import read_report, write_report
from churnwise.spec import SplitSpec

SPLIT = SplitSpec()


class Screening:
    """Rows and feature lists shared by the screening tests of one run."""

    def __init__(self, spark: SparkSession, root: str):
        frame = PP.matrix(spark, root)
        roles = PP.roles_of(frame)
        self.numeric = PP.columns_with(roles, "numeric")
        self.categorical = [PP.coded_name(c) for c in PP.columns_with(roles, "ordinal")]
        train = PP.training_rows(frame, roles, SPLIT)
        fills, _ = PR.medians_and_bounds(train, self.numeric, {})
        fills.update({r["column_name"]: r["fill_value"]
                      for r in PR.modes(PP.with_codes(train), self.categorical).collect()})
        self.fills = {k: v for k, v in fills.items() if v is not None}
        research = SP.research_split(frame, SPLIT).filter(F.col("split") == "train")
        last = SP.last_row_per_parent(research, frame.columns)
        self.rows = materialise(PP.with_codes(last).fillna(self.fills))

    def target_scores(self) -> DataFrame:
        return ST.chi2_scores(self.rows, self.categorical).unionByName(
            ST.anova_scores(self.rows, self.numeric))

    def screen(self) -> DataFrame:
        return ST.screen_features(self.target_scores())

    def contingency(self) -> DataFrame:
        return ST.contingency_chi2(self.rows, self.categorical)

    def associations(self) -> DataFrame:
        both = ST.abs_correlations(self.rows, self.categorical + self.numeric)
        return ST.association_table(ST.cramers_v(self.contingency()),
                                    ST.point_biserial(both, self.categorical, self.numeric),
                                    ST.pearson_matrix(both, self.numeric))

    def pruned(self) -> DataFrame:
        return ST.prune_correlated(materialise(self.screen()), materialise(self.associations()))


def chi2_scores(spark: SparkSession, root: str) -> DataFrame:
    """Chi-squared of each categorical feature against churn."""
    s = Screening(spark, root)
    return ST.chi2_scores(s.rows, s.categorical)


def anova_scores(spark: SparkSession, root: str) -> DataFrame:
    """ANOVA F of each numeric feature against churn."""
    s = Screening(spark, root)
    return ST.anova_scores(s.rows, s.numeric)


def screen_features(spark: SparkSession, root: str) -> DataFrame:
    """Target tests stacked, with significance and selection flags."""
    return Screening(spark, root).screen()


def top_features(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most significant features."""
    return ST.top_features(Screening(spark, root).screen(), 20)


def contingency_chi2(spark: SparkSession, root: str) -> DataFrame:
    """Crosstab chi-squared of every categorical pair."""
    return Screening(spark, root).contingency()


def cramers_v(spark: SparkSession, root: str) -> DataFrame:
    """Bias-corrected Cramer's V of every categorical pair."""
    return ST.cramers_v(Screening(spark, root).contingency())


def point_biserial(spark: SparkSession, root: str) -> DataFrame:
    """|r| of every categorical with every numeric feature."""
    s = Screening(spark, root)
    return ST.point_biserial(ST.abs_correlations(s.rows, s.categorical + s.numeric), s.categorical, s.numeric)


def pearson_matrix(spark: SparkSession, root: str) -> DataFrame:
    """|r| of every numeric pair."""
    s = Screening(spark, root)
    return ST.pearson_matrix(ST.abs_correlations(s.rows, s.numeric), s.numeric)


def association_table(spark: SparkSession, root: str) -> DataFrame:
    """All pairwise associations, both directions."""
    return Screening(spark, root).associations()


def prune_correlated(spark: SparkSession, root: str) -> DataFrame:
    """Kept features and the correlates each one stands for; written to the selection report."""
    s = Screening(spark, root)
    pruned = s.pruned()
    target = table_target(spark, root, "substitute_map")
    write_report({"substitute_map": pruned,
                  "drop_log": pruned.select("kept_feature", F.explode("dropped").alias("dropped_feature"))},
                 target)
    return read_report(spark, target, "substitute_map")


def feature_statistics_report(spark: SparkSession, root: str) -> DataFrame:
    """The statistics workbook as a report: target scores and pairwise associations.

    Returns the report's long association table joined with both features'
    target scores, one row per ordered feature pair.
    """
    s = Screening(spark, root)
    target = table_target(spark, root, "statistics_report")
    write_report({"target_scores": s.screen(), "associations": s.associations(),
                  "contingency": s.contingency()}, target)
    scores = read_report(spark, target, "target_scores")
    assoc = read_report(spark, target, "associations")
    a = scores.select(F.col("feature").alias("feature_a"), F.col("p_value").alias("p_value_a"))
    b = scores.select(F.col("feature").alias("feature_b"), F.col("p_value").alias("p_value_b"))
    return assoc.join(a, "feature_a", "left").join(b, "feature_b", "left").select(
        "feature_a", "feature_b", "correlation", "test", "p_value_a", "p_value_b")
