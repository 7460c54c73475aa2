"""Preparation jobs: roles, encodings, clips, fills, winsor bounds and audits
of the modelling matrix, fitted on the training rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import prep as PR
from churnwise.operators import splits as SP
from churnwise.plans.features import model_frame
from churnwise.session import materialise, work_dir
from churnwise.sources.publish import fresh_target
from churnwise.sources.tables import inputs_version, read_panel, read_profile
from churnwise.spec import GRAIN, TARGET, PanelSpec, ProfileSpec, SplitSpec

SPEC = PanelSpec()
SPLIT = SplitSpec()
_MATRIX: dict[str, str] = {}
_ROLES: dict[str, dict[str, str]] = {}


def matrix(spark: SparkSession, root: str, spec: PanelSpec = SPEC,
           profile_spec: ProfileSpec = ProfileSpec()) -> DataFrame:
    """The modelling matrix, built once per job and state of the tables.

    It is kept as Parquet in the work folder, so every reader takes only the
    columns it needs.
    """
    state = inputs_version(spark, root, "revenue_snowball", "customer_profile")
    key = repr((work_dir(spark), root, state, spec, profile_spec))
    if key not in _MATRIX:
        path = fresh_target(spark, "matrix")
        model_frame(read_panel(spark, root), read_profile(spark, root), spec, profile_spec).write.parquet(path)
        _MATRIX[key] = path
    return spark.read.parquet(_MATRIX[key])


def roles_in(rows: DataFrame) -> dict[str, str]:
    """Column name to role, judged by just these rows."""
    return PR.column_roles(rows)


def roles_of(frame: DataFrame) -> dict[str, str]:
    """Column name to role for the whole stored matrix, found once."""
    key = "|".join(sorted(frame.inputFiles()))
    if not key:
        return roles_in(frame)
    if key not in _ROLES:
        _ROLES[key] = roles_in(frame)
    return dict(_ROLES[key])


def columns_with(roles: dict[str, str], role: str) -> list[str]:
    return [c for c, r in roles.items() if r == role]


def with_codes(frame: DataFrame) -> DataFrame:
    """The matrix with company size and NPS class replaced by their ordinal codes."""
    rest = [c for c in frame.columns if c not in PR.ORDINAL_MAPS]
    return frame.select(*rest, *PR.ordinal_codes())


def coded_name(col: str) -> str:
    return PR.ORDINAL_MAPS[col][0] if col in PR.ORDINAL_MAPS else col


def training_rows(frame: DataFrame, roles: dict[str, str], split: SplitSpec = SPLIT) -> DataFrame:
    """Rows of the research 'train' split, after the clip rules."""
    train = SP.research_split(frame, split).filter(F.col("split") == "train").drop("split")
    return materialise(PR.clip_by_rule(train, columns_with(roles, "numeric")))


def infer_roles(spark: SparkSession, root: str) -> DataFrame:
    """Role of every matrix column and its distinct count including NULL."""
    return PR.infer_roles(matrix(spark, root))


def one_hot_encode(spark: SparkSession, root: str) -> DataFrame:
    """One 0/1 column per level of the one-hot categorical columns."""
    frame = matrix(spark, root)
    levels = PR.one_hot_levels(frame, columns_with(roles_of(frame), "one_hot"))
    return frame.select(*GRAIN, *PR.one_hot_columns(levels))


def ordinal_encode(spark: SparkSession, root: str) -> DataFrame:
    """Company size bands and NPS classes as fixed ordinal codes."""
    return matrix(spark, root).select(*GRAIN, *PR.ordinal_codes())


def clip_by_rule(spark: SparkSession, root: str) -> DataFrame:
    """Impossible percentages corrected by the name rules."""
    frame = matrix(spark, root)
    cols = PR.clipped_columns(columns_with(roles_of(frame), "numeric"))
    return PR.clip_by_rule(frame, cols).select(*GRAIN, *cols)


def impute_median(spark: SparkSession, root: str) -> DataFrame:
    """Exact training medians of the numeric features."""
    frame = matrix(spark, root)
    roles = roles_of(frame)
    return PR.exact_medians(training_rows(frame, roles), columns_with(roles, "numeric"))


def approx_median_impute(spark: SparkSession, root: str) -> DataFrame:
    """Approximate training medians of the numeric features."""
    frame = matrix(spark, root)
    roles = roles_of(frame)
    return PR.approx_medians(training_rows(frame, roles), columns_with(roles, "numeric"))


def impute_mode(spark: SparkSession, root: str) -> DataFrame:
    """Training modes of the ordinal features (company size and NPS as codes)."""
    frame = matrix(spark, root)
    roles = roles_of(frame)
    cols = [coded_name(c) for c in columns_with(roles, "ordinal")]
    return PR.modes(with_codes(training_rows(frame, roles)), cols)


def winsorize_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Exact winsor bounds of the outlier-prone features on training rows."""
    frame = matrix(spark, root)
    return PR.winsor_bounds(training_rows(frame, roles_of(frame)))


def approx_winsor_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Approximate winsor bounds from percentile sketches on training rows."""
    frame = matrix(spark, root)
    return PR.approx_winsor_bounds(training_rows(frame, roles_of(frame)))


def drop_constant(spark: SparkSession, root: str) -> DataFrame:
    """Feature columns holding a single distinct value on training rows."""
    frame = matrix(spark, root)
    cols = [c for c in frame.columns if c not in GRAIN and c != TARGET]
    return PR.drop_constant(training_rows(frame, roles_of(frame)), cols)


def coerce_or_drop(spark: SparkSession, root: str) -> DataFrame:
    """Cast check of every ordinal and numeric feature; unusable columns are dropped."""
    frame = matrix(spark, root)
    roles = roles_of(frame)
    coded = with_codes(frame)
    targets, role_of = {}, {}
    for c, role in roles.items():
        if role in ("ordinal", "numeric"):
            name = coded_name(c)
            targets[name] = "int" if role == "ordinal" else "double"
            role_of[name] = role
    failed = PR.failed_cast_counts(coded, targets)
    spark_ = frame.sparkSession
    considered = spark_.createDataFrame([(c, role_of[c], targets[c]) for c in targets],
                                        "column_name string, role string, target_type string")
    report = considered.join(failed, "column_name").withColumn("kept", F.col("failed_casts") == 0)
    ignored = [(c, "ignored", None, 0, False) for c, r in roles.items() if r == "ignored"]
    if ignored:
        report = report.unionByName(spark_.createDataFrame(
            ignored, "column_name string, role string, target_type string, failed_casts bigint, kept boolean"))
    return report.select("column_name", "role", "target_type", "failed_casts", "kept")
