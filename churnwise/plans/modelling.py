"""Retrain, refresh and research scoring jobs around the saved churn model."""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.modeling import model as M
from churnwise.modeling.evaluate import auc_by
from churnwise.modeling.preparation import PREFIX
from churnwise.modeling.trees import explain
from churnwise.operators import features as FT
from churnwise.operators import panel as P
from churnwise.operators import splits as SP
from churnwise.operators.consolidate import refresh_consolidated
from churnwise.plans import prep as PP
from churnwise.session import materialise
from churnwise.sources.publish import latest_commit, publish, read_latest, read_version, table_target
from churnwise.sources.tables import inputs_version, read_panel, read_profile
from churnwise.spec import GRAIN, TARGET, PanelSpec, ProfileSpec, SplitSpec

SPEC = PanelSpec()
SPLIT = SplitSpec()
PROFILE = ProfileSpec()
MODEL_TABLES = ("revenue_snowball", "customer_profile")
_TRAINED: dict[str, tuple[str, M.TrainedModel]] = {}


def _registry(spark: SparkSession, root: str, spec: PanelSpec) -> str:
    """Where the line's models are registered; settings of another kind of model register elsewhere."""
    return table_target(spark, root, f"churn_model_{spec.division}", repr(M.TrainConfig()))


def retrain(spark: SparkSession, root: str, config: M.TrainConfig = M.TrainConfig(), spec: PanelSpec = SPEC,
            profile_spec: ProfileSpec = PROFILE) -> M.TrainedModel:
    """Fit, calibrate and save the churn model of one business line; register it for later jobs."""
    frame = PP.matrix(spark, root, spec, profile_spec)
    model = M.train_churn_model(frame, PP.roles_of(frame), config, SPLIT)
    registry, inputs = _registry(spark, root, spec), inputs_version(spark, root, *MODEL_TABLES)
    M.save_model(model, f"{registry}/model-{uuid.uuid4().hex[:12]}")
    publish(spark.createDataFrame([(model.path, inputs)], "model_path string, inputs string"), registry)
    _TRAINED[registry] = (inputs, model)
    return model


def trained_model(spark: SparkSession, root: str, spec: PanelSpec = SPEC, profile_spec: ProfileSpec = PROFILE,
                  same_inputs: bool = True) -> M.TrainedModel:
    """The line's model from this job or the newest one that any job registered, else a new fit.

    Research needs a model of the very tables it reports on.  Scoring
    (``same_inputs`` false) takes the newest model whatever has been loaded
    since it was trained.
    """
    registry = _registry(spark, root, spec)
    inputs = inputs_version(spark, root, *MODEL_TABLES) if same_inputs else None
    if registry in _TRAINED and inputs in (None, _TRAINED[registry][0]):
        return _TRAINED[registry][1]
    if latest_commit(spark, registry) is not None:
        saved = read_latest(spark, registry).first()
        if inputs in (None, saved["inputs"]):
            model = M.load_model(spark, saved["model_path"])
            _TRAINED[registry] = (saved["inputs"], model)
            return model
    return retrain(spark, root, spec=spec, profile_spec=profile_spec)


def training_run_rows(spark: SparkSession, root: str, m: M.TrainedModel) -> DataFrame:
    """The mature labelled rows with the model's split; rebuilt for a model that another job trained."""
    if m.rows is None:
        m.rows = materialise(M.modelling_rows(PP.matrix(spark, root), SPLIT))
    return m.rows


def retrain_churn_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit and save the model; discrimination of the calibrated probability per split."""
    model = retrain(spark, root)
    scored = model.score(model.rows)
    report = M.evaluation(model, scored).select("split", "n_rows", "n_positive", "auc")
    target = table_target(spark, root, "model_evaluation")
    publish(report, target)
    return read_latest(spark, target)


def train_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Size, rounds and validation AUC of the fitted classifier."""
    m = trained_model(spark, root)
    info = m.info
    return spark.createDataFrame(
        [(info.n_train_rows, info.n_validation_rows, len(info.features), info.best_round, info.validation_auc)],
        "n_train_rows bigint, n_validation_rows bigint, n_features int, best_round int, validation_auc double")


def learning_curve(spark: SparkSession, root: str) -> DataFrame:
    """Log-loss and validation AUC after every boosting round of the fit before truncation."""
    return trained_model(spark, root).curve


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """The classifier's feature importances, largest first."""
    m = trained_model(spark, root)
    imp = m.gbt.featureImportances.toArray().tolist()
    rows = [(f, float(imp[i]) if i < len(imp) else 0.0) for i, f in enumerate(m.info.features)]
    rows.sort(key=lambda r: (-r[1], r[0]))
    return spark.createDataFrame([(f, v, i + 1) for i, (f, v) in enumerate(rows)],
                                 "feature string, importance double, rank int")


def saved_model(spark: SparkSession, root: str, spec: PanelSpec = SPEC, profile_spec: ProfileSpec = PROFILE,
                same_inputs: bool = True) -> M.TrainedModel:
    """The line's model as loaded back from storage (model, calibrator and preparation together)."""
    return M.load_model(spark, trained_model(spark, root, spec, profile_spec, same_inputs).path)


def score_rows(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-time rows scored with the saved model."""
    m = saved_model(spark, root)
    frame = PP.matrix(spark, root)
    rows = SP.time_split(frame, SPLIT).filter(F.col("period") == "out_of_time")
    return m.score(rows).select(*GRAIN, "raw_probability", "calibrated_probability", "predicted_class")


def save_load_model(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-time probabilities from the model in memory and from the copy loaded back."""
    m = trained_model(spark, root)
    loaded = M.load_model(spark, m.path)
    rows = training_run_rows(spark, root, m).filter(F.col("split") == "out_of_time").drop("split")
    before = m.score(rows).select(*GRAIN, F.col("calibrated_probability").alias("prob_before"))
    after = loaded.score(rows).select(*GRAIN, F.col("calibrated_probability").alias("prob_after"))
    return before.join(after, [before[c].eqNullSafe(after[c]) for c in GRAIN]).select(
        *[before[c] for c in GRAIN], "prob_before", "prob_after")


def research_rows(spark: SparkSession, root: str) -> DataFrame:
    """Matrix rows of the research split (train, test, out_of_time)."""
    return SP.research_split(PP.matrix(spark, root), SPLIT)


def probability_report(spark: SparkSession, root: str) -> DataFrame:
    """Raw and calibrated probability of every research row with split and label."""
    m = saved_model(spark, root)
    scored = m.score(research_rows(spark, root))
    return scored.select(*GRAIN, "split", F.when(F.col("split") == "test", 1).otherwise(0).alias("test_flag"),
                         TARGET, "raw_probability", "calibrated_probability")


def scoring_frame(panel: DataFrame, profile: DataFrame, spec: PanelSpec = SPEC,
                  profile_spec: ProfileSpec = PROFILE) -> DataFrame:
    """The latest closed month at the scoring lag, one row per grain, with model inputs."""
    latest = FT.with_revenue_change(P.collapse_to_grain(P.newest_active_rows(panel, spec)))
    enriched = FT.enrich_profile(latest, FT.profile_of_line(profile, profile_spec))
    return enriched.select(*[c for c in FT.MODEL_COLUMNS if c != TARGET])


def _explained(spark: SparkSession, m: M.TrainedModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """Scored rows with SHAP arrays (log-odds) beside probabilities."""
    scored = m.score(rows)
    feats = [f"{PREFIX}{f}" for f in m.info.features]
    cols = list(dict.fromkeys([*keep, *feats, "raw_probability", "calibrated_probability"]))
    return explain(scored, M.model_trees(spark, m), feats, cols)


def _rescaled(explained: DataFrame) -> DataFrame:
    p0 = 1 / (1 + F.exp(-F.col("expected_value")))
    s = F.aggregate("shap", F.lit(0.0), lambda acc, x: acc + x)
    return (explained.withColumn("_s", s).withColumn("_p0", p0)
            .withColumn("research", F.when(F.col("_s") != 0, F.transform(
                "shap", lambda x: x * (F.col("calibrated_probability") - F.col("_p0")) / F.col("_s"))))
            .withColumn("production", F.when((F.col("_s") != 0) & (F.col("raw_probability") != 0), F.transform(
                "shap", lambda x: x * (F.col("raw_probability") - F.col("_p0")) / F.col("_s")
                * F.col("calibrated_probability") / F.col("raw_probability")))))


def _long(df: DataFrame, features: list[str], keep: list[str], arrays: list[str]) -> DataFrame:
    """One row per input row and feature; a row whose array is NULL keeps its features, with NULL values."""
    items = [F.struct(F.lit(f).alias("feature"), *[F.get(a, F.lit(i)).alias(a) for a in arrays])
             for i, f in enumerate(features)]
    return df.select(*keep, F.inline(F.array(*items)))


def refresh_scores(spark: SparkSession, root: str, spec: PanelSpec = SPEC,
                   profile_spec: ProfileSpec = PROFILE) -> tuple[M.TrainedModel, DataFrame]:
    """The latest month of one line scored and explained with that line's saved model."""
    m = saved_model(spark, root, spec, profile_spec, same_inputs=False)
    rows = scoring_frame(read_panel(spark, root), read_profile(spark, root), spec, profile_spec)
    return m, materialise(_rescaled(_explained(spark, m, rows, list(rows.columns))))


def refresh_churn_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Latest month scored: probabilities and base value; wide and long tables published."""
    return publish_scores(spark, root)


def publish_scores(spark: SparkSession, root: str, spec: PanelSpec = SPEC, profile_spec: ProfileSpec = PROFILE) -> DataFrame:
    """Score the newest month of one line and replace its published predictions and explanations; returns the former."""
    m, scored = refresh_scores(spark, root, spec, profile_spec)
    wide = scored.select(*GRAIN, F.col("raw_probability").alias("non_cal_churn_prob"),
                         F.col("calibrated_probability").alias("churn_probability"), "expected_value")
    publish(explanations_table(m, scored), table_target(spark, root, f"explanations_long_{spec.division}"))
    target = table_target(spark, root, f"predictions_wide_{spec.division}")
    publish(wide, target)
    return read_latest(spark, target)


def explanations_table(m: M.TrainedModel, scored: DataFrame) -> DataFrame:
    """One row per scored row and feature: prepared value, production contribution, probability."""
    feats = m.info.features
    arr = scored.withColumn("feature_value", F.array(*[F.col(f"{PREFIX}{f}") for f in feats]))
    long = _long(arr, feats, [*GRAIN, "calibrated_probability", "expected_value"], ["feature_value", "production"])
    return long.select(*GRAIN, "feature", "feature_value", F.col("production").alias("shap_value"),
                       F.abs("production").alias("abs_shap_value"),
                       F.col("calibrated_probability").alias("churn_probability"), "expected_value")


def tree_shap_values(spark: SparkSession, root: str) -> DataFrame:
    """Per scored row and feature: Shapley value in log-odds and the base value."""
    m, scored = refresh_scores(spark, root)
    long = _long(scored, m.info.features, [*GRAIN, "expected_value"], ["shap"])
    return long.select(*GRAIN, "feature", F.col("shap").alias("shap_value"), "expected_value")


def rescale_shap(spark: SparkSession, root: str) -> DataFrame:
    """Contributions in probability units: research and production scalings."""
    m, scored = refresh_scores(spark, root)
    return _long(scored, m.info.features, GRAIN, ["research", "production"]).select(
        *GRAIN, "feature", "research", "production")


def explanations_long(spark: SparkSession, root: str) -> DataFrame:
    """The long explanation table of the latest month, published and read back."""
    m, scored = refresh_scores(spark, root)
    target = table_target(spark, root, f"explanations_long_{SPEC.division}")
    publish(explanations_table(m, scored), target)
    return read_latest(spark, target)


def _research_explained(spark: SparkSession, root: str) -> tuple[M.TrainedModel, DataFrame]:
    m = trained_model(spark, root)
    rows = research_rows(spark, root)
    return m, materialise(_rescaled(_explained(spark, m, rows, [*GRAIN, "split", TARGET])))


def shap_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean and mean absolute research contribution per feature, history and recent."""
    m, ex = _research_explained(spark, root)
    return _summary(m, ex)


def _summary(m: M.TrainedModel, ex: DataFrame) -> DataFrame:
    long = _long(ex, m.info.features, ["split"], ["research"])
    hist = F.col("split").isin("train", "test")
    recent = F.col("split") == "out_of_time"
    r = F.col("research")
    return long.groupBy("feature").agg(
        F.avg(F.when(hist, r)).alias("mean_shap_history"), F.avg(F.when(hist, F.abs(r))).alias("mean_abs_shap_history"),
        F.avg(F.when(recent, r)).alias("mean_shap_recent"), F.avg(F.when(recent, F.abs(r))).alias("mean_abs_shap_recent"),
    ).select("feature", F.regexp_replace("feature", "_", " ").alias("display_name"), "mean_shap_history",
             "mean_abs_shap_history", "mean_shap_recent", "mean_abs_shap_recent")


def export_research_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Wide predictions with per-feature contributions, as the next numbered output version."""
    m, ex = _research_explained(spark, root)
    feats = m.info.features
    wide = ex.select(*GRAIN, "split", TARGET, F.col("calibrated_probability").alias("churn_probability"),
                     F.col("raw_probability").alias("non_cal_churn_prob"), "expected_value",
                     *[F.col("research")[i].alias(f"shap_{f}") for i, f in enumerate(feats)])
    long = _long(ex, feats, [*GRAIN, "split"], ["research"])
    target = table_target(spark, root, "research_predictions")
    publish(wide, f"{target}/wide")
    publish(long, f"{target}/long")
    publish(_summary(m, ex), f"{target}/average")
    return read_latest(spark, f"{target}/wide")


def isotonic_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Monotone fit of churn on the ticket count over training rows, churn rows counted twice."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import IsotonicRegression

    frame = PP.matrix(spark, root)
    train = PP.training_rows(frame, PP.roles_of(frame)).filter(F.col("l12m_ticket_count").isNotNull())
    rows = train.select(F.col("l12m_ticket_count").alias("score"), F.col(TARGET).cast("double").alias("label"),
                        F.when(F.col(TARGET) == 1, 2.0).otherwise(1.0).alias("w"))
    iso = IsotonicRegression(featuresCol="score", labelCol="label", weightCol="w",
                             predictionCol="calibrated").fit(rows)
    return iso.transform(rows.select("score").distinct()).select("score", "calibrated")


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Per research split: ranking AUC of the ticket count and class AUC of the year-on-year decrease flag."""
    from churnwise.modeling.evaluate import class_auc_by

    rows = research_rows(spark, root)
    counts = rows.groupBy("split").agg(F.count(F.lit(1)).alias("n_rows"),
                                       F.count(F.when(F.col(TARGET) == 1, 1)).alias("n_positive"))
    ranking = auc_by(rows, ["split"], "l12m_ticket_count", TARGET).select("split", F.col("auc").alias("auc_score"))
    klass = class_auc_by(rows, ["split"], "ltm_arr_decrease", TARGET)
    return counts.join(ranking, "split", "left").join(klass, "split", "left").select(
        "split", "n_rows", "n_positive", "auc_score", "auc_class")


LINES = {line: (PanelSpec(division=line), ProfileSpec(division=line)) for line in ("HCM", "Accountancy")}


def consolidate_features(spark: SparkSession, root: str) -> DataFrame:
    """The modelling matrix of both lines in one published table, tagged by line; rebuilt when the tables change."""
    state = inputs_version(spark, root, *MODEL_TABLES)
    return refresh_consolidated(spark, table_target(spark, root, "consolidated_features"), {
        line: (f"{state} {specs!r}", partial(PP.matrix, spark, root, *specs)) for line, specs in LINES.items()})


def consolidate_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Both lines' published predictions, explanations, renewals and features unioned by name, tagged by line.

    Each line's published tables are read as they are; a line that has none
    yet is scored first.  Lines published anew since the last run replace
    their part of the consolidated tables; the predictions are returned.
    """
    from churnwise.plans.publishing import consolidate_renewals

    for line, specs in LINES.items():
        if any(latest_commit(spark, table_target(spark, root, f"{name}_{line}")) is None
               for name in ("predictions_wide", "explanations_long")):
            publish_scores(spark, root, *specs)
    consolidate_renewals(spark, root)
    consolidate_features(spark, root)
    _consolidate_published(spark, root, "explanations_long", "consolidated_explanations")
    return _consolidate_published(spark, root, "predictions_wide", "consolidated_predictions")


def _consolidate_published(spark: SparkSession, root: str, name: str, into: str) -> DataFrame:
    newest = {line: latest_commit(spark, table_target(spark, root, f"{name}_{line}")) for line in LINES}
    return refresh_consolidated(spark, table_target(spark, root, into), {
        line: (commit["folder"], partial(read_version, spark, commit)) for line, commit in newest.items()})
