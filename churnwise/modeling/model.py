"""Training, calibration, persistence and scoring of the churn classifier.

The model is one MLlib ``PipelineModel``: the fitted preparation as a
``SQLTransformer``, a ``VectorAssembler``, a weighted ``GBTClassifier`` and an
``IsotonicRegression`` calibrator on the churn probability.  Saving and
loading use MLlib persistence, so model, calibrator and preparation always
travel together.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass

from pyspark import SparkContext
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.modeling.boosting import Boosting, Trial, TrialTable
from churnwise.modeling.evaluate import auc_by
from churnwise.modeling.preparation import Preparation, fit_preparation
from churnwise.modeling.trees import Tree, read_trees, round_aucs, round_losses
from churnwise.operators import splits as SP
from churnwise.operators.panel import mature_window
from churnwise.session import materialise, stored_for_fitting, work_dir
from churnwise.spec import TARGET, SplitSpec


@dataclass
class TrainConfig:
    """Boosting settings; ``borders`` split candidates per feature (maxBins = borders + 1).

    A quick trial boosts for up to ``max_rounds`` rounds, until ``patience`` of
    them in a row have not ranked the validation parents' rows any better.  The model is fitted
    on the training parents with as many rounds, then cut back to the round
    whose AUC on the validation parents is best.
    """

    max_rounds: int = 500
    patience: int = 50
    depth: int = 4
    learning_rate: float = 0.1
    borders: int = 40
    subsample: float = 1.0
    seed: int = 0
    churn_weight: float = 12.0
    calibration_weight: float = 2.0


@dataclass
class ModelInfo:
    """What is saved beside the pipeline: features, preparation, settings and fit summary."""

    features: list[str]
    preparation: str
    config: dict
    best_round: int = 0
    fitted_rounds: int = 0
    n_train_rows: int = 0
    n_validation_rows: int = 0
    validation_auc: float | None = None
    has_curve: bool = False


def modelling_rows(frame: DataFrame, split: SplitSpec = SplitSpec()) -> DataFrame:
    """Mature labelled rows with split train, validation, test (by parent) or out_of_time."""
    return SP.research_split(mature_window(frame, split.start, split.horizon), split, validation=True)


def _gbt(config: TrainConfig, rounds: int) -> GBTClassifier:
    return GBTClassifier(labelCol="_label", featuresCol="features", weightCol="_weight",
                         maxIter=rounds, maxDepth=config.depth, stepSize=config.learning_rate,
                         maxBins=config.borders + 1, subsamplingRate=config.subsample,
                         featureSubsetStrategy="all", seed=config.seed, lossType="logistic",
                         predictionCol="_gbt_class")


def cut_back(model: GBTClassificationModel, rounds: int) -> GBTClassificationModel:
    """The fitted model with only its first ``rounds`` trees, which is what so many rounds would have fitted."""
    fitted, gateway = model._java_obj, SparkContext._gateway
    jvm = gateway.jvm.org.apache.spark.ml
    trees = gateway.new_array(jvm.regression.DecisionTreeRegressionModel, rounds)
    weights = gateway.new_array(gateway.jvm.double, rounds)
    for i in range(rounds):
        trees[i], weights[i] = fitted.trees()[i], fitted.treeWeights()[i]
    kept = GBTClassificationModel(jvm.classification.GBTClassificationModel(
        fitted.uid(), trees, weights, fitted.numFeatures(), fitted.numClasses()))
    model._copyValues(kept)
    kept._resetUid(model.uid)
    return kept


def _gbt_path(spark: SparkSession, model: GBTClassificationModel) -> str:
    path = f"{work_dir(spark)}/gbt-{uuid.uuid4().hex[:12]}"
    model.write().save(path)
    return path


def learning_curve(spark: SparkSession, trees: list[Tree], prepared: DataFrame, features: list[str]) -> DataFrame:
    """Per round: weighted log-loss on train and validation rows and validation AUC.

    Losses are summed and probabilities packed inside each batch, so no table
    has a row per input row and round; the ranking AUC is exact.
    """
    cols = [f"prep_{f}" for f in features]
    fit_rows = prepared.filter(F.col("split").isin("train", "validation"))
    sums = round_losses(fit_rows, trees, cols, "split", "_label", "_weight")
    loss = sums.groupBy("round").agg(
        (F.sum(F.when(F.col("split") == "train", F.col("loss_sum")))
         / F.sum(F.when(F.col("split") == "train", F.col("weight_sum")))).alias("train_logloss"),
        (F.sum(F.when(F.col("split") == "validation", F.col("loss_sum")))
         / F.sum(F.when(F.col("split") == "validation", F.col("weight_sum")))).alias("validation_logloss"))
    auc = round_aucs(prepared.filter(F.col("split") == "validation"), trees, cols, "_label")
    return (loss.join(auc.select("round", F.col("auc").alias("validation_auc")), "round", "left")
            .select(F.col("round").cast("int"), "train_logloss", "validation_logloss", "validation_auc"))


@dataclass
class TrainedModel:
    pipeline: PipelineModel
    info: ModelInfo
    rows: DataFrame
    curve: DataFrame | None = None
    path: str | None = None

    @property
    def preparation(self) -> Preparation:
        return Preparation.from_json(self.info.preparation)

    @property
    def gbt(self) -> GBTClassificationModel:
        return self.pipeline.stages[2]

    def score(self, df: DataFrame) -> DataFrame:
        return score(self.pipeline, df)


def train_churn_model(frame: DataFrame, roles: dict[str, str], config: TrainConfig = TrainConfig(),
                      split: SplitSpec = SplitSpec(), with_curve: bool = True) -> TrainedModel:
    """Fit preparation, boosted trees (best validation-AUC round kept) and calibrator."""
    spark = frame.sparkSession
    rows = materialise(modelling_rows(frame, split))
    train = rows.filter(F.col("split") == "train")
    prep = fit_preparation(train, roles)
    features = prep.features
    assembler = VectorAssembler(inputCols=prep.prepared_columns(), outputCol="features", handleInvalid="keep")
    weight = F.when(F.col(TARGET) == 1, F.lit(float(config.churn_weight))).otherwise(F.lit(1.0))
    prepared = assembler.transform(prep.transformer().transform(rows)).select(
        "*", F.col(TARGET).cast("double").alias("_label"), weight.alias("_weight"))
    prepared = stored_for_fitting(prepared)
    counts = {r["split"]: r["n"] for r in rows.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    fit_rows = prepared.filter(F.col("split") == "train")
    rounds, curve, best_auc = config.max_rounds, None, None
    if with_curve:
        trial = Trial(tuple(features), judge=(0,), settings=Boosting(
            config.max_rounds, config.depth, config.learning_rate, config.borders, config.subsample, config.patience,
            config.seed))
        table = TrialTable(prepared.filter(F.col("split").isin("train", "validation")), features, F.lit(0),
                           stops=F.col("split") == "validation")
        rounds = min(config.max_rounds, table.judge([trial])[0][0].rounds + 10)
    gbt = _gbt(config, rounds).fit(fit_rows)
    fitted = best_round = len(gbt.trees)
    if with_curve:
        trees = read_trees(spark, _gbt_path(spark, gbt), list(gbt.treeWeights))
        curve = materialise(learning_curve(spark, trees, prepared, features))
        best = curve.filter(F.col("validation_auc").isNotNull()).orderBy(
            F.col("validation_auc").desc(), F.col("round")).limit(1).collect()
        if best:
            best_round, best_auc = int(best[0]["round"]), float(best[0]["validation_auc"])
    gbt = gbt if best_round == fitted else cut_back(gbt, best_round)
    train_scored = gbt.transform(prepared.filter(F.col("split") == "train"))
    cal_weight = F.when(F.col(TARGET) == 1, F.lit(float(config.calibration_weight))).otherwise(F.lit(1.0))
    calibrator = IsotonicRegression(featuresCol="probability", featureIndex=1, labelCol="_label",
                                    weightCol="_cal_weight", predictionCol="calibrated_probability",
                                    isotonic=True).fit(train_scored.withColumn("_cal_weight", cal_weight))
    pipeline = PipelineModel(stages=[prep.transformer(), assembler, gbt, calibrator])
    info = ModelInfo(features=features, preparation=prep.to_json(), config=asdict(config),
                     best_round=best_round, fitted_rounds=fitted, n_train_rows=counts.get("train", 0),
                     n_validation_rows=counts.get("validation", 0), validation_auc=best_auc,
                     has_curve=curve is not None)
    return TrainedModel(pipeline=pipeline, info=info, rows=rows, curve=curve)


def score(pipeline: PipelineModel, df: DataFrame) -> DataFrame:
    """Adds raw_probability, calibrated_probability (clipped to [0, 1]) and predicted_class."""
    out = pipeline.transform(df)
    raw = vector_to_array(F.col("probability"))[1]
    cal = F.least(F.greatest(F.col("calibrated_probability"), F.lit(0.0)), F.lit(1.0))
    return (out.withColumn("raw_probability", raw).withColumn("calibrated_probability", cal)
            .withColumn("predicted_class", F.when(F.col("raw_probability") > 0.5, 1).otherwise(0)))


def save_model(model: TrainedModel, path: str) -> str:
    """Save pipeline (preparation, assembler, trees, calibrator) and its info together."""
    model.pipeline.write().save(f"{path}/pipeline")
    spark = model.rows.sparkSession
    spark.createDataFrame([(json.dumps(asdict(model.info)),)], "info string").coalesce(1).write.parquet(
        f"{path}/info")
    if model.curve is not None:
        model.curve.coalesce(1).write.parquet(f"{path}/curve")
    model.path = path
    return path


def load_model(spark: SparkSession, path: str) -> TrainedModel:
    """Load a saved model in any job; the rows of its training run are not part of it."""
    pipeline = PipelineModel.load(f"{path}/pipeline")
    info = ModelInfo(**json.loads(spark.read.parquet(f"{path}/info").first()["info"]))
    curve = spark.read.parquet(f"{path}/curve") if info.has_curve else None
    return TrainedModel(pipeline=pipeline, info=info, rows=None, curve=curve, path=path)


def model_trees(spark: SparkSession, model: TrainedModel) -> list[Tree]:
    """Trees of the saved model's GBT stage."""
    gbt = model.gbt
    if model.path is None:
        return read_trees(spark, _gbt_path(spark, gbt), list(gbt.treeWeights))
    return read_trees(spark, f"{model.path}/pipeline/stages/2_{gbt.uid}", list(gbt.treeWeights))


def evaluation(model: TrainedModel, scored: DataFrame) -> DataFrame:
    """Per split: rows, positives and ranking AUC of the calibrated probability."""
    return auc_by(scored, ["split"], "calibrated_probability", TARGET)
