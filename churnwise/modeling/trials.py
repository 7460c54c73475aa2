"""MLlib fits of feature selection and tuning: forests, and refits of the settings a search found best."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.modeling.preparation import PREFIX

LABEL, WEIGHT, STOPS = "_label", "_weight", "_stops"


def stop_flag():
    """Whether a row's parent is one of the fifth that decide how many boosting rounds are kept."""
    return F.pmod(F.xxhash64("parent_id"), F.lit(5)) == 0


def boosted_trees(rounds: int, depth: int, learning_rate: float, borders: int, subsample: float = 1.0, seed: int = 0):
    """Boosted trees of exactly ``rounds`` rounds, as a search found them best."""
    return GBTClassifier(labelCol=LABEL, featuresCol="features", weightCol=WEIGHT, maxIter=rounds, maxDepth=depth,
                         stepSize=learning_rate, maxBins=borders + 1, subsamplingRate=subsample, seed=seed)


def forest(trees: int = 100, depth: int = 5, seed: int = 0):
    return RandomForestClassifier(labelCol=LABEL, featuresCol="features", weightCol=WEIGHT, numTrees=trees,
                                  maxDepth=depth, seed=seed, featureSubsetStrategy="sqrt")


def assemble(df: DataFrame, features: list[str]) -> DataFrame:
    """Rows with their feature vector."""
    cols = [f"{PREFIX}{f}" for f in features]
    return VectorAssembler(inputCols=cols, outputCol="features", handleInvalid="keep").transform(df)
