"""Tree ensembles: Shapley values against brute force and an MLlib model, rescaling, ranking after every round."""

import itertools
import math
import tempfile

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from churnwise.modeling.boosting import ranking_counts
from churnwise.modeling.trees import Tree, expected_log_odds, read_trees, round_aucs, round_log_odds, shap_values
from churnwise.plans.modelling import _rescaled


def random_tree(rng, n_features, depth):
    feature, threshold, left, right, value, cover = [], [], [], [], [], []

    def grow(d, c):
        i = len(feature)
        for lst, v in ((feature, -1), (threshold, 0.0), (left, -1), (right, -1), (value, 0.0), (cover, c)):
            lst.append(v)
        if d < depth and rng.random() < 0.85:
            feature[i] = int(rng.integers(n_features))
            threshold[i] = float(rng.normal())
            share = float(rng.uniform(0.1, 0.9))
            left[i] = grow(d + 1, c * share)
            right[i] = grow(d + 1, c * (1 - share))
        else:
            value[i] = float(rng.normal())
        return i

    grow(0, 100.0)
    return Tree(np.array(feature), np.array(threshold), np.array(left), np.array(right),
                np.array(value), np.array(cover), float(rng.uniform(0.1, 1.0)))


def conditional(tree, x, subset, node=0):
    """Path-dependent expectation of a tree given the features in ``subset``."""
    if tree.left[node] < 0:
        return tree.value[node]
    f = tree.feature[node]
    if f in subset:
        nxt = tree.left[node] if x[f] <= tree.threshold[node] else tree.right[node]
        return conditional(tree, x, subset, nxt)
    lc, rc = tree.left[node], tree.right[node]
    return (tree.cover[lc] * conditional(tree, x, subset, lc)
            + tree.cover[rc] * conditional(tree, x, subset, rc)) / tree.cover[node]


def brute_force(trees, x, n):
    def v(subset):
        return sum(2 * t.weight * conditional(t, x, subset) for t in trees)

    phi = np.zeros(n)
    for i in range(n):
        others = [j for j in range(n) if j != i]
        for k in range(n):
            for s in itertools.combinations(others, k):
                w = math.factorial(k) * math.factorial(n - k - 1) / math.factorial(n)
                phi[i] += w * (v(set(s) | {i}) - v(set(s)))
    return phi


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    n = 5
    trees = [random_tree(rng, n, 4) for _ in range(3)]
    x = rng.normal(size=(6, n))
    got = shap_values(trees, x, n)
    for r in range(x.shape[0]):
        assert got[r] == pytest.approx(brute_force(trees, x[r], n), abs=1e-9)
        total = expected_log_odds(trees) + got[r].sum()
        assert total == pytest.approx(round_log_odds(trees, x[r:r + 1])[0, -1], abs=1e-9)


def test_additive_on_mllib_model(spark):
    rng = np.random.default_rng(3)
    rows = [(float(a), float(b), float(c), int(a + 0.5 * b + rng.normal() > 0)) for a, b, c in rng.normal(size=(400, 3))]
    df = spark.createDataFrame(rows, "a double, b double, c double, y int").withColumn("label", F.col("y").cast("double"))
    data = VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(df)
    model = GBTClassifier(maxIter=5, maxDepth=3, seed=1).fit(data)
    path = tempfile.mkdtemp(prefix="gbt-test-") + "/model"
    model.write().save(path)
    trees = read_trees(spark, path, list(model.treeWeights))
    scored = model.transform(data).select("a", "b", "c", vector_to_array("rawPrediction")[1].alias("m")).toPandas()
    x = scored[["a", "b", "c"]].to_numpy()
    log_odds = round_log_odds(trees, x)[:, -1]
    assert log_odds == pytest.approx(2 * scored["m"].to_numpy(), abs=1e-9)
    phi = shap_values(trees, x, 3)
    assert expected_log_odds(trees) + phi.sum(axis=1) == pytest.approx(log_odds, abs=1e-6)


def test_rescaling_example(spark):
    df = spark.createDataFrame([([0.6, -0.2], 0.0, 0.6, 0.3)],
                               "shap array<double>, expected_value double, raw_probability double, "
                               "calibrated_probability double")
    row = _rescaled(df).first()
    assert row["research"] == pytest.approx([-0.3, 0.1])
    assert row["production"] == pytest.approx([0.075, -0.025])


@pytest.mark.parametrize("rows_per_band", [70, 100_000])
def test_ranking_after_every_round_is_exact(spark, rows_per_band):
    rng = np.random.default_rng(5)
    trees, x, label = [random_tree(rng, 3, 4) for _ in range(6)], rng.normal(size=(900, 3)), rng.random(900) < 0.3
    df = spark.createDataFrame([(float(y), *map(float, r)) for y, r in zip(label, x)], "y double, a double, b double, c double")
    found = {r["round"]: r["auc"] for r in round_aucs(df.repartition(5), trees, ["a", "b", "c"], "y", rows_per_band).collect()}
    for i, log_odds in enumerate(round_log_odds(trees, x).T, 1):
        ordered, pairs = ranking_counts(1 / (1 + np.exp(-log_odds)), label)
        assert found[i] == ordered / pairs
    one_class = round_aucs(df.where("y = 1"), trees, ["a", "b", "c"], "y", rows_per_band).collect()
    assert [r["auc"] for r in one_class] == [None] * 6
