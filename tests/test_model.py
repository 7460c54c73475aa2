"""Model properties on a made-up matrix with a planted signal."""

import datetime as dt
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnwise.modeling import model as M
from churnwise.operators import prep as PR
from churnwise.operators.features import MODEL_COLUMNS
from churnwise.spec import SplitSpec


def month_add(d, k):
    i = d.year * 12 + d.month - 1 + k
    return dt.date(i // 12, i % 12 + 1, 1)


@pytest.fixture(scope="module")
def matrix(spark):
    rng = np.random.default_rng(11)
    rows = []
    months = [month_add(dt.date(2019, 4, 1), k) for k in range(15)] + [dt.date(2021, 6, 1)]
    for p in range(160):
        for c in range(2):
            base = rng.normal()
            for m in months:
                signal = base + rng.normal(scale=0.3)
                label = int(signal + rng.normal(scale=0.5) > 1.0)
                rows.append(("Payroll Core" if c == 0 else "People Cloud", f"G{c}", f"P{p:03d}", f"C{p:03d}{c}", m,
                             label, float(rng.integers(1000, 9000)), int(rng.random() < 0.2), int(rng.random() < 0.3),
                             float(signal), None if rng.random() < 0.1 else float(rng.normal()),
                             "11-50 employees", "Promoter", "Retail", "Services", float(rng.integers(0, 20)),
                             float(rng.integers(-3, 4)), int(rng.random() < 0.1), float(rng.uniform(0, 0.3)),
                             float(rng.normal(scale=20)), float(rng.uniform(0.5, 4))))
    schema = ", ".join(f"{c} {t}" for c, t in zip(MODEL_COLUMNS, [
        "string", "string", "string", "string", "date", "int", "double", "int", "int", "double", "double",
        "string", "string", "string", "string", "double", "double", "int", "double", "double", "double"]))
    return spark.createDataFrame(rows, schema).cache()


@pytest.fixture(scope="module")
def trained(matrix):
    roles = {r["column_name"]: r["role"] for r in PR.infer_roles(matrix).collect()}
    return M.train_churn_model(matrix, roles, M.TrainConfig(max_rounds=12, depth=3), SplitSpec())


def test_splits_are_disjoint_by_parent(trained):
    rows = trained.rows.filter(F.col("split") != "out_of_time")
    per_parent = rows.groupBy("parent_id").agg(F.countDistinct("split").alias("n"))
    assert per_parent.filter("n > 1").count() == 0
    assert {r["split"] for r in trained.rows.select("split").distinct().collect()} == {
        "train", "validation", "test", "out_of_time"}


def test_planted_signal_is_learned(trained):
    scored = trained.score(trained.rows)
    auc = {r["split"]: r["auc"] for r in M.evaluation(trained, scored).collect()}
    assert auc["test"] > 0.8 and auc["out_of_time"] > 0.8
    top = trained.gbt.featureImportances.toArray().argmax()
    assert trained.info.features[top] == "monthly_delta_arr_pct"


def test_best_round_is_the_curve_maximum(trained):
    curve = trained.curve.orderBy("round").collect()
    assert [r["round"] for r in curve] == list(range(1, len(curve) + 1))
    best = max(curve, key=lambda r: (r["validation_auc"], -r["round"]))
    assert best["round"] == trained.info.best_round
    assert curve[-1]["train_logloss"] < curve[0]["train_logloss"]


def test_calibration_is_monotone_and_bounded(trained):
    pdf = trained.score(trained.rows).select("raw_probability", "calibrated_probability").toPandas()
    pdf = pdf.sort_values("raw_probability")
    assert pdf["calibrated_probability"].between(0, 1).all()
    assert (np.diff(pdf["calibrated_probability"].to_numpy()) >= -1e-12).all()


def test_saved_model_scores_identically(spark, trained):
    path = tempfile.mkdtemp(prefix="model-test-") + "/m"
    M.save_model(trained, path)
    loaded = M.load_model(spark, path)
    rows = trained.rows.drop("split")
    a = trained.score(rows).select("child_id", "month", F.col("calibrated_probability").alias("a"))
    b = loaded.score(rows).select("child_id", "month", F.col("calibrated_probability").alias("b"))
    diff = a.join(b, ["child_id", "month"]).select(F.max(F.abs(F.col("a") - F.col("b")))).first()[0]
    assert diff == pytest.approx(0.0, abs=1e-12)
    assert loaded.info.best_round == trained.info.best_round
