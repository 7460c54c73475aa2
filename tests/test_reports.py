"""Screening, selection and explanation reports on small made-up rows with results worked out by hand."""

import datetime as dt
import math
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F
from churnwise.plans import modelling
from churnwise.spec import GRAIN, TARGET

MONTH = dt.date(2021, 6, 1)
MODEL = SimpleNamespace(info=SimpleNamespace(features=["arr_growth", "tickets"]))


def grain_rows(spark, rows, columns):
    """Rows of one product and month per customer, ``columns`` beside the grain."""
    kinds = {"product_family": "string", "product_group": "string", "parent_id": "string", "child_id": "string",
             "month": "date"}
    place = {"product_family": "Payroll", "product_group": "Core", "month": MONTH}
    out = [tuple(place.get(c, f"{c[0]}{i}") for c in GRAIN) + row for i, row in enumerate(rows)]
    return spark.createDataFrame(out, ", ".join([*[f"{c} {kinds[c]}" for c in GRAIN], columns]))


def test_explanations_are_in_probability_units(spark):
    # Base value 0 is a probability of one half; the contributions add up to 1.
    rows = grain_rows(spark, [([0.75, 0.25], 0.8, 0.6, 0.0, 3.0, 4.0), ([0.5, -0.5], 0.5, 0.4, 0.0, 1.0, 2.0)],
                      "shap array<double>, raw_probability double, calibrated_probability double, expected_value double, "
                      "prep_arr_growth double, prep_tickets double")
    table = modelling.explanations_table(MODEL, modelling._rescaled(rows))
    got = {(r["parent_id"], r["feature"]): r for r in table.collect()}
    assert len(got) == 4
    first = got["p0", "arr_growth"]
    assert (first["feature_value"], first["churn_probability"], first["expected_value"]) == (3.0, 0.6, 0.0)
    assert first["shap_value"] == pytest.approx(0.75 * (0.8 - 0.5) * 0.6 / 0.8)
    assert got["p0", "tickets"]["shap_value"] == pytest.approx(0.25 * (0.8 - 0.5) * 0.6 / 0.8)
    # Contributions that cancel out cannot be scaled.
    assert got["p1", "tickets"]["shap_value"] is None and got["p1", "tickets"]["feature_value"] == 2.0


def test_summary_averages_history_and_recent_months(spark):
    rows = spark.createDataFrame([("train", [0.2, -0.1]), ("test", [-0.4, -0.3]), ("out_of_time", [0.5, None])],
                                 "split string, research array<double>")
    got = {r["feature"]: r for r in modelling._summary(MODEL, rows).collect()}
    growth, tickets = got["arr_growth"], got["tickets"]
    assert growth["display_name"] == "arr growth"
    assert [growth[c] for c in ("mean_shap_history", "mean_abs_shap_history", "mean_shap_recent", "mean_abs_shap_recent")
            ] == pytest.approx([-0.1, 0.3, 0.5, 0.5])
    assert tickets["mean_shap_history"] == pytest.approx(-0.2) and tickets["mean_shap_recent"] is None


def test_probability_report_flags_test_rows(spark, monkeypatch):
    rows = grain_rows(spark, [("train", 1), ("test", 0), ("out_of_time", None)], f"split string, {TARGET} int")
    scorer = SimpleNamespace(score=lambda df: df.withColumn("raw_probability", F.lit(0.7))
                             .withColumn("calibrated_probability", F.lit(0.2)))
    monkeypatch.setattr(modelling, "saved_model", lambda spark, root: scorer)
    monkeypatch.setattr(modelling, "research_rows", lambda spark, root: rows)
    got = [tuple(r)[len(GRAIN):] for r in modelling.probability_report(spark, "").orderBy("parent_id").collect()]
    assert got == [("train", 0, 1, 0.7, 0.2), ("test", 1, 0, 0.7, 0.2), ("out_of_time", 0, None, 0.7, 0.2)]
