"""Results that outlive a job, stops between two writes, and reports on hand-made rows."""

import datetime as dt
import os
import subprocess
import sys
import textwrap
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from churnwise.modeling import trials as TR
from churnwise.modeling.model import cut_back
from churnwise.operators.drift import drift
from churnwise.plans import etl, features, research
from churnwise.sources.tables import read_panel
from tests.test_hand_cases import panel_rows

REPO = Path(__file__).resolve().parent.parent

SESSION = """
import sys
sys.path.append({repo!r})
from churnwise.modeling.model import TrainConfig
from churnwise.plans import modelling, publishing, research
from churnwise.session import build_session
from churnwise.sources.publish import latest_commit, table_target
spark = build_session("local[4]", 4, conf={{"spark.checkpoint.dir": {shared!r} + "/checkpoints", "spark.driver.memory": "2g",
                                            "spark.churnwise.output.dir": {shared!r} + "/output"}})
root = {root!r}
"""


def run_session(folder: Path, root: str, body: str) -> None:
    """Run ``body`` in a Spark application of its own, started in a folder that does not hold the package."""
    script = SESSION.format(repo=str(REPO), shared=f"file://{folder}", root=root) + textwrap.dedent(body)
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", script], cwd=folder, env=env, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-3000:]


def test_a_later_job_scores_with_the_saved_model(data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    run_session(tmp_path, root, """
        modelling.retrain(spark, root, TrainConfig(max_rounds=4, depth=2))
        modelling.refresh_churn_predictions(spark, root)
        publishing.snapshot_extract(spark, root)
    """)
    run_session(tmp_path, root, """
        def unwanted(*args, **options):
            raise AssertionError("trained or loaded again")
        modelling.retrain = unwanted
        scores = modelling.refresh_churn_predictions(spark, root)
        assert scores.count() > 0 and scores.where("churn_probability not between 0 and 1").count() == 0
        for name in ("predictions_wide_HCM", "explanations_long_HCM"):
            assert latest_commit(spark, table_target(spark, root, name))["version"] == 2
        publishing.IO.publish = unwanted
        assert publishing.snapshot_extract(spark, root).count() > 0
    """)


def test_model_cut_back_equals_a_shorter_fit(spark):
    rows = spark.range(600).select(
        F.col("id").cast("string").alias("parent_id"), (F.col("id") % 20).cast("double").alias("prep_x"),
        ((F.col("id") % 20 > 9) | (F.col("id") % 7 == 0)).cast("double").alias(TR.LABEL), F.lit(1.0).alias(TR.WEIGHT))
    rows = TR.assemble(rows, ["x"])
    short, long = (TR.boosted_trees(n, depth=2, learning_rate=0.05, borders=40).fit(rows) for n in (3, 8))
    assert (short.getNumTrees, long.getNumTrees) == (3, 8)
    cut = cut_back(long, 3)
    assert cut.getNumTrees == 3
    assert cut.transform(rows).select("probability").collect() == short.transform(rows).select("probability").collect()


def test_drift_on_hand_made_rows(spark):
    month, nan = dt.date(2020, 3, 1), float("nan")
    rows = [(None, 1.0, "a"), (None, 2.0, "a"), (None, 3.0, "b"), (None, None, None), (None, 1000.0, "b"),
            (month, 2.0, "a"), (month, 2.5, "c"), (month, nan, "c"), (month, -5.0, "c"), (dt.date(2020, 4, 1), None, None)]
    frame = spark.createDataFrame(rows, "period date, x double, t string")
    found = {(r.feature, r.month): (r.n_rows, r.null_share, r.distance) for r in drift(frame, ["x"], ["t"]).collect()}
    # x <= 2.5: all of the month's values, half of the baseline's.
    assert found["x", month] == (4, 0.25, pytest.approx(0.5))
    assert found["t", month] == (4, 0.0, pytest.approx(0.75))
    assert found["x", dt.date(2020, 4, 1)] == (1, 1.0, None)


def test_other_line_ignores_hcm_rows(spark, monkeypatch):
    rows = panel_rows(spark, [(i, dt.date(2020, i, 1), 100.0, 0, dt.date(2020, 12, 1)) for i in (1, 2)])
    other = rows.withColumn("product_division", F.lit("Accountancy")).withColumn("row_id", F.col("row_id") + 10)
    monkeypatch.setattr(etl, "read_panel", lambda *_: rows.union(other.where("month = '2020-01-01'")))
    assert [r.month for r in etl.accountancy_labelled_grain(spark, "").collect()] == [dt.date(2020, 1, 1)]


def test_customer_totals_include_a_product_about_to_lapse(spark, monkeypatch):
    month, later = dt.date(2020, 5, 1), dt.date(2020, 6, 1)
    kept = panel_rows(spark, [(1, month, 100.0, 0, dt.date(2020, 12, 1))])
    lapsing = panel_rows(spark, [(2, month, 40.0, 0, month), (3, later, 0.0, 1, month)]) \
        .withColumn("product_group", F.lit("Learning Hub"))
    monkeypatch.setattr(features, "read_panel", lambda *_: kept.union(lapsing))
    rows = features.customer_totals_before_blackout(spark, "").collect()
    assert [(r.product_group, r.child_total_arr, r.no_of_product_groups) for r in rows] == [("Payslip Portal", 140.0, 2)]


def test_split_jobs_share_rows_saved_once(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    rows, newest = etl.saved_history(spark, root)
    again, _ = etl.saved_history(spark, root)
    assert sorted(rows.inputFiles()) == sorted(again.inputFiles())
    assert newest == rows.agg(F.max("month")).first()[0]
    assert not any("revenue_snowball" in f for f in research.split_rows(spark, root).inputFiles())
