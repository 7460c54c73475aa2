"""Versioned publication, reports, extracts, CSV quarantine, keyed merge and stream ingestion."""

import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from churnwise.operators.merge import merge_into
from churnwise.sources.publish import commits, latest_commit, measured, publish, read_latest, read_numbered
from churnwise.sources.tables import PANEL_SCHEMA, normalise_columns


def scratch():
    return tempfile.mkdtemp(prefix="churnwise-io-")


def test_versions_are_numbered_and_kept(spark):
    target = scratch() + "/t"
    for i in range(1, 12):
        publish(spark.createDataFrame([(i,)], "v int"), target)
    assert read_latest(spark, target).first()["v"] == 11
    assert read_numbered(spark, target, 9).first()["v"] == 9
    assert commits(spark, target).count() == 11


def test_uncommitted_write_is_invisible(spark):
    target = scratch() + "/t"
    publish(spark.createDataFrame([(1,)], "v int"), target)
    spark.createDataFrame([(2,)], "v int").write.parquet(f"{target}/v2-partial")
    assert read_latest(spark, target).first()["v"] == 1


def test_name_collisions_fail(spark):
    df = spark.createDataFrame([(1, 2)], "`ARR_vs_LM` int, `arr vs lm` int")
    with pytest.raises(ValueError):
        normalise_columns(df)


def test_merge_inserts_updates_deletes_once(spark):
    target = scratch() + "/m"
    first = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, v int")
    assert merge_into(spark, target, first, ["k"]) == {"insert": 3}
    second = spark.createDataFrame([("a", 1), ("b", 5), ("c", 7)], "k string, v int")
    assert merge_into(spark, target, second, ["k"]) == {"update": 1, "insert": 1, "delete": 1}
    assert merge_into(spark, target, second, ["k"]) == {}
    assert sorted(map(tuple, read_latest(spark, target).collect())) == [("a", 1), ("b", 5), ("c", 7)]


def test_merge_writes_only_the_months_that_changed(spark):
    target, key = scratch() + "/m", ["k", "month"]
    jan, feb, mar = (dt.date(2020, m, 1) for m in (1, 2, 3))

    def table(*rows):
        return spark.createDataFrame(rows, "k string, month date, v int")

    def folders():
        return {r["value"]: r["folder"] for r in spark.read.parquet(latest_commit(spark, target)["folder"]).collect()}

    assert merge_into(spark, target, table(("a", jan, 1), ("a", feb, 2), ("b", feb, 3), ("c", None, 4)), key, by="month") == {
        "insert": 4}
    before = folders()
    fresh = [("a", jan, 1), ("a", feb, 2), ("b", feb, 5), ("c", None, 4), ("a", mar, 6)]
    assert merge_into(spark, target, table(*fresh), key, by="month") == {"update": 1, "insert": 1}
    after = folders()
    assert {v for v in after if after[v] != before.get(v)} == {"2020-02-01", "2020-03-01"}
    got = read_latest(spark, target)
    assert got.columns == ["k", "month", "v"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(fresh, key=str)
    assert merge_into(spark, target, table(*fresh[:2]), key, by="month") == {"delete": 3}
    assert sorted(map(tuple, read_latest(spark, target).collect())) == fresh[:2]
    assert read_numbered(spark, target, 2).count() == 5
    assert merge_into(spark, target, table(), key, by="month") == {"delete": 2}
    assert read_latest(spark, target).count() == 0


def test_measures_are_taken_while_writing(spark):
    target = scratch() + "/t"
    rows = spark.createDataFrame([(1, dt.date(2020, 5, 1)), (2, dt.date(2021, 2, 1))], "v int, month date")
    publish(rows, target, measures={"n": F.count(F.lit(1)), "newest": F.max("month")})
    assert measured(spark, target) == {"n": 2, "newest": "2021-02-01"}
    publish(rows.limit(0), target, measures={"n": F.count(F.lit(1)), "newest": F.max("month")})
    assert measured(spark, target) == {"n": 0, "newest": None}
    publish(rows, target)
    assert measured(spark, target) == {}


def panel_batch(spark, ids, month):
    rows = []
    for i in ids:
        rec = {f.name: None for f in PANEL_SCHEMA.fields}
        rec.update(row_id=i, month=month, product_division="HCM", child_id=f"CH{i % 3}", arr=float(i + 1))
        rows.append(rec)
    return spark.createDataFrame(rows, PANEL_SCHEMA)


def test_month_filter_reaches_the_scan(spark, data_dir):
    from churnwise.operators.labels import labelled_grain
    from churnwise.sources.tables import read_panel

    plan = labelled_grain(read_panel(spark, os.path.join(data_dir, "sf0.001")))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PushedFilters" in plan and "product_division" in plan
    assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert F is not None


def event_rows(spark, rows):
    """Made-up panel rows: (row_id, child, month, churn flag, downgrade flag)."""
    out = []
    for row_id, child, month, churn, down in rows:
        rec = {f.name: None for f in PANEL_SCHEMA.fields}
        rec.update(row_id=row_id, month=month, product_division="HCM", product_family="Payroll Core",
                   product_group="G", parent_id="P1", child_id=child, arr=0.0, arr_lm=100.0,
                   product_last_month=dt.date(2019, 1, 1), monthly_flag_churn=churn, monthly_flag_downgrade=down)
        out.append(rec)
    return spark.createDataFrame(out, PANEL_SCHEMA)
