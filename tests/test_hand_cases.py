"""Hand-sized cases for window edges, NULLs, zero denominators and ties."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from churnwise.functions.ranking import range_bucket
from churnwise.operators import labels as L
from churnwise.operators import prep as PR
from churnwise.operators import splits as SP
from churnwise.operators.features import with_lifetime
from churnwise.sources.tables import PANEL_SCHEMA
from churnwise.spec import PanelSpec, SplitSpec


def panel_rows(spark, rows):
    """Panel rows from (row_id, month, arr, churn_flag, last_month) tuples of one made-up key."""
    full = []
    for row_id, month, arr, churn, last in rows:
        rec = {f.name: None for f in PANEL_SCHEMA.fields}
        rec.update(row_id=row_id, month=month, product_division="HCM", product_division_group="HCM Solutions",
                   system="S", product_family="Payroll Core", product_group="Payslip Portal",
                   parent_id="PA1", child_id="CH1", arr=arr, arr_lm=0.0, product_join_month=month,
                   product_last_month=last, monthly_flag_churn=churn, monthly_flag_downgrade=0,
                   extraction_time=dt.datetime(2021, 8, 1))
        full.append(rec)
    return spark.createDataFrame(full, PANEL_SCHEMA)


def months(start: dt.date, end: dt.date):
    out, d = [], start
    while d <= end:
        out.append(d)
        d = dt.date(d.year + (d.month // 12), d.month % 12 + 1, 1)
    return out


def test_label_edges(spark):
    # Active from 2020-01 to 2021-03, lapse event row in 2021-06.
    active = [(i, m, 100.0, 0, dt.date(2021, 5, 1)) for i, m in enumerate(months(dt.date(2020, 1, 1), dt.date(2021, 5, 1)))]
    event = [(999, dt.date(2021, 6, 1), 0.0, 1, dt.date(2021, 5, 1))]
    spec = PanelSpec(as_of=dt.date(2021, 8, 15))
    got = {r["month"]: r["customer_churn"] for r in L.labelled_grain(panel_rows(spark, active + event), spec).collect()}
    assert got[dt.date(2020, 5, 1)] == 0
    assert all(got[m] == 1 for m in months(dt.date(2020, 6, 1), dt.date(2021, 3, 1)))
    assert dt.date(2021, 4, 1) not in got and dt.date(2021, 5, 1) not in got


def test_repeated_grain_rounds_before_summing(spark):
    rows = [(1, dt.date(2020, 1, 1), 100.4, 0, dt.date(2020, 12, 1)), (2, dt.date(2020, 1, 1), 50.4, 0, dt.date(2020, 12, 1)),
            (2, dt.date(2020, 1, 1), 50.4, 0, dt.date(2020, 12, 1))]
    got = L.labelled_grain(panel_rows(spark, rows)).collect()
    assert len(got) == 1 and got[0]["arr"] == 150.0


def test_growth_and_first_year(spark):
    df = spark.createDataFrame(
        [(dt.date(2020, 1, 1), dt.date(2018, 1, 1), 121.0, 100.0), (dt.date(2018, 12, 1), dt.date(2018, 1, 1), 90.0, 100.0),
         (dt.date(2020, 1, 1), dt.date(2018, 1, 1), -5.0, 100.0), (dt.date(2020, 1, 1), dt.date(2018, 1, 1), 7.0, 0.0)],
        "month date, first_month date, arr double, first_arr double")
    rows = with_lifetime(df).orderBy("month", "arr").collect()
    first_year = rows[0]
    assert first_year["years_since_first"] == 0 and first_year["annual_delta"] == 0 and first_year["cagr"] == 0
    negative, zero_first, growth = rows[1], rows[2], rows[3]
    assert growth["delta"] == 21 and growth["annual_delta"] == 10.5
    assert growth["delta_pct"] == pytest.approx(0.21) and growth["cagr"] == pytest.approx(0.1)
    assert negative["cagr"] == 0
    assert zero_first["delta_pct"] == 0 and zero_first["cagr"] == 0


def test_median_and_mode(spark):
    df = spark.createDataFrame([(2.0,), (1.0,), (2.0,), (1.0,), (None,)], "x double")
    assert PR.exact_medians(df, ["x"]).first()["fill_value"] == 1.5
    assert PR.modes(df, ["x"]).first()["fill_value"] == 1


def test_winsor_bounds(spark):
    df = spark.createDataFrame([(float(i),) for i in range(1, 11)], "x double")
    row = PR.winsor_bounds(df, {"x": 0.1}).first()
    assert (row["lower"], row["upper"]) == (2.0, 9.0)


def test_roles(spark):
    df = spark.createDataFrame([(5, "a", "Y", 0), (None, "b", "N", 1), (5, "c", "Y", 0)],
                               "num int, txt string, yn string, customer_or_product_churn int")
    roles = {r["column_name"]: r["role"] for r in PR.infer_roles(df, id_cols=()).collect()}
    assert roles == {"num": "ordinal", "txt": "one_hot", "yn": "ordinal", "customer_or_product_churn": "label"}


def test_group_split_sizes(spark):
    rows = [(f"P{i}", 1) for i in range(10)] + [(f"Q{i}", 0) for i in range(21)]
    df = spark.createDataFrame(rows, "parent_id string, customer_or_product_churn int")
    split = SP.group_split(df, SplitSpec(), validation=False)
    held = {r["ever_churned"]: r["n"] for r in split.filter(F.col("split") == "test")
            .groupBy("ever_churned").agg(F.count("*").alias("n")).collect()}
    assert held == {1: 2, 0: 5}


def test_value_buckets_keep_the_order_and_grow_with_the_data(spark):
    values = [1.0, 1.0, 1.5, 2.0, 2.1, 3.0, 9.0, 9.5, 50.0, float("inf")]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    found = {}
    for size in (1, 1000):
        bucket = range_bucket(F.col("v"), F.array(F.lit(1.0), F.lit(10.0), F.lit(40.0)), F.lit(30), rows_per_bucket=size)
        found[size] = [r.b for r in df.select("v", bucket.alias("b")).orderBy("v").collect()]
        assert found[size] == sorted(found[size])
    assert len(set(found[1])) > len(set(found[1000])) == 3


def test_isotonic_example(spark):
    from pyspark.ml.regression import IsotonicRegression

    df = spark.createDataFrame([(0.1, 0.0), (0.2, 1.0), (0.3, 0.0), (0.4, 1.0)], "score double, label double")
    model = IsotonicRegression(featuresCol="score", labelCol="label").fit(df)
    got = [r["prediction"] for r in model.transform(df).orderBy("score").collect()]
    assert got == pytest.approx([0.0, 0.5, 0.5, 1.0])


def test_one_pass_medians_and_bounds_agree(spark):
    df = spark.createDataFrame([(float(i), float(i % 3) if i % 4 else None) for i in range(1, 11)], "x double, y double")
    medians, bounds = PR.medians_and_bounds(df, ["x", "y"], {"x": 0.1})
    assert medians["x"] == 5.5 and bounds["x"] == [2.0, 9.0]
    assert medians["y"] == PR.exact_medians(df, ["y"]).first()["fill_value"]


def test_roles_without_counting_values(spark):
    nan = float("nan")
    df = spark.createDataFrame(
        [(1, 0.0, None, nan, "a", "x", None, 5), (1, -0.0, None, nan, "b", "x", "s", 6), (2, None, None, 1.0, None, "x", "s", 7)],
        "one int, zero double, none double, nan double, three string, same string, industry string, many int")
    assert PR.few_values(df, df.columns) == {"one": 2, "zero": 2, "none": 1, "nan": 2, "three": 3, "same": 1, "industry": 2,
                                             "many": 3}
    for rows in (df, df.limit(0), df.limit(1)):
        assert PR.column_roles(rows) == {r["column_name"]: r["role"] for r in PR.infer_roles(rows).collect()}


def test_ranks_in_long_columns_are_exact(spark):
    from churnwise.functions.order_stats import kth_smallest

    n = 20_011
    long = spark.range(n).selectExpr("'spread' AS column_name", "double(id * 7919 % 20011) AS value").unionAll(
        spark.range(n).selectExpr("'tied'", "IF(id % 10 < 8, 0D, double(id % 10))"))
    ranks = [0, 1, 2, 77, 78, 79, n // 2, n // 2 + 1, n - 79, n - 1, n, n + 1]
    targets = spark.createDataFrame([(c, k) for c in ("spread", "tied") for k in ranks], "column_name string, k long")
    found = {(r["column_name"], r["k"]): r["value"] for r in kth_smallest(long, targets).collect()}
    tied = sorted(0.0 if i % 10 < 8 else float(i % 10) for i in range(n))
    inside = [k for k in ranks if 1 <= k <= n]
    assert found == {**{("spread", k): k - 1.0 for k in inside}, **{("tied", k): tied[k - 1] for k in inside}}


def test_labelled_grain_needs_one_shuffle(spark, data_dir):
    from churnwise.operators.labels import labelled_grain
    from churnwise.sources.tables import read_panel

    plan = labelled_grain(read_panel(spark, f"{data_dir}/sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1
