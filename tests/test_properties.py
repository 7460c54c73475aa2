"""Queries without reference SQL, checked against brute force on small made-up rows."""

import datetime as dt
import math
import random
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from churnwise.operators import prep as PR


def ranks_within(values, got, target, tol):
    ordered = sorted(values)
    lo = ordered.index(got) + 1
    hi = len(ordered) - ordered[::-1].index(got)
    return lo - tol <= target <= hi + tol


def test_approx_fills_and_bounds_within_rank_tolerance(spark):
    rnd = random.Random(5)
    vals = [rnd.gauss(0, 10) for _ in range(3000)] + [None] * 50
    df = spark.createDataFrame([(v, v) for v in vals], "a double, b double")
    n = 3000
    tol = max(1, 0.001 * n)
    med = PR.approx_medians(df, ["a"]).first()["fill_value"]
    clean = [v for v in vals if v is not None]
    assert ranks_within(clean, med, n / 2, tol)
    row = PR.approx_winsor_bounds(df, {"b": 0.05}).first()
    k = math.floor(0.05 * n)
    assert ranks_within(clean, row["lower"], k + 1, tol)
    assert ranks_within([-v for v in clean], -row["upper"], k + 1, tol)


def pav(points):
    """Brute-force weighted pool-adjacent-violators on (x, y, w) sorted by x, equal x pooled first."""
    blocks = []
    for x in sorted({p[0] for p in points}):
        ys = [(p[1], p[2]) for p in points if p[0] == x]
        w = sum(v for _, v in ys)
        blocks.append([[x], sum(y * v for y, v in ys) / w, w])
        while len(blocks) > 1 and blocks[-2][1] > blocks[-1][1]:
            b = blocks.pop()
            a = blocks[-1]
            a[1] = (a[1] * a[2] + b[1] * b[2]) / (a[2] + b[2])
            a[2] += b[2]
            a[0] += b[0]
    return {x: v for xs, v, _ in blocks for x in xs}


def test_isotonic_matches_pool_adjacent_violators(spark):
    from pyspark.ml.regression import IsotonicRegression

    rnd = np.random.default_rng(2)
    pts = [(float(rnd.integers(0, 15)), float(rnd.random() < 0.3), 0.0) for _ in range(300)]
    pts = [(x, y, 2.0 if y == 1 else 1.0) for x, y, _ in pts]
    df = spark.createDataFrame(pts, "score double, label double, w double")
    model = IsotonicRegression(featuresCol="score", labelCol="label", weightCol="w").fit(df)
    got = {r["score"]: r["prediction"] for r in model.transform(df.select("score").distinct()).collect()}
    want = pav(pts)
    assert got == pytest.approx(want)
