"""Accept rules of the selection loops with a stub scorer, and the seeded search."""

import hashlib
import os
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F
from churnwise.modeling.boosting import (Boosting, Forest, JointCodes, TrialTable, _distinct, boosted_margins, boosted_tree,
                                         forest_margins, ranking_counts, tree_values)

# Made-up feature values: the score of a set is the sum of its members' values.
VALUE = {"a": 0.30, "b": 0.20, "c": 0.004, "d": -0.05, "e": 0.10}


def stub(sets):
    return [(0.5 + sum(VALUE[f] for f in features), 0.9) for features in sets]


def one_by_one(start, candidates, value, tol=0.005):
    """Stepwise selection written plainly: every set is judged on its own, right when its turn comes."""
    current, best, trials = sorted(start), value(start), []
    while True:
        changed = False
        for action, moves in (("add", list(candidates)), ("remove", None)):
            for f in moves or list(current):
                if (action == "add") == (f in current) or (action == "remove" and len(current) == 1):
                    continue
                tested = sorted(set(current) ^ {f})
                ok = value(tested) > best + (tol if action == "add" else -tol)
                trials.append((action, f, tested, ok))
                if ok:
                    current, best, changed = tested, value(tested), True
        if not changed:
            return trials, current


def test_trees_take_the_best_split():
    rng = np.random.default_rng(0)
    for bins in (3, 200):
        codes = rng.integers(0, bins, (4, 60)).astype(np.uint8)
        target, weight = rng.normal(size=60), rng.integers(1, 5, 60).astype(float)

        def error(left):
            return sum(weight[side] @ (target[side] - np.average(target[side], weights=weight[side])) ** 2
                       for side in (left, ~left) if side.any())

        best = min(error(code <= b) for code in codes for b in range(bins))
        grown = tree_values(codes, target, weight, np.arange(60), 1, bins)
        assert weight @ (target - grown) ** 2 == pytest.approx(best)


@pytest.mark.parametrize("depth", [1, 4, 9])
def test_trees_from_shared_codes_equal_plain_ones(depth):
    rng = np.random.default_rng(depth)
    codes = np.stack([rng.integers(0, bins, 3000) for bins in (40, 2, 2, 3, 25, 2)]).astype(np.uint8)
    target, weight = rng.normal(size=3000), np.where(rng.random(3000) < 0.1, 12.0, 1.0)
    joint = JointCodes(codes)
    assert len(joint.groups) < len(codes)
    plain = tree_values(codes, target, weight, np.arange(2000), depth, 40)
    # Small nodes of deep trees have equally good splits, which can part rows that were not learned from differently.
    same = slice(2000 if depth > 4 else None)
    assert boosted_tree(joint, 2000, target, weight, depth)[same] == pytest.approx(plain[same], abs=1e-5)


def test_merged_equal_rows_learn_like_single_ones():
    rng = np.random.default_rng(5)
    codes = np.stack([rng.integers(0, 12, 4000), rng.integers(0, 3, 4000)]).astype(np.uint8)
    positive = codes[0] + 3 * codes[1] + rng.normal(0, 4, 4000) > 10
    fit, stops, weight = np.ones(4000, bool), np.arange(4000) % 5 == 0, np.where(positive, 12.0, 1.0)
    merged, marks, weights, copies = _distinct(codes, (positive, stops, fit), weight)
    assert len(copies) <= 144 and copies.sum() == 4000
    single, rounds = boosted_margins(codes, positive, weight, fit, stops, Boosting(depth=3))
    few, same = boosted_margins(merged, marks[0], weights, marks[2], marks[1], Boosting(depth=3), copies)
    assert rounds == same
    assert ranking_counts(few, marks[0], copies) == ranking_counts(single, positive)


def test_every_block_is_a_task_of_its_own(spark):
    rows = spark.range(1200).selectExpr(
        "'f' product_family", "'g' product_group", "cast(id as string) parent_id", "cast(id as string) child_id",
        "date'2020-01-01' month", "cast(id % 2 as double) _label", "1D _weight", "cast(id % 7 as double) prep_x")
    blocks = TrialTable(rows, ["x"], F.lit(0), rows_per_block=100).blocks
    assert blocks.rdd.mapPartitions(lambda part: [len(list(part))]).collect() == [1] * 12


def test_deep_trees_hold_the_cells_of_one_feature_at_a_time():
    rng = np.random.default_rng(2)
    codes = rng.integers(0, 200, (40, 4000)).astype(np.uint8)
    codes[1:] %= 2
    target = rng.normal(size=4000)
    tracemalloc.start()
    grown = tree_values(codes, target, np.ones(4000), np.arange(4000), 14, 200)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 32e6 and np.abs(grown - target).mean() < 0.2


def test_boosting_goes_on_past_bad_rounds():
    rng = np.random.default_rng(4)
    codes = rng.integers(0, 40, (5, 3000)).astype(np.uint8)
    score = codes[0] / 40.0 + codes[1] / 40.0 * (codes[2] > 20)
    positive = score + rng.normal(0, 0.3, 3000) > 1.0
    stops, fit, weight = np.arange(3000) % 5 == 0, np.ones(3000, bool), np.ones(3000)
    kept = {patience: boosted_margins(codes, positive, weight, fit, stops, Boosting(patience=patience, depth=2))[1]
            for patience in (1, 20)}
    assert kept[20] > kept[1] + 5
    short = boosted_margins(codes, positive, weight, fit, stops, Boosting(rounds=5, depth=2))[1]
    assert short <= 5 < kept[20]


def test_forests_rank_unseen_rows():
    rng = np.random.default_rng(7)
    codes = rng.integers(0, 30, (9, 4000)).astype(np.uint8)
    positive = codes[0] + codes[1] + rng.normal(0, 5, 4000) > 35
    fit = np.arange(4000) % 4 > 0
    aucs = []
    for trees in (1, 40):
        margin, grown = forest_margins(codes, positive, np.ones(4000), fit, Forest(trees, depth=6))
        ordered, pairs = ranking_counts(margin[~fit], positive[~fit])
        aucs.append(ordered / pairs)
        assert grown == trees and -0.5 <= margin.min() <= margin.max() <= 0.5
    assert aucs[1] > max(0.9, aucs[0])
