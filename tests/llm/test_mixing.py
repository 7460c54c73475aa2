import pytest
from pyspark.sql import functions as F

from churnwise.llm import mixing


def by_hand(sizes, weights, cap):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, free, left = {}, set(sizes), sum(sizes.values())
    while free:
        rate = left / sum(weight[s] for s in free)
        over = {s for s in free if rate * weight[s] > cap * sizes[s]}
        if not over:
            return target | {s: rate * weight[s] for s in free}
        target |= {s: cap * sizes[s] for s in over}
        free, left = free - over, left - sum(cap * sizes[s] for s in over)
    return target


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 1000, None: 50, "Z": 7, "é": 0}, {"x": 5}, {"a": 0}, {}])
def test_targets_match_repeated_sharing(spark, sizes):
    totals = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in mixing.targets(totals, [1, 2, 3], 3.0).collect()}
    assert found == pytest.approx(by_hand(sizes, [1, 2, 3], 3.0))


def test_sources_come_near_their_targets(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, F.concat(F.lit("s"), F.col("id") % 7))
                                    .alias("source"), (F.pmod(F.xxhash64("id"), F.lit(200))).alias("size"))
    found = mixing.plan_copies(docs, rows_per_task=50)
    again = {r.doc_id: r.copies for r in mixing.plan_copies(docs.repartition(3), rows_per_task=50).collect()}
    assert {r.doc_id: r.copies for r in found.collect()} == again and len(again) == 6000
    for r in found.groupBy("source").agg(F.first("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("taken"),
                                         F.max("copies").alias("most")).collect():
        assert abs(r.taken - r.target) <= 200 and r.most <= 3


def test_whole_rows_are_repeated(spark):
    rows = [(1, "a b c", "s", 0), (1, "a b c", "s", 0), (2, None, None, 1), (3, "", "t", 2), (4, "d", "t", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int")
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and set(map(tuple, mixed.collect())) <= set(rows)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_word_count(spark):
    row = spark.createDataFrame([(" a\tb\x1cc d \n", None)], "a string, b string") \
        .select(mixing.word_count(F.col("a")), mixing.word_count(F.col("b"))).first()
    assert tuple(row) == (2, 0)
