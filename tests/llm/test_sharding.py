import pytest
from pyspark.sql import functions as F

from churnwise.llm import sharding


def test_a_new_shard_only_takes_records(spark):
    found = sharding.assign_shards(spark.range(20_000).withColumn("slot", F.lit("x")), [1.0, 1.0, 2.0], "id").toPandas()
    moved = found[found["shard"] != found.grown_shard]
    assert set(moved.grown_shard) == {3} and abs(len(moved) / 20_000 - 0.25) < 0.02
    share = found["shard"].value_counts(normalize=True)
    assert share[2] == pytest.approx(0.5, abs=0.02)
    for _, slots in found.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def test_odd_records(spark):
    rows = [(None, "a", 1), (None, "b", 2), (7, None, 3), (7, None, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _cell int")
    found = sharding.assign_shards(docs, [1.0] * 5).collect()
    assert len(found) == 4 and len({(r["shard"], r["slot"]) for r in found}) == 4
    assert len({r["shard"] for r in found if r.doc_id == 7}) == 1
    assert {r["shard"] for r in sharding.assign_shards(docs, [2.0]).collect()} == {0}
    assert sharding.assign_shards(docs.limit(0), [1.0, 1.0]).count() == 0
    with pytest.raises(ValueError):
        sharding.assign_shards(docs, [1.0, 0.0])
