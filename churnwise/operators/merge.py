"""Keyed merge of a recomputed table into a stored, versioned one.

The stored table is compared with the new result on the key: new keys are
inserted, keys whose values changed are updated, keys that disappeared (for
example months newly inside a blackout) are deleted.  When nothing changed,
no version is written, so repeating a run changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions.columns import one_of
from churnwise.sources.publish import latest_commit, measured, publish, publish_parts, read_latest


def changes(stored: DataFrame, fresh: DataFrame, key: list[str]) -> DataFrame:
    """One row per key that differs: action 'insert', 'update' or 'delete', with the fresh values."""
    values = [c for c in fresh.columns if c not in key]
    s = stored.select(*key, F.struct(*values).alias("_old"))
    f = fresh.select(*key, F.struct(*values).alias("_new"))
    joined = s.join(f, [s[c].eqNullSafe(f[c]) for c in key], "full")
    keys = [F.coalesce(f[c], s[c]).alias(c) for c in key]
    action = (F.when(F.col("_old").isNull(), "insert").when(F.col("_new").isNull(), "delete")
              .when(~F.col("_old").eqNullSafe(F.col("_new")), "update"))
    return (joined.select(*keys, action.alias("action"), "_new").filter(F.col("action").isNotNull())
            .select(*key, "action", "_new.*"))


def merge_into(spark: SparkSession, target: str, fresh: DataFrame, key: list[str], by: str | None = None
               ) -> dict[str, int]:
    """Merge ``fresh`` into the table at ``target``; returns the count of each action.

    With ``by``, a key column that is a date or whole number, the table is kept
    in one folder per value, and only those with a changed row are written.
    """
    if by is not None and by not in key:
        raise ValueError(f"{by!r} must be part of the key, so that an update never moves a row to another folder")
    rows = {"insert": F.count(F.lit(1))}
    if latest_commit(spark, target) is None:
        if by is None:
            publish(fresh, target, measures=rows)
        else:
            publish_parts(fresh, target, by, measures=rows)
        return measured(spark, target)
    stored = read_latest(spark, target)
    delta = changes(stored, fresh, key).cache()
    counts = {r["action"]: r["n"] for r in delta.groupBy("action").agg(F.count(F.lit(1)).alias("n")).collect()}
    if counts:
        touched = delta.select(*key)
        upserts = delta.filter(F.col("action") != "delete").drop("action").select(*fresh.columns)
        if by is not None:
            values = [r[by] for r in delta.select(by).distinct().collect()]
            stored = stored.filter(one_of(by, values))
        kept = stored.join(touched, [stored[c].eqNullSafe(touched[c]) for c in key], "left_anti")
        merged = kept.unionByName(upserts)
        if by is None:
            publish(merged, target)
        else:
            publish_parts(merged, target, by, replaced=values)
    delta.unpersist()
    return counts
