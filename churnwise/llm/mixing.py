"""Mix sources to target weights by systematic sampling of whole documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.llm.totals import rank_in_groups
from churnwise.session import materialise
from churnwise.sources.publish import fresh_target

# Expected copies are whole numbers of this fraction of a copy, so sums are exact.
UNIT = 10_000_000


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(totals: DataFrame, weights: Sequence[float], cap: float) -> DataFrame:
    """Add ``target`` to per-source totals (``source``, ``source_size``).

    Sources in code point order, null last, take the weights in turn.  The
    sum of all sizes is shared by weight; no source gets more than ``cap``
    times its size, and what that frees is shared again among the others.
    With sources sorted by size per weight the capped ones come first, so one
    pass of running sums settles it.  Works on one row per source.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    given = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                         (F.row_number().over(ordered) - 1) % len(weights) + 1)
    by_room = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, everyone = by_room.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    spread = totals.withColumn("weight", given).select(
        "*", F.sum("source_size").over(everyone).alias("all_size"), F.sum("weight").over(everyone).alias("all_weight"),
        F.coalesce(F.sum("source_size").over(earlier), F.lit(0)).alias("size_before"),
        F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)).alias("weight_before"))
    # Size per unit of weight if every source before this one is capped and no later one is.
    rate = (F.col("all_size") - cap * F.col("size_before")) / (F.col("all_weight") - F.col("weight_before"))
    free = F.when(cap * F.col("source_size") >= rate * F.col("weight"), rate)
    level = F.first(free, ignorenulls=True).over(by_room.rowsBetween(Window.unboundedPreceding,
                                                                     Window.unboundedFollowing))
    return spread.select("source", "source_size", F.least(cap * F.col("source_size"), level * F.col("weight"))
                         .alias("target"))


def plan_copies(docs: DataFrame, size: str = "size", source: str = "source", key: str = "doc_id",
                weights: Sequence[float] = (1.0, 2.0, 3.0), cap: float = 3.0, seed: int = 0,
                rows_per_task: int = 20_000) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to every row of ``docs``.

    Within a source every document expects target / source_size copies.  The
    expectations are summed in order of falling size, a random start per
    source is added, and a document is taken once for every whole number its
    stretch crosses.  So a source's taken words miss its target by no more
    than about its largest document, and nobody is taken more than ``cap``
    times.  The order within one size comes from a hash of the key, so reruns
    agree.  Sizes must not be null.
    """
    band = F.floor(4 * F.log2(F.col(size) + 1)).cast("long")
    bands = materialise(docs.groupBy(F.col(source).alias("source"), band.alias("band"))
                        .agg(F.sum(size).alias("words"), F.count(F.lit(1)).alias("n")))
    path = fresh_target(docs.sparkSession, "mixture_plan")
    goals = targets(bands.groupBy("source").agg(F.sum("words").alias("source_size")), weights, cap)
    bands.join(goals.withColumnRenamed("source", "_of"), F.col("source").eqNullSafe(F.col("_of"))) \
        .select(F.col("source").alias("_source"), F.col("band").alias("_band"), "source_size", "target",
                F.ceil(F.col("n") / rows_per_task).alias("_parts")).write.parquet(path)
    # Read back, the plan's size is known, so Spark broadcasts it where it is small and moves no text for this join.
    plan = docs.sparkSession.read.parquet(path)
    # Cells count up as sizes fall; a size band with many rows is split further by a hash of the key.
    placed = docs.join(plan, F.col(source).eqNullSafe(F.col("_source")) & (band == F.col("_band"))) \
        .withColumn("_cell", F.lit(1 << 31) * -F.col("_band") + F.pmod(F.xxhash64(key), F.col("_parts"))) \
        .drop("_source", "_band", "_parts")
    ranked = rank_in_groups(placed, [source], "_cell", [F.col(size).desc(), F.xxhash64(key, F.lit(seed)), F.col(key)],
                            "_rank").drop("_cell")
    step = F.round(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)) * UNIT).cast("long")
    start = F.pmod(F.xxhash64(source, F.lit(seed)), F.lit(UNIT)) + F.col("_rank") * step
    return ranked.withColumn("copies", (F.floor((start + step) / UNIT) - F.floor(start / UNIT)).cast("long")) \
        .drop("_rank")


def mix(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """The mixed corpus: every document repeated as often as it is taken, columns unchanged."""
    row = F.struct(*[F.col(c) for c in docs.columns]).alias("row")
    source, key = options.pop("source", "source"), options.pop("key", "doc_id")
    # These rows carry their texts, so a task gets fewer of them.
    options.setdefault("rows_per_task", 2_000)
    slim = docs.select(F.col(key).alias("id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"), row)
    return plan_copies(slim, "size", "source", "id", **options).where("copies > 0") \
        .select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
