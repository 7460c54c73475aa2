"""Time and parent-grouped splits, class weights and per-parent row choice.

Parents are assigned to test or validation by the smallest md5 of
'<seed>:<parent_id>' within each stratum (ever churned or not), so the split
is reproducible anywhere, including in SQL, and no parent spans two splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.functions.columns import month_index
from churnwise.functions.ranking import ceil_fraction, hex_bucket, rank_within
from churnwise.spec import GRAIN, TARGET, SplitSpec


def time_period(spec: SplitSpec = SplitSpec()) -> F.Column:
    """'in_time', 'out_of_time' or NULL (outside both windows) from the month."""
    m = F.col("month")
    return (F.when((m >= F.lit(spec.start)) & (m < F.lit(spec.cut)), F.lit("in_time"))
            .when((m >= F.lit(spec.cut)) & (m <= F.lit(spec.end)), F.lit("out_of_time")))


def time_split(df: DataFrame, spec: SplitSpec = SplitSpec()) -> DataFrame:
    """Rows of the modelling and out-of-time windows, tagged with their period."""
    return df.withColumn("period", time_period(spec)).filter(F.col("period").isNotNull())


def parent_strata(rows: DataFrame, label: str = TARGET) -> DataFrame:
    """One row per parent with ever_churned = max of the label over its rows."""
    return rows.groupBy("parent_id").agg(F.max(F.col(label)).cast("int").alias("ever_churned"))


def seeded_hash(seed: int, col: str = "parent_id") -> F.Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(col)))


def hold_out(parents: DataFrame, seed: int, fraction: float, stratum: str = "ever_churned",
             name: str = "held") -> DataFrame:
    """Mark the ceil(fraction x count) parents of each stratum with the smallest seeded hash."""
    h = seeded_hash(seed)
    ranked = rank_within(parents, [stratum], h, hex_bucket(h), name="_r")
    sizes = parents.groupBy(stratum).agg(ceil_fraction(F.count(F.lit(1)), fraction).alias("_k"))
    return (ranked.join(F.broadcast(sizes), stratum)
            .withColumn(name, F.col("_r") <= F.col("_k")).drop("_r", "_k"))


def held_out(rows: DataFrame, seed: int, fraction: float, stratum: str = "ever_churned") -> F.Column:
    """Whether a row's parent is one that ``hold_out`` marks, for rows that carry their parent's stratum.

    Each stratum's largest held-out hash decides, so the rows need no join with their parents.
    """
    parents = hold_out(rows.select("parent_id", stratum).distinct(), seed, fraction, stratum)
    last = parents.filter("held").groupBy(stratum).agg(F.max(seeded_hash(seed)).alias("hash")).collect()
    held = F.lit(False)
    for r in last:
        held = held | ((F.col(stratum) == r[stratum]) & (seeded_hash(seed) <= r["hash"]))
    return held


def group_split(rows: DataFrame, spec: SplitSpec = SplitSpec(), label: str = TARGET,
                validation: bool = True) -> DataFrame:
    """Parents split into test, validation and train, stratified on ever churning."""
    parents = hold_out(parent_strata(rows, label), spec.seed, spec.test_fraction, name="_test")
    if not validation:
        return parents.select("parent_id", "ever_churned",
                              F.when(F.col("_test"), "test").otherwise("train").alias("split"))
    rest = hold_out(parents.filter(~F.col("_test")).drop("_test"), spec.validation_seed,
                    spec.validation_fraction, name="_val")
    test = parents.filter(F.col("_test")).select("parent_id", "ever_churned", F.lit("test").alias("split"))
    other = rest.select("parent_id", "ever_churned",
                        F.when(F.col("_val"), "validation").otherwise("train").alias("split"))
    return test.unionByName(other)


def research_split(labelled: DataFrame, spec: SplitSpec = SplitSpec(), label: str = TARGET,
                   validation: bool = False, with_stratum: bool = False) -> DataFrame:
    """Each in-time row gets its parent's split, train or test (or validation if asked for); later rows are out of time.

    The rows themselves are read once: only the parents' table is built beside
    them.  ``with_stratum`` keeps its ``ever_churned``.
    """
    rows = time_split(labelled, spec)
    in_time = F.col("period") == "in_time"
    parents = group_split(rows.filter(in_time), spec, label, validation).select(
        "parent_id", F.col("split").alias("_own"), *(["ever_churned"] if with_stratum else []))
    return (rows.join(parents, "parent_id", "left")
            .withColumn("split", F.when(in_time, F.col("_own")).otherwise("out_of_time")).drop("period", "_own"))


def class_weights(rows: DataFrame, weight: float = 12.0, label: str = TARGET) -> DataFrame:
    """weight = ``weight`` for churn rows, 1 otherwise; no row copied or dropped."""
    return rows.withColumn("weight", F.when(F.col(label) == 1, F.lit(float(weight))).otherwise(F.lit(1.0)))


def last_row_per_parent(rows: DataFrame, cols: list[str]) -> DataFrame:
    """Each parent's latest row, ties by smallest family, group and child.

    A grouped ``min_by`` combines partially before the shuffle, so a parent
    owning a large share of rows does not end up whole in one task.
    """
    order = F.struct((-month_index("month")).alias("m"), "product_family", "product_group", "child_id")
    keep = [c for c in cols if c != "parent_id"]
    picked = rows.groupBy("parent_id").agg(F.min_by(F.struct(*keep), order).alias("r"))
    return picked.select("parent_id", "r.*").select(*cols)


def stack_splits(split_rows: DataFrame, label: str = TARGET) -> DataFrame:
    """Train and test rows in one table with test_flag 1 for test, labels kept."""
    return (split_rows.filter(F.col("split").isin("train", "test"))
            .select(*GRAIN, F.when(F.col("split") == "test", 1).otherwise(0).alias("test_flag"), label))


def dedupe_grain(rows: DataFrame, value_cols: list[str]) -> DataFrame:
    """One row per grain: latest profile extraction first (NULL last), then smallest row_id.

    Remaining ties (repeated profile loads with one extraction time) go to the
    largest last value column, NULL last, so the choice never depends on file order.
    """
    first = value_cols[-1]
    order = F.struct(F.col("p_extraction_time").isNotNull().alias("has"),
                     F.col("p_extraction_time").alias("t"), (-F.col("row_id")).alias("r"),
                     F.col(first).isNotNull().alias("v_has"), F.col(first).alias("v"))
    picked = rows.groupBy(*GRAIN).agg(F.max_by(F.struct("row_id", *value_cols), order).alias("k"))
    return picked.select(*GRAIN, "k.*")
