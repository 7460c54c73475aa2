"""Feature preparation: roles, encodings, clips, fills and winsor bounds.

Every fitted quantity (levels, medians, modes, bounds) is computed by a
distributed aggregate over the training rows and comes back as a
feature-sized table; applying it is plain column arithmetic.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.functions.columns import level_suffix
from churnwise.functions.order_stats import kth_smallest, to_long
from churnwise.spec import TARGET

ID_COLUMNS = ("parent_id", "product_group", "child_id", "month")
# Text columns never treated as categorical unless two-valued.
SKIP_CATEGORICAL = ("industry",)

# Ordinal codes of company size bands and NPS classes, matched exactly.
COMPANY_SIZE_CODES = {
    "0-1 employees": 1,
    "2-10 employees": 2,
    "11-50 employees": 3,
    "51-200 employees": 4,
    "201-500 employees": 5,
    "501-1,000 employees": 6,
    "1,001-5,000 employees": 7,
    "5,001-10,000 employees": 8,
    "10,001+ employees": 9,
}
NPS_CODES = {"Detractor": 0, "Neutral": 1, "Promoter": 2}
ORDINAL_MAPS = {"company_size": ("company_size_code", COMPANY_SIZE_CODES),
                "nps_classification": ("nps_code", NPS_CODES)}

# Outlier-prone features and their winsor limits (share clipped in each tail).
WINSOR_LIMITS = {
    "l12m_delta_usage_pct": 0.005,
    "customer_discount_pct_of_arr": 0.005,
    "monthly_delta_arr_pct": 0.005,
    "avg_time_to_agree_renewal_in_months": 0.01,
    "interaction_change": 0.05,
}


def _as_text(df: DataFrame, col: str) -> F.Column:
    """Text form of a value for distinct counting; -0.0 and 0.0 are one value."""
    dtype = df.schema[col].dataType
    c = F.col(col)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        c = F.when(c == 0, F.lit(0.0)).otherwise(c)
    return c.cast("string")


def distinct_counts(df: DataFrame, cols: list[str], count_null: bool) -> DataFrame:
    """Distinct values per column (NULL counted as a value if asked), from one long shuffle."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), _as_text(df, c).alias("v"),
                               F.col(c).isNull().alias("n")) for c in cols])
    long = df.select(F.explode(pairs).alias("p")).select("p.*")
    if not count_null:
        long = long.filter(~F.col("n"))
    distinct = long.groupBy("column_name", "v", "n").agg(F.lit(1).alias("_one"))
    return distinct.groupBy("column_name").agg(F.count(F.lit(1)).alias("d"))


def few_values(df: DataFrame, cols: list[str]) -> dict[str, int]:
    """Distinct values per column with NULL as one of them; 3 stands for any larger number.

    Values are compared with their column's smallest and largest, so none has to leave its task.
    """
    if not cols:
        return {}
    ends = df.agg(*[F.struct(F.min(c).alias("low"), F.max(c).alias("high"), F.max(F.col(c).isNull().cast("int")).alias("null"))
                    .alias(f"_ends{i}") for i, c in enumerate(cols)])

    def seen(i: int, c: str) -> F.Column:
        low, high = F.col(f"_ends{i}.low"), F.col(f"_ends{i}.high")
        other = F.col(c).isNotNull() & (F.col(c) != low) & (F.col(c) != high)
        filled = F.when(low.isNull(), 0).when(low == high, 1).when(other, 3).otherwise(2)
        return F.max(F.least(filled + F.col(f"_ends{i}.null"), F.lit(3)))

    found = df.crossJoin(F.broadcast(ends)).agg(*[seen(i, c).alias(f"_d{i}") for i, c in enumerate(cols)]).first()
    return {c: found[i] or 0 for i, c in enumerate(cols)}


def _role(name: str, dtype: T.DataType, distinct: int, skip, ordinal_maps) -> str:
    is_text = isinstance(dtype, T.StringType)
    if distinct == 2 or (is_text and name not in skip):
        return "one_hot" if (is_text and distinct > 2 and name not in ordinal_maps) else "ordinal"
    if isinstance(dtype, (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType)):
        return "numeric"
    return "ignored"


def column_roles(df: DataFrame, id_cols=ID_COLUMNS, label: str = TARGET, skip=SKIP_CATEGORICAL,
                 ordinal_maps=ORDINAL_MAPS) -> dict[str, str]:
    """The role of every column, as ``infer_roles`` finds it, without counting all distinct values."""
    counts = few_values(df, [c for c in df.columns if c not in id_cols and c != label])
    return {f.name: "id" if f.name in id_cols else "label" if f.name == label
            else _role(f.name, f.dataType, counts[f.name], skip, ordinal_maps) for f in df.schema.fields}


def infer_roles(df: DataFrame, id_cols=ID_COLUMNS, label: str = TARGET,
                skip=SKIP_CATEGORICAL, ordinal_maps=ORDINAL_MAPS) -> DataFrame:
    """One row per column with its role and its distinct count including NULL."""
    features = [c for c in df.columns if c not in id_cols and c != label]
    counts = {r["column_name"]: r["d"] for r in distinct_counts(df, features, True).collect()}
    rows = []
    for f in df.schema.fields:
        if f.name in id_cols or f.name == label:
            rows.append((f.name, "id" if f.name in id_cols else "label", None))
        else:
            d = counts.get(f.name, 0)
            rows.append((f.name, _role(f.name, f.dataType, d, skip, ordinal_maps), d))
    return df.sparkSession.createDataFrame(rows, "column_name string, role string, distinct_with_null bigint")


def one_hot_levels(df: DataFrame, cols: list[str], max_levels: int = 1_000) -> dict[str, list[str]]:
    """Distinct non-NULL values of each one-hot column, in order.

    Every level becomes a column, so a column with more than ``max_levels`` of
    them, or with two levels that would share a name, is an error.
    """
    if not cols:
        return {}
    pairs = F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")) for c in cols])
    rows = (df.select(F.explode(pairs).alias("p")).select("p.*").filter(F.col("v").isNotNull())
            .distinct().limit(max_levels * len(cols) + 1).collect())
    levels: dict[str, list[str]] = {c: [] for c in cols}
    for r in rows:
        levels[r["c"]].append(r["v"])
    for c, values in levels.items():
        if len(values) > max_levels:
            raise ValueError(f"{c} has more than {max_levels} levels")
        names: dict[str, str] = {}
        for v in values:
            if names.setdefault(level_suffix(v), v) != v:
                raise ValueError(f"levels {names[level_suffix(v)]!r} and {v!r} of {c} would share a column name")
    return {c: sorted(v) for c, v in levels.items()}


def one_hot_columns(levels: dict[str, list[str]]) -> list:
    """0/1 columns source_level per level; NULL gives 0 in all."""
    out = []
    for c, values in levels.items():
        for v in values:
            out.append(F.coalesce((F.col(c) == F.lit(v)).cast("int"), F.lit(0)).alias(f"{c}_{level_suffix(v)}"))
    return out


def ordinal_codes() -> list:
    """company_size_code and nps_code from the fixed maps; other text gives NULL."""
    out = []
    for src, (dst, mapping) in ORDINAL_MAPS.items():
        m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
        out.append(F.try_element_at(m, F.col(src)).cast("int").alias(dst))
    return out


def clip_rule_index(name: str) -> int | None:
    """Position of the first clip rule matching a column name, or None."""
    n = name.lower()
    if "discount" in n and "pct" in n:
        return 0
    if "usage" in n and "pct" in n and "delta" in n:
        return 1
    if "upsell" in n:
        return 2
    return None


def clip_rule(name: str):
    """(lower, upper) bound of the first rule matching a column name, or None."""
    n = name.lower()
    if "discount" in n and "pct" in n:
        return (None, 1.0)
    if "usage" in n and "pct" in n and "delta" in n:
        return (-100.0, None)
    if "upsell" in n:
        return (0.0, None)
    return None


def clipped(col: str, lower: float | None, upper: float | None) -> F.Column:
    c = F.col(col)
    if lower is not None:
        c = F.when(c < lower, F.lit(lower)).otherwise(c)
    if upper is not None:
        c = F.when(F.col(col) > upper, F.lit(upper)).otherwise(c)
    return c.alias(col)


def clip_by_rule(df: DataFrame, numeric_cols: list[str]) -> DataFrame:
    """Apply the first matching name rule to each numeric column; NULL stays NULL."""
    rules = {c: clip_rule(c) for c in numeric_cols}
    return df.select(*[clipped(c, *rules[c]) if rules.get(c) else F.col(c) for c in df.columns])


def clipped_columns(numeric_cols: list[str]) -> list[str]:
    """Numeric columns a clip rule applies to, in rule order."""
    hit = [(clip_rule_index(c), i, c) for i, c in enumerate(numeric_cols) if clip_rule(c)]
    return [c for _, _, c in sorted(hit)]


def exact_medians(df: DataFrame, cols: list[str]) -> DataFrame:
    """Exact median of each column's non-NULL values (mean of the two middle values)."""
    spark = df.sparkSession
    long = to_long(df, cols)
    n = long.groupBy("column_name").agg(F.count(F.lit(1)).alias("n"))
    targets = n.select("column_name", F.floor((F.col("n") + 1) / 2).cast("long").alias("k")).unionByName(
        n.select("column_name", (F.floor(F.col("n") / 2) + 1).cast("long").alias("k")))
    kth = kth_smallest(long, targets.distinct())
    med = (n.join(targets, "column_name").join(kth, ["column_name", "k"])
           .groupBy("column_name").agg(F.avg("value").alias("fill_value")))
    names = spark.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(med, "column_name", "left")


def medians_and_bounds(df: DataFrame, numeric: list[str], limits: dict[str, float]
                       ) -> tuple[dict[str, float | None], dict[str, list[float | None]]]:
    """Exact medians of ``numeric`` and winsor bounds of ``limits`` from one order-statistics pass."""
    spark = df.sparkSession
    cols = list(dict.fromkeys([*numeric, *limits]))
    long = to_long(df, cols)
    n = {r["column_name"]: r["n"] for r in long.groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    wanted = []
    for c in numeric:
        if n.get(c):
            wanted += [(c, (n[c] + 1) // 2), (c, n[c] // 2 + 1)]
    for c, lim in limits.items():
        if n.get(c):
            frac = Fraction(str(lim))
            k = n[c] * frac.numerator // frac.denominator
            wanted += [(c, k + 1), (c, n[c] - k)]
    if not wanted:
        return {c: None for c in numeric}, {c: [None, None] for c in limits}
    targets = spark.createDataFrame(sorted(set(wanted)), "column_name string, k long")
    kth = {(r["column_name"], r["k"]): r["value"] for r in kth_smallest(long, targets).collect()}
    medians = {}
    for c in numeric:
        if n.get(c):
            medians[c] = (kth[(c, (n[c] + 1) // 2)] + kth[(c, n[c] // 2 + 1)]) / 2
        else:
            medians[c] = None
    bounds = {}
    for c, lim in limits.items():
        if n.get(c):
            frac = Fraction(str(lim))
            k = n[c] * frac.numerator // frac.denominator
            bounds[c] = [kth[(c, k + 1)], kth[(c, n[c] - k)]]
        else:
            bounds[c] = [None, None]
    return medians, bounds


def approx_medians(df: DataFrame, cols: list[str], accuracy: int = 10000) -> DataFrame:
    """Approximate medians, one percentile sketch per column in a single pass."""
    row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(c) for c in cols])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("fill_value")) for c in cols])
    return row.select(F.explode(pairs).alias("p")).select("p.*")


def modes(df: DataFrame, cols: list[str]) -> DataFrame:
    """Most frequent non-NULL value of each column, the smallest on ties."""
    spark = df.sparkSession
    long = to_long(df, cols)
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("c"))
    best = counts.groupBy("column_name").agg(
        F.max_by("value", F.struct("c", (-F.col("value")).alias("v"))).cast("int").alias("fill_value"))
    names = spark.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(best, "column_name", "left")


def winsor_bounds(df: DataFrame, limits: dict[str, float] = WINSOR_LIMITS) -> DataFrame:
    """Exact winsor bounds: the (k+1)-th smallest and largest values, k = floor(limit x n)."""
    spark = df.sparkSession
    cols = list(limits)
    long = to_long(df, cols)
    n = long.groupBy("column_name").agg(F.count(F.lit(1)).alias("n"))
    lim = spark.createDataFrame([(c, Fraction(str(v)).numerator, Fraction(str(v)).denominator)
                                 for c, v in limits.items()], "column_name string, num long, den long")
    ks = n.join(F.broadcast(lim), "column_name").withColumn(
        "kk", F.floor(F.col("n") * F.col("num") / F.col("den")).cast("long"))
    targets = ks.select("column_name", (F.col("kk") + 1).alias("k"), F.lit("lower").alias("side")).unionByName(
        ks.select("column_name", (F.col("n") - F.col("kk")).alias("k"), F.lit("upper").alias("side")))
    kth = kth_smallest(long, targets.select("column_name", "k").distinct())
    vals = targets.join(kth, ["column_name", "k"])
    out = vals.groupBy("column_name").agg(
        F.max(F.when(F.col("side") == "lower", F.col("value"))).alias("lower"),
        F.max(F.when(F.col("side") == "upper", F.col("value"))).alias("upper"))
    names = spark.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(out, "column_name", "left")


def approx_winsor_bounds(df: DataFrame, limits: dict[str, float] = WINSOR_LIMITS,
                         accuracy: int = 10000) -> DataFrame:
    """Winsor bounds from percentile sketches at ranks k+1 and n-k, k = floor(limit x n).

    One pass counts the non-NULL values (a feature-sized row); a second pass
    builds every column's sketch at once.
    """
    cols = list(limits)
    counts = df.agg(*[F.count(c).alias(c) for c in cols]).first().asDict()
    aggs = []
    for c in cols:
        n = counts[c]
        if n == 0:
            aggs.append(F.array(F.lit(None).cast("double"), F.lit(None).cast("double")).alias(c))
            continue
        frac = Fraction(str(limits[c]))
        k = n * frac.numerator // frac.denominator
        probs = [(k + 0.5) / n, (n - k - 0.5) / n]
        aggs.append(F.percentile_approx(F.col(c).cast("double"), probs, accuracy).alias(c))
    row = df.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c)[0].alias("lower"),
                               F.col(c)[1].alias("upper")) for c in cols])
    return row.select(F.explode(pairs).alias("p")).select("p.*")


def apply_bounds(df: DataFrame, bounds: dict[str, tuple[float | None, float | None]]) -> DataFrame:
    """Clamp columns to fitted (lower, upper) bounds; NULL stays NULL."""
    return df.select(*[clipped(c, *bounds[c]) if c in bounds else F.col(c) for c in df.columns])


def drop_constant(df: DataFrame, cols: list[str]) -> DataFrame:
    """Columns with exactly one distinct non-NULL value are marked dropped."""
    spark = df.sparkSession
    counts = distinct_counts(df, cols, False)
    names = spark.createDataFrame([(c,) for c in cols], "column_name string")
    return (names.join(counts, "column_name", "left")
            .select("column_name", F.coalesce("d", F.lit(0)).cast("bigint").alias("n_distinct"))
            .withColumn("dropped", F.col("n_distinct") == 1))


def failed_cast_counts(df: DataFrame, targets: dict[str, str]) -> DataFrame:
    """Non-NULL values per column whose strict cast to its target type is impossible."""
    spark = df.sparkSession
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    aggs = []
    for c, target in targets.items():
        col = F.col(c)
        cast = F.expr(f"try_cast(`{c}` AS {target})")
        bad = col.isNotNull() & cast.isNull()
        if target == "int" and isinstance(types[c], (T.DoubleType, T.FloatType)):
            bad = bad | (col.isNotNull() & (col != F.floor(col)))
        if target == "int" and isinstance(types[c], T.StringType):
            bad = bad | (col.isNotNull() & F.expr(f"try_cast(`{c}` AS double)").isNotNull()
                         & (F.expr(f"try_cast(`{c}` AS double)") != F.expr(f"try_cast(`{c}` AS int)")))
        aggs.append(F.count(F.when(bad, 1)).alias(c))
    if not aggs:
        return spark.createDataFrame([], "column_name string, failed_casts bigint")
    wide = df.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("failed_casts"))
                      for c in targets])
    return wide.select(F.explode(pairs).alias("p")).select("p.*")
