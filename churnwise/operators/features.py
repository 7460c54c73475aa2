"""Feature operators on the labelled grain.

Revenue-change ratios and lifetime growth are column arithmetic on the
collapsed grain; customer totals are a window over (child, month); the
profile arrives through one left join on (parent, month) after the profile
series is reduced to one row per parent and month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.columns import months_between_whole, safe_ratio
from churnwise.spec import GRAIN, LABELS, TARGET, ProfileSpec

REVENUE_CHANGE = ("ltm_arr_decrease", "monthly_arr_decrease", "ltm_delta_arr_pct",
                  "monthly_delta_arr_pct", "ltm_upsell_downsell_organic_pct",
                  "ltm_upsell_downsell_m_a_pct", "ltm_upsell_organic_pct", "ltm_downsell_organic_pct")
LIFETIME = ("first_month", "first_arr", "months_since_first", "years_since_first", "delta",
            "annual_delta", "delta_pct", "cagr")


def with_revenue_change(grain: DataFrame) -> DataFrame:
    """Decrease flags, growth ratios and expansion ratios of collapsed grain rows.

    Zero denominators give 0, except in the organic upsell and downsell shares,
    which stay NULL.
    """
    a, lm, ly = F.col("arr"), F.col("arr_lm"), F.col("arr_12mo_ago")
    up_o, down_o = F.col("ltm_delta_upsell_organic"), F.col("ltm_delta_downsell_organic")
    up_m, down_m = F.col("ltm_delta_upsell_m_a"), F.col("ltm_delta_downsell_m_a")
    return grain.select(
        "*",
        F.when(ly > a, 1).otherwise(0).alias("ltm_arr_decrease"),
        F.when(lm > a, 1).otherwise(0).alias("monthly_arr_decrease"),
        safe_ratio(F.col("arr_vs_12mo_ago"), ly).alias("ltm_delta_arr_pct"),
        safe_ratio(F.col("arr_vs_lm"), lm).alias("monthly_delta_arr_pct"),
        safe_ratio(up_o + down_o, ly).alias("ltm_upsell_downsell_organic_pct"),
        safe_ratio(up_m + down_m, ly).alias("ltm_upsell_downsell_m_a_pct"),
        safe_ratio(up_o, ly, zero=None).alias("ltm_upsell_organic_pct"),
        safe_ratio(down_o, ly, zero=None).alias("ltm_downsell_organic_pct"),
    )


def with_lifetime(grain: DataFrame) -> DataFrame:
    """Tenure and growth since the first active month (needs first_month, first_arr).

    A zero denominator or a non-real power gives 0, so the first year has no
    annual growth.
    """
    months = months_between_whole("month", "first_month")
    years = F.floor(months / 12).cast("int")
    delta = F.col("arr") - F.col("first_arr")
    ratio = F.try_divide(F.col("arr"), F.col("first_arr"))
    power = F.when((F.col("years_since_first") > 0) & (F.col("first_arr") != 0),
                   F.nanvl(F.pow(ratio, 1.0 / F.col("years_since_first")), F.lit(None).cast("double")) - 1)
    return (grain
            .withColumn("months_since_first", months.cast("int"))
            .withColumn("years_since_first", years)
            .withColumn("delta", delta)
            .withColumn("annual_delta", safe_ratio(F.col("delta"), F.col("years_since_first").cast("double")))
            .withColumn("delta_pct", safe_ratio(F.col("delta"), F.col("first_arr")))
            .withColumn("cagr", F.coalesce(power, F.lit(0.0))))


def with_customer_totals(labelled: DataFrame) -> DataFrame:
    """Each child's total ARR and number of product rows in the same month."""
    w = Window.partitionBy("child_id", "month")
    return (labelled
            .withColumn("child_total_arr", F.sum("arr").over(w))
            .withColumn("no_of_product_groups", F.count(F.lit(1)).over(w)))


def profile_of_line(profile: DataFrame, spec: ProfileSpec = ProfileSpec()) -> DataFrame:
    """One profile row per parent and month: the latest extraction wins.

    Rows loaded at the same time are ordered by their values (largest first,
    NULL last, column by column), so the choice never depends on file order.
    A grouped ``max`` aggregates partially before the shuffle, so a parent
    with many repeated loads does not land whole in one task.
    """
    rows = profile.filter(F.col("parent_division") == spec.division)
    cols = [c for c in rows.columns if c not in ("parent_id", "month", "extraction_time")]
    picked = rows.groupBy("parent_id", "month").agg(
        F.max(F.struct("extraction_time", *cols)).alias("p"))
    return picked.select("parent_id", "month", "p.*").withColumn(
        "interaction_change", F.col("l12m_am_interactions") - F.col("previous_l12m_interactions"))


def enrich_profile(labelled: DataFrame, profile: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Left join of the labelled rows to the parent's profile of the same month."""
    right = profile if columns is None else profile.select("parent_id", "month", *columns)
    return labelled.join(right, ["parent_id", "month"], "left")


def join_coverage(labelled: DataFrame, profile: DataFrame) -> DataFrame:
    """Matched and one-sided (parent, month) pairs between the labelled panel and the profile."""
    left = labelled.select("parent_id", "month").distinct().withColumn("_l", F.lit(True))
    rng = labelled.agg(F.min("month").alias("_lo"), F.max("month").alias("_hi"))
    right = (profile.select("parent_id", "month").distinct()
             .join(F.broadcast(rng), F.col("month").between(F.col("_lo"), F.col("_hi")))
             .select("parent_id", "month").withColumn("_r", F.lit(True)))
    both = left.join(right, ["parent_id", "month"], "full")
    return both.agg(
        F.count(F.when(F.col("_l") & F.col("_r"), 1)).alias("n_matched"),
        F.count(F.when(F.col("_l") & F.col("_r").isNull(), 1)).alias("n_left_only"),
        F.count(F.when(F.col("_r") & F.col("_l").isNull(), 1)).alias("n_right_only"),
    )


def row_key(cols=GRAIN):
    """The text row identifier 'family//group//parent//child//yyyy-MM-dd//'."""
    parts = []
    for c in cols:
        parts += [F.date_format(c, "yyyy-MM-dd") if c == "month" else F.col(c), F.lit("//")]
    return F.concat(*parts)


def parse_row_key(col: str = "row_key") -> list:
    """The five grain values back from a row identifier."""
    parts = F.split(F.col(col), "//", -1)
    return [F.element_at(parts, 1).alias("parsed_family"), F.element_at(parts, 2).alias("parsed_group"),
            F.element_at(parts, 3).alias("parsed_parent"), F.element_at(parts, 4).alias("parsed_child"),
            F.to_date(F.element_at(parts, 5), "yyyy-MM-dd").alias("parsed_month")]


MODEL_PROFILE_COLUMNS = ("company_size", "nps_classification", "industry", "sector", "l12m_ticket_count",
                         "interaction_change", "l12m_escalation_flag", "customer_discount_pct_of_arr",
                         "l12m_delta_usage_pct", "avg_time_to_agree_renewal_in_months")
MODEL_COLUMNS = GRAIN + (TARGET, "arr", "ltm_arr_decrease", "monthly_arr_decrease",
                         "monthly_delta_arr_pct", "ltm_upsell_organic_pct", "company_size",
                         "nps_classification", "industry", "sector", "l12m_ticket_count",
                         "interaction_change", "l12m_escalation_flag", "customer_discount_pct_of_arr",
                         "l12m_delta_usage_pct", "avg_time_to_agree_renewal_in_months")
LABEL_COLUMNS = LABELS
