"""Declared schemas of the warehouse tables and their readers.

Tables are read with a declared schema rather than an inferred one, so a
changed upstream type fails the scan instead of silently changing results.
Column names are normalised to lower snake case on entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.functions.columns import snake_case
from churnwise.session import ship_package

_S, _D, _DT, _I, _L, _B, _TS = (T.StringType(), T.DoubleType(), T.DateType(), T.IntegerType(),
                                T.LongType(), T.BooleanType(), T.TimestampNTZType())


def _schema(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# ARR bridge measures of the panel, in table order.
BRIDGE = ("churn", "cross_sell_m_a", "cross_sell_organic", "downgrade", "downsell_m_a",
          "downsell_organic", "reoccurring", "upsell_m_a", "upsell_organic")
MONTHLY_FLAGS = ("add", "churn", "cross_sell", "downgrade", "downsell", "downsell_m_a",
                 "downsell_organic", "existing_customer", "existing_product", "upsell",
                 "upsell_m_a", "upsell_organic")
LTM_FLAGS = ("churn", "cross_sell", "downgrade", "downsell", "existing_customer",
             "existing_product", "upsell")

PANEL_SCHEMA = _schema(
    [("row_id", _L), ("month", _DT), ("product_division", _S), ("product_division_group", _S),
     ("system", _S), ("product_family", _S), ("product_group", _S), ("parent_id", _S),
     ("child_id", _S), ("child_name", _S), ("arr", _D), ("arr_lm", _D), ("arr_ly", _D),
     ("arr_vs_lm", _D), ("arr_vs_ly", _D), ("product_join_month", _DT),
     ("product_last_month", _DT), ("customer_churn_month", _DT), ("product_lifetime", _D)]
    + [(f"monthly_delta_{b}", _D) for b in BRIDGE]
    + [(f"ltm_delta_{b}", _D) for b in BRIDGE]
    + [(f"monthly_flag_{f}", _I) for f in MONTHLY_FLAGS]
    + [(f"ltm_flag_{f}", _I) for f in LTM_FLAGS]
    + [("extraction_time", _TS)]
)

PROFILE_SCHEMA = _schema(
    [("parent_id", _S), ("month", _DT), ("parent_division", _S), ("company_size", _S),
     ("industry", _S), ("sector", _S), ("account_manager", _S), ("nps_classification", _S),
     ("l12m_avg_nps_score", _D), ("l12m_change_in_nps_score", _D), ("l12m_am_interactions", _D),
     ("previous_l12m_interactions", _D), ("l12m_credit_notes", _D), ("l12m_ticket_count", _D),
     ("l3m_increase_in_tickets", _D), ("l3m_tickets_green", _D),
     ("l12m_average_days_ticket_open", _D), ("l12m_escalation_flag", _I),
     ("customer_discount_pct_of_arr", _D), ("avg_time_to_agree_renewal_in_months", _D),
     ("l12m_delta_usage_pct", _D), ("extraction_time", _TS)]
)

CATALOGUE_SCHEMA = _schema(
    [("product_group", _S), ("product_family", _S), ("product_division", _S),
     ("product_division_group", _S), ("is_recurring", _I), ("is_saas_product", _I),
     ("is_cloud_product", _I), ("is_upsell_product", _I), ("launched_month", _DT)]
)

CONTACTS_SCHEMA = _schema(
    [("contact_id", _L), ("child_id", _S), ("parent_id", _S), ("business_line", _S),
     ("contact_name", _S), ("email", _S), ("job_title", _S), ("is_primary", _B),
     ("opted_out", _B), ("updated_at", _TS)]
)

RENEWALS_SCHEMA = _schema(
    [("renewal_id", _L), ("child_id", _S), ("product_family", _S), ("product_group", _S),
     ("contract_start", _DT), ("contract_end", _DT), ("renewal_due_month", _DT),
     ("agreed_at", _TS), ("price_increase_pct", _D), ("discount_pct", _D), ("status", _S)]
)

SCHEMAS = {
    "revenue_snowball": PANEL_SCHEMA,
    "customer_profile": PROFILE_SCHEMA,
    "product_catalogue": CATALOGUE_SCHEMA,
    "account_contacts": CONTACTS_SCHEMA,
    "renewal_events": RENEWALS_SCHEMA,
}


def normalise_columns(df: DataFrame) -> DataFrame:
    """Rename every column to lower snake case; fail when two names collide."""
    seen: dict[str, str] = {}
    for name in df.columns:
        new = snake_case(name)
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {name!r} both normalise to {new!r}")
        seen[new] = name
    return df.toDF(*[snake_case(c) for c in df.columns])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one warehouse table under ``root`` with its declared schema."""
    ship_package(spark)
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return normalise_columns(reader.parquet(table_path(root, name)))


def inputs_version(spark: SparkSession, root: str, *names: str) -> str:
    """A short text that changes whenever a file of the named tables does (name, size or time); reads no content."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load([table_path(root, n) for n in names])
    mark = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return "-".join(str(v) for v in files.agg(F.count(F.lit(1)), F.sum(mark)).first())


def read_panel(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "revenue_snowball")


def read_profile(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "customer_profile")
