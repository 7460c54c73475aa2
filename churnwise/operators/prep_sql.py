"""Reference SQL (DuckDB dialect) for the preparation operators, default specs."""

from churnwise.operators.features_sql import MODEL_FEATURES_SQL
from churnwise.operators.research_sql import _SPLIT

_NUMERIC = ("arr", "monthly_delta_arr_pct", "ltm_upsell_organic_pct", "l12m_ticket_count",
            "l12m_escalation_flag", "interaction_change", "customer_discount_pct_of_arr",
            "l12m_delta_usage_pct", "avg_time_to_agree_renewal_in_months")

# Training rows: the matrix restricted to the research train split, after the clip rules.
TRAIN_CTES = MODEL_FEATURES_SQL + _SPLIT + """,
trn AS (
  SELECT m.* REPLACE (
    CASE WHEN m.customer_discount_pct_of_arr > 1 THEN 1.0 ELSE m.customer_discount_pct_of_arr END
      AS customer_discount_pct_of_arr,
    CASE WHEN m.l12m_delta_usage_pct < -100 THEN -100.0 ELSE m.l12m_delta_usage_pct END
      AS l12m_delta_usage_pct,
    CASE WHEN m.ltm_upsell_organic_pct < 0 THEN 0.0 ELSE m.ltm_upsell_organic_pct END
      AS ltm_upsell_organic_pct)
  FROM mf m JOIN rs r
    ON m.product_family IS NOT DISTINCT FROM r.product_family
   AND m.product_group IS NOT DISTINCT FROM r.product_group
   AND m.parent_id = r.parent_id AND m.child_id = r.child_id AND m.month = r.month
  WHERE r.split = 'train'
),
coded AS (
  SELECT *,
    CASE company_size WHEN '0-1 employees' THEN 1 WHEN '2-10 employees' THEN 2 WHEN '11-50 employees' THEN 3
      WHEN '51-200 employees' THEN 4 WHEN '201-500 employees' THEN 5 WHEN '501-1,000 employees' THEN 6
      WHEN '1,001-5,000 employees' THEN 7 WHEN '5,001-10,000 employees' THEN 8
      WHEN '10,001+ employees' THEN 9 END AS company_size_code,
    CASE nps_classification WHEN 'Detractor' THEN 0 WHEN 'Neutral' THEN 1 WHEN 'Promoter' THEN 2 END AS nps_code
  FROM trn
)"""


def _long(cols, source="trn"):
    return "\nUNION ALL ".join(f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM {source} "
                              f"WHERE {c} IS NOT NULL" for c in cols)


IMPUTE_MEDIAN_SQL = TRAIN_CTES + ",\nlong AS (" + _long(_NUMERIC) + ")\n" + """,
names AS (SELECT * FROM (VALUES """ + ", ".join(f"('{c}')" for c in _NUMERIC) + """) t(column_name))
SELECT n.column_name, median(l.value) AS fill_value
FROM names n LEFT JOIN long l USING (column_name) GROUP BY 1
"""

IMPUTE_MODE_SQL = TRAIN_CTES + ",\nlong AS (" + _long(
    ("ltm_arr_decrease", "monthly_arr_decrease", "company_size_code", "nps_code"), "coded") + """),
cnt AS (SELECT column_name, value, count(*) AS c FROM long GROUP BY ALL)
SELECT column_name, CAST(value AS INTEGER) AS fill_value FROM cnt
QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY c DESC, value) = 1
"""

_WINSOR = (("l12m_delta_usage_pct", "0.005"), ("customer_discount_pct_of_arr", "0.005"),
           ("monthly_delta_arr_pct", "0.005"), ("avg_time_to_agree_renewal_in_months", "0.01"),
           ("interaction_change", "0.05"))

WINSORIZE_BOUNDS_SQL = TRAIN_CTES + ",\nlong AS (" + _long([c for c, _ in _WINSOR]) + """),
lim AS (SELECT * FROM (VALUES """ + ", ".join(f"('{c}', {v})" for c, v in _WINSOR) + """) t(column_name, lim)),
ranked AS (
  SELECT l.*, row_number() OVER (PARTITION BY column_name ORDER BY value) AS r,
         count(*) OVER (PARTITION BY column_name) AS n
  FROM long l
),
k AS (SELECT DISTINCT column_name, n, CAST(floor(n * lim) AS BIGINT) AS kk FROM ranked JOIN lim USING (column_name))
SELECT k.column_name,
  max(CASE WHEN r.r = k.kk + 1 THEN r.value END) AS lower,
  max(CASE WHEN r.r = k.n - k.kk THEN r.value END) AS upper
FROM k JOIN ranked r USING (column_name) GROUP BY 1
"""

_FEATURES = ("arr", "ltm_arr_decrease", "monthly_arr_decrease", "monthly_delta_arr_pct",
             "ltm_upsell_organic_pct", "company_size", "nps_classification", "industry", "sector",
             "l12m_ticket_count", "interaction_change", "l12m_escalation_flag",
             "customer_discount_pct_of_arr", "l12m_delta_usage_pct", "avg_time_to_agree_renewal_in_months")

DROP_CONSTANT_SQL = TRAIN_CTES + "\n" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS n_distinct, count(DISTINCT {c}) = 1 AS dropped FROM trn"
    for c in _FEATURES)

_ROLE_INPUT = ("product_family", "arr", "ltm_arr_decrease", "monthly_arr_decrease", "monthly_delta_arr_pct",
               "ltm_upsell_organic_pct", "company_size", "nps_classification", "industry", "sector",
               "l12m_ticket_count", "interaction_change", "l12m_escalation_flag",
               "customer_discount_pct_of_arr", "l12m_delta_usage_pct", "avg_time_to_agree_renewal_in_months")
_TEXT = ("product_family", "company_size", "nps_classification", "industry", "sector")
_ORDINAL_MAPPED = ("company_size", "nps_classification")


def _role(c):
    d = f"(count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END))"
    if c == "industry":
        expr = f"CASE WHEN {d} = 2 THEN 'ordinal' ELSE 'ignored' END"
    elif c in _TEXT:
        expr = "'ordinal'" if c in _ORDINAL_MAPPED else f"CASE WHEN {d} > 2 THEN 'one_hot' ELSE 'ordinal' END"
    else:
        expr = f"CASE WHEN {d} = 2 THEN 'ordinal' ELSE 'numeric' END"
    return f"SELECT '{c}' AS column_name, {expr} AS role, CAST({d} AS BIGINT) AS distinct_with_null FROM mf"


INFER_ROLES_SQL = MODEL_FEATURES_SQL + "\n" + "\nUNION ALL ".join(
    [f"SELECT '{c}' AS column_name, 'id' AS role, CAST(NULL AS BIGINT) AS distinct_with_null"
     for c in ("product_group", "parent_id", "child_id", "month")]
    + ["SELECT 'customer_or_product_churn', 'label', CAST(NULL AS BIGINT)"]
    + [_role(c) for c in _ROLE_INPUT])

ORDINAL_ENCODE_SQL = MODEL_FEATURES_SQL + """,
c AS (
  SELECT *,
    CASE company_size WHEN '0-1 employees' THEN 1 WHEN '2-10 employees' THEN 2 WHEN '11-50 employees' THEN 3
      WHEN '51-200 employees' THEN 4 WHEN '201-500 employees' THEN 5 WHEN '501-1,000 employees' THEN 6
      WHEN '1,001-5,000 employees' THEN 7 WHEN '5,001-10,000 employees' THEN 8
      WHEN '10,001+ employees' THEN 9 END AS company_size_code,
    CASE nps_classification WHEN 'Detractor' THEN 0 WHEN 'Neutral' THEN 1 WHEN 'Promoter' THEN 2 END AS nps_code
  FROM mf
)
SELECT product_family, product_group, parent_id, child_id, month, company_size_code, nps_code FROM c
"""

CLIP_BY_RULE_SQL = MODEL_FEATURES_SQL + """
SELECT product_family, product_group, parent_id, child_id, month,
  CASE WHEN customer_discount_pct_of_arr > 1 THEN 1.0 ELSE customer_discount_pct_of_arr END
    AS customer_discount_pct_of_arr,
  CASE WHEN l12m_delta_usage_pct < -100 THEN -100.0 ELSE l12m_delta_usage_pct END AS l12m_delta_usage_pct,
  CASE WHEN ltm_upsell_organic_pct < 0 THEN 0.0 ELSE ltm_upsell_organic_pct END AS ltm_upsell_organic_pct
FROM mf
"""

ONE_HOT_ENCODE_SQL = MODEL_FEATURES_SQL + """
SELECT product_family, product_group, parent_id, child_id, month,
  CAST(coalesce(product_family = 'Payroll Core', false) AS INTEGER) AS product_family_payroll_core,
  CAST(coalesce(product_family = 'People Cloud', false) AS INTEGER) AS product_family_people_cloud,
  CAST(coalesce(product_family = 'Talent Suite', false) AS INTEGER) AS product_family_talent_suite,
  CAST(coalesce(product_family = 'Time & Attendance', false) AS INTEGER) AS product_family_time_attendance,
  CAST(coalesce(sector = 'Consumer', false) AS INTEGER) AS sector_consumer,
  CAST(coalesce(sector = 'Industrial', false) AS INTEGER) AS sector_industrial,
  CAST(coalesce(sector = 'Public & Health', false) AS INTEGER) AS sector_public_health,
  CAST(coalesce(sector = 'Services', false) AS INTEGER) AS sector_services
FROM mf
"""

COERCE_OR_DROP_SQL = ORDINAL_ENCODE_SQL.replace(
    "SELECT product_family, product_group, parent_id, child_id, month, company_size_code, nps_code FROM c", "") + \
    "\n" + "\nUNION ALL ".join(
        [f"SELECT '{c}' AS column_name, 'numeric' AS role, 'double' AS target_type, "
         f"count(*) FILTER (WHERE {c} IS NOT NULL AND TRY_CAST({c} AS DOUBLE) IS NULL) AS failed_casts, "
         f"count(*) FILTER (WHERE {c} IS NOT NULL AND TRY_CAST({c} AS DOUBLE) IS NULL) = 0 AS kept FROM c"
         for c in _NUMERIC]
        + [f"SELECT '{c}', 'ordinal', 'int', "
           f"count(*) FILTER (WHERE {c} IS NOT NULL AND TRY_CAST({c} AS INTEGER) IS NULL), "
           f"count(*) FILTER (WHERE {c} IS NOT NULL AND TRY_CAST({c} AS INTEGER) IS NULL) = 0 FROM c"
           for c in ("ltm_arr_decrease", "monthly_arr_decrease", "company_size_code", "nps_code")]
        + ["SELECT 'industry', 'ignored', NULL, 0, false"])
