"""Reference SQL (DuckDB dialect) for the panel and label operators.

Each constant states, over the raw tables registered as views under their
own names, what the matching operator returns with the default PanelSpec.
Tests run both and compare; the SQL is a specification, not an execution path.
"""

# Shared steps: one row per row_id, the HCM line without bureau families and
# with known customer ids, the active grain (closed month, non-zero rounded
# ARR) and the first event month per key and kind.
_LINE = """
src AS (SELECT * FROM revenue_snowball QUALIFY row_number() OVER (PARTITION BY row_id) = 1),
line AS (
  SELECT * FROM src
  WHERE product_division = 'HCM'
    AND coalesce(product_family NOT IN ('Bureau Domestic', 'Bureau International'), true)
    AND parent_id IS NOT NULL AND child_id IS NOT NULL
)"""

_ACTIVE = """
act AS (SELECT * FROM line WHERE month <= DATE '2021-06-01' AND round(arr) <> 0),
grain AS (
  SELECT product_family, product_group, parent_id, child_id, month,
         sum(coalesce(round(arr), 0)) AS arr
  FROM act GROUP BY ALL
)"""

_EVENTS = """
evrows AS (
  SELECT * FROM line
  WHERE (coalesce(monthly_flag_churn, 0) = 1 OR coalesce(monthly_flag_downgrade, 0) = 1)
    AND year(month) >= 2018 AND product_last_month < DATE '2021-07-01'
),
ev AS (
  SELECT product_family, product_group, parent_id, child_id,
         min(CASE WHEN coalesce(monthly_flag_churn, 0) = 1 THEN month END) AS first_churn,
         min(CASE WHEN coalesce(monthly_flag_downgrade, 0) = 1 THEN month END) AS first_downgrade,
         min(month) AS first_any
  FROM evrows GROUP BY ALL
)"""

_LABELLED = """
gaps AS (
  SELECT g.*,
    (year(e.first_churn) * 12 + month(e.first_churn)) - (year(g.month) * 12 + month(g.month)) AS g_c,
    (year(e.first_downgrade) * 12 + month(e.first_downgrade)) - (year(g.month) * 12 + month(g.month)) AS g_d,
    (year(e.first_any) * 12 + month(e.first_any)) - (year(g.month) * 12 + month(g.month)) AS g_a
  FROM grain g LEFT JOIN ev e
    ON g.product_family IS NOT DISTINCT FROM e.product_family
   AND g.product_group IS NOT DISTINCT FROM e.product_group
   AND g.parent_id = e.parent_id AND g.child_id = e.child_id
  WHERE year(g.month) >= 2018
),
lg AS (
  SELECT product_family, product_group, parent_id, child_id, month, arr,
    CASE WHEN g_c BETWEEN 3 AND 12 THEN 1 ELSE 0 END AS customer_churn,
    CASE WHEN g_d BETWEEN 3 AND 12 THEN 1 ELSE 0 END AS product_churn,
    CASE WHEN g_a BETWEEN 3 AND 12 THEN 1 ELSE 0 END AS customer_or_product_churn
  FROM gaps
  WHERE NOT coalesce(g_c BETWEEN 0 AND 2 OR g_d BETWEEN 0 AND 2 OR g_a BETWEEN 0 AND 2, false)
)"""

PANEL_CTES = "WITH" + ",".join([_LINE, _ACTIVE, _EVENTS, _LABELLED])

CONFORM_REVENUE_COLUMNS_SQL = """
SELECT row_id, month, product_division, product_family, product_group, parent_id, child_id,
  round(CASE WHEN isfinite(arr) THEN arr END) AS arr,
  round(CASE WHEN isfinite(arr_lm) THEN arr_lm END) AS arr_lm,
  round(CASE WHEN isfinite(arr_ly) THEN arr_ly END) AS arr_12mo_ago,
  round(CASE WHEN isfinite(arr_vs_lm) THEN arr_vs_lm END) AS arr_vs_lm,
  round(CASE WHEN isfinite(arr_vs_ly) THEN arr_vs_ly END) AS arr_vs_12mo_ago
FROM revenue_snowball
"""

ACTIVE_REVENUE_SQL = """
SELECT row_id, month, product_family, product_group, parent_id, child_id, arr
FROM revenue_snowball
WHERE round(arr) <> 0 AND product_division = 'HCM'
  AND coalesce(product_family NOT IN ('Bureau Domestic', 'Bureau International'), true)
"""

CLOSED_MONTHS_SQL = """
SELECT 2 AS lag, row_id, month FROM revenue_snowball WHERE month <= DATE '2021-06-01'
UNION ALL
SELECT 1 AS lag, row_id, month FROM revenue_snowball WHERE month <= DATE '2021-07-01'
"""

CHURN_EVENTS_SQL = PANEL_CTES + """
SELECT k.kind, row_id, product_family, product_group, parent_id, child_id, month
FROM evrows, (VALUES ('churn'), ('downgrade'), ('any')) k(kind)
WHERE k.kind = 'any'
   OR (k.kind = 'churn' AND coalesce(monthly_flag_churn, 0) = 1)
   OR (k.kind = 'downgrade' AND coalesce(monthly_flag_downgrade, 0) = 1)
"""

FIRST_EVENT_MONTH_SQL = PANEL_CTES + "SELECT * FROM ev"

_KIND_EVENTS = """
kinds AS (
  SELECT 'churn' AS kind, product_family, product_group, parent_id, child_id, first_churn AS e FROM ev
  UNION ALL SELECT 'downgrade', product_family, product_group, parent_id, child_id, first_downgrade FROM ev
  UNION ALL SELECT 'any', product_family, product_group, parent_id, child_id, first_any FROM ev
)"""

LABEL_MONTHS_SQL = PANEL_CTES + "," + _KIND_EVENTS + """
SELECT kind, 1 AS label, product_family, product_group, parent_id, child_id,
       CAST(e - INTERVAL (k) MONTH AS DATE) AS month
FROM kinds, range(3, 13) r(k) WHERE e IS NOT NULL
"""

BLACKOUT_MONTHS_SQL = PANEL_CTES + "," + _KIND_EVENTS + """
SELECT kind, product_family, product_group, parent_id, child_id,
       CAST(e - INTERVAL (k) MONTH AS DATE) AS month
FROM kinds, range(0, 3) r(k) WHERE e IS NOT NULL
"""

MERGE_LABELS_SQL = PANEL_CTES + "," + _KIND_EVENTS + """,
lm AS (
  SELECT kind, product_family, product_group, parent_id, child_id,
         CAST(e - INTERVAL (k) MONTH AS DATE) AS month
  FROM kinds, range(3, 13) r(k) WHERE e IS NOT NULL
)
SELECT product_family, product_group, parent_id, child_id, month,
  max(CASE WHEN kind = 'churn' THEN 1 ELSE 0 END) AS customer_churn,
  max(CASE WHEN kind = 'downgrade' THEN 1 ELSE 0 END) AS product_churn,
  max(CASE WHEN kind = 'any' THEN 1 ELSE 0 END) AS customer_or_product_churn
FROM lm GROUP BY ALL
"""

DROP_BLACKOUT_SQL = PANEL_CTES + """
SELECT product_family, product_group, parent_id, child_id, month, arr FROM lg
"""

LABELLED_GRAIN_SQL = PANEL_CTES + "SELECT * FROM lg"

COLLAPSE_TO_GRAIN_SQL = PANEL_CTES + """
SELECT product_family, product_group, parent_id, child_id, month,
  sum(coalesce(round(arr), 0)) AS arr,
  sum(coalesce(round(arr_lm), 0)) AS arr_lm,
  sum(coalesce(round(arr_ly), 0)) AS arr_12mo_ago,
  sum(coalesce(round(arr_vs_lm), 0)) AS arr_vs_lm,
  sum(coalesce(round(arr_vs_ly), 0)) AS arr_vs_12mo_ago,
  sum(coalesce(round(ltm_delta_upsell_organic), 0)) AS ltm_delta_upsell_organic,
  sum(coalesce(round(ltm_delta_downsell_organic), 0)) AS ltm_delta_downsell_organic,
  sum(coalesce(round(ltm_delta_upsell_m_a), 0)) AS ltm_delta_upsell_m_a,
  sum(coalesce(round(ltm_delta_downsell_m_a), 0)) AS ltm_delta_downsell_m_a,
  max(coalesce(monthly_flag_upsell, 0)) AS monthly_flag_upsell,
  max(coalesce(monthly_flag_downsell, 0)) AS monthly_flag_downsell,
  max(customer_churn_month) AS customer_churn_month,
  max(product_lifetime) AS product_lifetime,
  min(product_join_month) AS product_join_month,
  count(DISTINCT row_id) AS n_rows
FROM act GROUP BY ALL
"""

FIRST_SEEN_SQL = PANEL_CTES + """
SELECT product_family, product_group, parent_id, child_id,
       min(month) AS first_month, arg_min(arr, month) AS first_arr
FROM grain GROUP BY ALL
"""

GRAIN_CHECK_SQL = """
WITH rows AS (
  SELECT * FROM revenue_snowball
  WHERE product_division = 'HCM'
    AND coalesce(product_family NOT IN ('Bureau Domestic', 'Bureau International'), true)
    AND parent_id IS NOT NULL AND child_id IS NOT NULL
    AND month <= DATE '2021-06-01' AND round(arr) <> 0
),
g AS (SELECT count(*) AS n FROM rows GROUP BY product_family, product_group, parent_id, child_id, month)
SELECT CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_grains,
       count(*) FILTER (WHERE n > 1) AS n_repeated_grains, sum(n) = count(*) AS "unique"
FROM g
"""

DUPLICATE_GRAIN_ROWS_SQL = """
WITH rows AS (
  SELECT * FROM revenue_snowball
  WHERE product_division = 'HCM'
    AND coalesce(product_family NOT IN ('Bureau Domestic', 'Bureau International'), true)
    AND parent_id IS NOT NULL AND child_id IS NOT NULL
    AND month <= DATE '2021-06-01' AND round(arr) <> 0
),
c AS (
  SELECT *, count(*) OVER (PARTITION BY product_family, product_group, parent_id, child_id, month) AS n_in_grain
  FROM rows
)
SELECT row_id, system, arr, n_in_grain, product_family, product_group, parent_id, child_id, month
FROM c WHERE n_in_grain > 1
"""

LATEST_MONTH_ROWS_SQL = """
WITH src AS (SELECT * FROM revenue_snowball QUALIFY row_number() OVER (PARTITION BY row_id) = 1),
g AS (
  SELECT product_family, product_group, parent_id, child_id, month, sum(round(arr)) AS arr
  FROM src
  WHERE product_division = 'HCM'
    AND coalesce(product_family NOT IN ('Bureau Domestic', 'Bureau International'), true)
    AND parent_id IS NOT NULL AND child_id IS NOT NULL
    AND month <= DATE '2021-07-01' AND round(arr) <> 0
  GROUP BY ALL
)
SELECT * FROM g WHERE month = (SELECT max(month) FROM g)
"""

MATURE_WINDOW_SQL = PANEL_CTES + """
SELECT product_family, product_group, parent_id, child_id, month, customer_or_product_churn
FROM lg
WHERE month >= DATE '2019-04-01'
  AND month <= (SELECT CAST(max(month) - INTERVAL 12 MONTH AS DATE) FROM lg)
"""

ROW_KEY_STRINGS_SQL = PANEL_CTES + """
SELECT product_family || '//' || product_group || '//' || parent_id || '//' || child_id || '//'
       || strftime(month, '%Y-%m-%d') || '//' AS row_key,
       product_family AS parsed_family, product_group AS parsed_group, parent_id AS parsed_parent,
       child_id AS parsed_child, month AS parsed_month
FROM lg
"""
