"""Reference SQL (DuckDB dialect) for the feature operators, default specs."""

from churnwise.operators.panel_sql import PANEL_CTES

# Collapsed grain with every summed amount, and the revenue-change features.
_COLLAPSED = """,
coll AS (
  SELECT product_family, product_group, parent_id, child_id, month,
    sum(coalesce(round(arr), 0)) AS arr,
    sum(coalesce(round(arr_lm), 0)) AS arr_lm,
    sum(coalesce(round(arr_ly), 0)) AS arr_12mo_ago,
    sum(coalesce(round(arr_vs_lm), 0)) AS arr_vs_lm,
    sum(coalesce(round(arr_vs_ly), 0)) AS arr_vs_12mo_ago,
    sum(coalesce(round(ltm_delta_upsell_organic), 0)) AS up_o,
    sum(coalesce(round(ltm_delta_downsell_organic), 0)) AS down_o,
    sum(coalesce(round(ltm_delta_upsell_m_a), 0)) AS up_m,
    sum(coalesce(round(ltm_delta_downsell_m_a), 0)) AS down_m
  FROM act GROUP BY ALL
),
rc AS (
  SELECT product_family, product_group, parent_id, child_id, month,
    CASE WHEN arr_12mo_ago > arr THEN 1 ELSE 0 END AS ltm_arr_decrease,
    CASE WHEN arr_lm > arr THEN 1 ELSE 0 END AS monthly_arr_decrease,
    CASE WHEN arr_12mo_ago = 0 THEN 0 ELSE arr_vs_12mo_ago / arr_12mo_ago END AS ltm_delta_arr_pct,
    CASE WHEN arr_lm = 0 THEN 0 ELSE arr_vs_lm / arr_lm END AS monthly_delta_arr_pct,
    CASE WHEN arr_12mo_ago = 0 THEN 0 ELSE (up_o + down_o) / arr_12mo_ago END AS ltm_upsell_downsell_organic_pct,
    CASE WHEN arr_12mo_ago = 0 THEN 0 ELSE (up_m + down_m) / arr_12mo_ago END AS ltm_upsell_downsell_m_a_pct,
    CASE WHEN arr_12mo_ago = 0 THEN NULL ELSE up_o / arr_12mo_ago END AS ltm_upsell_organic_pct,
    CASE WHEN arr_12mo_ago = 0 THEN NULL ELSE down_o / arr_12mo_ago END AS ltm_downsell_organic_pct
  FROM coll
),
prof AS (
  SELECT * EXCLUDE (rn), l12m_am_interactions - previous_l12m_interactions AS interaction_change
  FROM (SELECT *, row_number() OVER (PARTITION BY parent_id, month
    ORDER BY extraction_time DESC, parent_division DESC NULLS LAST, company_size DESC NULLS LAST, industry DESC NULLS LAST, sector DESC NULLS LAST, account_manager DESC NULLS LAST, nps_classification DESC NULLS LAST, l12m_avg_nps_score DESC NULLS LAST, l12m_change_in_nps_score DESC NULLS LAST, l12m_am_interactions DESC NULLS LAST, previous_l12m_interactions DESC NULLS LAST, l12m_credit_notes DESC NULLS LAST, l12m_ticket_count DESC NULLS LAST, l3m_increase_in_tickets DESC NULLS LAST, l3m_tickets_green DESC NULLS LAST, l12m_average_days_ticket_open DESC NULLS LAST, l12m_escalation_flag DESC NULLS LAST, customer_discount_pct_of_arr DESC NULLS LAST, avg_time_to_agree_renewal_in_months DESC NULLS LAST, l12m_delta_usage_pct DESC NULLS LAST) AS rn
        FROM customer_profile WHERE parent_division = 'HCM')
  WHERE rn = 1
)"""

FEATURE_CTES = PANEL_CTES + _COLLAPSED

_ON_GRAIN = """
  a.product_family IS NOT DISTINCT FROM b.product_family
  AND a.product_group IS NOT DISTINCT FROM b.product_group
  AND a.parent_id = b.parent_id AND a.child_id = b.child_id AND a.month = b.month"""

REVENUE_CHANGE_FEATURES_SQL = FEATURE_CTES + "\nSELECT * FROM rc"

LIFETIME_FEATURES_SQL = FEATURE_CTES + """,
fs AS (
  SELECT product_family, product_group, parent_id, child_id,
         min(month) AS first_month, arg_min(arr, month) AS first_arr
  FROM grain GROUP BY ALL
),
j AS (
  SELECT a.product_family, a.product_group, a.parent_id, a.child_id, a.month, a.arr,
         b.first_month, b.first_arr,
         (year(a.month) * 12 + month(a.month)) - (year(b.first_month) * 12 + month(b.first_month)) AS m
  FROM lg a JOIN fs b
    ON a.product_family IS NOT DISTINCT FROM b.product_family
   AND a.product_group IS NOT DISTINCT FROM b.product_group
   AND a.parent_id = b.parent_id AND a.child_id = b.child_id
),
y AS (SELECT *, CAST(floor(m / 12) AS INTEGER) AS yrs FROM j)
SELECT product_family, product_group, parent_id, child_id, month, first_month, first_arr,
  CAST(m AS INTEGER) AS months_since_first, yrs AS years_since_first,
  arr - first_arr AS delta,
  CASE WHEN yrs = 0 THEN 0 ELSE (arr - first_arr) / yrs END AS annual_delta,
  CASE WHEN first_arr = 0 THEN 0 ELSE (arr - first_arr) / first_arr END AS delta_pct,
  CASE WHEN yrs = 0 OR first_arr = 0 THEN 0
       WHEN arr / first_arr < 0 AND yrs <> 1 THEN 0
       ELSE pow(arr / first_arr, 1.0 / yrs) - 1 END AS cagr
FROM y
"""

CUSTOMER_TOTALS_SQL = FEATURE_CTES + """
SELECT product_family, product_group, parent_id, child_id, month,
  sum(arr) OVER (PARTITION BY child_id, month) AS child_total_arr,
  count(*) OVER (PARTITION BY child_id, month) AS no_of_product_groups
FROM lg
"""

ENRICH_PROFILE_SQL = FEATURE_CTES + """
SELECT a.product_family, a.product_group, a.parent_id, a.child_id, a.month,
  p.company_size, p.nps_classification, p.l12m_ticket_count, p.l12m_am_interactions, p.interaction_change
FROM lg a LEFT JOIN prof p ON a.parent_id = p.parent_id AND a.month = p.month
"""

JOIN_COVERAGE_SQL = FEATURE_CTES + """,
l AS (SELECT DISTINCT parent_id, month FROM lg),
r AS (SELECT DISTINCT parent_id, month FROM customer_profile
      WHERE parent_division = 'HCM'
        AND month BETWEEN (SELECT min(month) FROM lg) AND (SELECT max(month) FROM lg)),
f AS (SELECT l.parent_id AS lp, r.parent_id AS rp FROM l FULL JOIN r
      ON l.parent_id = r.parent_id AND l.month = r.month)
SELECT count(*) FILTER (WHERE lp IS NOT NULL AND rp IS NOT NULL) AS n_matched,
       count(*) FILTER (WHERE lp IS NOT NULL AND rp IS NULL) AS n_left_only,
       count(*) FILTER (WHERE lp IS NULL AND rp IS NOT NULL) AS n_right_only
FROM f
"""

FILL_ZERO_SQL = FEATURE_CTES + """
SELECT a.product_family, a.product_group, a.parent_id, a.child_id, a.month,
  coalesce(a.customer_churn, 0) AS customer_churn, coalesce(a.product_churn, 0) AS product_churn,
  coalesce(a.customer_or_product_churn, 0) AS customer_or_product_churn,
  coalesce(b.ltm_arr_decrease, 0) AS ltm_arr_decrease,
  coalesce(b.monthly_arr_decrease, 0) AS monthly_arr_decrease,
  coalesce(b.ltm_delta_arr_pct, 0) AS ltm_delta_arr_pct,
  coalesce(b.monthly_delta_arr_pct, 0) AS monthly_delta_arr_pct,
  coalesce(b.ltm_upsell_downsell_organic_pct, 0) AS ltm_upsell_downsell_organic_pct,
  b.ltm_upsell_organic_pct, b.ltm_downsell_organic_pct
FROM lg a LEFT JOIN rc b ON """ + _ON_GRAIN + "\n"

MODEL_FEATURES_SQL = FEATURE_CTES + """,
mf AS (
  SELECT a.product_family, a.product_group, a.parent_id, a.child_id, a.month,
    a.customer_or_product_churn, a.arr, b.ltm_arr_decrease, b.monthly_arr_decrease,
    b.monthly_delta_arr_pct, b.ltm_upsell_organic_pct,
    p.company_size, p.nps_classification, p.industry, p.sector, p.l12m_ticket_count,
    p.interaction_change, p.l12m_escalation_flag, p.customer_discount_pct_of_arr,
    p.l12m_delta_usage_pct, p.avg_time_to_agree_renewal_in_months
  FROM lg a LEFT JOIN rc b ON """ + _ON_GRAIN + """
  LEFT JOIN prof p ON a.parent_id = p.parent_id AND a.month = p.month
)"""

MODEL_FEATURES_ONLY_SQL = MODEL_FEATURES_SQL + "\nSELECT * FROM mf"
