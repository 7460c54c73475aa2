"""Reference SQL (DuckDB dialect) for splits and segment reports, default specs."""

from churnwise.operators.features_sql import MODEL_FEATURES_SQL
from churnwise.operators.panel_sql import PANEL_CTES

_SPLIT = """,
lgp AS (
  SELECT *, CASE WHEN month >= DATE '2019-04-01' AND month < DATE '2020-02-01' THEN 'in_time'
                 WHEN month >= DATE '2020-02-01' AND month <= DATE '2020-06-01' THEN 'out_of_time' END AS period
  FROM lg
),
par AS (SELECT parent_id, max(customer_or_product_churn) AS ever FROM lgp WHERE period = 'in_time' GROUP BY 1),
rk AS (SELECT *, row_number() OVER (PARTITION BY ever ORDER BY md5('0:' || parent_id)) AS r,
              count(*) OVER (PARTITION BY ever) AS n FROM par),
ps AS (SELECT parent_id, CASE WHEN r <= ceil(n * 0.2) THEN 'test' ELSE 'train' END AS split FROM rk),
rs AS (
  SELECT l.*, CASE WHEN period = 'out_of_time' THEN 'out_of_time' ELSE ps.split END AS split
  FROM lgp l LEFT JOIN ps USING (parent_id) WHERE period IS NOT NULL
)"""

SPLIT_CTES = PANEL_CTES + _SPLIT

RESEARCH_SPLIT_STAGES_SQL = SPLIT_CTES + """
SELECT product_family, product_group, parent_id, child_id, month, split FROM rs
"""

STAGE_ROUNDTRIP_SQL = SPLIT_CTES + """
SELECT product_family, product_group, parent_id, child_id, month, arr,
       customer_churn, product_churn, customer_or_product_churn
FROM rs WHERE split = 'train'
"""

LAST_ROW_PER_PARENT_SQL = SPLIT_CTES + """
SELECT product_family, product_group, parent_id, child_id, month, arr, customer_or_product_churn
FROM rs WHERE split = 'train'
QUALIFY row_number() OVER (PARTITION BY parent_id
  ORDER BY month DESC, product_family, product_group, child_id) = 1
"""

STACK_SPLITS_SQL = SPLIT_CTES + """
SELECT product_family, product_group, parent_id, child_id, month,
       CASE WHEN split = 'test' THEN 1 ELSE 0 END AS test_flag, customer_or_product_churn
FROM rs WHERE split IN ('train', 'test')
"""

_GROUP = """,
it AS (SELECT * FROM mf WHERE month >= DATE '2019-04-01' AND month < DATE '2020-02-01'),
gp AS (SELECT parent_id, max(customer_or_product_churn) AS ever_churned FROM it GROUP BY 1),
g1 AS (SELECT *, row_number() OVER (PARTITION BY ever_churned ORDER BY md5('0:' || parent_id)) AS r,
              count(*) OVER (PARTITION BY ever_churned) AS n FROM gp),
g2 AS (SELECT *, r <= ceil(n * 0.2) AS is_test FROM g1),
g3 AS (SELECT *, row_number() OVER (PARTITION BY ever_churned ORDER BY md5('1:' || parent_id)) AS r2,
              count(*) OVER (PARTITION BY ever_churned) AS n2 FROM g2 WHERE NOT is_test),
gs AS (
  SELECT parent_id, ever_churned, 'test' AS split FROM g2 WHERE is_test
  UNION ALL
  SELECT parent_id, ever_churned, CASE WHEN r2 <= ceil(n2 * 0.2) THEN 'validation' ELSE 'train' END FROM g3
)"""

GROUP_CTES = MODEL_FEATURES_SQL + _GROUP

TIME_SPLIT_SQL = MODEL_FEATURES_SQL + """
SELECT product_family, product_group, parent_id, child_id, month,
  CASE WHEN month < DATE '2020-02-01' THEN 'in_time' ELSE 'out_of_time' END AS period
FROM mf WHERE month >= DATE '2019-04-01' AND month <= DATE '2020-06-01'
"""

GROUP_SPLIT_SQL = GROUP_CTES + "\nSELECT parent_id, CAST(ever_churned AS INTEGER) AS ever_churned, split FROM gs"

CLASS_WEIGHTS_SQL = GROUP_CTES + """
SELECT product_family, product_group, parent_id, child_id, month, customer_or_product_churn,
       CAST(CASE WHEN customer_or_product_churn = 1 THEN 12.0 ELSE 1.0 END AS DOUBLE) AS weight
FROM mf WHERE parent_id IN (SELECT parent_id FROM gs WHERE split = 'train')
"""

DEDUPE_GRAIN_SQL = PANEL_CTES + """,
j AS (
  SELECT a.product_family, a.product_group, a.parent_id, a.child_id, a.month, a.row_id, a.arr,
         p.l12m_ticket_count, p.extraction_time AS t
  FROM act a LEFT JOIN customer_profile p
    ON p.parent_division = 'HCM' AND a.parent_id = p.parent_id AND a.month = p.month
)
SELECT product_family, product_group, parent_id, child_id, month, row_id, arr, l12m_ticket_count
FROM j
QUALIFY row_number() OVER (PARTITION BY product_family, product_group, parent_id, child_id, month
                           ORDER BY t DESC NULLS LAST, row_id, l12m_ticket_count DESC NULLS LAST) = 1
"""

_MATURE = """,
mat AS (
  SELECT * FROM lg WHERE month >= DATE '2019-04-01'
    AND month <= (SELECT CAST(max(month) - INTERVAL 12 MONTH AS DATE) FROM lg)
),
banded AS (
  SELECT *, CASE WHEN arr < 0 THEN NULL WHEN arr < 5000 THEN '0-5k' WHEN arr < 10000 THEN '5k-10k'
    WHEN arr < 15000 THEN '10k-15k' WHEN arr < 20000 THEN '15k-20k' WHEN arr < 25000 THEN '20k-25k'
    WHEN arr < 1000000 THEN '25k-1m' END AS arr_band
  FROM mat
),
prof AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY parent_id, month
    ORDER BY extraction_time DESC, parent_division DESC NULLS LAST, company_size DESC NULLS LAST, industry DESC NULLS LAST, sector DESC NULLS LAST, account_manager DESC NULLS LAST, nps_classification DESC NULLS LAST, l12m_avg_nps_score DESC NULLS LAST, l12m_change_in_nps_score DESC NULLS LAST, l12m_am_interactions DESC NULLS LAST, previous_l12m_interactions DESC NULLS LAST, l12m_credit_notes DESC NULLS LAST, l12m_ticket_count DESC NULLS LAST, l3m_increase_in_tickets DESC NULLS LAST, l3m_tickets_green DESC NULLS LAST, l12m_average_days_ticket_open DESC NULLS LAST, l12m_escalation_flag DESC NULLS LAST, customer_discount_pct_of_arr DESC NULLS LAST, avg_time_to_agree_renewal_in_months DESC NULLS LAST, l12m_delta_usage_pct DESC NULLS LAST) AS rn
                 FROM customer_profile WHERE parent_division = 'HCM') WHERE rn = 1
),
cc AS (
  SELECT b.*, CASE WHEN p.l12m_am_interactions = 1 THEN '1' WHEN p.l12m_am_interactions < 5 THEN '<5'
    WHEN p.l12m_am_interactions < 10 THEN '<10' WHEN p.l12m_am_interactions < 15 THEN '<15'
    WHEN p.l12m_am_interactions < 20 THEN '<20' WHEN p.l12m_am_interactions < 100 THEN '<100' END AS interaction_band
  FROM banded b LEFT JOIN prof p ON b.parent_id = p.parent_id AND b.month = p.month
),
grid AS (
  SELECT * FROM (VALUES ('0-5k'), ('5k-10k'), ('10k-15k'), ('15k-20k'), ('20k-25k'), ('25k-1m')) a(arr_band),
                (VALUES ('1'), ('<5'), ('<10'), ('<15'), ('<20'), ('<100')) i(interaction_band)
),
cells AS (
  SELECT g.arr_band, g.interaction_band, count(DISTINCT c.parent_id) AS n_parents,
         avg(c.customer_or_product_churn) AS churn_rate
  FROM grid g LEFT JOIN cc c ON g.arr_band = c.arr_band AND g.interaction_band = c.interaction_band
  GROUP BY ALL
)"""

MATURE_CTES = PANEL_CTES + _MATURE

CHURN_BY_ARR_BAND_SQL = MATURE_CTES + """
SELECT arr_band, max(arr) AS max_arr, count(DISTINCT parent_id) AS n_parents, count(*) AS n_rows,
       avg(customer_or_product_churn) AS churn_rate
FROM banded WHERE arr_band IS NOT NULL GROUP BY 1
"""

CHURN_CROSS_CUT_SQL = MATURE_CTES + "\nSELECT * FROM cells"

CHURN_PIVOT_SQL = MATURE_CTES + """
SELECT interaction_band,
  max(churn_rate) FILTER (WHERE arr_band = '0-5k') AS b_0_5k,
  max(churn_rate) FILTER (WHERE arr_band = '5k-10k') AS b_5k_10k,
  max(churn_rate) FILTER (WHERE arr_band = '10k-15k') AS b_10k_15k,
  max(churn_rate) FILTER (WHERE arr_band = '15k-20k') AS b_15k_20k,
  max(churn_rate) FILTER (WHERE arr_band = '20k-25k') AS b_20k_25k,
  max(churn_rate) FILTER (WHERE arr_band = '25k-1m') AS b_25k_1m
FROM cells GROUP BY 1
"""

CHURN_BY_TENURE_SQL = PANEL_CTES + """,
fs AS (SELECT product_family, product_group, parent_id, child_id, min(month) AS first_month FROM grain GROUP BY ALL),
t AS (
  SELECT l.*, CAST(floor(((year(l.month) * 12 + month(l.month)) - (year(f.first_month) * 12 + month(f.first_month))) / 12)
         AS INTEGER) AS years_since_first
  FROM lg l JOIN fs f ON l.product_family IS NOT DISTINCT FROM f.product_family
   AND l.product_group IS NOT DISTINCT FROM f.product_group AND l.parent_id = f.parent_id AND l.child_id = f.child_id
  WHERE l.month >= DATE '2019-04-01' AND l.month <= (SELECT CAST(max(month) - INTERVAL 12 MONTH AS DATE) FROM lg)
)
SELECT years_since_first, count(*) AS n_rows, count(DISTINCT parent_id) AS n_parents,
       avg(customer_or_product_churn) AS churn_rate
FROM t GROUP BY 1
"""
