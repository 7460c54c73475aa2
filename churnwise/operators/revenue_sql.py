"""Reference SQL of the revenue movements and cohort retention."""

from churnwise.operators.panel_sql import COLLAPSE_TO_GRAIN_SQL

_GRAIN = f"WITH g AS ({COLLAPSE_TO_GRAIN_SQL}), top AS (SELECT max(month) AS m FROM g)"

ARR_BRIDGE_SQL = _GRAIN + """,
c AS (SELECT DISTINCT child_id, month FROM g),
j AS (
  SELECT coalesce(a.product_family, b.product_family) AS product_family, coalesce(a.child_id, b.child_id) AS child_id,
         coalesce(a.month, CAST(b.month + INTERVAL 1 MONTH AS DATE)) AS month, a.arr AS now, b.arr AS before
  FROM g a FULL JOIN g b ON a.product_family = b.product_family AND a.product_group = b.product_group
    AND a.parent_id = b.parent_id AND a.child_id = b.child_id AND a.month = b.month + INTERVAL 1 MONTH
),
k AS (
  SELECT j.*, coalesce(now, 0) - coalesce(before, 0) AS d,
    EXISTS (SELECT 1 FROM c WHERE c.child_id = j.child_id AND c.month = j.month) AS has_now,
    EXISTS (SELECT 1 FROM c WHERE c.child_id = j.child_id AND c.month = j.month - INTERVAL 1 MONTH) AS had
  FROM j WHERE month <= (SELECT m FROM top)
)
SELECT product_family, month, coalesce(sum(before), 0) AS opening,
  coalesce(sum(d) FILTER (WHERE before IS NULL AND NOT had), 0) AS new_customer,
  coalesce(sum(d) FILTER (WHERE before IS NULL AND had), 0) AS cross_sell,
  coalesce(sum(d) FILTER (WHERE now > before), 0) AS upsell,
  coalesce(sum(d) FILTER (WHERE now < before), 0) AS downsell,
  coalesce(sum(d) FILTER (WHERE now IS NULL AND has_now), 0) AS downgrade,
  coalesce(sum(d) FILTER (WHERE now IS NULL AND NOT has_now), 0) AS churn,
  coalesce(sum(now), 0) AS closing
FROM k GROUP BY 1, 2
"""

COHORT_RETENTION_SQL = _GRAIN + """,
a AS (SELECT child_id, month, sum(arr) AS arr FROM g GROUP BY 1, 2),
f AS (SELECT child_id, min(month) AS cohort_month FROM a GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS n_customers, sum(arr) AS arr_start
      FROM f JOIN a ON a.child_id = f.child_id AND a.month = f.cohort_month GROUP BY 1),
x AS (SELECT s.*, CAST(unnest(generate_series(cohort_month, (SELECT m FROM top), INTERVAL 1 MONTH)) AS DATE) AS month FROM s),
y AS (SELECT cohort_month, month, count(*) AS n, sum(arr) AS arr FROM f JOIN a USING (child_id) GROUP BY 1, 2)
SELECT x.cohort_month, CAST(date_diff('month', x.cohort_month, x.month) AS INTEGER) AS age_months, n_customers,
  coalesce(n, 0) AS n_active, arr_start, coalesce(arr, 0) AS arr, coalesce(n, 0) / n_customers AS customer_retention,
  CASE WHEN arr_start <> 0 THEN coalesce(arr, 0) / arr_start END AS arr_retention
FROM x LEFT JOIN y USING (cohort_month, month)
"""
