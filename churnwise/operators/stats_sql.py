"""Reference SQL (DuckDB dialect) for the screening statistics without tail
probabilities (DuckDB has no chi-squared or F tail), default specs."""

from itertools import combinations

from churnwise.operators.prep_sql import _NUMERIC, TRAIN_CTES

_CATEGORICAL = ("ltm_arr_decrease", "monthly_arr_decrease", "company_size_code", "nps_code")

_FILLS = ",\n".join(
    [f"(SELECT median({c}) FROM trn) AS f_{c}" for c in _NUMERIC]
    + [f"(SELECT {c} FROM coded WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS f_{c}"
       for c in _CATEGORICAL])

# Each parent's last research-train row (unclipped), codes added, NULLs filled.
STATS_CTES = TRAIN_CTES + """,
fills AS (SELECT """ + _FILLS + """),
lastrow AS (
  SELECT m.* FROM mf m JOIN rs r
    ON m.product_family IS NOT DISTINCT FROM r.product_family
   AND m.product_group IS NOT DISTINCT FROM r.product_group
   AND m.parent_id = r.parent_id AND m.child_id = r.child_id AND m.month = r.month
  WHERE r.split = 'train'
  QUALIFY row_number() OVER (PARTITION BY m.parent_id
                             ORDER BY m.month DESC, m.product_family, m.product_group, m.child_id) = 1
),
lastcoded AS (
  SELECT *,
    CASE company_size WHEN '0-1 employees' THEN 1 WHEN '2-10 employees' THEN 2 WHEN '11-50 employees' THEN 3
      WHEN '51-200 employees' THEN 4 WHEN '201-500 employees' THEN 5 WHEN '501-1,000 employees' THEN 6
      WHEN '1,001-5,000 employees' THEN 7 WHEN '5,001-10,000 employees' THEN 8
      WHEN '10,001+ employees' THEN 9 END AS company_size_code,
    CASE nps_classification WHEN 'Detractor' THEN 0 WHEN 'Neutral' THEN 1 WHEN 'Promoter' THEN 2 END AS nps_code
  FROM lastrow
),
srows AS (
  SELECT customer_or_product_churn AS y, """ + ", ".join(
    f"coalesce(CAST({c} AS DOUBLE), f_{c}) AS {c}" for c in _NUMERIC + _CATEGORICAL) + """
  FROM lastcoded, fills
)"""


def _abs_r(a, b):
    return (f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, CASE WHEN stddev_pop({a}) > 0 AND stddev_pop({b}) > 0 "
            f"THEN abs(covar_pop({a}, {b}) / (stddev_pop({a}) * stddev_pop({b}))) END AS r FROM srows")


PEARSON_MATRIX_SQL = STATS_CTES + "\n" + "\nUNION ALL ".join(
    _abs_r(a, b) for a, b in combinations(sorted(_NUMERIC), 2))

POINT_BISERIAL_SQL = STATS_CTES + "\n" + "\nUNION ALL ".join(
    _abs_r(a, b) for a in _CATEGORICAL for b in _NUMERIC)

_CELLS = "\nUNION ALL ".join(
    f"SELECT '{a}' AS a, '{b}' AS b, {a} AS va, {b} AS vb FROM srows"
    for a, b in combinations(sorted(_CATEGORICAL), 2))

CONTINGENCY_CTES = STATS_CTES + """,
pairs AS (""" + _CELLS + """),
cells AS (SELECT a, b, va, vb, count(*) AS o FROM pairs GROUP BY ALL),
ra AS (SELECT a, b, va, sum(o) AS ra FROM cells GROUP BY ALL),
cb AS (SELECT a, b, vb, sum(o) AS cb FROM cells GROUP BY ALL),
sz AS (SELECT a, b, sum(o) AS n, count(DISTINCT va) AS r, count(DISTINCT vb) AS k FROM cells GROUP BY ALL),
grid AS (
  SELECT ra.a, ra.b, ra.va, cb.vb, ra.ra, cb.cb, coalesce(c.o, 0) AS o, sz.n, sz.r, sz.k,
         ra.ra * cb.cb / sz.n AS e
  FROM ra JOIN cb ON ra.a = cb.a AND ra.b = cb.b
  JOIN sz ON ra.a = sz.a AND ra.b = sz.b
  LEFT JOIN cells c ON c.a = ra.a AND c.b = ra.b AND c.va = ra.va AND c.vb = cb.vb
),
ct AS (
  SELECT a AS feature_a, b AS feature_b, any_value(n) AS n, any_value(r) AS r, any_value(k) AS k,
    (any_value(r) - 1) * (any_value(k) - 1) AS dof,
    sum(CASE WHEN (r - 1) * (k - 1) = 1 THEN pow(greatest(abs(o - e) - 0.5, 0), 2) / e
             ELSE pow(abs(o - e), 2) / e END) AS chi2
  FROM grid GROUP BY 1, 2
),
cv AS (
  SELECT feature_a, feature_b,
    CASE WHEN dof > 0 AND n > 1 AND least(r - (r - 1) * (r - 1) / (n - 1.0), k - (k - 1) * (k - 1) / (n - 1.0)) - 1 > 0
      THEN sqrt(greatest(0, chi2 / n - (r - 1) * (k - 1) / (n - 1.0))
                / (least(r - (r - 1) * (r - 1) / (n - 1.0), k - (k - 1) * (k - 1) / (n - 1.0)) - 1)) END AS v
  FROM ct
)"""

CRAMERS_V_SQL = CONTINGENCY_CTES + "\nSELECT * FROM cv"

ASSOCIATION_TABLE_SQL = CONTINGENCY_CTES + """,
pb AS (""" + "\nUNION ALL ".join(_abs_r(a, b) for a in _CATEGORICAL for b in _NUMERIC) + """),
pm AS (""" + "\nUNION ALL ".join(_abs_r(a, b) for a, b in combinations(sorted(_NUMERIC), 2)) + """),
one AS (
  SELECT feature_a, feature_b, v AS correlation, 'cramers_v' AS test FROM cv
  UNION ALL SELECT feature_a, feature_b, r, 'point_biserial' FROM pb
  UNION ALL SELECT feature_a, feature_b, r, 'pearson' FROM pm
)
SELECT feature_a, feature_b, correlation, test FROM one WHERE correlation IS NOT NULL
UNION ALL
SELECT feature_b, feature_a, correlation, test FROM one WHERE correlation IS NOT NULL
"""
