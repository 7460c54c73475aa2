"""Reference SQL (DuckDB dialect) for the input, output and consolidation jobs."""

from churnwise.operators.panel_sql import PANEL_CTES

SNAPSHOT_EXTRACT_SQL = "SELECT * FROM revenue_snowball"

WAREHOUSE_ROUNDTRIP_SQL = "SELECT * FROM customer_profile"

PUBLISH_VERSIONED_SQL = """
SELECT month, count(*) AS n_rows, 2 AS version, DATE '2021-09-15' AS run_date
FROM revenue_snowball GROUP BY month
"""

WRITE_REPORT_SQL = "SELECT month, count(*) AS n_rows FROM revenue_snowball GROUP BY month"

EXPORT_CSV_SQL = PANEL_CTES + """
SELECT product_family, product_group, parent_id, child_id, strftime(month, '%Y-%m-%d') AS month,
  CAST(arr AS VARCHAR) AS arr, CAST(customer_churn AS VARCHAR) AS customer_churn,
  CAST(product_churn AS VARCHAR) AS product_churn,
  CAST(customer_or_product_churn AS VARCHAR) AS customer_or_product_churn
FROM lg
"""

CONSOLIDATE_CONTACTS_SQL = """
SELECT contact_id, child_id, parent_id, contact_name, email, job_title, is_primary, opted_out, updated_at,
       business_line AS flag
FROM account_contacts
"""

CONSOLIDATE_RENEWALS_SQL = """
SELECT r.*, c.product_division AS flag
FROM renewal_events r JOIN product_catalogue c ON r.product_group = c.product_group
"""
