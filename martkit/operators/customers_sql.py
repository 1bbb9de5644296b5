"""Reference SQL (DuckDB dialect) for what customers do over time."""

from martkit.operators.retail_sql import SILVER_CTES

CUSTOMER_COHORT_RETENTION_SQL = SILVER_CTES + """,
known AS (
  SELECT customer_id, date_trunc('month', sale_date) AS month, total_amount FROM fact
  WHERE sale_date IS NOT NULL AND trim(customer_id, ' ') <> '' AND customer_id <> 'CUST-000000000'),
cohorts AS (SELECT customer_id, min(month) AS cohort FROM known GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS size FROM cohorts GROUP BY cohort)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since,
       any_value(size) AS cohort_size, count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) / CAST(any_value(size) AS DOUBLE) AS retention, CAST(sum(total_amount) AS DOUBLE) AS revenue
FROM known JOIN cohorts USING (customer_id) JOIN sizes USING (cohort) GROUP BY cohort, month"""

CATEGORY_RETURNS_MONTHLY_SQL = SILVER_CTES + """
SELECT strftime(o.sale_date, '%Y-%m') AS year_month, c.category, count(*) AS orders,
       count(*) FILTER (WHERE is_returned = 1) AS returned_orders,
       count(*) FILTER (WHERE is_returned = 1) / CAST(count(*) AS DOUBLE) AS return_rate,
       CAST(sum(order_total) AS DOUBLE) AS revenue,
       CAST(sum(CASE WHEN is_returned = 1 THEN 0 ELSE order_total END) AS DOUBLE) AS net_revenue
FROM online_sales o LEFT JOIN catalog c ON o.product_id = c.product_id GROUP BY 1, 2"""
