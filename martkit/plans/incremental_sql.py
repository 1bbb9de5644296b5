"""Reference SQL (DuckDB dialect) for the incremental fact and its daily mart.

Written as the per-load definition: each load is cleansed on its own (one
survivor per id within the load), conformed, and the latest load holding a
key wins.
"""

from martkit.operators.retail_sql import SILVER_CTES

# The full-run CTEs with every survivor choice made within a load instead.
_PER_LOAD = (SILVER_CTES
             .replace("PARTITION BY transaction_id ORDER BY", "PARTITION BY load_date, transaction_id ORDER BY")
             .replace("PARTITION BY order_id ORDER BY", "PARTITION BY load_date, order_id ORDER BY")
             .replace("""  SELECT s.transaction_id AS sale_id, s.store_id, s.product_id, s.quantity, s.unit_price,
         s.total_amount, s.sale_date, 'In-Store' AS channel, s.customer_id, m.region
  FROM store_sales s""", """  SELECT s.transaction_id AS sale_id, s.store_id, s.product_id, s.quantity, s.unit_price,
         s.total_amount, s.sale_date, 'In-Store' AS channel, s.customer_id, m.region, s.load_date
  FROM store_sales s""")
             .replace("""  SELECT order_id, CAST(NULL AS VARCHAR), product_id, quantity, unit_price, order_total, sale_date,
         'Online', customer_id, shipping_region
  FROM online_sales""", """  SELECT order_id, CAST(NULL AS VARCHAR), product_id, quantity, unit_price, order_total, sale_date,
         'Online', customer_id, shipping_region, load_date
  FROM online_sales"""))

MERGE_CTE = _PER_LOAD + """,
merged AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY sale_id, channel ORDER BY load_date DESC) AS rn
    FROM fact) WHERE rn = 1)
"""

MERGE_SALES_INCREMENT_SQL = MERGE_CTE + """
SELECT sale_id, store_id, product_id, quantity, unit_price, total_amount, sale_date, channel,
       customer_id, region, load_date
FROM merged"""

RESUME_PENDING_LOADS_SQL = MERGE_SALES_INCREMENT_SQL

INCREMENTAL_DAILY_MART_REFRESH_SQL = MERGE_CTE + """,
merged_enriched AS (
  SELECT f.*, c.unit_cost FROM merged f LEFT JOIN catalog c ON f.product_id = c.product_id),
sums AS (
  SELECT sale_date, region, channel, count(DISTINCT sale_id) AS n,
         CAST(sum(quantity) AS BIGINT) AS units, sum(total_amount) AS rev,
         sum(CASE WHEN quantity IS NOT NULL AND unit_cost IS NOT NULL
                  THEN quantity * unit_cost END) AS cost
  FROM merged_enriched GROUP BY sale_date, region, channel)
SELECT sale_date, region, channel, n AS num_transactions, units AS units_sold,
       CAST(rev AS DOUBLE) AS gross_revenue, CAST(cost AS DOUBLE) AS total_cost,
       CAST(round(rev - cost, 2) AS DOUBLE) AS gross_margin,
       CAST((2 * CAST(rev * 100 AS HUGEINT) + n) // (2 * n) AS DOUBLE) / 100 AS avg_order_value
FROM sums"""

MONTH_CLOSE_RESTATEMENT_SQL = _PER_LOAD + """,
closes AS (
  SELECT DISTINCT date_trunc('month', sale_date) AS month, CAST(date_trunc('month', sale_date) + INTERVAL 1 MONTH AS DATE) AS close
  FROM fact WHERE sale_date IS NOT NULL),
states AS (
  SELECT month, channel, sale_date, total_amount, 'close' AS side FROM fact JOIN closes ON load_date <= close
  QUALIFY row_number() OVER (PARTITION BY month, sale_id, channel ORDER BY load_date DESC) = 1
  UNION ALL
  SELECT month, channel, sale_date, total_amount, 'now' FROM fact, closes
  QUALIFY row_number() OVER (PARTITION BY month, sale_id, channel ORDER BY load_date DESC) = 1),
sums AS (
  SELECT strftime(month, '%Y-%m') AS year_month, channel, COALESCE(sum(total_amount) FILTER (WHERE side = 'close'), 0) AS c,
         COALESCE(sum(total_amount) FILTER (WHERE side = 'now'), 0) AS n
  FROM states WHERE date_trunc('month', sale_date) = month GROUP BY month, channel)
SELECT year_month, channel, CAST(c AS DOUBLE) AS revenue_at_close, CAST(n AS DOUBLE) AS revenue_now,
       CAST(n - c AS DOUBLE) AS restated_revenue,
       CASE WHEN c = 0 THEN 0.0 ELSE CAST(n - c AS DOUBLE) / CAST(c AS DOUBLE) END AS restated_pct
FROM sums"""
