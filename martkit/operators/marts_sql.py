"""Reference SQL (DuckDB dialect) for the gold marts and dimensions.

Money is summed as exact decimals and cast to double at the end; rounded
quotients are computed in integer cents so they round exactly once.
"""

from martkit.operators.retail_sql import SILVER_CTES

#: The daily mart with money still exact, as a CTE named ``daily``.
DAILY_CTE = """,
daily_sums AS (
  SELECT sale_date, region, channel,
         count(DISTINCT sale_id) AS num_transactions,
         CAST(sum(quantity) AS BIGINT) AS units_sold,
         sum(total_amount) AS gross_revenue,
         sum(CASE WHEN quantity IS NOT NULL AND unit_cost IS NOT NULL
                  THEN quantity * unit_cost END) AS total_cost
  FROM enriched GROUP BY sale_date, region, channel),
daily AS (
  SELECT sale_date, region, channel, num_transactions, units_sold, gross_revenue, total_cost,
         round(gross_revenue - total_cost, 2) AS gross_margin,
         CAST((2 * CAST(gross_revenue * 100 AS HUGEINT) + num_transactions)
              // (2 * num_transactions) AS DOUBLE) / 100 AS avg_order_value
  FROM daily_sums)
"""

PRODUCTS_CTE = """,
product_sums AS (
  SELECT category, sub_category, product_id, product_name,
         CAST(sum(quantity) AS BIGINT) AS units_sold, sum(total_amount) AS revenue,
         count(DISTINCT sale_id) AS num_orders, count(DISTINCT customer_id) AS unique_customers
  FROM enriched GROUP BY category, sub_category, product_id, product_name),
products AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id ASC)
                 AS INTEGER) AS rank_in_category
  FROM product_sums)
"""

REGIONAL_CTE = """,
regional_sums AS (
  SELECT region, count(DISTINCT sale_id) AS num_transactions,
         count(DISTINCT customer_id) AS unique_customers,
         CAST(sum(quantity) AS BIGINT) AS units_sold, sum(total_amount) AS gross_revenue,
         count(*) AS n_rows
  FROM enriched GROUP BY region),
regional AS (
  SELECT region, num_transactions, unique_customers, units_sold, gross_revenue,
         CAST((2 * CAST(gross_revenue * 100 AS HUGEINT) + n_rows) // (2 * n_rows) AS DECIMAL(18,0))
           / 100 AS avg_transaction_value,
         CAST(row_number() OVER (ORDER BY gross_revenue DESC, region ASC) AS INTEGER) AS revenue_rank
  FROM regional_sums)
"""

MIX_CTE = """,
mix AS (
  SELECT region, channel, sum(total_amount) AS revenue,
         count(DISTINCT sale_id) AS num_transactions
  FROM enriched GROUP BY region, channel)
"""

CALENDAR_CTE = """,
calendar AS (
  SELECT CAST(d AS DATE) AS date
  FROM (SELECT min(sale_date) AS lo, max(sale_date) AS hi FROM fact) b,
       LATERAL (SELECT unnest(generate_series(b.lo, b.hi, INTERVAL 1 DAY)) AS d) g
  WHERE b.lo IS NOT NULL)
"""

SALES_PERFORMANCE_DAILY_SQL = SILVER_CTES + DAILY_CTE + """
SELECT sale_date, region, channel, num_transactions, units_sold,
       CAST(gross_revenue AS DOUBLE) AS gross_revenue, CAST(total_cost AS DOUBLE) AS total_cost,
       CAST(gross_margin AS DOUBLE) AS gross_margin, avg_order_value
FROM daily"""

SALES_PERFORMANCE_MONTHLY_SQL = SILVER_CTES + """
SELECT strftime(sale_date, '%Y-%m') AS year_month, region, channel,
       count(DISTINCT sale_id) AS num_transactions, CAST(sum(quantity) AS BIGINT) AS units_sold,
       CAST(sum(total_amount) AS DOUBLE) AS gross_revenue
FROM enriched GROUP BY 1, 2, 3"""

PRODUCT_TRENDS_SQL = SILVER_CTES + PRODUCTS_CTE + """
SELECT category, sub_category, product_id, product_name, units_sold,
       CAST(revenue AS DOUBLE) AS revenue, num_orders, unique_customers, rank_in_category
FROM products"""

CATEGORY_TRENDS_MONTHLY_SQL = SILVER_CTES + """
SELECT strftime(sale_date, '%Y-%m') AS year_month, category,
       CAST(sum(quantity) AS BIGINT) AS units_sold, CAST(sum(total_amount) AS DOUBLE) AS revenue
FROM enriched GROUP BY 1, 2"""

REGIONAL_INSIGHTS_SQL = SILVER_CTES + REGIONAL_CTE + """
SELECT region, num_transactions, unique_customers, units_sold,
       CAST(gross_revenue AS DOUBLE) AS gross_revenue,
       CAST(avg_transaction_value AS DOUBLE) AS avg_transaction_value, revenue_rank
FROM regional"""

DIM_REGION_SQL = REGIONAL_INSIGHTS_SQL

REGIONAL_CHANNEL_MIX_SQL = SILVER_CTES + MIX_CTE + """
SELECT region, channel, CAST(revenue AS DOUBLE) AS revenue, num_transactions FROM mix"""

DIM_DATE_SQL = SILVER_CTES + CALENDAR_CTE + """
SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       strftime(date, '%Y-%m') AS year_month
FROM calendar"""

DIM_CHANNEL_SQL = SILVER_CTES + "SELECT DISTINCT channel FROM fact"

ROLLING_MEAN_7_ROWS_SQL = SILVER_CTES + DAILY_CTE + """,
r AS (SELECT sale_date, sum(gross_revenue) AS revenue FROM daily
      WHERE sale_date IS NOT NULL GROUP BY sale_date)
SELECT sale_date, CAST(revenue AS DOUBLE) AS revenue,
       CAST(sum(revenue) OVER w AS DOUBLE) / count(*) OVER w AS rolling_mean_7
FROM r WINDOW w AS (ORDER BY sale_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"""
