"""Reference SQL (DuckDB dialect) for the dashboard report tables."""

from martkit.operators.marts_sql import DAILY_CTE, MIX_CTE, PRODUCTS_CTE, REGIONAL_CTE
from martkit.operators.measures_sql import MONTHS_CTE
from martkit.operators.retail_sql import SILVER_CTES

_DAILY = SILVER_CTES + DAILY_CTE
_PRODUCTS = SILVER_CTES + PRODUCTS_CTE
_REGIONAL = SILVER_CTES + REGIONAL_CTE

SALES_KPIS_SQL = _DAILY + MONTHS_CTE + """,
tiles AS (
  SELECT sum(gross_revenue) AS rev, CAST(sum(num_transactions) AS BIGINT) AS tx,
         COALESCE(sum(gross_revenue) FILTER (WHERE channel = 'Online'), 0) AS online,
         strftime(max(sale_date), '%Y-%m') AS latest_month
  FROM daily)
SELECT CAST(rev AS DOUBLE) AS total_revenue, tx AS total_transactions,
       CASE WHEN tx = 0 THEN 0.0 ELSE CAST(rev AS DOUBLE) / tx END AS avg_order_value,
       CASE WHEN rev = 0 THEN 0.0 ELSE CAST(online AS DOUBLE) / CAST(rev AS DOUBLE) END
         AS online_revenue_share,
       latest_month,
       CASE WHEN m.prev1 IS NULL OR m.prev1 = 0 THEN 0.0
            ELSE CAST(COALESCE(m.revenue, 0) - m.prev1 AS DOUBLE) / CAST(m.prev1 AS DOUBLE)
       END AS revenue_mom_pct
FROM tiles LEFT JOIN monthly m ON m.year_month = tiles.latest_month"""

DAILY_REVENUE_TREND_SQL = _DAILY + """
SELECT sale_date, channel, CAST(sum(gross_revenue) AS DOUBLE) AS revenue,
       CAST(sum(num_transactions) AS BIGINT) AS transactions
FROM daily WHERE sale_date IS NOT NULL GROUP BY sale_date, channel ORDER BY sale_date, channel"""

REVENUE_BY_CHANNEL_SQL = _DAILY + """,
c AS (SELECT channel, sum(gross_revenue) AS rev FROM daily GROUP BY channel)
SELECT channel, CAST(rev AS DOUBLE) AS revenue,
       CASE WHEN (SELECT sum(rev) FROM c) = 0 THEN 0.0
            ELSE CAST(rev AS DOUBLE) / CAST((SELECT sum(rev) FROM c) AS DOUBLE) END AS revenue_share
FROM c"""

REVENUE_VS_MARGIN_SQL = _DAILY + """
SELECT sale_date, CAST(sum(gross_revenue) AS DOUBLE) AS revenue,
       CASE WHEN sum(gross_revenue) = 0 THEN 0.0
            ELSE CAST(COALESCE(sum(gross_margin), 0) AS DOUBLE) / CAST(sum(gross_revenue) AS DOUBLE)
       END AS gross_margin_pct
FROM daily WHERE sale_date BETWEEN DATE '2025-06-01' AND DATE '2025-08-31'
GROUP BY sale_date"""

TOP_REGIONS_SQL = _DAILY + """,
r AS (SELECT region, sum(gross_revenue) AS rev FROM daily GROUP BY region)
SELECT CAST(row_number() OVER (ORDER BY rev DESC, region ASC) AS INTEGER) AS position, region,
       CAST(rev AS DOUBLE) AS revenue
FROM r QUALIFY position <= 6"""

PRODUCT_KPIS_SQL = _PRODUCTS + """
SELECT CAST(sum(revenue) AS DOUBLE) AS product_revenue,
       CAST(sum(units_sold) AS BIGINT) AS product_units_sold,
       CAST(sum(unique_customers) AS BIGINT) AS unique_customers,
       CASE WHEN COALESCE(sum(unique_customers), 0) = 0 THEN 0.0
            ELSE CAST(sum(revenue) AS DOUBLE) / sum(unique_customers) END
         AS revenue_per_unique_customer
FROM products"""

TOP_PRODUCTS_SQL = _PRODUCTS + """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_id ASC) AS INTEGER) AS position,
       product_id, product_name, CAST(revenue AS DOUBLE) AS revenue
FROM products QUALIFY position <= 10"""

CATEGORY_SUMMARY_SQL = _PRODUCTS + """,
c AS (SELECT category, sum(revenue) AS rev, CAST(sum(units_sold) AS BIGINT) AS units
      FROM products GROUP BY category)
SELECT category, CAST(rev AS DOUBLE) AS revenue, units AS units_sold,
       CASE WHEN (SELECT sum(rev) FROM c) = 0 THEN 0.0
            ELSE CAST(rev AS DOUBLE) / CAST((SELECT sum(rev) FROM c) AS DOUBLE) END AS revenue_share,
       CAST((SELECT count(*) FROM c c2 WHERE c2.rev > c.rev) + 1 AS INTEGER) AS category_rank
FROM c ORDER BY category_rank, category"""

CATEGORY_HIERARCHY_SQL = _PRODUCTS + """
SELECT category, sub_category, 0 AS level, CAST(sum(revenue) AS DOUBLE) AS revenue
FROM products GROUP BY category, sub_category
UNION ALL
SELECT category, NULL, 1, CAST(sum(revenue) AS DOUBLE) FROM products GROUP BY category
UNION ALL
SELECT NULL, NULL, 2, CAST(sum(revenue) AS DOUBLE) FROM products"""

REGIONAL_KPIS_SQL = _REGIONAL + """
SELECT CAST(sum(gross_revenue) AS DOUBLE) AS total_revenue,
       CAST(count(*) AS BIGINT) AS region_count,
       (SELECT region FROM regional ORDER BY gross_revenue DESC, region ASC LIMIT 1) AS top_region,
       CAST(count(*) FILTER (WHERE gross_revenue * (SELECT count(*) FROM regional)
                                   > (SELECT sum(gross_revenue) FROM regional)) AS BIGINT)
         AS regions_above_average,
       CAST(sum(avg_transaction_value) AS DOUBLE) / count(avg_transaction_value)
         AS avg_transaction_value
FROM regional"""

REGION_LEADERBOARD_SQL = _REGIONAL + """
SELECT region,
       CAST((SELECT count(*) FROM regional r2 WHERE r2.gross_revenue > r.gross_revenue) + 1
            AS INTEGER) AS region_revenue_rank,
       CAST(gross_revenue AS DOUBLE) AS gross_revenue, num_transactions, unique_customers,
       CAST(avg_transaction_value AS DOUBLE) AS avg_transaction_value
FROM regional r ORDER BY region_revenue_rank, region"""

CHANNEL_SHARE_BY_REGION_SQL = SILVER_CTES + MIX_CTE + """
SELECT region, channel, CAST(revenue AS DOUBLE) AS revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY region) = 0 THEN 0.0
            ELSE CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY region) AS DOUBLE)
       END AS channel_share
FROM mix"""

SALES_KPIS_FOR_MONTH_SQL = _DAILY + """,
tiles AS (
  SELECT sum(gross_revenue) FILTER (WHERE strftime(sale_date, '%Y-%m') = '2025-11') AS rev,
         sum(num_transactions) FILTER (WHERE strftime(sale_date, '%Y-%m') = '2025-11') AS tx,
         sum(gross_revenue) FILTER (WHERE strftime(sale_date, '%Y-%m') = '2025-11' AND channel = 'Online') AS online,
         sum(gross_revenue) FILTER (WHERE strftime(sale_date, '%Y-%m') = '2025-10') AS prev
  FROM daily)
SELECT '2025-11' AS year_month, CAST(rev AS DOUBLE) AS total_revenue, CAST(tx AS BIGINT) AS total_transactions,
       CASE WHEN COALESCE(tx, 0) = 0 THEN 0.0 ELSE CAST(rev AS DOUBLE) / tx END AS avg_order_value,
       CASE WHEN COALESCE(rev, 0) = 0 THEN 0.0 ELSE CAST(COALESCE(online, 0) AS DOUBLE) / CAST(rev AS DOUBLE) END AS online_revenue_share,
       CASE WHEN COALESCE(prev, 0) = 0 THEN 0.0
            ELSE CAST(COALESCE(rev, 0) - prev AS DOUBLE) / CAST(prev AS DOUBLE) END AS revenue_mom_pct
FROM tiles"""

DAILY_REVENUE_TREND_TOTAL_SQL = _DAILY + """
SELECT sale_date, CAST(sum(gross_revenue) AS DOUBLE) AS revenue, CAST(sum(num_transactions) AS BIGINT) AS transactions
FROM daily WHERE sale_date IS NOT NULL GROUP BY sale_date ORDER BY sale_date"""

TOP_PRODUCT_NAMES_SQL = _PRODUCTS + """,
n AS (SELECT product_name, sum(revenue) AS rev FROM products GROUP BY product_name)
SELECT CAST(row_number() OVER (ORDER BY rev DESC, product_name ASC NULLS LAST) AS INTEGER) AS position, product_name,
       CAST(rev AS DOUBLE) AS revenue
FROM n QUALIFY position <= 10"""
