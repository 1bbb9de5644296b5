"""Reference SQL (DuckDB dialect) for the dashboard measures."""

from martkit.operators.marts_sql import (
    CALENDAR_CTE,
    DAILY_CTE,
    PRODUCTS_CTE,
    REGIONAL_CTE,
)
from martkit.operators.retail_sql import SILVER_CTES

_DAILY = SILVER_CTES + DAILY_CTE
_PRODUCTS = SILVER_CTES + PRODUCTS_CTE
_REGIONAL = SILVER_CTES + REGIONAL_CTE

#: Revenue per calendar date (NULL on days without sales), as CTE ``cal_rev``.
CALENDAR_REVENUE_CTE = CALENDAR_CTE + """,
r AS (SELECT sale_date, sum(gross_revenue) AS revenue FROM daily
      WHERE sale_date IS NOT NULL GROUP BY sale_date),
cal_rev AS (SELECT c.date, r.revenue FROM calendar c LEFT JOIN r ON c.date = r.sale_date)
"""

#: Every month of the calendar with its revenue and the revenue 1 and 12 months before.
MONTHS_CTE = CALENDAR_CTE + """,
months AS (SELECT DISTINCT strftime(date, '%Y-%m') AS year_month,
                  CAST(date_trunc('month', date) AS DATE) AS m FROM calendar),
mrev AS (SELECT CAST(date_trunc('month', sale_date) AS DATE) AS m, sum(gross_revenue) AS revenue
         FROM daily WHERE sale_date IS NOT NULL GROUP BY 1),
monthly AS (
  SELECT months.year_month, cur.revenue, prev.revenue AS prev1, ly.revenue AS prev12
  FROM months
  LEFT JOIN mrev cur ON cur.m = months.m
  LEFT JOIN mrev prev ON prev.m = CAST(months.m - INTERVAL 1 MONTH AS DATE)
  LEFT JOIN mrev ly ON ly.m = CAST(months.m - INTERVAL 12 MONTH AS DATE))
"""

HEADLINE_MEASURES_SQL = _DAILY + """,
g AS (SELECT region, channel, sum(gross_revenue) AS rev, CAST(sum(units_sold) AS BIGINT) AS units,
             CAST(sum(num_transactions) AS BIGINT) AS tx, sum(gross_margin) AS margin
      FROM daily GROUP BY region, channel)
SELECT region, channel, CAST(rev AS DOUBLE) AS total_revenue, units AS total_units_sold,
       tx AS total_transactions,
       CASE WHEN tx = 0 THEN 0.0 ELSE CAST(rev AS DOUBLE) / tx END AS avg_order_value,
       CASE WHEN rev = 0 THEN 0.0 ELSE CAST(COALESCE(margin, 0) AS DOUBLE) / CAST(rev AS DOUBLE)
       END AS gross_margin_pct
FROM g"""

ONLINE_REVENUE_SHARE_SQL = _DAILY + """
SELECT region,
       CASE WHEN sum(gross_revenue) = 0 THEN 0.0
            ELSE CAST(COALESCE(sum(gross_revenue) FILTER (WHERE channel = 'Online'), 0) AS DOUBLE)
                 / CAST(sum(gross_revenue) AS DOUBLE) END AS online_revenue_share
FROM daily GROUP BY region"""

REVENUE_MTD_SQL = _DAILY + CALENDAR_REVENUE_CTE + """
SELECT date, CAST(sum(revenue) OVER (PARTITION BY date_trunc('month', date) ORDER BY date
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS revenue_mtd
FROM cal_rev"""

REVENUE_YTD_SQL = _DAILY + CALENDAR_REVENUE_CTE + """
SELECT date, CAST(sum(revenue) OVER (PARTITION BY year(date) ORDER BY date
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS revenue_ytd
FROM cal_rev"""

ROLLING_7D_REVENUE_SQL = _DAILY + CALENDAR_REVENUE_CTE + """
SELECT a.date, CAST(sum(b.revenue) AS DOUBLE) AS rolling_7d_revenue
FROM cal_rev a JOIN cal_rev b ON b.date BETWEEN a.date - 6 AND a.date
GROUP BY a.date"""

REVENUE_PRIOR_MONTH_SQL = _DAILY + MONTHS_CTE + """
SELECT year_month, CAST(revenue AS DOUBLE) AS revenue, CAST(prev1 AS DOUBLE) AS revenue_prior_month
FROM monthly"""

REVENUE_SAME_PERIOD_LAST_YEAR_SQL = _DAILY + MONTHS_CTE + """
SELECT year_month, CAST(revenue AS DOUBLE) AS revenue,
       CAST(prev12 AS DOUBLE) AS revenue_same_period_last_year
FROM monthly"""

REVENUE_MOM_PCT_SQL = _DAILY + MONTHS_CTE + """
SELECT year_month,
       CASE WHEN prev1 IS NULL OR prev1 = 0 THEN 0.0
            ELSE CAST(COALESCE(revenue, 0) - prev1 AS DOUBLE) / CAST(prev1 AS DOUBLE)
       END AS revenue_mom_pct
FROM monthly"""

REVENUE_YOY_PCT_SQL = _DAILY + MONTHS_CTE + """
SELECT year_month,
       CASE WHEN prev12 IS NULL OR prev12 = 0 THEN 0.0
            ELSE CAST(COALESCE(revenue, 0) - prev12 AS DOUBLE) / CAST(prev12 AS DOUBLE)
       END AS revenue_yoy_pct
FROM monthly"""

PRODUCT_MEASURES_SQL = _PRODUCTS + """
SELECT category, CAST(sum(revenue) AS DOUBLE) AS product_revenue,
       CAST(sum(units_sold) AS BIGINT) AS product_units_sold,
       CAST(sum(unique_customers) AS BIGINT) AS unique_customers,
       CASE WHEN sum(unique_customers) = 0 THEN 0.0
            ELSE CAST(sum(revenue) AS DOUBLE) / sum(unique_customers) END
         AS revenue_per_unique_customer
FROM products GROUP BY category"""

TOP_N_PRODUCTS_REVENUE_SQL = _PRODUCTS + """,
names AS (SELECT product_name, sum(revenue) AS rev FROM products GROUP BY product_name),
ranked AS (SELECT rev, (SELECT count(*) FROM names n2 WHERE n2.rev > n1.rev) + 1 AS rk FROM names n1)
SELECT CAST(sum(rev) FILTER (WHERE rk <= 10) AS DOUBLE) AS top_n_products_revenue FROM ranked"""

CATEGORY_REVENUE_SHARE_SQL = _PRODUCTS + """,
c AS (SELECT category, sum(revenue) AS rev FROM products GROUP BY category)
SELECT category, CAST(rev AS DOUBLE) AS category_revenue,
       CASE WHEN (SELECT sum(rev) FROM c) = 0 THEN 0.0
            ELSE CAST(rev AS DOUBLE) / CAST((SELECT sum(rev) FROM c) AS DOUBLE) END
         AS category_revenue_share
FROM c"""

CATEGORY_RANK_BY_REVENUE_SQL = _PRODUCTS + """,
c AS (SELECT category, sum(revenue) AS rev FROM products GROUP BY category)
SELECT category, CAST(rev AS DOUBLE) AS category_revenue,
       CAST((SELECT count(*) FROM c c2 WHERE c2.rev > c.rev) + 1 AS INTEGER) AS category_rank
FROM c"""

REGION_REVENUE_RANK_SQL = _REGIONAL + """
SELECT region, CAST(gross_revenue AS DOUBLE) AS gross_revenue,
       CAST((SELECT count(*) FROM regional r2 WHERE r2.gross_revenue > r.gross_revenue) + 1
            AS INTEGER) AS region_revenue_rank
FROM regional r"""

REGION_REVENUE_SHARE_SQL = _REGIONAL + """
SELECT region, CAST(gross_revenue AS DOUBLE) AS gross_revenue,
       CASE WHEN (SELECT sum(gross_revenue) FROM regional) = 0 THEN 0.0
            ELSE CAST(gross_revenue AS DOUBLE) / CAST((SELECT sum(gross_revenue) FROM regional) AS DOUBLE)
       END AS region_revenue_share
FROM regional"""

AVG_TRANSACTION_VALUE_BY_REGION_SQL = _REGIONAL + """
SELECT CAST(sum(avg_transaction_value) AS DOUBLE) / count(avg_transaction_value)
         AS avg_transaction_value_by_region
FROM regional"""

REGIONS_ABOVE_GLOBAL_AVERAGE_SQL = _REGIONAL + """
SELECT CAST(count(*) FILTER (WHERE gross_revenue * (SELECT count(*) FROM regional)
                                   > (SELECT sum(gross_revenue) FROM regional)) AS BIGINT)
         AS regions_above_global_average
FROM regional"""

REGION_TIME_MEASURES_SQL = _DAILY + CALENDAR_CTE + """,
r AS (SELECT region, sale_date AS day, sum(gross_revenue) AS rev
      FROM daily WHERE sale_date IS NOT NULL GROUP BY region, sale_date),
shown AS (SELECT region, date FROM (SELECT DISTINCT region FROM r), calendar
          WHERE date BETWEEN DATE '2026-01-01' AND DATE '2026-05-31'),
measured AS (
  SELECT s.region, s.date,
         sum(rev) FILTER (WHERE day = date) AS revenue,
         sum(rev) FILTER (WHERE day BETWEEN date_trunc('month', date) AND date) AS mtd,
         sum(rev) FILTER (WHERE day BETWEEN date_trunc('year', date) AND date) AS ytd,
         sum(rev) FILTER (WHERE day BETWEEN date - 6 AND date) AS week,
         sum(rev) FILTER (WHERE day = CAST(date - INTERVAL 1 MONTH AS DATE)) AS month_before,
         sum(rev) FILTER (WHERE day = CAST(date - INTERVAL 1 YEAR AS DATE)) AS year_before
  FROM shown s JOIN r ON r.region = s.region GROUP BY s.region, s.date)
SELECT region, date, CAST(revenue AS DOUBLE), CAST(mtd AS DOUBLE), CAST(ytd AS DOUBLE), CAST(week AS DOUBLE),
       CAST(month_before AS DOUBLE),
       CASE WHEN COALESCE(month_before, 0) = 0 THEN 0.0
            ELSE CAST(COALESCE(revenue, 0) - month_before AS DOUBLE) / CAST(month_before AS DOUBLE) END,
       CAST(year_before AS DOUBLE),
       CASE WHEN COALESCE(year_before, 0) = 0 THEN 0.0
            ELSE CAST(COALESCE(revenue, 0) - year_before AS DOUBLE) / CAST(year_before AS DOUBLE) END
FROM measured"""

CATEGORY_MEASURES_FILTERED_SQL = _PRODUCTS + """,
c AS (SELECT category, sum(revenue) AS rev, CAST(sum(units_sold) AS BIGINT) AS units
      FROM products WHERE rank_in_category <= 10 GROUP BY category)
SELECT category, CAST(rev AS DOUBLE), units,
       CASE WHEN (SELECT sum(rev) FROM c) = 0 THEN 0.0 ELSE CAST(rev AS DOUBLE) / CAST((SELECT sum(rev) FROM c) AS DOUBLE) END,
       CAST(1 + (SELECT count(*) FROM c o WHERE o.rev > c.rev) AS INTEGER)
FROM c WHERE category IN ('Footwear', 'Garden', 'Office')"""
