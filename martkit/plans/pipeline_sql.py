"""Reference SQL (DuckDB dialect) for the silver/gold builds, reconciliation and daily run."""

from martkit.operators.marts_sql import DAILY_CTE, MIX_CTE, PRODUCTS_CTE, REGIONAL_CTE
from martkit.operators.quality_sql import VALIDATE_SOURCES_SQL
from martkit.operators.retail_sql import SILVER_CTES

BUILD_SILVER_TABLES_SQL = SILVER_CTES + """
SELECT 'store_sales' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM store_sales
UNION ALL SELECT 'online_sales', count(*) FROM online_sales
UNION ALL SELECT 'product_catalog', count(*) FROM catalog
UNION ALL SELECT 'store_master', count(*) FROM store_master
UNION ALL SELECT 'sales_unified', count(*) FROM fact"""

BUILD_GOLD_MARTS_SQL = SILVER_CTES + DAILY_CTE + PRODUCTS_CTE + REGIONAL_CTE + MIX_CTE + """,
monthly AS (SELECT strftime(sale_date, '%Y-%m') AS ym, region, channel,
                   sum(total_amount) AS rev FROM enriched GROUP BY 1, 2, 3),
cat_monthly AS (SELECT strftime(sale_date, '%Y-%m') AS ym, category, sum(total_amount) AS rev
                FROM enriched GROUP BY 1, 2)
SELECT 'sales_performance_daily' AS table_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(sum(gross_revenue) AS DOUBLE) AS total_revenue FROM daily
UNION ALL SELECT 'sales_performance_monthly', count(*), CAST(sum(rev) AS DOUBLE) FROM monthly
UNION ALL SELECT 'product_trends', count(*), CAST(sum(revenue) AS DOUBLE) FROM products
UNION ALL SELECT 'category_trends_monthly', count(*), CAST(sum(rev) AS DOUBLE) FROM cat_monthly
UNION ALL SELECT 'regional_insights', count(*), CAST(sum(gross_revenue) AS DOUBLE) FROM regional
UNION ALL SELECT 'regional_channel_mix', count(*), CAST(sum(revenue) AS DOUBLE) FROM mix"""

RECONCILE_LOAD_METRICS_SQL = SILVER_CTES + """,
checks AS (""" + VALIDATE_SOURCES_SQL + """)
SELECT 5 AS sources,
       (SELECT count(*) FROM store_pos_lines) AS raw_store_rows,
       (SELECT count(*) FROM web_orders) + (SELECT count(*) FROM api_records) AS raw_online_rows,
       (SELECT count(*) FROM store_pos_lines) + (SELECT count(*) FROM web_orders)
         + (SELECT count(*) FROM api_records) AS raw_total_rows,
       (SELECT count(*) FROM order_api_pages) - (SELECT count(*) FROM api_pages) AS invalid_pages,
       (SELECT count(*) FROM fact) AS clean_rows,
       (SELECT count(*) FROM store_pos_lines) + (SELECT count(*) FROM web_orders)
         + (SELECT count(*) FROM api_records) - (SELECT count(*) FROM fact) AS quarantined_rows,
       (SELECT count(DISTINCT region) FROM fact) AS regions,
       (SELECT count(*) FROM checks) AS checks_run"""


#: The raw sales tables as they stood after the 2025-09-30 load.
_SNAPSHOT = """WITH
store_pos_lines AS (SELECT * FROM main.store_pos_lines WHERE load_date <= DATE '2025-09-30'),
web_orders AS (SELECT * FROM main.web_orders WHERE load_date <= DATE '2025-09-30'),
order_api_pages AS (SELECT * FROM main.order_api_pages WHERE load_date <= DATE '2025-09-30'),
"""

RUN_DAILY_LOAD_SQL = _SNAPSHOT + SILVER_CTES[len("WITH "):] + """,
checks AS (""" + VALIDATE_SOURCES_SQL + """),
gate AS (SELECT count(*) AS checks_run, count(*) FILTER (WHERE status = 'FAILED') AS failed
         FROM checks WHERE load_date = DATE '2025-09-30'),
raw AS (SELECT (SELECT count(*) FROM store_pos_lines) AS store_rows,
               (SELECT count(*) FROM web_orders) + (SELECT count(*) FROM api_records) AS online_rows)
SELECT DATE '2025-09-30' AS load_date,
       CASE WHEN failed > 0 THEN 'FAILED' ELSE 'PASSED' END AS gate,
       CAST(failed AS BIGINT) AS failed_checks, CAST(checks_run AS BIGINT) AS checks_run,
       CAST(store_rows AS BIGINT) AS raw_store_rows, CAST(online_rows AS BIGINT) AS raw_online_rows,
       CASE WHEN failed = 0 THEN (SELECT count(*) FROM fact) END AS clean_rows,
       CASE WHEN failed = 0 THEN store_rows + online_rows - (SELECT count(*) FROM fact) END
         AS quarantined_rows,
       CASE WHEN failed = 0 THEN (SELECT count(DISTINCT region) FROM fact) END AS regions
FROM gate, raw"""

#: The full refresh reconciles exactly like the reconciliation of a whole run.
RUN_FULL_REFRESH_SQL = RECONCILE_LOAD_METRICS_SQL
