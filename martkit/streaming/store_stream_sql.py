"""Reference SQL (DuckDB dialect) for the streaming silver table and daily totals.

The stream's final state is defined without reference to batches: among the
rows the store cleansing keeps, each transaction's survivor is the row of
its earliest load and, within that load, the first in the silver order.
"""

from martkit.operators.retail_sql import SILVER_CTES

_FIRST_LOAD = SILVER_CTES.replace(
    """PARTITION BY transaction_id ORDER BY
           transaction_ts ASC NULLS LAST""",
    """PARTITION BY transaction_id ORDER BY load_date ASC NULLS LAST,
           transaction_ts ASC NULLS LAST""")

STREAM_STORE_SALES_SILVER_SQL = _FIRST_LOAD + """
SELECT transaction_id, store_id, product_id, quantity, unit_price, discount_pct, total_amount,
       payment_method, transaction_ts, customer_id, sale_date, channel, load_date
FROM store_sales"""

STREAM_STORE_DAILY_TOTALS_SQL = _FIRST_LOAD + """
SELECT sale_date, store_id, CAST(sum(total_amount) AS DOUBLE) AS revenue,
       CAST(count(*) AS BIGINT) AS lines
FROM store_sales GROUP BY sale_date, store_id"""
