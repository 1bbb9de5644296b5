"""Declared schemas of the raw sources and the typed tables built from them."""

from __future__ import annotations

from pyspark.sql import types as T

#: Money is held exactly, as cents, until the last projection of a report.
MONEY = T.DecimalType(18, 2)
#: Discount percentages such as 0, 5 or 12.5.
PERCENT = T.DecimalType(5, 2)


def _text(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType(), True) for n in names]


#: Point-of-sale lines exactly as the tills write them: every value is text.
STORE_POS_TEXT_COLUMNS = (
    "transaction_id", "store_id", "product_id", "quantity", "unit_price",
    "discount_pct", "total_amount", "payment_method", "transaction_ts", "customer_id",
)
STORE_POS_TEXT = T.StructType(_text(*STORE_POS_TEXT_COLUMNS))
STORE_POS_LINES = T.StructType(STORE_POS_TEXT.fields + [T.StructField("load_date", T.DateType(), True)])

#: Web orders as landed: every value is text.
WEB_ORDERS_TEXT_COLUMNS = (
    "order_id", "product_id", "quantity", "unit_price", "shipping_region", "channel",
    "order_total", "order_ts", "customer_id", "is_returned",
)
WEB_ORDERS_TEXT = T.StructType(_text(*WEB_ORDERS_TEXT_COLUMNS))
WEB_ORDERS = T.StructType(WEB_ORDERS_TEXT.fields + [T.StructField("load_date", T.DateType(), True)])

ORDER_API_PAGES = T.StructType([
    T.StructField("page_id", T.LongType(), True),
    T.StructField("load_date", T.DateType(), True),
    T.StructField("fetched_at", T.TimestampType(), True),
    T.StructField("page_no", T.IntegerType(), True),
    T.StructField("body", T.StringType(), True),
])

PRODUCT_MASTER = T.StructType(_text(
    "product_id", "product_name", "category", "sub_category", "unit_cost", "unit_price",
    "supplier", "launch_date",
))

STORE_DIRECTORY = T.StructType(_text(
    "store_id", "store_name", "region", "country", "store_type", "opened_date",
))

DQ_CHECK_LOG = T.StructType([
    T.StructField("check_name", T.StringType(), True),
    T.StructField("dataset", T.StringType(), True),
    T.StructField("status", T.StringType(), True),
    T.StructField("records_checked", T.LongType(), True),
    T.StructField("records_failed", T.LongType(), True),
    T.StructField("failure_rate_pct", T.DoubleType(), True),
    T.StructField("details", T.StringType(), True),
    T.StructField("load_date", T.DateType(), True),
])

#: JSON layout of one order of an order-API page. Every leaf is read as text so that a
#: number, a quoted number or a boolean all survive parsing; typing happens
#: afterwards with the same rules as the flat sources.
ORDER_API_RECORD = T.StructType(_text(
    "order_id", "product_id", "quantity", "unit_price", "shipping_region", "channel",
    "order_total", "order_ts", "customer_id", "is_returned",
))

#: The conformed sales fact shared by both channels.
SALES_FACT_COLUMNS = (
    "sale_id", "store_id", "product_id", "quantity", "unit_price", "total_amount",
    "sale_date", "channel", "customer_id", "region",
)

#: Result row of one data-quality check.
CHECK_RESULT_COLUMNS = (
    "dataset", "check_name", "load_date", "status", "records_checked", "records_failed",
    "failure_rate_pct", "details",
)
