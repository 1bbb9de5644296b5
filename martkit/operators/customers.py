"""What customers do over time, across both sales channels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.functions.columns import is_blank, money_to_double, ratio

#: The id under which sales without a customer account are booked.
GUEST = "CUST-000000000"


def cohort_retention(fact: DataFrame) -> DataFrame:
    """For customers first seen in a month: how many buy in each later month, and for how much.

    Sales without a date or a known customer don't count.  Sales are first summed per customer and
    month, so that what follows sees at most one row for each, whatever the number of sales.
    """
    known = fact.where(F.col("sale_date").isNotNull() & ~is_blank("customer_id") & (F.col("customer_id") != GUEST))
    months = known.groupBy("customer_id", F.trunc("sale_date", "month").alias("month")).agg(F.sum("total_amount").alias("amount"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    since = F.months_between("month", "cohort").cast(T.IntegerType())
    active = (months.withColumn("cohort", first).groupBy("cohort", since.alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("amount").alias("amount")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort"))
    return active.withColumn("cohort_size", size).select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"), "months_since", "cohort_size", "active_customers",
        ratio("active_customers", "cohort_size").alias("retention"), money_to_double("amount").alias("revenue"))


def category_returns_monthly(online_sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Returned online orders per month and category, and revenue with and without them."""
    returned = F.coalesce(F.col("is_returned") == 1, F.lit(False))
    g = (online_sales.join(catalog.select("product_id", "category"), "product_id", "left")
         .groupBy(F.date_format("sale_date", "yyyy-MM").alias("year_month"), "category")
         .agg(F.count(F.lit(1)).alias("orders"), F.count_if(returned).alias("returned_orders"), F.sum("order_total").alias("_rev"),
              F.sum(F.when(returned, F.lit(0)).otherwise(F.col("order_total"))).alias("_net")))
    return g.select("year_month", "category", "orders", "returned_orders", ratio("returned_orders", "orders").alias("return_rate"),
                    money_to_double("_rev").alias("revenue"), money_to_double("_net").alias("net_revenue"))
