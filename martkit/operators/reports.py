"""The tables behind the dashboard visuals: tiles, trends, rankings and top-k lists.

Each report reads a gold mart in its exact form and returns a small table.
Every ordered report sorts on a key as its last tie-break, and top-k lists
carry their position as a column so that order survives any later shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.functions.columns import money_to_double, ratio
from martkit.operators.measures import ONLINE, revenue_mom_pct
from martkit.operators.marts import year_month


def sales_kpis(daily: DataFrame, fact: DataFrame) -> DataFrame:
    """One row of overview tiles, with the month-over-month change of the latest month."""
    tiles = daily.agg(
        F.sum("gross_revenue").alias("_rev"),
        F.sum("num_transactions").cast(T.LongType()).alias("total_transactions"),
        F.sum(F.when(F.col("channel") == ONLINE, F.col("gross_revenue"))).alias("_online"),
        F.max("sale_date").alias("_latest"))
    tiles = tiles.select(
        money_to_double("_rev").alias("total_revenue"), "total_transactions",
        ratio("_rev", "total_transactions").alias("avg_order_value"),
        ratio(F.coalesce("_online", F.lit(0)), "_rev").alias("online_revenue_share"),
        year_month("_latest").alias("latest_month"))
    mom = revenue_mom_pct(daily, fact).withColumnRenamed("year_month", "latest_month")
    return tiles.join(F.broadcast(mom), "latest_month", "left").select(
        "total_revenue", "total_transactions", "avg_order_value", "online_revenue_share",
        "latest_month", "revenue_mom_pct")


def sales_kpis_for_month(daily: DataFrame, month: str) -> DataFrame:
    """The overview tiles of one month ('yyyy-MM'), and its change on the month before."""
    first = F.to_date(F.lit(f"{month}-01"))
    inside, before = (F.trunc("sale_date", "month") == F.add_months(first, -k) for k in (0, 1))
    sums = daily.where(inside | before).agg(
        F.sum(F.when(inside, F.col("gross_revenue"))).alias("_rev"),
        F.sum(F.when(inside, F.col("num_transactions"))).cast(T.LongType()).alias("total_transactions"),
        F.sum(F.when(inside & (F.col("channel") == ONLINE), F.col("gross_revenue"))).alias("_online"),
        F.sum(F.when(before, F.col("gross_revenue"))).alias("_before"))
    return sums.select(
        F.lit(month).alias("year_month"), money_to_double("_rev").alias("total_revenue"), "total_transactions",
        ratio("_rev", "total_transactions").alias("avg_order_value"), ratio("_online", "_rev").alias("online_revenue_share"),
        ratio(F.coalesce("_rev", F.lit(0)) - F.col("_before"), "_before").alias("revenue_mom_pct"))


def daily_revenue_trend(daily: DataFrame, by_channel: bool = True) -> DataFrame:
    """Revenue and transactions per date (and channel), in date order."""
    keys = ["sale_date", "channel"] if by_channel else ["sale_date"]
    g = (daily.where(F.col("sale_date").isNotNull()).groupBy(*keys)
         .agg(F.sum("gross_revenue").alias("_rev"),
              F.sum("num_transactions").cast(T.LongType()).alias("transactions")))
    return g.select(*keys, money_to_double("_rev").alias("revenue"), "transactions").orderBy(*keys)


def revenue_by_channel(daily: DataFrame) -> DataFrame:
    g = daily.groupBy("channel").agg(F.sum("gross_revenue").alias("_rev"))
    total = F.sum("_rev").over(Window.partitionBy())
    return g.select("channel", money_to_double("_rev").alias("revenue"),
                    ratio("_rev", total).alias("revenue_share"))


def revenue_vs_margin(daily: DataFrame, date_from, date_to) -> DataFrame:
    """Revenue and margin fraction per date inside ``[date_from, date_to]``."""
    lo, hi = F.lit(date_from).cast("date"), F.lit(date_to).cast("date")
    g = (daily.where(F.col("sale_date").between(lo, hi)).groupBy("sale_date")
         .agg(F.sum("gross_revenue").alias("_rev"), F.sum("gross_margin").alias("_margin")))
    return g.select("sale_date", money_to_double("_rev").alias("revenue"),
                    ratio(F.coalesce("_margin", F.lit(0)), "_rev").alias("gross_margin_pct"))


def _top(df: DataFrame, n: int, order: list) -> DataFrame:
    """The first ``n`` rows in ``order`` with their position 1..n.

    ``orderBy().limit()`` plans as a per-partition top-k merged at the end, so
    no task ever holds more than ``n`` rows per partition; the positions are
    then numbered over those ``n`` rows only.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def top_regions(daily: DataFrame, n: int = 6) -> DataFrame:
    """The ``n`` regions with most revenue (ties by region text), with their position."""
    g = daily.groupBy("region").agg(F.sum("gross_revenue").alias("_rev"))
    return (_top(g, n, [F.col("_rev").desc(), F.col("region").asc()])
            .select("position", "region", money_to_double("_rev").alias("revenue")))


def product_kpis(products: DataFrame) -> DataFrame:
    g = products.agg(F.sum("revenue").alias("_rev"),
                     F.sum("units_sold").cast(T.LongType()).alias("product_units_sold"),
                     F.sum("unique_customers").cast(T.LongType()).alias("unique_customers"))
    return g.select(money_to_double("_rev").alias("product_revenue"), "product_units_sold",
                    "unique_customers",
                    ratio("_rev", "unique_customers").alias("revenue_per_unique_customer"))


def top_products(products: DataFrame, n: int = 10) -> DataFrame:
    """Exactly ``n`` products by revenue (ties by product id); same-named products stay apart."""
    return (_top(products, n, [F.col("revenue").desc(), F.col("product_id").asc()])
            .select("position", "product_id", "product_name",
                    money_to_double("revenue").alias("revenue")))


def top_product_names(products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` product names with most revenue (ties by name, NULL last); same-named products merge."""
    names = products.groupBy("product_name").agg(F.sum("revenue").alias("_rev"))
    return (_top(names, n, [F.col("_rev").desc(), F.col("product_name").asc_nulls_last()])
            .select("position", "product_name", money_to_double("_rev").alias("revenue")))


def category_summary(products: DataFrame) -> DataFrame:
    g = products.groupBy("category").agg(
        F.sum("revenue").alias("_rev"), F.sum("units_sold").cast(T.LongType()).alias("units_sold"))
    whole = Window.partitionBy()
    out = g.select("category", money_to_double("_rev").alias("revenue"), "units_sold",
                   ratio("_rev", F.sum("_rev").over(whole)).alias("revenue_share"),
                   F.rank().over(Window.orderBy(F.col("_rev").desc())).alias("category_rank"))
    return out.orderBy("category_rank", "category")


def category_hierarchy(products: DataFrame) -> DataFrame:
    """Revenue per (category, sub-category), per category and in total; ``level`` 0, 1, 2."""
    g = products.rollup("category", "sub_category").agg(
        F.sum("revenue").alias("_rev"), F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2)
    return g.select("category", "sub_category", level.cast(T.IntegerType()).alias("level"),
                    money_to_double("_rev").alias("revenue"))


def regional_kpis(regional: DataFrame) -> DataFrame:
    whole = Window.partitionBy()
    flagged = regional.withColumn(
        "_above", F.col("gross_revenue") * F.count(F.lit(1)).over(whole)
        > F.sum("gross_revenue").over(whole))
    g = flagged.agg(
        F.sum("gross_revenue").alias("_rev"),
        F.count(F.lit(1)).cast(T.LongType()).alias("region_count"),
        F.min_by("region", F.struct(-F.col("gross_revenue"), F.col("region"))).alias("top_region"),
        F.count_if("_above").cast(T.LongType()).alias("regions_above_average"),
        F.try_divide(F.sum("avg_transaction_value").cast(T.DoubleType()),
                     F.count("avg_transaction_value")).alias("avg_transaction_value"))
    return g.select(money_to_double("_rev").alias("total_revenue"), "region_count", "top_region",
                    "regions_above_average", "avg_transaction_value")


def region_leaderboard(regional: DataFrame) -> DataFrame:
    ranked = regional.withColumn(
        "region_revenue_rank", F.rank().over(Window.orderBy(F.col("gross_revenue").desc())))
    return ranked.select(
        "region", "region_revenue_rank", money_to_double("gross_revenue").alias("gross_revenue"),
        "num_transactions", "unique_customers",
        money_to_double("avg_transaction_value").alias("avg_transaction_value"),
    ).orderBy("region_revenue_rank", "region")


def channel_share_by_region(mix: DataFrame) -> DataFrame:
    total = F.sum("revenue").over(Window.partitionBy("region"))
    return mix.select("region", "channel", money_to_double("revenue").alias("revenue"),
                      ratio("revenue", total).alias("channel_share"))
