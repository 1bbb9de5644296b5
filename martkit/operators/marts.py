"""Gold marts, dimensions and the explicit window operators.

Every mart has an ``*_exact`` form that keeps money as exact decimals (used
by the measures and reports, so sums of sums never drift) and a reported form
that casts money to double in its last projection.

Counting transactions: the fact's key is ``(sale_id, channel)``, so inside a
group that fixes the channel, distinct ``sale_id`` equals the row count.  The
daily, monthly and channel-mix marts therefore count rows and need a single
shuffle of partial aggregates; the product and regional marts, which mix
channels, use an exact distinct count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.functions.columns import money_to_double, rounded_cents_quotient

DAILY_COLUMNS = ("sale_date", "region", "channel", "num_transactions", "units_sold",
                 "gross_revenue", "total_cost", "gross_margin", "avg_order_value")


def _money(cols: Sequence[str]) -> dict[str, Column]:
    return {c: money_to_double(c) for c in cols}


def year_month(date_col: str | Column = "sale_date") -> Column:
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.date_format(c, "yyyy-MM")


def unique_customers(enriched: DataFrame, by: str) -> DataFrame:
    """Distinct customers per ``by``; only these two columns are moved between tasks."""
    return enriched.groupBy(F.col(by).alias("_by")).agg(F.count_distinct("customer_id").alias("unique_customers"))


def mark_single_sales(enriched: DataFrame, repeated: DataFrame) -> DataFrame:
    """Add ``sale_once``: whether a row's sale id is not among the ``repeated`` ones, those of several rows."""
    marked = enriched.join(repeated.withColumn("_again", F.lit(True)), "sale_id", "left")
    return marked.select(*enriched.columns, F.col("_again").isNull().alias("sale_once"))


def _distinct_sales(enriched: DataFrame) -> Column:
    """Distinct sale ids of a group; ids marked as those of one row are counted without being compared."""
    if "sale_once" not in enriched.columns:
        return F.count_distinct("sale_id")
    once, sale = F.col("sale_once"), F.col("sale_id")
    return F.count(F.when(once, sale)) + F.count_distinct(F.when(~once, sale))


def _with_customers(enriched: DataFrame, by: Sequence[str], key: str, totals: Sequence[Column], customers: DataFrame | None) -> DataFrame:
    """``totals`` per group and its unique customers, from ``customers`` where those of each ``key`` are given."""
    if customers is None:
        return enriched.groupBy(*by).agg(*totals, F.count_distinct("customer_id").alias("unique_customers"))
    grouped = enriched.groupBy(*by).agg(*totals)
    return grouped.join(customers, F.col(key).eqNullSafe(F.col("_by")), "left").drop("_by")


# --------------------------------------------------------------------------- G1..G6

def sales_performance_daily_exact(enriched: DataFrame) -> DataFrame:
    """By sale date, region and channel, money as exact decimals."""
    q, cost = F.col("quantity"), F.col("unit_cost")
    line_cost = F.when(q.isNotNull() & cost.isNotNull(), q.cast(T.DecimalType(10, 0)) * cost)
    g = (enriched.groupBy("sale_date", "region", "channel")
         .agg(F.count(F.lit(1)).alias("num_transactions"),
              F.sum(q).cast(T.LongType()).alias("units_sold"),
              F.sum("total_amount").alias("gross_revenue"),
              F.sum(line_cost).alias("total_cost")))
    return g.select(
        "sale_date", "region", "channel", "num_transactions", "units_sold", "gross_revenue",
        "total_cost",
        F.round(F.col("gross_revenue") - F.col("total_cost"), 2).alias("gross_margin"),
        rounded_cents_quotient("gross_revenue", "num_transactions").alias("avg_order_value"))


def sales_performance_daily(enriched: DataFrame) -> DataFrame:
    """Daily mart: transactions, units, revenue, cost, margin and average order value."""
    return sales_performance_daily_exact(enriched).withColumns(
        _money(["gross_revenue", "total_cost", "gross_margin", "avg_order_value"]))


def sales_performance_monthly_exact(enriched: DataFrame) -> DataFrame:
    return (enriched.groupBy(year_month().alias("year_month"), "region", "channel")
            .agg(F.count(F.lit(1)).alias("num_transactions"),
                 F.sum("quantity").cast(T.LongType()).alias("units_sold"),
                 F.sum("total_amount").alias("gross_revenue")))


def sales_performance_monthly(enriched: DataFrame) -> DataFrame:
    """Monthly mart by month, region and channel."""
    return sales_performance_monthly_exact(enriched).withColumns(_money(["gross_revenue"]))


def rank_within_group(df: DataFrame, by: Sequence[str], value: str, tiebreak: Sequence[str],
                      name: str) -> DataFrame:
    """Unique ranks 1..n per group by descending ``value``, ties broken by ``tiebreak``."""
    w = Window.partitionBy(*by).orderBy(F.col(value).desc(), *[F.col(c).asc() for c in tiebreak])
    return df.withColumn(name, F.row_number().over(w))


def rank_overall(df: DataFrame, value: str, tiebreak: Sequence[str], name: str) -> DataFrame:
    """Unique ranks over the whole (already aggregated, small) input."""
    w = Window.orderBy(F.col(value).desc(), *[F.col(c).asc() for c in tiebreak])
    return df.withColumn(name, F.row_number().over(w))


def product_trends_exact(enriched: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """``customers`` may give the ``unique_customers`` by ``product_id``: on a stored fact that moves less."""
    g = _with_customers(enriched, ("category", "sub_category", "product_id", "product_name"), "product_id",
                        (F.sum("quantity").cast(T.LongType()).alias("units_sold"),
                         F.sum("total_amount").alias("revenue"),
                         _distinct_sales(enriched).alias("num_orders")), customers)
    return rank_within_group(g, ["category"], "revenue", ["product_id"], "rank_in_category")


def product_trends(enriched: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """Product mart with a unique revenue rank inside each category."""
    return product_trends_exact(enriched, customers).withColumns(_money(["revenue"]))


def category_trends_monthly_exact(enriched: DataFrame) -> DataFrame:
    return (enriched.groupBy(year_month().alias("year_month"), "category")
            .agg(F.sum("quantity").cast(T.LongType()).alias("units_sold"),
                 F.sum("total_amount").alias("revenue")))


def category_trends_monthly(enriched: DataFrame) -> DataFrame:
    """Units and revenue per month and category."""
    return category_trends_monthly_exact(enriched).withColumns(_money(["revenue"]))


def regional_insights_exact(enriched: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """``customers`` as for the products, by ``region``."""
    g = _with_customers(enriched, ("region",), "region",
                        (_distinct_sales(enriched).alias("num_transactions"),
                         F.sum("quantity").cast(T.LongType()).alias("units_sold"),
                         F.sum("total_amount").alias("gross_revenue"),
                         F.count(F.lit(1)).alias("_rows")), customers)
    g = g.select("region", "num_transactions", "unique_customers", "units_sold", "gross_revenue",
                 rounded_cents_quotient("gross_revenue", "_rows").alias("avg_transaction_value"))
    return rank_overall(g, "gross_revenue", ["region"], "revenue_rank")


def regional_insights(enriched: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """Regional mart with mean transaction value and a unique revenue rank."""
    return regional_insights_exact(enriched, customers).withColumns(
        _money(["gross_revenue", "avg_transaction_value"]))


def regional_channel_mix_exact(enriched: DataFrame) -> DataFrame:
    return (enriched.groupBy("region", "channel")
            .agg(F.sum("total_amount").alias("revenue"),
                 F.count(F.lit(1)).alias("num_transactions")))


def regional_channel_mix(enriched: DataFrame) -> DataFrame:
    """Revenue and transactions per region and channel."""
    return regional_channel_mix_exact(enriched).withColumns(_money(["revenue"]))


# --------------------------------------------------------------------------- dimensions

def dim_date(fact: DataFrame, date_col: str = "sale_date") -> DataFrame:
    """Every calendar date from the first to the last non-NULL fact date."""
    bounds = fact.agg(F.min(date_col).alias("_lo"), F.max(date_col).alias("_hi"))
    days = bounds.where(F.col("_lo").isNotNull()).select(
        F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 DAY"))).alias("date"))
    return days.select("date", F.year("date").alias("year"), F.month("date").alias("month"),
                       year_month("date").alias("year_month"))


def dim_region(regional: DataFrame) -> DataFrame:
    """The region dimension is the regional mart itself, one row per region."""
    return regional


def dim_channel(fact: DataFrame) -> DataFrame:
    return fact.select("channel").distinct()


# --------------------------------------------------------------------------- W3

def daily_revenue_exact(daily: DataFrame) -> DataFrame:
    """R(d): revenue per non-NULL date with sales, summed over regions and channels."""
    return (daily.where(F.col("sale_date").isNotNull()).groupBy("sale_date")
            .agg(F.sum("gross_revenue").alias("revenue")))


def rolling_mean_rows(daily_exact: DataFrame, n: int = 7) -> DataFrame:
    """Daily revenue and its mean over the last ``n`` days that had sales (rows, not days).

    The window runs over one row per date, so its single partition is bounded
    by the length of the calendar, not by the data.
    """
    r = daily_revenue_exact(daily_exact)
    w = Window.orderBy("sale_date").rowsBetween(-(n - 1), 0)
    return r.select(
        "sale_date", money_to_double("revenue").alias("revenue"),
        (F.sum("revenue").over(w).cast(T.DoubleType())
         / F.count(F.lit(1)).over(w)).alias(f"rolling_mean_{n}"))
