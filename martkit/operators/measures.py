"""Dashboard measures over the gold marts.

Conventions shared by every measure:

* a ratio is ``coalesce(a / b, 0)``: an undefined quotient is 0, and "%"
  measures are fractions (0.25 is 25%);
* ratios are recomputed from sums at the requested grain, never averaged;
* money is summed as exact decimals and reported as double at the end;
* time measures run over the contiguous calendar (``dim_date``) so that gaps
  in the sales never shift a window or a period;
* windows here run over aggregated rows (one per date, month, region or
  category), never over the fact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.functions.columns import money_to_double, ratio
from martkit.operators.marts import daily_revenue_exact, dim_date, year_month

ONLINE = "Online"


def _rank_desc(value: str) -> F.Column:
    """1 + number of rows with a strictly greater ``value``: ties share, gaps follow."""
    return F.rank().over(Window.orderBy(F.col(value).desc()))


# --------------------------------------------------------------------------- sales measures

def headline_measures(daily: DataFrame, by: Sequence[str] = ("region", "channel"),
                      where: F.Column | None = None) -> DataFrame:
    """Revenue, units, transactions, average order value and margin fraction per group.

    ``where`` filters the mart rows first (a date range, a region set ...);
    the ratios are then recomputed from the filtered sums.
    """
    if where is not None:
        daily = daily.where(where)
    g = daily.groupBy(*by).agg(
        F.sum("gross_revenue").alias("_rev"),
        F.sum("units_sold").cast(T.LongType()).alias("total_units_sold"),
        F.sum("num_transactions").cast(T.LongType()).alias("total_transactions"),
        F.sum("gross_margin").alias("_margin"))
    return g.select(
        *by, money_to_double("_rev").alias("total_revenue"), "total_units_sold",
        "total_transactions", ratio("_rev", "total_transactions").alias("avg_order_value"),
        ratio(F.coalesce(F.col("_margin"), F.lit(0)), "_rev").alias("gross_margin_pct"))


def online_revenue_share(daily: DataFrame, by: Sequence[str] = ("region",)) -> DataFrame:
    """Share of each group's revenue from the 'Online' channel, whatever channel filter applies."""
    g = daily.groupBy(*by).agg(
        F.sum(F.when(F.col("channel") == ONLINE, F.col("gross_revenue"))).alias("_online"),
        F.sum("gross_revenue").alias("_all"))
    return g.select(*by, ratio(F.coalesce("_online", F.lit(0)), "_all").alias("online_revenue_share"))


def _calendar_revenue(daily: DataFrame, fact: DataFrame) -> DataFrame:
    """R(d) on every calendar date of the fact's span (NULL on days without sales)."""
    cal = dim_date(fact)
    r = daily_revenue_exact(daily).withColumnRenamed("sale_date", "date")
    return F.broadcast(cal).join(r, "date", "left")


def revenue_mtd(daily: DataFrame, fact: DataFrame) -> DataFrame:
    """Revenue from the first of the month through each calendar date."""
    w = (Window.partitionBy(F.trunc("date", "month")).orderBy("date")
         .rowsBetween(Window.unboundedPreceding, 0))
    return _calendar_revenue(daily, fact).select(
        "date", money_to_double(F.sum("revenue").over(w)).alias("revenue_mtd"))


def revenue_ytd(daily: DataFrame, fact: DataFrame) -> DataFrame:
    """Revenue from 1 January through each calendar date."""
    w = (Window.partitionBy(F.year("date")).orderBy("date")
         .rowsBetween(Window.unboundedPreceding, 0))
    return _calendar_revenue(daily, fact).select(
        "date", money_to_double(F.sum("revenue").over(w)).alias("revenue_ytd"))


def rolling_7d_revenue(daily: DataFrame, fact: DataFrame, days: int = 7) -> DataFrame:
    """Revenue over the ``days`` calendar days ending on each date; gaps add nothing."""
    w = Window.orderBy(F.unix_date("date")).rangeBetween(-(days - 1), 0)
    return _calendar_revenue(daily, fact).select(
        "date", money_to_double(F.sum("revenue").over(w)).alias("rolling_7d_revenue"))


def monthly_revenue(daily: DataFrame, fact: DataFrame) -> DataFrame:
    """Every month of the calendar with its revenue (NULL without rows), in order.

    The month list is contiguous, so a shift of k rows is a shift of k
    calendar months.
    """
    months = dim_date(fact).select("year_month").distinct()
    rev = (daily.where(F.col("sale_date").isNotNull())
           .groupBy(year_month().alias("year_month"))
           .agg(F.sum("gross_revenue").alias("revenue")))
    return F.broadcast(months).join(rev, "year_month", "left")


def _shifted(daily: DataFrame, fact: DataFrame, months: int, name: str) -> DataFrame:
    w = Window.orderBy("year_month")
    m = monthly_revenue(daily, fact)
    return m.select("year_month", "revenue", F.lag("revenue", months).over(w).alias(name))


def revenue_prior_month(daily: DataFrame, fact: DataFrame) -> DataFrame:
    m = _shifted(daily, fact, 1, "revenue_prior_month")
    return m.select("year_month", money_to_double("revenue").alias("revenue"),
                    money_to_double("revenue_prior_month").alias("revenue_prior_month"))


def revenue_same_period_last_year(daily: DataFrame, fact: DataFrame) -> DataFrame:
    m = _shifted(daily, fact, 12, "revenue_same_period_last_year")
    return m.select("year_month", money_to_double("revenue").alias("revenue"),
                    money_to_double("revenue_same_period_last_year")
                    .alias("revenue_same_period_last_year"))


def _change(cur: str, prev: str) -> F.Column:
    """(cur - prev) / prev with a missing cur as 0; 0 when prev is missing or 0."""
    diff = F.coalesce(F.col(cur), F.lit(0)) - F.col(prev)
    return ratio(diff, prev)


def revenue_mom_pct(daily: DataFrame, fact: DataFrame) -> DataFrame:
    m = _shifted(daily, fact, 1, "_prev")
    return m.select("year_month", _change("revenue", "_prev").alias("revenue_mom_pct"))


def revenue_yoy_pct(daily: DataFrame, fact: DataFrame) -> DataFrame:
    m = _shifted(daily, fact, 12, "_prev")
    return m.select("year_month", _change("revenue", "_prev").alias("revenue_yoy_pct"))


def time_measures(daily: DataFrame, by: Sequence[str] = ("region",), date_from=None, date_to=None) -> DataFrame:
    """Every time measure for each group and calendar date: to date, rolling, and against earlier periods.

    ``daily`` is the exact daily mart.  The dates run from the first to the last sale of any group,
    days without sales included; ``date_from`` and ``date_to`` only choose the rows shown, so every
    measure looks back beyond them.  The same day of a shorter month is that month's last day.
    """
    by, dated = list(by), daily.where(F.col("sale_date").isNotNull())
    sold = dated.groupBy(*by, F.col("sale_date").alias("date")).agg(F.sum("gross_revenue").alias("revenue"))
    every = Window.partitionBy()
    groups = dated.groupBy(*by).agg(F.min("sale_date").alias("_lo"), F.max("sale_date").alias("_hi")).select(
        *by, F.min("_lo").over(every).alias("_lo"), F.max("_hi").over(every).alias("_hi"))
    days = groups.select(*by, F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 DAY"))).alias("date"))

    for months_back, name in ((0, "revenue"), (1, "revenue_prior_month"), (12, "revenue_same_period_last_year")):
        earlier = sold.select(*[F.col(c).alias(f"_{c}") for c in (*by, "date")], F.col("revenue").alias(name))
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in by] + [F.add_months("date", -months_back) == F.col("_date")]
        days = days.join(earlier, same, "left").drop(*[f"_{c}" for c in (*by, "date")])
    upto = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    week = Window.partitionBy(*by).orderBy(F.unix_date("date")).rangeBetween(-6, 0)
    out = days.select(
        *by, "date", money_to_double("revenue").alias("revenue"),
        money_to_double(F.sum("revenue").over(upto.partitionBy(*by, F.trunc("date", "month")))).alias("revenue_mtd"),
        money_to_double(F.sum("revenue").over(upto.partitionBy(*by, F.trunc("date", "year")))).alias("revenue_ytd"),
        money_to_double(F.sum("revenue").over(week)).alias("rolling_7d_revenue"),
        money_to_double("revenue_prior_month").alias("revenue_prior_month"),
        _change("revenue", "revenue_prior_month").alias("revenue_mom_pct"),
        money_to_double("revenue_same_period_last_year").alias("revenue_same_period_last_year"),
        _change("revenue", "revenue_same_period_last_year").alias("revenue_yoy_pct"))
    for bound, inside in ((date_from, F.col("date") >= F.lit(date_from).cast("date")), (date_to, F.col("date") <= F.lit(date_to).cast("date"))):
        out = out.where(inside) if bound is not None else out
    return out


# --------------------------------------------------------------------------- product measures

def _by_category(products: DataFrame) -> DataFrame:
    return products.groupBy("category").agg(
        F.sum("revenue").alias("_rev"),
        F.sum("units_sold").cast(T.LongType()).alias("_units"),
        F.sum("unique_customers").cast(T.LongType()).alias("_customers"))


def product_measures(products: DataFrame, where: F.Column | None = None) -> DataFrame:
    """Per category: revenue, units, summed unique customers and revenue per customer.

    ``where`` filters the product rows first (the product mart has no date or
    region, so only product attributes can be filtered).
    """
    if where is not None:
        products = products.where(where)
    g = _by_category(products)
    return g.select("category", money_to_double("_rev").alias("product_revenue"),
                    F.col("_units").alias("product_units_sold"),
                    F.col("_customers").alias("unique_customers"),
                    ratio("_rev", "_customers").alias("revenue_per_unique_customer"))


def top_n_products_revenue(products: DataFrame, n: int = 10) -> DataFrame:
    """Revenue of the ``n`` best-selling product names, every name tied at the cut included.

    A name's tie-sharing rank is at most ``n`` exactly when its revenue is at
    least the ``n``-th largest name revenue, so the cut is found with a top-k
    (no global window over all names) and applied as a filter.
    """
    names = products.groupBy("product_name").agg(F.sum("revenue").alias("_rev"))
    cut = names.orderBy(F.col("_rev").desc()).limit(n).agg(F.min("_rev").alias("_cut"))
    kept = names.join(F.broadcast(cut), F.col("_rev") >= F.col("_cut"), "left_semi")
    return kept.agg(money_to_double(F.sum("_rev")).alias("top_n_products_revenue"))


def category_revenue_share(products: DataFrame) -> DataFrame:
    g = products.groupBy("category").agg(F.sum("revenue").alias("_rev"))
    total = F.sum("_rev").over(Window.partitionBy())
    return g.select("category", money_to_double("_rev").alias("category_revenue"),
                    ratio("_rev", total).alias("category_revenue_share"))


def category_rank_by_revenue(products: DataFrame) -> DataFrame:
    g = products.groupBy("category").agg(F.sum("revenue").alias("_rev"))
    return g.select("category", money_to_double("_rev").alias("category_revenue"),
                    _rank_desc("_rev").alias("category_rank"))


def category_measures(products: DataFrame, where: F.Column | None = None, categories: Sequence[str] | None = None) -> DataFrame:
    """Revenue, units, share and rank per category under two kinds of filter.

    ``where`` filters the products before anything is computed.  ``categories`` chooses the rows
    shown: shares and ranks still count every category, so another choice never changes them.
    """
    g = (products if where is None else products.where(where)).groupBy("category").agg(
        F.sum("revenue").alias("_rev"), F.sum("units_sold").cast(T.LongType()).alias("product_units_sold"))
    out = g.select("category", money_to_double("_rev").alias("product_revenue"), "product_units_sold",
                   ratio("_rev", F.sum("_rev").over(Window.partitionBy())).alias("category_revenue_share"),
                   _rank_desc("_rev").alias("category_rank"))
    return out if categories is None else out.where(F.col("category").isin(*categories))


# --------------------------------------------------------------------------- regional measures

def region_revenue_rank(regional: DataFrame) -> DataFrame:
    return regional.select("region", money_to_double("gross_revenue").alias("gross_revenue"),
                           _rank_desc("gross_revenue").alias("region_revenue_rank"))


def region_revenue_share(regional: DataFrame) -> DataFrame:
    total = F.sum("gross_revenue").over(Window.partitionBy())
    return regional.select("region", money_to_double("gross_revenue").alias("gross_revenue"),
                           ratio("gross_revenue", total).alias("region_revenue_share"))


def avg_transaction_value_by_region(regional: DataFrame) -> DataFrame:
    """Unweighted mean of the regions' rounded average transaction values."""
    return regional.agg(
        F.try_divide(F.sum("avg_transaction_value").cast(T.DoubleType()),
                     F.count("avg_transaction_value")).alias("avg_transaction_value_by_region"))


def regions_above_global_average(regional: DataFrame) -> DataFrame:
    """Regions with revenue strictly above total revenue / region count.

    Compared as ``revenue x count > total`` on exact decimals, so a region equal
    to the average is never counted through a rounding error.
    """
    whole = Window.partitionBy()
    flagged = regional.select(
        (F.col("gross_revenue") * F.count(F.lit(1)).over(whole)
         > F.sum("gross_revenue").over(whole)).alias("_above"))
    return flagged.agg(F.count_if("_above").cast(T.LongType()).alias("regions_above_global_average"))


# --------------------------------------------------------------------------- quality measures

def dq_checks_passed_pct(scorecard: DataFrame) -> DataFrame:
    return scorecard.agg(ratio(F.sum("checks_passed"), F.sum("checks_run"))
                         .alias("checks_passed_pct"))


def dq_records_flagged(scorecard: DataFrame) -> DataFrame:
    return scorecard.agg(F.sum("total_records_flagged").cast(T.LongType())
                         .alias("dq_records_flagged"))


def dq_flagged_rate(scorecard: DataFrame) -> DataFrame:
    return scorecard.agg(ratio(F.sum("total_records_flagged"), F.sum("total_records_checked"))
                         .alias("dq_flagged_rate"))
