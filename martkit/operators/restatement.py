"""Figures as they stood when the books of a month closed, beside the current ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.functions.columns import money_to_double, ratio


def versions(increments: DataFrame) -> DataFrame:
    """Every version that a key ever had, with the load that replaced it (``until``, NULL if none).

    ``increments`` holds one row per key and load.  A version counts from its own load on, up to
    the load before ``until``, so any earlier state of the fact is a filter on these rows.
    """
    later = Window.partitionBy("sale_id", "channel").orderBy("load_date")
    return increments.withColumn("until", F.lead("load_date").over(later))


def month_close_restatement(increments: DataFrame) -> DataFrame:
    """Revenue per month and channel at the month's close and now, and what changed in between.

    A month closes after the load dated the first day of the next one.  Every month is read at its
    own close in one pass over the versions.  Rows without a sale date never count.
    """
    close = F.add_months(F.trunc("sale_date", "month"), 1)
    at_close = (F.col("load_date") <= close) & (F.col("until").isNull() | (F.col("until") > close))
    now = F.col("until").isNull()
    counted = versions(increments).where(F.col("sale_date").isNotNull() & (at_close | now))
    g = counted.groupBy(F.date_format("sale_date", "yyyy-MM").alias("year_month"), "channel").agg(
        *[F.coalesce(F.sum(F.when(side, F.col("total_amount"))), F.lit(0)).alias(name) for name, side in (("_close", at_close), ("_now", now))])
    change = F.col("_now") - F.col("_close")
    return g.select("year_month", "channel", money_to_double("_close").alias("revenue_at_close"), money_to_double("_now").alias("revenue_now"),
                    money_to_double(change).alias("restated_revenue"), ratio(change, "_close").alias("restated_pct"))
