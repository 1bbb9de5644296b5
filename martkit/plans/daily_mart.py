"""The stored daily mart: reading it, replacing dates, and repairing groups that are wrong.

The mart is partitioned by ``sale_date``.  A date whose last group goes is overwritten with one
marker row without transactions, which readers leave out, because a dynamic overwrite replaces
only the partitions that it writes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.marts import DAILY_COLUMNS
from martkit.sources.files import replace_partitions

GROUP = ("sale_date", "region", "channel")
VALUES = tuple(c for c in DAILY_COLUMNS if c not in GROUP)
DAILY_MART_SCHEMA = ("sale_date date, region string, channel string, num_transactions bigint, units_sold bigint, "
                     "gross_revenue double, total_cost double, gross_margin double, avg_order_value double")


def read_daily_mart(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DAILY_MART_SCHEMA).parquet(path).where("num_transactions > 0").select(*DAILY_COLUMNS)


def replace_mart_dates(mart: DataFrame, path: str, dates: Iterable[dt.date | None]) -> None:
    """Make ``mart`` the stored rows of ``dates``, of which some may have none left."""
    marker = mart.sparkSession.createDataFrame([(d, 0) for d in dates], "sale_date date, num_transactions long")
    replace_partitions(mart.unionByName(marker, allowMissingColumns=True), path, ["sale_date"])


def _exact(name: str) -> Column:
    """A value as it is compared: money to the cent, counts as they are."""
    return F.col(name) if name in ("num_transactions", "units_sold") else F.col(name).cast("decimal(38,2)")


def compare_daily_marts(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Groups in which two daily marts differ: the key, ``finding`` and both sets of values.

    ``finding`` is 'missing' (not stored), 'surplus' (not expected) or 'different'.  Both sides
    are grouped together, which takes one shuffle and treats a NULL date as one date.
    """
    values = F.struct(*VALUES)
    compared = F.struct(*[_exact(v).alias(v) for v in VALUES])
    both = (stored.select(*GROUP, values.alias("stored"), compared.alias("_stored"))
            .unionByName(expected.select(*GROUP, values.alias("expected"), compared.alias("_expected")), allowMissingColumns=True))
    pairs = both.groupBy(*GROUP).agg(*[F.max(c).alias(c) for c in ("stored", "expected", "_stored", "_expected")])
    finding = (F.when(F.col("stored").isNull(), "missing").when(F.col("expected").isNull(), "surplus")
               .when(~F.col("_stored").eqNullSafe(F.col("_expected")), "different"))
    return pairs.withColumn("finding", finding).where("finding IS NOT NULL").select(*GROUP, "finding", "stored", "expected")


def repair_daily_mart(spark: SparkSession, path: str, expected: DataFrame, report: str) -> DataFrame:
    """Bring the mart stored at ``path`` in line with ``expected``; returns the groups that were wrong.

    The findings are written to ``report`` first, a new folder.  Only dates with a wrong group are
    written again, from their right stored groups and the expected form of the wrong ones.  A run
    that stops in between leaves whole dates, old or new, and a second run finds the rest.
    """
    compare_daily_marts(read_daily_mart(spark, path), expected).write.parquet(f"{report}/findings")
    findings = spark.read.parquet(f"{report}/findings")
    dates = [r["sale_date"] for r in findings.select("sale_date").distinct().collect()]  # bounded by the calendar
    if dates:
        wrong = findings.select(*[F.col(c).alias(f"_{c}") for c in GROUP])
        affected = F.broadcast(spark.createDataFrame([(d,) for d in dates], "_date date"))
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in GROUP]
        right = (read_daily_mart(spark, path).join(affected, F.col("sale_date").eqNullSafe(F.col("_date")), "left_semi")
                 .join(wrong, same, "left_anti"))
        mended = right.unionByName(findings.where("expected IS NOT NULL").select(*GROUP, "expected.*"))
        mended.write.parquet(f"{report}/mended")  # the mart is not read while it is written
        replace_mart_dates(spark.read.schema(DAILY_MART_SCHEMA).parquet(f"{report}/mended"), path, dates)
    return findings.select(*GROUP, "finding", F.col("stored.gross_revenue").alias("stored_revenue"),
                           F.col("expected.gross_revenue").alias("expected_revenue"))
