"""Jobs of the wholesale order lines: their checks, and their way into the sales fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martkit.operators import sales_feed
from martkit.operators.retail import repeated_ids
from martkit.session import run_folder
from martkit.sources.files import append_log, overwrite_table, read_table, store_short_list


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _checks(spark: SparkSession, folder: str) -> DataFrame:
    return sales_feed.check_order_lines(*(_table(spark, folder, name) for name in ("lineitem", "orders", "part", "supplier")))


def validate_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The quality checks of order lines, which have their own columns, parents and composite key."""
    return _checks(spark, folder).drop("load_date").select(
        "dataset", "check_name", "status", "records_checked", "records_failed", "failure_rate_pct", "details")


def onboard_wholesale_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Check the order lines, log the results, store rejected lines and add the others to the sales fact."""
    root = run_folder(spark, "wholesale")
    append_log(_checks(spark, folder), f"{root}/audit/dq_check_log")
    rows = sales_feed.wholesale_rows(*(_table(spark, folder, name) for name in ("lineitem", "orders", "customer", "nation", "region")))
    rows = spark.read.schema(rows.schema).parquet(overwrite_table(rows, f"{root}/bronze/wholesale_lines"))  # joined once
    parts = _table(spark, folder, "part")
    sales_feed.reject(sales_feed.WHOLESALE, rows, parts, "p_partkey").write.parquet(f"{root}/quarantine/rejected_sales")
    repeated = store_short_list(repeated_ids(rows, "sale_id"), f"{root}/silver/_repeated_wholesale_ids")
    accepted = sales_feed.accept(sales_feed.WHOLESALE, rows, parts, "p_partkey", repeated)
    accepted.write.partitionBy("channel").parquet(f"{root}/silver/sales_unified")  # one channel: no rows to bring together
    return read_table(spark, root, "silver", "sales_unified", schema=accepted.schema).select(*accepted.columns)
