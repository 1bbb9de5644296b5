"""Jobs of the full run: silver and gold builds, reconciliation and the daily load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martkit.plans import pipeline
from martkit.session import run_folder
from martkit.sources.tables import RetailSources, read_check_log

#: The load date of the published daily-run example.
EXAMPLE_DAILY_LOAD = "2025-09-30"


def build_silver_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write the five silver tables; report their row counts."""
    return pipeline.build_silver_tables(spark, RetailSources.from_folder(spark, folder),
                                        run_folder(spark, "lake"))


def build_gold_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Write silver and the six marts; report their sizes and revenue totals."""
    return pipeline.build_gold_marts(spark, RetailSources.from_folder(spark, folder),
                                     run_folder(spark, "lake"))


def reconcile_load_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """One reconciliation row over the whole input."""
    return pipeline.reconcile_load_metrics(RetailSources.from_folder(spark, folder))


def run_daily_load(spark: SparkSession, folder: str) -> DataFrame:
    """The daily run for 2025-09-30; returns its reconciliation row."""
    result = pipeline.run_daily_load(spark, RetailSources.from_folder(spark, folder),
                                     run_folder(spark, "lake"), EXAMPLE_DAILY_LOAD,
                                     history=read_check_log(spark, folder), landed=RetailSources.as_landed(spark, folder))
    return pipeline.daily_run_row(spark, result)


def run_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and log every load, rebuild silver, gold and the scorecard; reconciliation row."""
    return pipeline.run_full_refresh(spark, RetailSources.from_folder(spark, folder),
                                     run_folder(spark, "lake"),
                                     history=read_check_log(spark, folder), landed=RetailSources.as_landed(spark, folder))
