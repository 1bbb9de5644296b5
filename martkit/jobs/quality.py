"""Jobs of the quality step: checks per load, gate, log, scorecard and report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martkit import schemas
from martkit.operators import measures, quality
from martkit.plans.pipeline import publish_scorecards
from martkit.session import run_folder
from martkit.sources.files import append_log, read_load as read_one_load
from martkit.sources.tables import RetailSources, read_check_log

#: The load read by the example of a single-load read.
EXAMPLE_LOAD = "2025-06-15"


def _sources(spark: SparkSession, folder: str) -> RetailSources:
    return RetailSources.as_landed(spark, folder)


def check_required_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Required-columns check of both sales sources (schema only)."""
    s = _sources(spark, folder)
    return (quality.check_required_columns(s.store_pos_lines, "store_pos_lines",
                                           quality.STORE_REQUIRED)
            .unionByName(quality.check_required_columns(s.web_orders, "web_orders",
                                                        quality.WEB_REQUIRED)))


def check_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Type-conformance check of both sales sources (schema only)."""
    s = _sources(spark, folder)
    return (quality.check_column_types(s.store_pos_lines, "store_pos_lines",
                                       quality.STORE_EXPECTED_TYPES)
            .unionByName(quality.check_column_types(s.web_orders, "web_orders",
                                                    quality.WEB_EXPECTED_TYPES)))


def _one(spark: SparkSession, folder: str, which: str) -> DataFrame:
    s = _sources(spark, folder)
    return quality.run_one_check(s.store_pos_lines, s.web_orders, s.store_directory,
                                 s.product_master, which)


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Mandatory-fields check per load of both sales sources."""
    return _one(spark, folder, "not_null")


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """Store and product reference checks per load."""
    return _one(spark, folder, "foreign_keys")


def check_non_negative(spark: SparkSession, folder: str) -> DataFrame:
    """Negative or NaN quantity and amount check per load."""
    return _one(spark, folder, "non_negative")


def check_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Surplus rows per key, per load of both sales sources."""
    return _one(spark, folder, "duplicates")


def validate_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Log the standard eleven checks per load of both sales sources and return them."""
    results, log = _standard_checks(spark, folder), run_folder(spark, "validation-log")
    append_log(results, log)
    return spark.read.schema(results.schema).parquet(log).select(*results.columns)


def _standard_checks(spark: SparkSession, folder: str) -> DataFrame:
    s = _sources(spark, folder)
    return quality.validate_sources(s.store_pos_lines, s.web_orders, s.store_directory,
                                    s.product_master)


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Per load: FAILED checks and the verdict."""
    return quality.quality_gate(_standard_checks(spark, folder))


def append_check_log(spark: SparkSession, folder: str) -> DataFrame:
    """Store the existing check log as a keyed log, append this run's results, read it back.

    Two writes on purpose: the log exists before the run, and the second
    write must replace only the dates the run covers.
    """
    path = run_folder(spark, "dq_check_log")
    append_log(read_check_log(spark, folder), path)
    results = _standard_checks(spark, folder).select(*schemas.DQ_CHECK_LOG.fieldNames())
    append_log(results, path)
    return spark.read.schema(schemas.DQ_CHECK_LOG).parquet(path)


def dq_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Scorecard per load and dataset from the check log."""
    return quality.dq_scorecard(read_check_log(spark, folder))


def dq_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality tiles per load from the scorecard."""
    return quality.dq_report(quality.dq_scorecard(read_check_log(spark, folder)))


def find_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Point-of-sale lines whose store is unknown, unchanged."""
    s = _sources(spark, folder)
    return quality.find_orphans(s.store_pos_lines, "store_id", s.store_directory, "store_id")


def read_load(spark: SparkSession, folder: str) -> DataFrame:
    """The point-of-sale lines of the 2025-06-15 load."""
    return read_one_load(spark, f"{folder.rstrip('/')}/store_pos_lines.parquet", EXAMPLE_LOAD,
                         schema=schemas.STORE_POS_LINES)


def dq_checks_passed_pct(spark: SparkSession, folder: str) -> DataFrame:
    """The fraction of all logged checks that passed, over every load together."""
    return measures.dq_checks_passed_pct(quality.dq_scorecard(read_check_log(spark, folder)))


def publish_scorecard_history(spark: SparkSession, folder: str) -> DataFrame:
    """Store the scorecards of earlier runs, validate every load, and renew the scorecards that this changes."""
    root = run_folder(spark, "scorecards")
    history = read_check_log(spark, folder)
    append_log(history, f"{root}/log")
    append_log(quality.dq_scorecard(history), f"{root}/scorecards")
    return publish_scorecards(spark, f"{root}/log", f"{root}/scorecards", _standard_checks(spark, folder))
