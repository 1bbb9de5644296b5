"""The daily run and its building blocks: land, validate, log, gate, silver, gold.

Tables live below a root folder as ``<root>/<layer>/<table>``:

* ``bronze/<source>/load_date=...``  -- each source as it landed, per load;
* ``silver/<table>``                 -- cleansed tables; the fact is
  partitioned by ``sale_date``;
* ``gold/<mart>``                    -- the six marts and the scorecard;
* ``quarantine/<table>``             -- rejected sales rows and order pages with reasons;
* ``audit/dq_check_log``             -- check results, partitioned by load.

Every write replaces what it covers, so rerunning a load leaves the same
tables.  Gold is built from the silver fact as written (read back once and
shared by all six marts), which also cuts the lineage of the long cleansing
plan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit import schemas
from martkit.operators import marts, quality, retail
from martkit.plans.model import SalesModel
from martkit.sources.files import (
    append_log,
    land_bronze,
    overwrite_table,
    replace_partitions,
    store_short_list,
    write_partitioned,
)
from martkit.sources.tables import RetailSources

SILVER_TABLES = ("store_sales", "online_sales", "product_catalog", "store_master", "sales_unified")
GOLD_MARTS = ("sales_performance_daily", "sales_performance_monthly", "product_trends",
              "category_trends_monthly", "regional_insights", "regional_channel_mix")
#: Revenue column of each mart, for the reconciliation of totals.
MART_REVENUE = {"sales_performance_daily": "gross_revenue",
                "sales_performance_monthly": "gross_revenue", "product_trends": "revenue",
                "category_trends_monthly": "revenue", "regional_insights": "gross_revenue",
                "regional_channel_mix": "revenue"}


def _path(root: str, layer: str, name: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{name}"


def one_row(spark: SparkSession, values: dict, schema: str) -> DataFrame:
    """A single-row table of already computed scalars."""
    return spark.createDataFrame([tuple(values.values())], schema)


# --------------------------------------------------------------------------- silver

def run_concurrently(tasks: dict[str, Callable[[], str]]) -> dict[str, str]:
    """Run independent Spark writes as concurrent jobs; the cluster's free slots take them."""
    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def stored_model(sources: RetailSources, root: str) -> SalesModel:
    """The model of one run with its order records, and the ids that come more than once, stored.

    These ids are few, and all other sales are then cleansed without being moved between tasks.
    The records are read several times, but their pages are parsed once.
    """
    model = SalesModel(sources)
    records = overwrite_table(model.api_records, _path(root, "silver", "_order_records"))
    model.api_records = sources.order_api_pages.sparkSession.read.schema(model.api_records.schema).parquet(records)
    ids = {"store": (sources.store_pos_lines, "transaction_id"),
           "online": (retail.order_ids(sources.web_orders, model.api_records), "order_id")}
    model.repeated_lines, model.repeated_orders = [
        store_short_list(retail.repeated_ids(rows, key), _path(root, "silver", f"_repeated_{name}_ids"))
        for name, (rows, key) in ids.items()]
    return model


def write_silver(model: SalesModel, root: str) -> dict[str, str]:
    """Write the five silver tables; the fact partitioned by ``sale_date``.

    The four cleansed tables are written concurrently, then the fact is built
    from them as stored, so the cleansing runs once and its lineage ends at
    the silver files.
    """
    spark = model.sources.store_pos_lines.sparkSession
    cleansed = {"store_sales": model.store_sales, "online_sales": model.online_sales,
                "product_catalog": model.catalog, "store_master": model.store_master}
    paths = run_concurrently({
        name: (lambda df=df, name=name: overwrite_table(df, _path(root, "silver", name)))
        for name, df in cleansed.items()})
    fact = retail.build_sales_unified(read_silver(spark, root, "store_sales"),
                                      read_silver(spark, root, "online_sales"),
                                      read_silver(spark, root, "store_master"))
    paths["sales_unified"] = write_partitioned(fact, _path(root, "silver", "sales_unified"),
                                               ["sale_date"])
    return paths


def read_silver(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(_path(root, "silver", name))


def read_fact(spark: SparkSession, root: str) -> DataFrame:
    """The stored fact with its columns in order (the partition column comes back last)."""
    return read_silver(spark, root, "sales_unified").select(*retail.FACT_COLUMNS)


def build_silver_tables(spark: SparkSession, sources: RetailSources, root: str) -> DataFrame:
    """Write the five silver tables and report each one's row count (read back)."""
    write_silver(stored_model(sources, root), root)
    parts = [read_silver(spark, root, t).agg(F.count(F.lit(1)).cast(T.LongType()).alias("rows"))
             .select(F.lit(t).alias("table_name"), "rows") for t in SILVER_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_quarantine(model: SalesModel, root: str) -> dict[str, str]:
    """Write the rejected sales rows and the unreadable order pages, each with its reasons."""
    rejected = {"rejected_sales": model.quarantine, "invalid_order_pages": model.invalid_pages}
    return run_concurrently({
        name: (lambda df=df, name=name: overwrite_table(df, _path(root, "quarantine", name)))
        for name, df in rejected.items()})


# --------------------------------------------------------------------------- gold

def write_gold(spark: SparkSession, root: str) -> dict[str, str]:
    """Build the six marts from the stored silver fact and catalog, enriched once."""
    fact = read_fact(spark, root)
    catalog = read_silver(spark, root, "product_catalog")
    enriched = retail.enrich_products(fact, catalog)
    repeated = store_short_list(retail.repeated_ids(fact, "sale_id"), _path(root, "gold", "_repeated_sale_ids"))
    if repeated is not None:
        enriched = marts.mark_single_sales(enriched, repeated)
    enriched_path = overwrite_table(enriched, _path(root, "gold", "_sales_enriched"))
    enriched = spark.read.parquet(enriched_path)
    builders = {
        "sales_performance_daily": marts.sales_performance_daily,
        "sales_performance_monthly": marts.sales_performance_monthly,
        "product_trends": lambda rows: marts.product_trends(rows, marts.unique_customers(rows, "product_id")),
        "category_trends_monthly": marts.category_trends_monthly,
        "regional_insights": lambda rows: marts.regional_insights(rows, marts.unique_customers(rows, "region")),
        "regional_channel_mix": marts.regional_channel_mix,
    }
    return run_concurrently({
        name: (lambda build=build, name=name: overwrite_table(build(enriched),
                                                              _path(root, "gold", name)))
        for name, build in builders.items()})


def gold_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows and total revenue of each written mart; whole cents are summed, so equal marts agree."""
    parts = [spark.read.parquet(_path(root, "gold", m))
             .agg(F.count(F.lit(1)).cast(T.LongType()).alias("rows"),
                  F.sum(F.col(MART_REVENUE[m]).cast(T.DecimalType(38, 2))).cast(T.DoubleType()).alias("total_revenue"))
             .select(F.lit(m).alias("table_name"), "rows", "total_revenue") for m in GOLD_MARTS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_gold_marts(spark: SparkSession, sources: RetailSources, root: str) -> DataFrame:
    """Write silver (the marts' input), then the six marts; report sizes and revenue totals."""
    write_silver(stored_model(sources, root), root)
    write_gold(spark, root)
    return gold_summary(spark, root)


# --------------------------------------------------------------------------- reconciliation

def _metrics(parts: dict[str, DataFrame]) -> DataFrame:
    """Fold single-value aggregates into one row without joining them."""
    rows = None
    for name, df in parts.items():
        part = df.select(F.lit(name).alias("metric"), F.col("value").cast(T.LongType()).alias("value"))
        rows = part if rows is None else rows.unionByName(part)
    return rows.agg(*[F.max(F.when(F.col("metric") == n, F.col("value"))).alias(n) for n in parts])


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("value"))


def reconcile_load_metrics(sources: RetailSources) -> DataFrame:
    """One reconciliation row over the whole input; quarantined = raw - clean."""
    model = SalesModel(sources)
    m = _metrics({
        "raw_store_rows": _count(sources.store_pos_lines),
        "web_rows": _count(sources.web_orders),
        "api_rows": _count(model.api_records),
        "invalid_pages": _count(model.invalid_pages),
        "clean_rows": _count(model.fact),
        "regions": model.fact.agg(F.count_distinct("region").alias("value")),
        "checks_run": _count(quality.validate_sources(sources.store_pos_lines, sources.web_orders,
                                                      sources.store_directory,
                                                      sources.product_master)),
    })
    online = F.col("web_rows") + F.col("api_rows")
    total = F.col("raw_store_rows") + online
    return m.select(
        F.lit(5).cast(T.IntegerType()).alias("sources"), "raw_store_rows",
        online.alias("raw_online_rows"), total.alias("raw_total_rows"), "invalid_pages",
        "clean_rows", (total - F.col("clean_rows")).alias("quarantined_rows"), "regions",
        "checks_run")


# --------------------------------------------------------------------------- the daily run

@dataclass(frozen=True)
class DailyRunResult:
    load_date: str
    gate: str
    failed_checks: int
    checks_run: int
    raw_store_rows: int
    raw_online_rows: int
    clean_rows: int | None
    quarantined_rows: int | None
    regions: int | None


DAILY_RUN_SCHEMA = ("load_date date, gate string, failed_checks bigint, checks_run bigint, "
                    "raw_store_rows bigint, raw_online_rows bigint, clean_rows bigint, "
                    "quarantined_rows bigint, regions bigint")


def log_results(spark: SparkSession, log_path: str, results: DataFrame,
                history: DataFrame | None = None) -> None:
    """Add check results to the log, replacing the load dates they cover.

    The first time, ``history`` (earlier runs) seeds the log in the same
    write: its rows for dates the results cover are replaced, the rest
    (NULL dates included) are kept as they are.
    """
    cols = schemas.DQ_CHECK_LOG.fieldNames()
    rows = results.select(*cols)
    if history is not None and not _log_exists(spark, log_path):
        covered = rows.select("load_date").distinct()
        rows = history.select(*cols).join(covered, "load_date", "left_anti").select(*cols) \
            .unionByName(rows)
    append_log(rows, log_path)


def publish_scorecards(spark: SparkSession, log_path: str, scorecard_path: str, results: DataFrame) -> DataFrame:
    """Log check results and bring the stored scorecards up to date; returns the scorecard table.

    Scorecards are computed again for the load dates that the results cover, and only those that
    differ from the stored ones are written.  All others stay, so a rerun writes nothing.
    """
    log_results(spark, log_path, results)
    log = spark.read.schema(schemas.DQ_CHECK_LOG).parquet(log_path)
    covered = results.select("load_date").distinct()
    fresh = quality.dq_scorecard(log.join(covered, "load_date", "left_semi").select(*log.columns))
    stored = spark.read.schema(fresh.schema).parquet(scorecard_path).select(*fresh.columns)
    stale = [r["load_date"] for r in fresh.subtract(stored).select("load_date").distinct().collect()]  # bounded by the calendar
    if stale:
        replace_partitions(fresh.where(F.col("load_date").isin(stale)), scorecard_path, ["load_date"])
    return spark.read.schema(fresh.schema).parquet(scorecard_path).select(*fresh.columns)


class QualityGateFailed(RuntimeError):
    """Raised by ``run_daily_load(..., raise_on_failure=True)`` when a check FAILED."""


def _log_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def run_daily_load(spark: SparkSession, sources: RetailSources, root: str, load_date,
                   history: DataFrame | None = None,
                   raise_on_failure: bool = False,
                   landed: RetailSources | None = None) -> DailyRunResult:
    """One load: land, validate, log, gate, then rebuild silver, gold and the scorecard.

    ``sources`` may hold later loads too; the run only sees rows that arrived
    on or before ``load_date``.  ``history`` seeds the check log the first time
    it is written.  A FAILED gate stops the run after logging, leaving silver
    and gold untouched.  ``landed`` holds the sources with the schema of their
    files, so that the checks see a column that is absent.
    """
    d = F.lit(load_date).cast(T.DateType())
    snapshot = sources.loads_until(load_date)
    this_load = sources.only_loads([load_date])

    # land the load's drop unchanged
    bronze = f"{root.rstrip('/')}/bronze"
    land_bronze(this_load.store_pos_lines, bronze, "store_pos_lines")
    land_bronze(this_load.web_orders, bronze, "web_orders")
    land_bronze(this_load.order_api_pages, bronze, "order_api_pages", fmt="parquet")

    # validate and log under the load date
    log_path = _path(root, "audit", "dq_check_log")
    checked = (landed or sources).only_loads([load_date])
    results = quality.validate_sources(checked.store_pos_lines, checked.web_orders,
                                       sources.store_directory, sources.product_master)
    log_results(spark, log_path, results, history)
    logged = (spark.read.schema(schemas.DQ_CHECK_LOG).parquet(log_path)
              .where(F.col("load_date") == d))
    gate = quality.quality_gate(logged).collect()
    failed = gate[0]["failed_checks"] if gate else 0
    verdict = quality.FAILED if failed > 0 else quality.PASSED
    checks_run = logged.count()

    model = SalesModel(snapshot)
    raw = _metrics({"store": _count(snapshot.store_pos_lines),
                    "web": _count(snapshot.web_orders),
                    "api": _count(model.api_records)}).collect()[0]
    raw_store, raw_online = raw["store"], raw["web"] + raw["api"]

    if verdict == quality.FAILED:
        if raise_on_failure:
            raise QualityGateFailed(f"{failed} quality checks FAILED for load {load_date}")
        return DailyRunResult(str(load_date), verdict, failed, checks_run, raw_store, raw_online,
                              None, None, None)

    model = stored_model(snapshot, root)
    write_silver(model, root)
    write_quarantine(model, root)
    write_gold(spark, root)
    replace_partitions(quality.dq_scorecard(logged), _path(root, "gold", "dq_scorecard"), ["load_date"])
    fact = read_fact(spark, root)
    out = fact.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("region").alias("r")).collect()[0]
    return DailyRunResult(str(load_date), verdict, failed, checks_run, raw_store, raw_online,
                          out["n"], raw_store + raw_online - out["n"], out["r"])


def daily_run_row(spark: SparkSession, result: DailyRunResult) -> DataFrame:
    values = dict(result.__dict__)
    values["load_date"] = dt.date.fromisoformat(values["load_date"])
    return one_row(spark, values, DAILY_RUN_SCHEMA)


def run_full_refresh(spark: SparkSession, sources: RetailSources, root: str,
                     history: DataFrame | None = None, landed: RetailSources | None = None) -> DataFrame:
    """Validate every load, log the results, rebuild silver, gold and the scorecard.

    The whole-history form of the daily run (no gate stop): what a backfill
    or a first deployment runs.  Returns the reconciliation row.  ``landed`` as for the daily run.
    """
    log_path, checked = _path(root, "audit", "dq_check_log"), landed or sources
    results = quality.validate_sources(checked.store_pos_lines, checked.web_orders,
                                       sources.store_directory, sources.product_master)
    log_results(spark, log_path, results, history)
    model = stored_model(sources, root)
    write_silver(model, root)
    write_quarantine(model, root)
    write_gold(spark, root)
    log = spark.read.schema(schemas.DQ_CHECK_LOG).parquet(log_path)
    write_partitioned(quality.dq_scorecard(log), _path(root, "gold", "dq_scorecard"), ["load_date"])
    fact = read_fact(spark, root)
    m = _metrics({
        "raw_store_rows": _count(sources.store_pos_lines),
        "web_rows": _count(sources.web_orders),
        "api_rows": _count(model.api_records),
        "invalid_pages": _count(model.invalid_pages),
        "clean_rows": _count(fact),
        "regions": fact.agg(F.count_distinct("region").alias("value")),
        "checks_run": _count(spark.read.schema(schemas.DQ_CHECK_LOG).parquet(log_path)
                             .join(results.select("load_date").distinct(), "load_date", "left_semi")),
    })
    online = F.col("web_rows") + F.col("api_rows")
    total = F.col("raw_store_rows") + online
    return m.select(
        F.lit(5).cast(T.IntegerType()).alias("sources"), "raw_store_rows",
        online.alias("raw_online_rows"), total.alias("raw_total_rows"), "invalid_pages",
        "clean_rows", (total - F.col("clean_rows")).alias("quarantined_rows"), "regions",
        "checks_run")
