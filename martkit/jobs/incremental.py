"""Jobs of the incremental path: upserting loads, resuming, and the maintained daily mart."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from martkit.plans.incremental import IncrementalFact, all_loads, apply_loads_in_turn
from martkit.session import run_folder
from martkit.sources.tables import RetailSources

#: Loads before this date are taken as committed when the resume example starts.
RESUME_FROM = dt.date(2025, 7, 1)
#: Loads upserted per Spark job (the result does not depend on it).
LOADS_PER_BATCH = 128
#: Batches between two snapshots of the fact.
COMPACT_EVERY = 2


def merge_sales_increment(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert every load in ascending order into the fact; the fact after the last load."""
    sources = RetailSources.from_folder(spark, folder)
    state = apply_loads_in_turn(spark, sources, run_folder(spark, "incremental"),
                                loads_per_batch=LOADS_PER_BATCH)
    return state.fact()


def resume_pending_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Start from a state where every load before 2025-07-01 is committed, stop, then resume."""
    sources = RetailSources.from_folder(spark, folder)
    root = run_folder(spark, "incremental")
    committed = [d for d in all_loads(sources) if d < RESUME_FROM]
    apply_loads_in_turn(spark, sources, root, committed, loads_per_batch=LOADS_PER_BATCH)
    IncrementalFact(spark, root).compact()
    # a first run that stops after one batch, then a second run that finishes
    IncrementalFact(spark, root).apply_pending(sources, LOADS_PER_BATCH, max_batches=1)
    state = IncrementalFact(spark, root)
    state.apply_pending(sources, LOADS_PER_BATCH, compact_every=COMPACT_EVERY)
    return state.fact()


def incremental_daily_mart_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the daily mart current load by load, rewriting only the sale dates touched."""
    sources = RetailSources.from_folder(spark, folder)
    state = apply_loads_in_turn(spark, sources, run_folder(spark, "incremental"),
                                loads_per_batch=LOADS_PER_BATCH, refresh_mart=True,
                                compact_every=COMPACT_EVERY)
    return state.mart()
