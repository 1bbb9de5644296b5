"""Where jobs may write: the shared folder the cluster names for checkpoints."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session (``spark.checkpoint.dir``).

    Jobs write their tables and streaming state below it, never to a
    machine-local temporary folder, so that any executor can read them back.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return folder.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of the job ``name`` below the shared folder."""
    return f"{shared_folder(spark)}/martkit/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Readers made inside list their folders with one task per core.

    Spark starts a task for every folder, which takes longer than the listing where a table has
    one folder per day.
    """
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(key, None)
    spark.conf.set(key, str(max(1, spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)
