"""Plan properties of the batch queries: lazy construction and no Python on the hot path."""

import os

import pytest

from martkit.jobs import quality, sales
from tests.helpers import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "FlatMapCoGroupsInPandas", "AggregateInPandas", "WindowInPandas")
JOBS = [(n, getattr(m, n)) for m in (sales, quality) for n in sorted(vars(m))
        if callable(getattr(m, n)) and not n.startswith("_")
        and getattr(getattr(m, n), "__module__", "") == m.__name__
        and n not in {"append_check_log", "publish_scorecard_history"}]
#: Jobs that write tables before they return.
WRITERS = {"validate_sources", "quarantine_rejects", "flatten_order_pages"}
#: Jobs that check the schema of the two sales sources as landed; one job each reads it from the files.
SCHEMA_READERS = {"check_required_columns", "check_column_types", "check_not_null", "check_foreign_key",
                  "check_non_negative", "check_duplicate_keys", "find_orphans", "quality_gate"}


@pytest.mark.parametrize("name,job", JOBS, ids=lambda v: v if isinstance(v, str) else "")
def test_building_runs_no_job_and_plans_no_python(spark, name, job):
    folder = os.path.join(data_root(), "sf0.001")
    tracker = spark.sparkContext.statusTracker()
    group = f"build-{name}"
    spark.sparkContext.setJobGroup(group, "building only")
    try:
        df = job(spark, folder)
        assert name in WRITERS or len(tracker.getJobIdsForGroup(group)) <= (2 if name in SCHEMA_READERS else 0)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES), plan
