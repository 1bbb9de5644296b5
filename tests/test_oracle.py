"""Every query job against its reference SQL, on the smallest source tables and the odd rows."""

import os

import pytest

from martkit.jobs import incremental, pipeline, quality, sales
from martkit.operators import marts_sql, measures_sql, quality_sql, reports_sql, retail_sql
from martkit.plans import incremental_sql, pipeline_sql
from martkit.streaming import store_stream_sql
from tests.helpers import assert_matches_sql, data_root, duck

SQL_MODULES = (retail_sql, marts_sql, measures_sql, reports_sql, quality_sql, pipeline_sql,
               incremental_sql, store_stream_sql)
JOB_MODULES = (sales, quality, pipeline)
ORDERED = {"daily_revenue_trend", "category_summary", "region_leaderboard"}


def _sql(name):
    for m in SQL_MODULES:
        if hasattr(m, name.upper() + "_SQL"):
            return getattr(m, name.upper() + "_SQL")
    return None


def _jobs(modules):
    out = []
    for m in modules:
        for name in sorted(vars(m)):
            fn = getattr(m, name)
            if (callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == m.__name__
                    and _sql(name) is not None):
                out.append((name, fn))
    return out


@pytest.mark.parametrize("name,job", _jobs(JOB_MODULES), ids=lambda v: v if isinstance(v, str) else "")
def test_job_matches_reference_sql(spark, sf_tiny, con_tiny, name, job):
    assert_matches_sql(job(spark, sf_tiny), con_tiny, _sql(name), ordered=name in ORDERED)


@pytest.mark.parametrize("name,job", _jobs((sales, quality)), ids=lambda v: v if isinstance(v, str) else "")
def test_job_matches_reference_sql_on_odd_rows(spark, name, job):
    folder = os.path.join(data_root(), "odd")
    assert_matches_sql(job(spark, folder), duck(folder), _sql(name), ordered=name in ORDERED)


@pytest.mark.parametrize("name,job", _jobs((incremental,)), ids=lambda v: v if isinstance(v, str) else "")
def test_incremental_job_matches_reference_sql(spark, sf_tiny, con_tiny, name, job):
    assert_matches_sql(job(spark, sf_tiny), con_tiny, _sql(name))
