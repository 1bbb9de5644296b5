"""Approximate distinct counts checked against the exact counts of the marts."""

import os

from martkit.jobs import sales
from tests.helpers import data_root


def test_regional_estimates_within_five_percent(spark):
    folder = os.path.join(data_root(), "sf0.01")
    approx = sales.approx_regional_unique_customers(spark, folder)
    exact = sales.regional_insights(spark, folder).select("region", "unique_customers")
    rows = approx.join(exact, "region").collect()
    assert len(rows) == exact.count()
    for r in rows:
        e, a = r["unique_customers"], r["approx_unique_customers"]
        assert abs(a - e) <= (1 if e < 20 else 0.05 * e)


def test_product_estimates_within_bound(spark):
    folder = os.path.join(data_root(), "sf0.01")
    approx = sales.approx_product_unique_customers(spark, folder)
    exact = sales.product_trends(spark, folder).select("product_id", "unique_customers")
    rows = approx.join(exact, "product_id").collect()
    assert len(rows) == exact.count()
    for r in rows:
        e, a = r["unique_customers"], r["approx_unique_customers"]
        assert abs(a - e) <= (2 if e < 40 else 0.05 * e)
