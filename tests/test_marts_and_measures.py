"""Marts, ranks, time measures and report edge cases on small frames built here."""

import datetime as dt
from decimal import Decimal

import pytest

from martkit.operators import marts, measures, reports, retail

D = dt.date
FACT_SCHEMA = ("sale_id string, store_id string, product_id string, quantity int, "
               "unit_price decimal(18,2), total_amount decimal(18,2), sale_date date, "
               "channel string, customer_id string, region string")


def fact(spark, rows):
    full = [(f"S{i}", None, r.get("product", "P1"), r.get("qty", 1), Decimal("1.00"),
             Decimal(str(r["amount"])), r.get("date", D(2025, 1, 1)), r.get("channel", "Online"),
             r.get("customer", "C1"), r.get("region", "R1")) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, FACT_SCHEMA)


def catalog(spark, cost="0.50"):
    return spark.createDataFrame(
        [("P1", "Name 1", "Cat", "Sub", Decimal(cost) if cost else None, Decimal("2.00"), "S",
          D(2020, 1, 1)),
         ("P2", "Name 2", "Cat", "Sub", Decimal(cost) if cost else None, Decimal("2.00"), "S",
          D(2020, 1, 1))],
        "product_id string, product_name string, category string, sub_category string, "
        "unit_cost decimal(18,2), unit_price decimal(18,2), supplier string, launch_date date")


def test_group_without_cost_has_null_cost_and_margin(spark):
    e = retail.enrich_products(fact(spark, [{"amount": 10}]), catalog(spark, cost=None))
    r = marts.sales_performance_daily(e).first()
    assert r["total_cost"] is None and r["gross_margin"] is None and r["gross_revenue"] == 10.0


def test_average_order_value_rounds_half_up_exactly(spark):
    e = retail.enrich_products(fact(spark, [{"amount": "0.01"}, {"amount": "0.00"}]), catalog(spark))
    assert marts.sales_performance_daily(e).first()["avg_order_value"] == 0.01


def test_unique_and_tied_region_ranks(spark):
    e = retail.enrich_products(fact(spark, [{"amount": 5, "region": "A"}, {"amount": 5, "region": "B"},
                                            {"amount": 1, "region": "C"}]), catalog(spark))
    regional = marts.regional_insights_exact(e)
    unique = {r["region"]: r["revenue_rank"] for r in regional.collect()}
    tied = {r["region"]: r["region_revenue_rank"] for r in measures.region_revenue_rank(regional).collect()}
    assert unique == {"A": 1, "B": 2, "C": 3}
    assert tied == {"A": 1, "B": 1, "C": 3}


def test_rolling_sum_by_days_and_mean_by_rows(spark):
    f = fact(spark, [{"amount": 1, "date": D(2025, 1, 1)}, {"amount": 2, "date": D(2025, 1, 7)},
                     {"amount": 4, "date": D(2025, 1, 8)}])
    daily = marts.sales_performance_daily_exact(retail.enrich_products(f, catalog(spark)))
    sums = {r["date"]: r["rolling_7d_revenue"] for r in measures.rolling_7d_revenue(daily, f).collect()}
    means = {r["sale_date"]: r["rolling_mean_7"] for r in marts.rolling_mean_rows(daily).collect()}
    assert sums[D(2025, 1, 8)] == 6.0 and sums[D(2025, 1, 3)] == 1.0
    assert means[D(2025, 1, 8)] == pytest.approx(7 / 3)
    assert len(sums) == 8 and len(means) == 3


def test_month_over_month_with_a_missing_month(spark):
    f = fact(spark, [{"amount": 10, "date": D(2025, 1, 15)}, {"amount": 30, "date": D(2025, 3, 15)}])
    daily = marts.sales_performance_daily_exact(retail.enrich_products(f, catalog(spark)))
    prior = {r["year_month"]: (r["revenue"], r["revenue_prior_month"])
             for r in measures.revenue_prior_month(daily, f).collect()}
    mom = {r["year_month"]: r["revenue_mom_pct"] for r in measures.revenue_mom_pct(daily, f).collect()}
    assert prior == {"2025-01": (10.0, None), "2025-02": (None, 10.0), "2025-03": (30.0, None)}
    assert mom == {"2025-01": 0.0, "2025-02": -1.0, "2025-03": 0.0}


def test_year_to_date_starts_in_january(spark):
    f = fact(spark, [{"amount": 1, "date": D(2025, 1, 2)}, {"amount": 2, "date": D(2025, 3, 1)}])
    daily = marts.sales_performance_daily_exact(retail.enrich_products(f, catalog(spark)))
    ytd = {r["date"]: r["revenue_ytd"] for r in measures.revenue_ytd(daily, f).collect()}
    assert ytd[D(2025, 3, 1)] == 3.0 and ytd[D(2025, 1, 1 + 1)] == 1.0


def test_top_products_and_top_names_with_a_tie(spark):
    rows = [{"amount": 100 - i, "product": f"P{i}"} for i in range(9)]
    rows += [{"amount": 50, "product": "PX"}, {"amount": 50, "product": "PY"}]
    products = spark.createDataFrame(
        [(f"{r['product']}", f"name-{r['product']}", "Cat", "Sub", 1, Decimal(r["amount"]), 1, 1, 1)
         for r in rows],
        "product_id string, product_name string, category string, sub_category string, "
        "units_sold bigint, revenue decimal(28,2), num_orders bigint, unique_customers bigint, "
        "rank_in_category int")
    top = reports.top_products(products, 10).collect()
    assert len(top) == 10 and [r["position"] for r in top] == list(range(1, 11))
    total = measures.top_n_products_revenue(products, 10).first()["top_n_products_revenue"]
    assert total == float(sum(100 - i for i in range(9)) + 100)


def test_shares_sum_to_one_and_zero_denominators(spark):
    mix = spark.createDataFrame([("R1", "Online", Decimal("0.00"), 1), ("R2", "Online", Decimal("3.00"), 1),
                                 ("R2", "In-Store", Decimal("1.00"), 1)],
                                "region string, channel string, revenue decimal(28,2), num_transactions bigint")
    shares = {(r["region"], r["channel"]): r["channel_share"]
              for r in reports.channel_share_by_region(mix).collect()}
    assert shares[("R1", "Online")] == 0.0
    assert shares[("R2", "Online")] + shares[("R2", "In-Store")] == pytest.approx(1.0)


def test_regions_above_average_is_strict(spark):
    regional = spark.createDataFrame([("A", Decimal("2.00")), ("B", Decimal("2.00"))],
                                     "region string, gross_revenue decimal(28,2)")
    assert measures.regions_above_global_average(regional).first()[0] == 0


def test_category_hierarchy_levels(spark):
    products = spark.createDataFrame(
        [("A", "x", Decimal("1.00")), ("A", "y", Decimal("2.00")), ("B", None, Decimal("4.00"))],
        "category string, sub_category string, revenue decimal(28,2)")
    got = sorted((r["category"] or "", r["sub_category"] or "", r["level"], r["revenue"])
                 for r in reports.category_hierarchy(products).collect())
    assert ("", "", 2, 7.0) in got and ("A", "", 1, 3.0) in got and ("B", "", 0, 4.0) in got
    assert ("B", "", 1, 4.0) in got


def test_headline_measures_filter_then_recompute(spark):
    f = fact(spark, [{"amount": 10, "region": "A", "date": D(2025, 1, 1)},
                     {"amount": 30, "region": "A", "date": D(2025, 2, 1)},
                     {"amount": 5, "region": "B", "date": D(2025, 2, 1)}])
    daily = marts.sales_performance_daily_exact(retail.enrich_products(f, catalog(spark)))
    from pyspark.sql import functions as F
    got = {r["region"]: (r["total_revenue"], r["total_transactions"], r["avg_order_value"])
           for r in measures.headline_measures(daily, by=("region",),
                                               where=F.col("sale_date") >= F.lit("2025-02-01")).collect()}
    assert got == {"A": (30.0, 1, 30.0), "B": (5.0, 1, 5.0)}
    everything = {r["region"]: r["avg_order_value"]
                  for r in measures.headline_measures(daily, by=("region",)).collect()}
    assert everything["A"] == 20.0
