"""Cleansing rules on rows built here, and laws of the full run on the source tables."""

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from martkit import schemas
from martkit.operators import retail
from martkit.plans.model import SalesModel
from tests.helpers import data_root

LOAD = dt.date(2025, 1, 2)


def pos(spark, rows):
    full = [tuple(r) + (LOAD,) for r in rows]
    return spark.createDataFrame(full, schemas.STORE_POS_LINES)


def directory(spark):
    return spark.createDataFrame([("STR-1", "One", " North ", "X", "Mall", "2020-01-01")],
                                 schemas.STORE_DIRECTORY)


def test_store_rules_imputation_and_survivor(spark):
    rows = [
        # id, store, product, qty, price, disc, total, pay, ts, customer
        ("T1", "STR-1", "P1", None, "2.00", "0", "5.00", "Cash", "2025-01-01 10:00:00", "C"),
        ("T2", "STR-1", "P1", "2", "10.005", "10", "", "Cash", "2025-01-01 10:00:00", "C"),
        ("T3", "STR-1", "P1", "1", "1.00", "0", "1.00", "Cash", "31-13-2026", "C"),
        ("T4", " STR-1", "P1", "1", "1.00", "0", "1.00", "Cash", "2025-01-01 10:00:00", "C"),
        # a repeated id whose earlier row is invalid: the valid later row survives
        ("T5", "STR-1", "P1", "-1", "1.00", "0", "1.00", "Cash", "2025-01-01 09:00:00", "C"),
        ("T5", "STR-1", "P1", "3", "1.00", "0", "3.00", "Cash", "2025-01-01 11:00:00", "C"),
        ("T6", "STR-1", "P1", "2.0", "1.00", "0", "NaN", "Cash", "2025-02-30 10:00:00", "C"),
    ]
    out = {r["transaction_id"]: r for r in
           retail.cleanse_store_sales(pos(spark, rows), directory(spark)).collect()}
    assert set(out) == {"T1", "T2", "T5"}
    assert out["T1"]["quantity"] is None and out["T1"]["total_amount"] == Decimal("5.00")
    # 2 x 10.01 x 0.90 = 18.018 -> 18.02 (price text 10.005 is read to two places, half up)
    assert out["T2"]["total_amount"] == Decimal("18.02")
    assert out["T5"]["quantity"] == 3 and out["T5"]["channel"] == "In-Store"


def test_online_keeps_bad_time_but_not_null_quantity(spark):
    web = spark.createDataFrame([
        ("O1", "P1", None, "1.00", "North", "Web", "1.00", "2025-01-01 10:00:00", "C", "0", LOAD),
        ("O2", "P1", "1", "1.00", "North", "Web", "1.00", "not a time", "C", "1", LOAD),
    ], schemas.WEB_ORDERS)
    products = spark.createDataFrame([("P1",) + (None,) * 7], schemas.PRODUCT_MASTER)
    out = {r["order_id"]: r for r in retail.cleanse_online_sales(web, None, products).collect()}
    assert set(out) == {"O2"} and out["O2"]["sale_date"] is None and out["O2"]["is_returned"] == 1


def test_catalog_title_case_and_priced_rows(spark):
    raw = spark.createDataFrame([
        ("P1", "n", "  AUDIO & VIDEO", "s", None, "2.00", "x", "2020-01-01"),
        ("P2", "n", "garden ", "s", "1.00", "", "x", "2020-01-01"),
        ("P1", "n", "audio & video", "s", "1.00", "2.20", "x", "2021-01-01"),
    ], schemas.PRODUCT_MASTER)
    out = retail.cleanse_product_catalog(raw).collect()
    assert [(r["product_id"], r["category"], r["unit_cost"]) for r in out] == [("P1", "Audio & Video", None)]


def _counts(df, col="dataset"):
    return {r[col]: r["n"] for r in df.groupBy(col).agg(F.count(F.lit(1)).alias("n")).collect()}


def test_raw_rows_equal_clean_plus_rejected(spark):
    for folder in ("sf0.001", "odd"):
        m = SalesModel.load(spark, os.path.join(data_root(), folder))
        rejected = _counts(m.quarantine)
        raw_store = m.sources.store_pos_lines.count()
        raw_web = m.sources.web_orders.count()
        raw_api = m.api_records.count()
        fact = m.fact
        clean_store = fact.where(F.col("channel") == "In-Store").count()
        clean_online = fact.where(F.col("channel") == "Online").count()
        assert raw_store == rejected.get("store_pos_lines", 0) + clean_store
        assert raw_web + raw_api == (rejected.get("web_orders", 0) + rejected.get("order_api_pages", 0)
                                     + clean_online)


def test_quarantine_names_every_broken_rule_and_each_lost_copy(spark):
    stores = spark.createDataFrame([("S1", "a", "North", "X", "Mall", "2020-01-01"), ("S2", "b", " ", "X", "Mall", "2020-01-01")],
                                   schemas.STORE_DIRECTORY)
    products = spark.createDataFrame([("P1", "n", "c", "s", "1.00", "2.00", "x", "2020-01-01")], schemas.PRODUCT_MASTER)
    early, late = dt.date(2025, 1, 2), dt.date(2025, 1, 3)

    def line(tid, store="S1", qty="1", total="2.00", ts="2025-01-01 10:00:00", load=early):
        return (tid, store, "P1", qty, "2.00", "0", total, "Cash", ts, "C1", load)

    def order(oid, product="P1", region="North", qty="1", total="2.00", load=early):
        return (oid, product, qty, "2.00", region, "Web", total, "2025-01-01 10:00:00", "C1", "false", load)

    lines = [line(None, "S9", "0", "-1.00", "never"), line(None, "S9", "0", "-1.00", "never"),
             line("T1"), line("T1"), line("T1"), line("T1", load=late), line("T2", "S2"), line("T2", "S2"), line("T3")]
    orders = [order(None, "P9", "", "0", "-1.00"), order("O1"), order("O1", load=late), order("O2")]
    rejected = retail.quarantine_rejects(
        spark.createDataFrame(lines, schemas.STORE_POS_LINES), spark.createDataFrame(orders, schemas.WEB_ORDERS), None,
        stores, products, retail.cleanse_store_master(stores))
    bad_line = ("store_pos_lines", None, early, ("missing_id", "bad_quantity", "negative_total", "bad_time", "orphan_store"))
    assert Counter((r["dataset"], r["record_id"], r["load_date"], tuple(r["reasons"])) for r in rejected.collect()) == {
        bad_line: 2,
        ("store_pos_lines", "T1", early, ("duplicate",)): 2,
        ("store_pos_lines", "T1", late, ("duplicate",)): 1,
        ("store_pos_lines", "T2", early, ("duplicate",)): 1,
        ("store_pos_lines", "T2", early, ("missing_region",)): 1,
        ("web_orders", None, early, ("missing_id", "missing_region", "bad_quantity", "negative_total", "orphan_product")): 1,
        ("web_orders", "O1", late, ("duplicate",)): 1,
    }


def test_only_sales_with_a_repeated_id_are_grouped(spark, tmp_path):
    from martkit.operators import marts
    from martkit.plans.pipeline import stored_model, write_gold, write_silver
    from martkit.sources.tables import RetailSources

    def line(tid, store="S1", qty="1", customer="C1", load=LOAD):
        return (tid, store, "P1", qty, "2.00", "0", "2.00", "Cash", "2025-01-01 10:00:00", customer, load)

    def order(oid, region="North", qty="1"):
        return (oid, "P1", qty, "2.00", region, "Web", "2.00", "2025-01-01 10:00:00", "C2", "false", LOAD)

    lines = [line("T1"), line("T1"), line("T2"), line("T3", "S2"), line("T4", "S9"), line("T5", qty="0"), line("T5"),
             line(None), line(None), line("X1", customer=None)]
    pages = [(1, LOAD, dt.datetime(2025, 1, 2), 0, '{"orders":[{"order_id":"O1","product_id":"P1","quantity":1,"shipping_region":"North","order_total":3}]}')]
    sources = RetailSources(
        spark.createDataFrame(lines, schemas.STORE_POS_LINES),
        spark.createDataFrame([order("O1"), order("O2"), order("O3", " "), order("O4", qty="0"), order("X1")], schemas.WEB_ORDERS),
        spark.createDataFrame(pages, schemas.ORDER_API_PAGES),
        spark.createDataFrame([("P1", "n", "c", "s", "1.00", "2.00", "x", "2020-01-01")], schemas.PRODUCT_MASTER),
        spark.createDataFrame([("S1", "a", "North", "X", "Mall", "2020-01-01"), ("S2", "b", " ", "X", "Mall", "2020-01-01")], schemas.STORE_DIRECTORY))
    plain, stored = SalesModel(sources), stored_model(sources, str(tmp_path))
    assert {r[0] for r in stored.repeated_lines.collect()} == {None, "T1", "T5"}
    assert {r[0] for r in stored.repeated_orders.collect()} == {"O1"}
    for table in ("store_sales", "online_sales", "quarantine", "fact"):
        got, want = getattr(stored, table), getattr(plain, table)
        assert got.schema.simpleString() == want.schema.simpleString()
        assert Counter(map(str, got.collect())) == Counter(map(str, want.collect()))
    write_silver(stored, str(tmp_path))
    write_gold(spark, str(tmp_path))
    for mart in (marts.product_trends, marts.regional_insights):  # X1 is a sale of both channels
        assert spark.read.parquet(f"{tmp_path}/gold/{mart.__name__}").collect() == mart(plain.enriched).collect()


def test_fact_key_is_unique(spark):
    m = SalesModel.load(spark, os.path.join(data_root(), "odd"))
    assert m.fact.groupBy("sale_id", "channel").count().where("count > 1").count() == 0


def test_marts_reconcile_revenue(spark):
    from martkit.operators import marts
    m = SalesModel.load(spark, os.path.join(data_root(), "sf0.001"))
    e = m.enriched
    total = e.agg(F.sum("total_amount")).first()[0]
    for build, col in ((marts.sales_performance_daily_exact, "gross_revenue"),
                       (marts.sales_performance_monthly_exact, "gross_revenue"),
                       (marts.product_trends_exact, "revenue"),
                       (marts.category_trends_monthly_exact, "revenue"),
                       (marts.regional_insights_exact, "gross_revenue"),
                       (marts.regional_channel_mix_exact, "revenue")):
        assert build(e).agg(F.sum(col)).first()[0] == total


def test_results_do_not_depend_on_partitioning(spark):
    from martkit.operators import marts
    from martkit.sources.tables import RetailSources
    s = RetailSources.from_folder(spark, os.path.join(data_root(), "sf0.001"))
    a = marts.sales_performance_daily(SalesModel(s).enriched)
    shuffled = RetailSources(s.store_pos_lines.repartition(7), s.web_orders.repartition(3),
                             s.order_api_pages.repartition(5), s.product_master.repartition(2),
                             s.store_directory.repartition(2))
    b = marts.sales_performance_daily(SalesModel(shuffled).enriched)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_generic_quarantine_keeps_every_row(spark):
    from martkit.operators.cleanse import quarantine
    df = spark.createDataFrame([(1, None), (-1, 2), (None, -3), (4, 5)], "a int, b int")
    clean, rejected = quarantine(df, [("negative_a", F.col("a") < 0), ("negative_b", F.col("b") < 0)])
    assert clean.count() + rejected.count() == 4
    got = {(r["a"], r["b"]): r["reasons"] for r in rejected.collect()}
    assert got == {(-1, 2): ["negative_a"], (None, -3): ["negative_b"]}


def test_json_records_by_field_name(spark):
    from martkit.sources.order_api import read_json_records
    # made-up API documents for the test; the second is cut off
    docs = spark.createDataFrame([(1, '{"items":[{"id":"a","n":3,"x":{"y":1}},{"id":"b"}]}'),
                                  (2, '{"items":[{"id":"c"}')], "doc int, body string")
    rows = read_json_records(docs, "items", {"item_id": "id", "count": "n"}, keep=("doc",)).collect()
    assert [(r["doc"], r["position"], r["item_id"], r["count"]) for r in rows] == [
        (1, 0, "a", "3"), (1, 1, "b", None)]
