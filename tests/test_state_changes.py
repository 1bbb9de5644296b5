"""Replaced loads, restated months, repaired marts and replayed quarantine, on small made-up sales."""

import datetime as dt
import tempfile
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from martkit import schemas
from martkit.operators import customers, measures, restatement, retail, sales_feed
from martkit.operators.marts import DAILY_COLUMNS
from martkit.plans import quarantine_replay
from martkit.plans.daily_mart import DAILY_MART_SCHEMA, read_daily_mart, repair_daily_mart, replace_mart_dates
from martkit.plans.incremental import IncrementalFact
from martkit.plans.model import SalesModel
from martkit.plans.quarantine_replay import ReviewedStoreLines, store_fact
from martkit.sources.tables import RetailSources

DAY = dt.date


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="martkit-state-")


def _line(sale, day, amount, load, store="S1", customer="C1", discount="0"):
    return (sale, store, "P1", "1", amount, discount, amount, "Cash", f"{day} 10:00:00", customer, load)


def _directory(spark, *stores):
    return spark.createDataFrame([(s, s, region, "NL", "Mall", "2015-01-01") for s, region in stores], schemas.STORE_DIRECTORY)


@pytest.fixture(scope="module")
def sources(spark):
    products = spark.createDataFrame([("P1", "Lamp", "Home", "Light", "2.00", "5.00", "X", "2020-01-01")], schemas.PRODUCT_MASTER)
    empty = {n: spark.createDataFrame([], schema) for n, schema in (("web_orders", schemas.WEB_ORDERS), ("order_api_pages", schemas.ORDER_API_PAGES))}
    return RetailSources(store_pos_lines=spark.createDataFrame([], schemas.STORE_POS_LINES), product_master=products,
                         store_directory=_directory(spark, ("S1", "North"), ("S2", "South")), **empty)


def _with_lines(spark, sources, *lines):
    return replace(sources, store_pos_lines=spark.createDataFrame(list(lines), schemas.STORE_POS_LINES))


def _revenue(mart):
    return {r["sale_date"]: r["gross_revenue"] for r in mart.collect()}


def test_a_replaced_load_gives_back_what_it_had_replaced(spark, sources):
    first, second = DAY(2025, 3, 2), DAY(2025, 3, 3)
    kept = _line("T1", "2025-03-01", "5.00", first)
    faulty = [_line("T1", "2025-03-02", "900.00", second), _line("T2", "2025-03-02", "7.00", second)]
    state = IncrementalFact(spark, _fresh())
    for load in (first, second):
        state.apply(_with_lines(spark, sources, kept, *faulty), [load], refresh_mart=True)
    state.compact()
    assert _revenue(state.mart()) == {DAY(2025, 3, 2): 907.0}
    for _ in range(2):  # delivering the same correction again changes nothing
        state.apply(_with_lines(spark, sources, kept), [second], refresh_mart=True)
        assert _revenue(state.mart()) == {DAY(2025, 3, 1): 5.0}
        assert [(r["sale_id"], str(r["total_amount"]), r["load_date"]) for r in state.fact().collect()] == [("T1", "5.00", first)]
    state.compact()
    assert state.deliveries() == state.snapshot().loads and set(state.snapshot().dates) == {DAY(2025, 3, 1)}
    assert [r["sale_id"] for r in state.fact().collect()] == ["T1"]


def test_merging_loads_moves_no_whole_rows(spark, sources):
    first, second = DAY(2025, 3, 2), DAY(2025, 3, 3)
    state = IncrementalFact(spark, _fresh())
    state.apply(_with_lines(spark, sources, _line("T1", "2025-03-01", "5.00", first), _line("T2", "2025-03-01", "6.00", first)), [first])
    state.compact()
    state.apply(_with_lines(spark, sources, _line("T1", "2025-03-02", "8.00", second)), [second])
    fact = state.fact()
    assert {(r["sale_id"], str(r["total_amount"])) for r in fact.collect()} == {("T1", "8.00"), ("T2", "6.00")}
    assert "hashpartitioning" not in fact._jdf.queryExecution().executedPlan().toString()


def _record_grouped(monkeypatch, module, name):
    """The sale ids that reach the choice of one row per id, which ``name`` makes."""
    seen, choose = set(), getattr(module, name)

    def recorded(rows, *args):
        if "transaction_id" in rows.columns:
            seen.update(r["transaction_id"] for r in rows.select("transaction_id").collect())
        return choose(rows, *args)
    monkeypatch.setattr(module, name, recorded)
    return seen


def test_applying_a_load_groups_only_repeated_ids(spark, sources, monkeypatch):
    load, grouped = DAY(2025, 3, 2), _record_grouped(monkeypatch, retail, "first_by_order")
    state = IncrementalFact(spark, _fresh())
    state.apply(_with_lines(spark, sources, *[_line("T1", "2025-03-01", amount, load) for amount in ("6.00", "5.00")], _line("T2", "2025-03-01", "7.00", load)), [load])
    assert grouped == {"T1"}
    assert {(r["sale_id"], str(r["total_amount"])) for r in state.fact().collect()} == {("T1", "5.00"), ("T2", "7.00")}


def test_judging_store_lines_groups_only_repeated_ids(spark, sources, monkeypatch):
    load, grouped = DAY(2025, 3, 2), _record_grouped(monkeypatch, quarantine_replay, "_first_valid")
    state = ReviewedStoreLines(spark, _fresh())
    state.start(_with_lines(spark, sources, *[_line("T1", "2025-03-01", "5.00", load)] * 2, _line("T2", "2025-03-01", "7.00", load)).store_pos_lines, sources.store_directory)
    assert grouped == {"T1"}
    assert sorted(r["transaction_id"] for r in state.valid().collect()) == ["T1", "T2"]
    assert [(r["record_id"], r["reasons"]) for r in state.quarantine().collect()] == [("T1", ["duplicate"])]


def test_a_stop_while_compacting_leaves_the_fact(spark, sources, monkeypatch):
    load = DAY(2025, 3, 2)
    state = IncrementalFact(spark, _fresh())
    state.apply(_with_lines(spark, sources, _line("T1", "2025-03-01", "5.00", load)), [load])
    state.compact()
    late = DAY(2025, 3, 1)
    state.apply(_with_lines(spark, sources, _line("T1", "2025-02-28", "4.00", late), _line("T3", None, "3.00", late),
                            _line("T4", "2025-03-01", "6.00", late)), [late])
    expected = {("T1", load), ("T4", late)}
    exists = IncrementalFact._exists
    with monkeypatch.context() as stopped:  # the snapshot's rows are written, its record is not
        stopped.setattr(spark, "createDataFrame", _stop_at_record(spark.createDataFrame))
        with pytest.raises(KeyboardInterrupt):
            state.compact()
    assert exists(state, state.base_path)
    for _ in range(2):
        assert {(r["sale_id"], r["load_date"]) for r in IncrementalFact(spark, state.root).fact().collect()} == expected
        state.compact()


def _stop_at_record(create):
    def stop(data, schema=None, *rest, **options):
        if isinstance(schema, str) and schema.startswith("number long, loads"):
            if data:
                raise KeyboardInterrupt
        return create(data, schema, *rest, **options)
    return stop


def test_each_month_is_read_at_its_own_close(spark):
    rows = [("A", "2025-01-10", 10, "2025-01-11"), ("A", "2025-01-10", 7, "2025-02-02"),   # corrected after the close
            ("B", "2025-01-31", 5, "2025-02-01"), ("B", "2025-02-03", 5, "2025-02-04"),    # moved to the next month
            ("C", "2025-01-05", 4, "2025-03-01"), ("D", None, 99, "2025-01-02"), ("E", "2025-02-28", 1, "2025-03-01")]
    increments = spark.createDataFrame(rows, "sale_id string, sale_date string, total_amount int, load_date string").selectExpr(
        "sale_id", "'Online' AS channel", "date(sale_date) AS sale_date", "CAST(total_amount AS decimal(18,2)) AS total_amount", "date(load_date) AS load_date")
    found = {r[0]: tuple(r)[2:] for r in restatement.month_close_restatement(increments).collect()}
    assert found == {"2025-01": (15.0, 11.0, -4.0, -4 / 15), "2025-02": (6.0, 6.0, 0.0, 0.0)}


def test_only_wrong_groups_of_a_mart_are_repaired(spark):
    def mart(*groups):
        return spark.createDataFrame([(d, r, "Online", 1, 1, v, c, None, v) for d, r, v, c in groups], DAILY_MART_SCHEMA)

    one, two, three = DAY(2025, 1, 1), DAY(2025, 1, 2), DAY(2025, 1, 3)
    path = _fresh() + "/mart"
    replace_mart_dates(mart((one, "N", 1.0, None), (two, "N", 2.0, 1.0), (two, "S", 3.0, None), (three, "N", 4.0, None), (None, "N", 5.0, None)), path, [])
    expected = mart((one, "N", 1.0, None), (two, "N", 2.0, None), (two, "S", 3.0, None), (None, "N", 5.5, None), (None, "S", 6.0, None))
    found = repair_daily_mart(spark, path, expected, _fresh() + "/a")
    assert {tuple(r) for r in found.collect()} == {(two, "N", "Online", "different", 2.0, 2.0), (three, "N", "Online", "surplus", 4.0, None),
                                                   (None, "N", "Online", "different", 5.0, 5.5), (None, "S", "Online", "missing", None, 6.0)}
    assert {tuple(r) for r in read_daily_mart(spark, path).collect()} == {tuple(r) for r in expected.select(*DAILY_COLUMNS).collect()}
    assert repair_daily_mart(spark, path, expected, _fresh() + "/b").count() == 0


def test_replay_equals_a_full_rebuild(spark, sources):
    load = DAY(2025, 3, 2)
    lines = [_line("T1", "2025-03-01", "5.00", load), _line("T1", "2025-02-01", "6.00", load, "S9"),  # the recovered line comes first
             _line("T2", "2025-03-01", "5.00", load), _line("T2", "2025-03-05", "6.00", load, "S9"),  # the recovered line comes second
             _line("T3", "2025-03-01", "-5.00", load, "S9"), _line(None, "2025-03-01", "5.00", load, "S9"), _line("T4", "2025-03-01", "5.00", load, "S8"),
             *[_line("T5", "2025-03-01", "5.00", load, "S9")] * 3, _line("T6", "2025-03-01", "5.00", load, "S7"), _line("T7", "2025-03-01", "5.00", load, None)]
    before = _directory(spark, ("S1", "North"))
    after = _directory(spark, ("S1", "North"), ("S9", "West"), ("S7", " "))
    whole = replace(_with_lines(spark, sources, *lines), store_directory=after)
    state = ReviewedStoreLines(spark, _fresh())
    state.start(whole.store_pos_lines, before)
    assert {r["sale_id"] for r in store_fact(state.valid()).collect()} == {"T1", "T2"}
    gained = state.replay(after)
    assert {(r["sale_id"], r["store_id"]) for r in gained.collect()} == {("T1", "S9"), ("T5", "S9")}
    model = SalesModel(whole)
    for _ in range(2):
        assert store_fact(state.valid()).exceptAll(model.fact).count() == 0 == model.fact.exceptAll(store_fact(state.valid())).count()
        assert sorted(map(str, state.quarantine().collect())) == sorted(map(str, model.quarantine.collect()))
        assert state.replay(after).count() == 0


def test_cohorts_and_returns(spark):
    rows = [("A", "2025-01-30", 10), ("A", "2025-01-31", 1), ("A", "2025-03-01", 5), ("B", "2025-01-02", 2), ("C", "2025-02-28", 3), ("C", "2025-03-31", 4),
            ("CUST-000000000", "2025-01-01", 50), (" ", "2025-01-01", 50), (None, "2025-01-01", 50), ("D", None, 50)]
    fact = spark.createDataFrame(rows, "customer_id string, day string, total_amount int").withColumn("sale_date", F.to_date("day"))
    assert {tuple(r) for r in customers.cohort_retention(fact).collect()} == {
        ("2025-01", 0, 2, 2, 1.0, 13.0), ("2025-01", 2, 2, 1, 0.5, 5.0), ("2025-02", 0, 1, 1, 1.0, 3.0), ("2025-02", 1, 1, 1, 1.0, 4.0)}
    orders = spark.createDataFrame([("P1", 1, 4), ("P1", None, 6), ("P2", 0, 1)], "product_id string, is_returned int, order_total int")
    orders = orders.withColumn("sale_date", F.lit(DAY(2025, 1, 5)))
    catalog = spark.createDataFrame([("P1", "Home")], "product_id string, category string")
    assert {tuple(r) for r in customers.category_returns_monthly(orders, catalog).collect()} == {
        ("2025-01", "Home", 2, 1, 0.5, 10.0, 6.0), ("2025-01", None, 1, 0, 0.0, 1.0, 1.0)}


def test_time_measures_look_back_beyond_the_dates_shown(spark):
    rows = [("N", "2024-02-29", 8), ("N", "2025-01-31", 10), ("N", "2025-02-25", 4), ("N", "2025-02-28", 6), ("S", "2025-03-31", 1)]
    daily = spark.createDataFrame(rows, "region string, day string, gross_revenue int").withColumn("sale_date", F.to_date("day"))
    found = {(r["region"], str(r["date"])): tuple(r)[2:] for r in measures.time_measures(daily, ["region"], "2025-02-28", "2025-03-31").collect()}
    assert len(found) == 2 * 32
    assert found["N", "2025-02-28"] == (6.0, 10.0, 20.0, 10.0, None, 0.0, None, 0.0)
    assert found["N", "2025-03-03"] == (None, None, 20.0, 10.0, None, 0.0, None, 0.0)
    assert found["N", "2025-03-31"] == (None, None, 20.0, None, 6.0, -1.0, None, 0.0)
    assert found["S", "2025-02-28"] == (None,) * 5 + (0.0, None, 0.0)


def test_selected_categories_keep_share_and_rank(spark):
    rows = [("A", 60, 1), ("A", 40, 2), ("B", 50, 1), (None, 50, 1), ("C", 5, 1)]
    products = spark.createDataFrame(rows, "category string, revenue int, rank_in_category int").withColumn("units_sold", F.lit(2))
    found = measures.category_measures(products, F.col("rank_in_category") == 1, ["B", "C"]).collect()
    assert {tuple(r) for r in found} == {("B", 50.0, 2, 50 / 165, 2), ("C", 5.0, 2, 5 / 165, 4)}


def test_a_described_feed_is_typed_judged_and_mapped(spark):
    key = ["l_orderkey", "l_linenumber", "l_partkey", "l_suppkey"]
    nan = float("nan")
    rows = [(1, 1, 7, 1, 2.9, 10.05, 0.5), (1, 1, 7, 1, 2.9, 10.05, 0.5), (1, 1, 7, 1, 3.0, 1.0, 0.0),  # one sale three times
            (1, 2, 7, 1, 3.0, 0.1, 0.0), (1, 3, 8, 1, 1.0, 1.0, 0.0), (1, 4, 7, 1, 0.5, 1.0, 0.0), (1, 5, 7, 1, 1.0, nan, 0.0),
            (1, 6, 7, 1, 1.0, -1.0, 0.0), (2, 1, 7, 1, 1.0, 1.0, 0.0), (1, 7, 7, None, nan, 1.0, 0.0)]
    lines = spark.createDataFrame(rows, ", ".join(f"{k} long" for k in key) + ", l_quantity double, l_extendedprice double, l_discount double")
    orders = spark.sql("SELECT 1L AS o_orderkey, 5L AS o_custkey, timestamp'2025-01-02 03:00:00' AS o_orderdate")
    places = (spark.sql("SELECT 5L AS c_custkey, 1 AS c_nationkey"), spark.sql("SELECT 1 AS n_nationkey, 2 AS n_regionkey"),
              spark.sql("SELECT 2 AS r_regionkey, ' ASIA ' AS r_name"))
    feed, joined, parts = sales_feed.WHOLESALE, sales_feed.wholesale_rows(lines, orders, *places), spark.sql("SELECT 7L AS p_partkey")
    accepted = sales_feed.accept(feed, joined, parts, "p_partkey").collect()
    assert {(r["sale_id"], r["quantity"], str(r["unit_price"]), str(r["total_amount"]), str(r["sale_date"]), r["region"]) for r in accepted} == {
        ("1-1-7-1", 2, "3.47", "5.03", "2025-01-02", "ASIA"), ("1-2-7-1", 3, "0.03", "0.10", "2025-01-02", "ASIA")}
    repeated = retail.repeated_ids(joined, "sale_id")  # given these, other rows are not grouped
    assert [r["sale_id"] for r in repeated.collect()] == ["1-1-7-1"]
    assert sorted(sales_feed.accept(feed, joined, parts, "p_partkey", repeated).collect()) == sorted(accepted)
    rejected = sorted((r["record_id"], *r["reasons"]) for r in sales_feed.reject(feed, joined, parts, "p_partkey").collect())
    assert rejected == [("1-1-7-1", "duplicate"), ("1-1-7-1", "duplicate"), ("1-3-8-1", "orphan_product"), ("1-4-7-1", "bad_quantity"), ("1-5-7-1", "missing_total"),
                        ("1-6-7-1", "negative_total"), ("1-7-7", "missing_l_suppkey", "bad_quantity"), ("2-1-7-1", "missing_region")]
