"""Writes, reruns and restarts: the daily run, the check log, incremental loads, bronze."""

import datetime as dt
import os
import tempfile
from dataclasses import replace

from pyspark.sql import functions as F

from martkit import schemas
from martkit.jobs import pipeline as pipeline_jobs
from martkit.operators import quality
from martkit.plans import pipeline
from martkit.plans.incremental import IncrementalFact, all_loads, apply_loads_in_turn, load_increment
from martkit.sources.files import append_log, read_csv_raw
from martkit.sources.order_api import flatten_order_pages, invalid_order_pages
from martkit.sources.tables import MASTER_SOURCES, SALES_SOURCES, RetailSources, read_check_log
from tests.helpers import data_root


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="martkit-plan-")


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_check_log_append_is_idempotent(spark):
    folder = os.path.join(data_root(), "sf0.001")
    log = read_check_log(spark, folder)
    path = _fresh() + "/log"
    append_log(log, path)
    s = RetailSources.from_folder(spark, folder)
    results = quality.validate_sources(s.store_pos_lines, s.web_orders, s.store_directory,
                                       s.product_master).select(*schemas.DQ_CHECK_LOG.fieldNames())
    append_log(results, path)
    once = spark.read.schema(schemas.DQ_CHECK_LOG).parquet(path).cache()
    n_once = once.count()
    append_log(results, path)
    twice = spark.read.schema(schemas.DQ_CHECK_LOG).parquet(path)
    assert twice.count() == n_once and _same(once, twice)
    # rows with no load date survive untouched
    assert twice.where(F.col("load_date").isNull()).count() == log.where(F.col("load_date").isNull()).count()


def test_daily_run_rerun_and_failed_gate(spark):
    folder = os.path.join(data_root(), "sf0.001")
    s = RetailSources.from_folder(spark, folder)
    root = _fresh()
    gates = {r["load_date"]: r["gate"] for r in quality.quality_gate(
        quality.validate_sources(s.store_pos_lines, s.web_orders, s.store_directory,
                                 s.product_master)).collect()}
    passed = sorted(d for d, g in gates.items() if g == "PASSED")
    failed = sorted(d for d, g in gates.items() if g == "FAILED")
    day = passed[len(passed) // 2]
    first = pipeline.run_daily_load(spark, s, root, day, history=read_check_log(spark, folder))
    fact1 = spark.read.parquet(root + "/silver/sales_unified").cache()
    fact1.count()
    second = pipeline.run_daily_load(spark, s, root, day)
    assert first == second and first.gate == "PASSED" and first.clean_rows is not None
    assert _same(fact1, spark.read.parquet(root + "/silver/sales_unified"))
    if failed:
        stamp = os.path.getmtime(root + "/silver/sales_unified")
        stopped = pipeline.run_daily_load(spark, s, root, failed[-1])
        assert stopped.gate == "FAILED" and stopped.clean_rows is None
        assert os.path.getmtime(root + "/silver/sales_unified") == stamp
        logged = spark.read.parquet(root + "/audit/dq_check_log").where(
            F.col("load_date") == F.lit(failed[-1]))
        assert logged.count() == 11


def test_incremental_resume_after_a_crash(spark):
    s = RetailSources.from_folder(spark, os.path.join(data_root(), "sf0.001"))
    loads = all_loads(s)
    full = apply_loads_in_turn(spark, s, _fresh(), loads_per_batch=400).fact()
    root = _fresh()
    state = IncrementalFact(spark, root)
    state.apply(s, loads[:100])
    # a crashed batch: increments written, never committed
    state.stage(load_increment(s.only_loads(loads[100:150])))
    assert state.committed_loads() == loads[:100]
    state.apply_pending(s, loads_per_batch=64, max_batches=1)
    state.apply_pending(s, loads_per_batch=64)
    assert state.committed_loads() == loads
    assert _same(full, state.fact())
    # applying a committed load again changes nothing
    state.apply(s, loads[10:12])
    assert _same(full, state.fact())


def test_drop_csv_round_trip_keeps_text(spark):
    rows = [("T1", " STR-1", "P", "1", "2.00", "0", "2.00", None, "2025-01-01 10:00:00", "C,1\n2", dt.date(2025, 1, 2)),
            ("T2", "", "P", 'say "hi"', "", "0", "NaN", "Cash", "", None, dt.date(2025, 1, 3))]
    df = spark.createDataFrame(rows, schemas.STORE_POS_LINES)
    path = _fresh() + "/drop"
    from martkit.sources.files import CSV_WRITE_OPTIONS
    df.write.options(**CSV_WRITE_OPTIONS).partitionBy("load_date").csv(path)
    back = {r["transaction_id"]: r for r in read_csv_raw(spark, path, schemas.STORE_POS_LINES).collect()}
    assert back["T1"]["store_id"] == " STR-1" and back["T1"]["customer_id"] == "C,1\n2" and len(back) == 2
    assert back["T1"]["payment_method"] is None and back["T2"]["store_id"] is None
    assert back["T2"]["quantity"] == 'say "hi"' and back["T2"]["load_date"] == dt.date(2025, 1, 3)


def test_overwrite_refuses_its_own_input(spark):
    path = _fresh() + "/t"
    spark.range(3).write.parquet(path)
    df = spark.read.parquet(path)
    try:
        pipeline.overwrite_table(df, path)
        raise AssertionError("expected a refusal")
    except ValueError:
        pass


def test_compaction_keeps_the_fact(spark):
    s = RetailSources.from_folder(spark, os.path.join(data_root(), "sf0.001"))
    loads = all_loads(s)
    full = apply_loads_in_turn(spark, s, _fresh(), loads_per_batch=400).fact()
    state = IncrementalFact(spark, _fresh())
    state.apply(s, loads[:200])
    assert state.compact() == loads[199]
    state.apply(s, loads[200:])
    assert _same(full, state.fact())
    state.compact()
    assert _same(full, state.fact())


def test_inferred_csv_round_trip(spark):
    from martkit.sources.files import CSV_WRITE_OPTIONS, read_csv_inferred
    # inference would read bare ids such as 'T1' as a time of day, so ids carry a prefix
    rows = [("TXN-1", "3", "2.50", "2025-01-01 10:00:00"), ("TXN-2", "4", "NaN", "2025-01-02 11:30:00"),
            ("TXN-3", "", "1.25", None)]
    df = spark.createDataFrame(rows, "id string, quantity string, amount string, ts string")
    path = _fresh() + "/csv"
    df.coalesce(1).write.options(**CSV_WRITE_OPTIONS).csv(path)
    back = read_csv_inferred(spark, path)
    types = dict(back.dtypes)
    assert types["quantity"] == "int" and types["amount"] == "double" and types["ts"] == "timestamp"
    got = {r["id"]: r for r in back.collect()}
    assert got["TXN-1"]["quantity"] == 3 and got["TXN-3"]["quantity"] is None
    assert got["TXN-3"]["ts"] is None
    assert got["TXN-2"]["amount"] != got["TXN-2"]["amount"]  # NaN


def test_a_load_that_arrives_after_a_snapshot_is_merged(spark):
    s = RetailSources.from_folder(spark, os.path.join(data_root(), "sf0.001"))
    first, late, last = all_loads(s)[100:103]
    state = IncrementalFact(spark, _fresh())
    state.apply(s, [first, last])
    state.compact()
    state.apply(s, [late])
    full = apply_loads_in_turn(spark, s, _fresh(), loads=[first, late, last]).fact()
    assert _same(full, state.fact())
    state.compact()
    assert _same(full, state.fact())


def test_a_date_that_loses_its_only_sale_leaves_the_daily_mart(spark):
    s = RetailSources.from_folder(spark, os.path.join(data_root(), "sf0.001"))
    store, product = s.store_directory.first()["store_id"], s.product_master.first()["product_id"]

    def line(day, load):
        row = {"transaction_id": "TXN-S-1", "store_id": store, "product_id": product, "quantity": "1", "unit_price": "5.00",
               "discount_pct": "0", "total_amount": "5.00", "payment_method": "Cash", "transaction_ts": f"{day} 10:00:00",
               "customer_id": "CUST-1", "load_date": load}
        return tuple(row[c] for c in s.store_pos_lines.columns)

    rows = [line("2025-03-01", dt.date(2025, 3, 2)), line("2025-03-02", dt.date(2025, 3, 3))]
    moved = replace(s, store_pos_lines=spark.createDataFrame(rows, s.store_pos_lines.schema),
                    web_orders=s.web_orders.limit(0), order_api_pages=s.order_api_pages.limit(0))
    state = IncrementalFact(spark, _fresh())
    for load in (dt.date(2025, 3, 2), dt.date(2025, 3, 3)):
        state.apply(moved, [load], refresh_mart=True)
    assert [(r["sale_date"], r["gross_revenue"]) for r in state.mart().collect()] == [(dt.date(2025, 3, 2), 5.0)]


def test_the_daily_run_stops_on_an_absent_column(spark):
    folder, source = _fresh(), os.path.join(data_root(), "sf0.001")
    for name in (*SALES_SOURCES, *MASTER_SOURCES, "dq_check_log"):
        table = spark.read.parquet(f"{source}/{name}.parquet")
        (table.drop("quantity") if name == "store_pos_lines" else table).write.parquet(f"{folder}/{name}.parquet")
    row = pipeline_jobs.run_daily_load(spark, folder).first()
    assert row["gate"] == "FAILED" and row["clean_rows"] is None


def test_order_pages_count_only_if_they_are_one_valid_document(spark):
    bodies = ['{"orders":[{"order_id":"A","quantity":2,"unit_price":12.50},7,null,{"order_id":"B","quantity":2.0}]}', '{"orders":[{"order_id":"C"}]} more',
              "{'orders':[{'order_id':'D'}]}", '{"orders":[{"order_id":"E"}]', '{"orders":5}', "", None, ' {"orders":[]} ']
    pages = spark.createDataFrame([(i, dt.date(2025, 1, 1), body) for i, body in enumerate(bodies)], "page_id long, load_date date, body string")
    rows = [(r["page_id"], r["position"], r["order_id"], r["quantity"]) for r in flatten_order_pages(pages).orderBy("page_id", "position").collect()]
    assert rows == [(0, 0, "A", 2), (0, 1, None, None), (0, 2, None, None), (0, 3, "B", None)]
    assert {r["page_id"]: r["reason"] for r in invalid_order_pages(pages).collect()} == {
        1: "invalid_json", 2: "invalid_json", 3: "invalid_json", 4: "no_orders_array", 5: "invalid_json", 6: "invalid_json"}
