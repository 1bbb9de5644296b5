"""Quality checks on small frames built here, including the boundary cases."""

import pytest
from pyspark.sql import functions as F

from martkit.operators import quality as q

ROWS = [
    ("TXN-1", "STR-1", "PRD-1", 2, 50.0),
    ("TXN-2", "STR-1", "PRD-2", 1, 20.0),
    ("TXN-3", "STR-2", "PRD-1", 3, 30.0),
    ("TXN-3", "STR-2", "PRD-1", 3, 35.0),
    ("TXN-4", None, "PRD-1", 1, 10.0),
    ("TXN-5", "STR-1", "PRD-99", -2, 15.0),
]
SCHEMA = ("transaction_id string, store_id string, product_id string, quantity bigint, "
          "total_amount double")


@pytest.fixture(scope="module")
def sales(spark):
    return spark.createDataFrame(ROWS, SCHEMA).withColumn("load_date", F.lit("2025-01-02").cast("date"))


@pytest.fixture(scope="module")
def stores(spark):
    return spark.createDataFrame([("STR-1",), ("STR-2",)], "store_id string")


@pytest.fixture(scope="module")
def products(spark):
    return spark.createDataFrame([("PRD-1",), ("PRD-2",)], "product_id string")


def one(df, name):
    rows = [r for r in df.collect() if r["check_name"] == name]
    assert len(rows) == 1
    r = rows[0]
    return r["status"], r["records_checked"], r["records_failed"], r["failure_rate_pct"]


def suite(**kw):
    base = dict(dataset="store_sales", run_required=False, run_not_null=False,
                run_non_negative=False, run_duplicates=False)
    base.update(kw)
    return q.CheckSuite(**base)


def test_required_columns(sales):
    assert q.required_columns_row(sales, ["transaction_id", "store_id", "quantity"])[:3] == ("PASSED", 3, 0)
    st, chk, fail, details = q.required_columns_row(sales, ["transaction_id", "region"])
    assert (st, chk, fail) == ("FAILED", 2, 1) and "region" in details


def test_not_null(sales):
    r = q.check_results(sales, suite(run_not_null=True, mandatory=["transaction_id", "store_id"]))
    assert one(r, "not_null_mandatory_fields")[:3] == ("FAILED", 6, 1)
    r = q.check_results(sales, suite(run_not_null=True, mandatory=["transaction_id"]))
    assert one(r, "not_null_mandatory_fields")[:3] == ("PASSED", 6, 0)


def test_foreign_keys_count_null_as_orphan(sales, stores, products):
    r = q.check_results(sales, suite(foreign_keys=[q.ForeignKey("store_id", stores, "store_id"),
                                                   q.ForeignKey("product_id", products, "product_id")]))
    assert one(r, "referential_integrity_store_id")[:3] == ("FAILED", 6, 1)
    assert one(r, "referential_integrity_product_id")[:3] == ("FAILED", 6, 1)


def test_repeated_parent_keys_do_not_inflate(spark, sales):
    parents = spark.createDataFrame([("STR-1",)] * 5 + [("STR-2",)] * 3, "store_id string")
    r = q.check_results(sales, suite(foreign_keys=[q.ForeignKey("store_id", parents, "store_id")]))
    assert one(r, "referential_integrity_store_id")[:3] == ("FAILED", 6, 1)


def test_non_negative_is_warning_at_worst(sales):
    r = q.check_results(sales, suite(run_non_negative=True, non_negative=["quantity"]))
    assert one(r, "non_negative_values")[:3] == ("WARNING", 6, 1)
    r = q.check_results(sales, suite(run_non_negative=True, non_negative=["total_amount"]))
    assert one(r, "non_negative_values")[:3] == ("PASSED", 6, 0)


def test_duplicates(sales):
    r = q.check_results(sales, suite(run_duplicates=True, key=["transaction_id"]))
    assert one(r, "duplicate_primary_key")[:3] == ("WARNING", 6, 1)
    r = q.check_results(sales, suite(run_duplicates=True, key=["transaction_id", "total_amount"]))
    assert one(r, "duplicate_primary_key")[:3] == ("PASSED", 6, 0)


def test_rate_formula(sales):
    r = q.check_results(sales, suite(run_duplicates=True, key=["transaction_id"]))
    assert one(r, "duplicate_primary_key")[3] == 16.6667


def _ids(spark, good, bad):
    rows = [(f"K{i}",) for i in range(good)] + [(None,)] * bad
    return spark.createDataFrame(rows, "k string").withColumn("load_date", F.lit("2025-01-02").cast("date"))


def test_two_percent_boundary(spark):
    # one bad row in 51 is below 2%; one in 50 is exactly 2% and fails
    r = q.check_results(_ids(spark, 50, 1), suite(run_not_null=True, mandatory=["k"]))
    assert one(r, "not_null_mandatory_fields")[0] == "WARNING"
    r = q.check_results(_ids(spark, 49, 1), suite(run_not_null=True, mandatory=["k"]))
    assert one(r, "not_null_mandatory_fields")[0] == "FAILED"


def test_three_null_keys_are_two_failures(spark):
    r = q.check_results(_ids(spark, 2, 3), suite(run_duplicates=True, key=["k"]))
    assert one(r, "duplicate_primary_key")[:3] == ("WARNING", 5, 2)


def test_half_even_rate(spark):
    # 1 failure in 128 is 0.78125%, which rounds half to even to 0.7812
    r = q.check_results(_ids(spark, 127, 1), suite(run_not_null=True, mandatory=["k"]))
    assert one(r, "not_null_mandatory_fields")[3] == 0.7812


def test_nan_and_null(spark):
    df = spark.createDataFrame([("1", "NaN"), ("2", None), ("3", "4")], "k string, v string") \
        .withColumn("load_date", F.lit("2025-01-02").cast("date"))
    r = q.check_results(df, suite(run_not_null=True, mandatory=["v"], run_non_negative=True,
                                  non_negative=["v"]))
    assert one(r, "not_null_mandatory_fields")[2] == 1
    assert one(r, "non_negative_values")[2] == 1


def test_empty_input_passes_with_zero_rate(spark):
    df = spark.createDataFrame([], "k string, load_date date")
    r = q.check_results(df, suite(run_not_null=True, mandatory=["k"]))
    assert r.count() == 0
    row = spark.range(1).select(q.half_even_rate_pct(F.lit(0), F.lit(0)).alias("r")).first()
    assert row["r"] == 0.0


def test_absent_column_yields_failed_row(sales):
    r = q.check_results(sales, suite(run_not_null=True, mandatory=["region"]))
    st, chk, fail, _ = one(r, "not_null_mandatory_fields")
    assert st == "FAILED" and fail == chk


def test_column_types_warn_and_skip_absent(sales):
    st, chk, fail, _ = q.column_types_row(sales, {"quantity": "int", "total_amount": "double",
                                                  "absent": "int"})
    assert (st, chk, fail) == ("WARNING", 3, 1)


def test_quality_gate_ignores_warnings(spark):
    results = spark.createDataFrame(
        [("2025-01-02", "WARNING"), ("2025-01-02", "PASSED"), ("2025-01-03", "FAILED")],
        "load_date string, status string").withColumn("load_date", F.col("load_date").cast("date"))
    got = {r["load_date"].isoformat(): (r["gate"], r["failed_checks"])
           for r in q.quality_gate(results).collect()}
    assert got == {"2025-01-02": ("PASSED", 0), "2025-01-03": ("FAILED", 1)}


def test_a_column_absent_from_the_files_fails(spark, tmp_path, sf_tiny):
    from martkit.jobs import quality as jobs
    for name in ("web_orders", "order_api_pages", "product_master", "store_directory", "store_pos_lines"):
        df = spark.read.parquet(f"{sf_tiny}/{name}.parquet")
        df.drop(*(["quantity"] if name == "store_pos_lines" else [])).write.parquet(f"{tmp_path}/{name}.parquet")
    found = {r["dataset"]: r for r in jobs.check_required_columns(spark, str(tmp_path)).collect()}
    assert (found["store_pos_lines"]["status"], found["store_pos_lines"]["records_failed"]) == ("FAILED", 1)
    assert found["store_pos_lines"]["details"] == "quantity" and found["web_orders"]["status"] == "PASSED"
    lines = spark.read.parquet(f"{tmp_path}/store_pos_lines.parquet").select("load_date").distinct()
    gates = jobs.quality_gate(spark, str(tmp_path)).join(lines, "load_date").select("gate").distinct().collect()
    assert [r["gate"] for r in gates] == ["FAILED"]
