"""Data-quality checks compiled into one aggregate per dataset.

A check grades a count of failing records against the records checked:

* the **2% rule** (not-null and referential checks): PASSED with no failure,
  WARNING while ``failed / max(checked, 1) < 0.02``, FAILED from exactly 2%;
* **warn-only** checks (non-negative values, duplicate keys): WARNING at worst;
* **schema** checks (required columns, column types) look at the schema alone.

All row-level checks of a dataset share one scan and one ``groupBy(load_date)``,
so validating a load costs one pass over it whatever the number of checks.
A check whose column is absent yields a FAILED row instead of an error.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.functions.columns import half_even_rate_pct, ratio

PASSED, WARNING, FAILED = "PASSED", "WARNING", "FAILED"

RESULT_COLUMNS = ("dataset", "check_name", "load_date", "status", "records_checked",
                  "records_failed", "failure_rate_pct", "details")
SCHEMA_RESULT_COLUMNS = ("dataset", "check_name", "status", "records_checked",
                         "records_failed", "failure_rate_pct", "details")


# --------------------------------------------------------------------------- grading

def two_percent_status(failed: Column, checked: Column) -> Column:
    """PASSED with no failure, WARNING below 2% of max(checked, 1), else FAILED."""
    return (F.when(failed == 0, F.lit(PASSED))
            .when(failed * 50 < F.greatest(checked, F.lit(1)), F.lit(WARNING))
            .otherwise(F.lit(FAILED)))


def warn_only_status(failed: Column, checked: Column) -> Column:
    return F.when(failed == 0, F.lit(PASSED)).otherwise(F.lit(WARNING))


def _result(dataset: str, name: str, load_date: Column, status: Column, checked: Column,
            failed: Column, details: Column) -> Column:
    return F.struct(
        F.lit(dataset).alias("dataset"),
        F.lit(name).alias("check_name"),
        load_date.cast(T.DateType()).alias("load_date"),
        status.alias("status"),
        checked.cast(T.LongType()).alias("records_checked"),
        failed.cast(T.LongType()).alias("records_failed"),
        half_even_rate_pct(failed, checked).alias("failure_rate_pct"),
        details.alias("details"),
    )


# --------------------------------------------------------------------------- check specs

@dataclass(frozen=True)
class ForeignKey:
    """``column`` of the dataset must equal some ``parent_column`` of ``parent`` exactly."""

    column: str
    parent: DataFrame
    parent_column: str

    @property
    def check_name(self) -> str:
        return f"referential_integrity_{self.column}"


@dataclass(frozen=True)
class CheckSuite:
    """The checks to run on one dataset; empty lists switch a check off."""

    dataset: str
    required: Sequence[str] = ()
    mandatory: Sequence[str] = ()
    foreign_keys: Sequence[ForeignKey] = ()
    non_negative: Sequence[str] = ()
    key: Sequence[str] = ()
    run_required: bool = True
    run_not_null: bool = True
    run_non_negative: bool = True
    run_duplicates: bool = True
    expected_types: Mapping[str, str] = field(default_factory=dict)


# --------------------------------------------------------------------------- row predicates

def missing_any(cols: Sequence[str]) -> Column:
    """Any of ``cols`` is NULL or empty after trimming spaces; 'NaN' is a value."""
    if not cols:
        return F.lit(False)
    preds = [F.col(c).isNull() | (F.trim(F.col(c).cast("string")) == "") for c in cols]
    out = preds[0]
    for p in preds[1:]:
        out = out | p
    return out


def negative_or_nan_any(cols: Sequence[str]) -> Column:
    """Any of ``cols``, read as a number, is below zero or NaN; NULL and text pass."""
    if not cols:
        return F.lit(False)
    preds = []
    for c in cols:
        x = F.trim(F.col(c).cast("string")).try_cast(T.DoubleType())
        preds.append(F.coalesce(F.isnan(x) | (x < 0), F.lit(False)))
    out = preds[0]
    for p in preds[1:]:
        out = out | p
    return out


def attach_parent_flags(df: DataFrame, foreign_keys: Sequence[ForeignKey]) -> DataFrame:
    """Add ``_orphan_<column>`` per foreign key: NULL or no exactly equal parent.

    Parents are reduced to their distinct keys first, so repeated parent rows
    never multiply the checked rows.  Spark plans the join by size: a small
    parent is broadcast (decided from runtime statistics under AQE), a large
    one is joined with a shuffle.
    """
    for i, fk in enumerate(foreign_keys):
        k, hit = f"_pk{i}", f"_hit{i}"
        keys = (fk.parent.select(F.col(fk.parent_column).alias(k)).where(F.col(k).isNotNull())
                .distinct().withColumn(hit, F.lit(True)))
        df = (df.join(keys, df[fk.column] == keys[k], "left")
              .withColumn(f"_orphan_{fk.column}", F.col(hit).isNull())
              .drop(k, hit))
    return df


# --------------------------------------------------------------------------- schema checks

@dataclass(frozen=True)
class SchemaDifference:
    """What a landed schema lacks of an expected one, and which columns have another type."""

    expected: int
    absent: tuple[str, ...]
    retyped: tuple[str, ...]

    @classmethod
    def of(cls, landed: T.StructType, expected: Mapping[str, str | None]) -> "SchemaDifference":
        """Compare by exact name; an expected type of None accepts any."""
        types = {field.name: field.dataType.simpleString() for field in landed}
        return cls(len(expected), tuple(name for name in expected if name not in types),
                   tuple(f"{name} is {types[name]}, not {kind}" for name, kind in expected.items()
                         if kind is not None and types.get(name, kind) != kind))

    def graded(self, faults: Sequence[str], severity: str) -> tuple[str, int, int, str]:
        """(status, checked, failed, details): ``severity`` if there is any fault."""
        return severity if faults else PASSED, self.expected, len(faults), "; ".join(faults)


def required_columns_row(df: DataFrame, required: Sequence[str]) -> tuple[str, int, int, str]:
    """Outcome of the required-columns check; ``details`` names the absent columns."""
    difference = SchemaDifference.of(df.schema, dict.fromkeys(required))
    return difference.graded(difference.absent, FAILED)


def column_types_row(df: DataFrame, expected: Mapping[str, str]) -> tuple[str, int, int, str]:
    """Outcome of the type check; absent columns are the other check's business."""
    difference = SchemaDifference.of(df.schema, expected)
    return difference.graded(difference.retyped, WARNING)


def _rate(failed: int, checked: int) -> float:
    if checked == 0:
        return 0.0
    scaled = failed * 1_000_000
    q, r = divmod(scaled, checked)
    if 2 * r > checked or (2 * r == checked and q % 2 == 1):
        q += 1
    return q / 10_000


def schema_results(spark: SparkSession, rows: Sequence[tuple[str, str, tuple]]) -> DataFrame:
    """Result table of schema-only checks from (dataset, check_name, row) triples."""
    data = [(ds, name, st, chk, fail, _rate(fail, chk), det)
            for ds, name, (st, chk, fail, det) in rows]
    schema = ("dataset string, check_name string, status string, records_checked bigint, "
              "records_failed bigint, failure_rate_pct double, details string")
    return spark.createDataFrame(data, schema)


def check_required_columns(df: DataFrame, dataset: str, required: Sequence[str]) -> DataFrame:
    return schema_results(df.sparkSession, [
        (dataset, "required_columns_present", required_columns_row(df, required))])


def check_column_types(df: DataFrame, dataset: str, expected: Mapping[str, str]) -> DataFrame:
    return schema_results(df.sparkSession, [
        (dataset, "column_type_conformance", column_types_row(df, expected))])


# --------------------------------------------------------------------------- per-load checks

def check_results(df: DataFrame, suite: CheckSuite, by: str = "load_date") -> DataFrame:
    """Run ``suite`` on ``df``: one result row per check and value of ``by``.

    Every row-level check becomes a ``count_if`` in a single aggregate; the
    duplicate-key check is ``count(*) - count(DISTINCT struct(key))`` in the
    same aggregate, where the struct makes NULL keys equal to each other.
    """
    present = set(df.columns)
    fks = [fk for fk in suite.foreign_keys if fk.column in present]
    flagged = attach_parent_flags(df, fks)

    def usable(cols: Sequence[str]) -> bool:
        return all(c in present for c in cols)

    aggs = [F.count(F.lit(1)).alias("_n")]
    if suite.run_not_null and usable(suite.mandatory):
        aggs.append(F.count_if(missing_any(suite.mandatory)).alias("_not_null"))
    for fk in fks:
        aggs.append(F.count_if(F.col(f"_orphan_{fk.column}")).alias(f"_fk_{fk.column}"))
    if suite.run_non_negative and usable(suite.non_negative):
        aggs.append(F.count_if(negative_or_nan_any(suite.non_negative)).alias("_negative"))
    if suite.run_duplicates and suite.key and usable(suite.key):
        aggs.append(F.count_distinct(F.struct(*suite.key)).alias("_distinct_keys"))
    per_load = flagged.groupBy(F.col(by).alias("_load")).agg(*aggs)

    n, load, ds = F.col("_n"), F.col("_load"), suite.dataset
    rows: list[Column] = []

    def counted(name: str, failed: Column, status: Column, what: str) -> None:
        details = F.format_string(f"%d of %d rows {what}", failed, n)
        rows.append(_result(ds, name, load, status, n, failed, details))

    def absent(name: str, cols: Sequence[str]) -> None:
        missing = ", ".join(c for c in cols if c not in present)
        rows.append(_result(ds, name, load, F.lit(FAILED), n, n,
                            F.lit(f"cannot run, missing columns: {missing}")))

    if suite.run_required:
        st, chk, fail, det = required_columns_row(df, suite.required)
        rows.append(_result(ds, "required_columns_present", load, F.lit(st), F.lit(chk),
                            F.lit(fail), F.lit(det)))
    if suite.run_not_null:
        if usable(suite.mandatory):
            f = F.col("_not_null")
            counted("not_null_mandatory_fields", f, two_percent_status(f, n),
                    "miss a mandatory value")
        else:
            absent("not_null_mandatory_fields", suite.mandatory)
    for fk in suite.foreign_keys:
        if fk.column in present:
            f = F.col(f"_fk_{fk.column}")
            counted(fk.check_name, f, two_percent_status(f, n),
                    f"have no parent for {fk.column}")
        else:
            absent(fk.check_name, [fk.column])
    if suite.run_non_negative:
        if usable(suite.non_negative):
            f = F.col("_negative")
            counted("non_negative_values", f, warn_only_status(f, n), "hold a negative or NaN value")
        else:
            absent("non_negative_values", suite.non_negative)
    if suite.run_duplicates and suite.key:
        if usable(suite.key):
            f = n - F.col("_distinct_keys")
            counted("duplicate_primary_key", f, warn_only_status(f, n), "repeat an earlier key")
        else:
            absent("duplicate_primary_key", suite.key)
    return per_load.select(F.inline(F.array(*rows))).select(*RESULT_COLUMNS)


# --------------------------------------------------------------------------- the standard suites

#: Required columns, mandatory fields, non-negative columns and keys of the
#: two sales sources: the standard eleven checks.
STORE_REQUIRED = ("transaction_id", "store_id", "product_id", "quantity", "total_amount",
                  "transaction_ts")
STORE_MANDATORY = ("transaction_id", "store_id", "product_id")
STORE_NON_NEGATIVE = ("quantity", "total_amount")
STORE_KEY = ("transaction_id",)
WEB_REQUIRED = ("order_id", "product_id", "quantity", "order_total", "shipping_region")
WEB_MANDATORY = ("order_id", "product_id", "shipping_region")
WEB_NON_NEGATIVE = ("quantity", "order_total")
WEB_KEY = ("order_id",)

#: Types the validation step expects after reading a source with inference.
STORE_EXPECTED_TYPES = {"quantity": "int", "unit_price": "double", "total_amount": "double",
                        "transaction_ts": "timestamp"}
WEB_EXPECTED_TYPES = {"quantity": "int", "order_total": "double"}


def store_suite(stores: DataFrame, products: DataFrame, **only) -> CheckSuite:
    return CheckSuite(
        dataset="store_pos_lines", required=STORE_REQUIRED, mandatory=STORE_MANDATORY,
        foreign_keys=(ForeignKey("store_id", stores, "store_id"),
                      ForeignKey("product_id", products, "product_id")),
        non_negative=STORE_NON_NEGATIVE, key=STORE_KEY, **only)


def web_suite(products: DataFrame, **only) -> CheckSuite:
    return CheckSuite(
        dataset="web_orders", required=WEB_REQUIRED, mandatory=WEB_MANDATORY,
        foreign_keys=(ForeignKey("product_id", products, "product_id"),),
        non_negative=WEB_NON_NEGATIVE, key=WEB_KEY, **only)


_ONLY = {
    "required": dict(run_required=True, run_not_null=False, run_non_negative=False,
                     run_duplicates=False),
    "not_null": dict(run_required=False, run_not_null=True, run_non_negative=False,
                     run_duplicates=False),
    "non_negative": dict(run_required=False, run_not_null=False, run_non_negative=True,
                         run_duplicates=False),
    "duplicates": dict(run_required=False, run_not_null=False, run_non_negative=False,
                       run_duplicates=True),
    "foreign_keys": dict(run_required=False, run_not_null=False, run_non_negative=False,
                         run_duplicates=False),
}


def _without_fks(suite: CheckSuite) -> CheckSuite:
    return replace(suite, foreign_keys=())


def validate_sources(store_lines: DataFrame, web_orders: DataFrame, stores: DataFrame,
                     products: DataFrame) -> DataFrame:
    """The standard eleven checks on both sales sources, per load, combined."""
    return (check_results(store_lines, store_suite(stores, products))
            .unionByName(check_results(web_orders, web_suite(products))))


def run_one_check(store_lines: DataFrame, web_orders: DataFrame, stores: DataFrame,
                  products: DataFrame, which: str) -> DataFrame:
    """One family of the standard checks (``not_null``, ``foreign_keys``, ...) per load."""
    flags = _ONLY[which]
    store = store_suite(stores, products, **flags)
    web = web_suite(products, **flags)
    if which != "foreign_keys":
        store, web = _without_fks(store), _without_fks(web)
    return check_results(store_lines, store).unionByName(check_results(web_orders, web))


def quality_gate(results: DataFrame) -> DataFrame:
    """Per load: number of FAILED checks and the verdict; warnings never block."""
    return (results.groupBy("load_date")
            .agg(F.count_if(F.col("status") == FAILED).alias("failed_checks"))
            .select("load_date",
                    F.when(F.col("failed_checks") > 0, F.lit(FAILED)).otherwise(F.lit(PASSED))
                    .alias("gate"),
                    "failed_checks"))


# --------------------------------------------------------------------------- scorecard

def dq_scorecard(check_log: DataFrame) -> DataFrame:
    """Per load and dataset: checks run, passed, warned, failed; records checked and flagged.

    Rows without a load date (logged before runs were keyed) are ignored and
    identical repeated rows count once.
    """
    status = F.col("status")
    return (check_log.where(F.col("load_date").isNotNull()).distinct()
            .groupBy("load_date", "dataset")
            .agg(F.count(F.lit(1)).alias("checks_run"),
                 F.count_if(status == PASSED).alias("checks_passed"),
                 F.count_if(status == WARNING).alias("checks_warning"),
                 F.count_if(status == FAILED).alias("checks_failed"),
                 F.sum("records_checked").cast(T.LongType()).alias("total_records_checked"),
                 F.sum("records_failed").cast(T.LongType()).alias("total_records_flagged")))


def dq_report(scorecard: DataFrame) -> DataFrame:
    """Quality tiles per load: pass fraction, flagged records and flagged fraction."""
    sums = scorecard.groupBy("load_date").agg(
        F.sum("checks_passed").alias("_passed"), F.sum("checks_run").alias("_run"),
        F.sum("total_records_flagged").alias("_flagged"),
        F.sum("total_records_checked").alias("_checked"))
    return sums.select(
        "load_date",
        ratio("_passed", "_run").alias("checks_passed_pct"),
        F.col("_flagged").cast(T.LongType()).alias("records_flagged"),
        ratio("_flagged", "_checked").alias("flagged_rate"))


def find_orphans(df: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Rows whose ``column`` is NULL or matches no ``parent_column`` exactly, unchanged.

    An anti join keeps each input row at most once, so repeated parent keys
    need no de-duplication first.
    """
    keys = parent.select(F.col(parent_column).alias("_parent_key"))
    return df.join(keys, df[column] == keys["_parent_key"], "left_anti")
