"""A further sales source, brought into the sales fact from a description of its columns.

The point-of-sale and web sources have recipes of their own.  A source that needs nothing special
is described by a ``SalesFeed`` instead: which columns to type, what a row must hold, which copy of
a sale stays, and how its columns map to the fact's.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.functions.columns import to_decimal
from martkit.operators import cleanse
from martkit.operators.quality import CheckSuite, ForeignKey, check_results
from martkit.operators.retail import FACT_COLUMNS, one_row_per_copy, split_repeated
from martkit.schemas import MONEY

#: Amounts as the source gives them, before rounding to cents.
EXACT = T.DecimalType(18, 4)


@dataclass(frozen=True)
class SalesFeed:
    """How the rows of one source become sales.

    ``types`` are those of ``cleanse.cast_columns``.  ``total`` is computed where it is missing from
    quantity, price and discount, the columns named in ``line``.  ``survivor`` orders the rows that
    share a sale id.  ``fact`` maps the fact's columns to SQL expressions over those of the feed.
    """

    name: str
    types: Mapping[str, str | T.DataType]
    time: str
    trimmed: Sequence[str]
    required: Sequence[str]
    quantity: str
    total: str
    line: tuple[str, str, str]
    product: str
    survivor: Sequence[str]
    fact: Mapping[str, str]


def prepare(feed: SalesFeed, rows: DataFrame, products: DataFrame, product_key: str) -> DataFrame:
    """Typed rows with imputed totals and a ``reasons`` list: every rule that a row breaks."""
    typed = cleanse.normalize_text(cleanse.parse_event_time(cleanse.cast_columns(rows, feed.types), feed.time), trim=feed.trimmed)
    typed = cleanse.impute_line_total(typed, feed.total, *feed.line)
    flagged = cleanse.flag_orphans(typed, feed.product, products, product_key, "_orphan")
    quantity, total = F.col(feed.quantity), F.col(feed.total)
    rules = [*[(f"missing_{c}", cleanse.missing_value(c)) for c in feed.required], ("orphan_product", F.col("_orphan")),
             ("bad_quantity", quantity.isNull() | (quantity < 1)), ("missing_total", total.isNull()), ("negative_total", total < 0)]
    reasons = F.array_compact(F.array(*[F.when(F.coalesce(broken, F.lit(False)), F.lit(name)) for name, broken in rules]))
    return flagged.withColumn("reasons", reasons).drop("_orphan")


def _valid(feed: SalesFeed, rows: DataFrame, products: DataFrame, product_key: str) -> DataFrame:
    typed = cleanse.normalize_text(cleanse.parse_event_time(cleanse.cast_columns(rows, feed.types), feed.time), trim=feed.trimmed)
    whole = cleanse.drop_missing(cleanse.impute_line_total(typed, feed.total, *feed.line), feed.required)
    valid = cleanse.filter_range(cleanse.filter_range(whole, feed.quantity, 1), feed.total, 0)
    return cleanse.drop_orphans(valid, feed.product, products, product_key)


def accept(feed: SalesFeed, rows: DataFrame, products: DataFrame, product_key: str, repeated: DataFrame | None = None) -> DataFrame:
    """The fact rows of a feed: complete, in range, with a known product, one per sale id.

    ``repeated`` may list the sale ids that several of ``rows`` share, so that only those rows are grouped.
    """
    single, several = (None, rows) if repeated is None else split_repeated(rows, "sale_id", repeated)
    first = cleanse.dedupe_by_key(_valid(feed, several, products, product_key), ["sale_id"], feed.survivor)
    if single is not None:
        first = _valid(feed, single, products, product_key).unionByName(first)
    money = {"unit_price": MONEY, "total_amount": MONEY, "customer_id": T.StringType(), "product_id": T.StringType(), "store_id": T.StringType()}
    return cleanse.conform_columns(first, {name: F.expr(value) for name, value in feed.fact.items()}, money).select(*FACT_COLUMNS)


def reject(feed: SalesFeed, rows: DataFrame, products: DataFrame, product_key: str) -> DataFrame:
    """The other rows of a feed with their reasons; valid copies of a sale but one are duplicates."""
    judged = prepare(feed, rows, products, product_key)
    counted = judged.groupBy("sale_id", "reasons").agg(F.count(F.lit(1)).alias("copies"))
    valid = F.size("reasons") == 0
    return one_row_per_copy(counted.select(
        F.lit(feed.name).alias("dataset"), F.col("sale_id").alias("record_id"), F.lit(None).cast("date").alias("load_date"),
        F.when(valid, F.array(F.lit("duplicate"))).otherwise(F.col("reasons")).alias("reasons"),
        (F.col("copies") - F.when(valid, 1).otherwise(0)).alias("copies")).where("copies > 0"))


# --------------------------------------------------------------------------- wholesale order lines

LINE_KEY = ("l_orderkey", "l_linenumber", "l_partkey", "l_suppkey")

WHOLESALE = SalesFeed(
    name="wholesale_lines",
    types={"quantity": "int", "exact_quantity": EXACT, "exact_price": EXACT, "discount_pct": T.DecimalType(7, 4), "total_amount": MONEY},
    time="order_time", trimmed=("region",), required=(*LINE_KEY, "region"),
    quantity="quantity", total="total_amount", line=("one", "exact_price", "discount_pct"), product="l_partkey",
    survivor=("exact_quantity", "exact_price", "discount_pct"),
    fact={"sale_id": "sale_id", "store_id": "NULL", "product_id": "l_partkey", "quantity": "quantity",
          "unit_price": "round(try_divide(exact_price, exact_quantity), 2)", "total_amount": "total_amount", "sale_date": "sale_date",
          "channel": "'Wholesale'", "customer_id": "o_custkey", "region": "region"})


def wholesale_rows(lines: DataFrame, orders: DataFrame, customers: DataFrame, nations: DataFrame, regions: DataFrame) -> DataFrame:
    """Each order line with its order's customer and time, and the region of that customer."""
    places = (customers.join(nations, F.col("c_nationkey") == F.col("n_nationkey")).join(regions, F.col("n_regionkey") == F.col("r_regionkey"))
              .select("c_custkey", F.col("r_name").alias("region")))
    placed = (orders.select("o_orderkey", "o_custkey", F.date_format("o_orderdate", "yyyy-MM-dd HH:mm:ss").alias("order_time"))
              .join(places, F.col("o_custkey") == F.col("c_custkey"), "left"))
    return lines.join(placed, F.col("l_orderkey") == F.col("o_orderkey"), "left").select(
        *LINE_KEY, "o_custkey", "order_time", "region", F.concat_ws("-", *LINE_KEY).alias("sale_id"), F.lit(1).alias("one"),
        F.col("l_quantity").alias("quantity"), F.col("l_quantity").alias("exact_quantity"), F.col("l_extendedprice").alias("exact_price"),
        (to_decimal("l_discount", T.DecimalType(9, 6)) * 100).alias("discount_pct"), F.lit(None).cast("string").alias("total_amount"))


def check_order_lines(lines: DataFrame, orders: DataFrame, parts: DataFrame, suppliers: DataFrame) -> DataFrame:
    """The reusable quality checks on order lines, one result per check over all rows."""
    suite = CheckSuite(
        dataset="lineitem", required=(*LINE_KEY, "l_quantity", "l_extendedprice", "l_discount"), mandatory=("l_orderkey", "l_partkey", "l_quantity"),
        foreign_keys=(ForeignKey("l_orderkey", orders, "o_orderkey"), ForeignKey("l_partkey", parts, "p_partkey"), ForeignKey("l_suppkey", suppliers, "s_suppkey")),
        non_negative=("l_quantity", "l_extendedprice"), key=LINE_KEY)
    return check_results(lines.withColumn("load_date", F.lit(None).cast("date")), suite)
