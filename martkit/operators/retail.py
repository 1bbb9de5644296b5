"""The retail recipes: silver tables, the conformed sales fact and the quarantine.

Every keep rule is named, and the same named rules drive both the silver
tables and the quarantine, so that for each source the raw rows equal the
clean rows plus the rejected rows.

Rules of the point-of-sale lines (``store_pos_lines``), in order:
``missing_id``, ``bad_quantity`` (at most 0; NULL is allowed), ``missing_total``
(still NULL after imputation), ``negative_total``, ``bad_time`` and
``orphan_store``.  Rules of online orders (``web_orders`` and the order-API
records): ``missing_id``, ``missing_region``, ``bad_quantity`` (at most 0 or
NULL), ``missing_total``, ``negative_total`` and ``orphan_product``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.functions.columns import (
    first_by_order,
    int_part,
    is_blank,
    nulls_last_key,
    strict_timestamp,
    to_decimal,
    to_flag,
)
from martkit.operators.cleanse import (
    drop_orphans,
    flag_orphans,
    line_total,
    missing_value,
    title_case,
)
from martkit.schemas import MONEY, PERCENT

IN_STORE, ONLINE = "In-Store", "Online"

STORE_SALES_COLUMNS = (
    "transaction_id", "store_id", "product_id", "quantity", "unit_price", "discount_pct",
    "total_amount", "payment_method", "transaction_ts", "customer_id", "sale_date", "channel",
)
#: Survivor order among lines sharing a transaction id.
STORE_SALES_ORDER = (
    "transaction_ts", "store_id", "product_id", "quantity", "unit_price", "discount_pct",
    "total_amount", "payment_method", "customer_id", "load_date",
)
ONLINE_SALES_COLUMNS = (
    "order_id", "product_id", "quantity", "unit_price", "shipping_region", "channel",
    "order_total", "order_ts", "customer_id", "is_returned", "sale_date",
)
#: Survivor order among orders sharing an order id.
ONLINE_SALES_ORDER = (
    "order_ts", "product_id", "quantity", "unit_price", "order_total", "shipping_region",
    "channel", "customer_id", "is_returned", "load_date",
)
CATALOG_COLUMNS = ("product_id", "product_name", "category", "sub_category", "unit_cost",
                   "unit_price", "supplier", "launch_date")
CATALOG_ORDER = ("launch_date", "product_name", "category", "sub_category", "unit_cost",
                 "unit_price", "supplier")
STORE_MASTER_COLUMNS = ("store_id", "store_name", "region", "country", "store_type", "opened_date")
STORE_MASTER_ORDER = ("store_name", "region", "country", "store_type", "opened_date")
FACT_COLUMNS = ("sale_id", "store_id", "product_id", "quantity", "unit_price", "total_amount",
                "sale_date", "channel", "customer_id", "region")
ENRICHED_COLUMNS = FACT_COLUMNS + ("product_name", "category", "sub_category", "unit_cost")
QUARANTINE_COLUMNS = ("dataset", "record_id", "load_date", "reasons")


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def _reasons(rules: Sequence[tuple[str, Column]]) -> Column:
    return F.array_compact(F.array(*[F.when(_true(cond), F.lit(name)) for name, cond in rules]))


def _none_of(rules: Sequence[tuple[str, Column]]) -> Column:
    out = F.lit(True)
    for _, cond in rules:
        out = out & ~_true(cond)
    return out


def repeated_ids(rows: DataFrame, key: str) -> DataFrame:
    """The ids that several of ``rows`` share."""
    return rows.groupBy(key).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select(key)


def order_ids(web_orders: DataFrame, api_records: DataFrame) -> DataFrame:
    """The ids of all online orders, one per row."""
    return web_orders.select("order_id").unionByName(api_records.select("order_id"))


def split_repeated(rows: DataFrame, key: str, repeated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose id is not among the ``repeated`` ones, NULL included, and the others."""
    return rows.join(repeated, key, "left_anti"), rows.join(repeated, key, "left_semi")


def _one_per_id(rows: DataFrame, valid: Callable[[DataFrame], DataFrame], keys: Sequence[str], order: Sequence[str],
                columns: Sequence[str], repeated: DataFrame | None) -> DataFrame:
    """The ``valid`` rows, of those that share ``keys`` the first by ``order``.

    Given the ``repeated`` ids (the last of ``keys``), all other rows stay in their tasks.
    """
    if repeated is None:
        return first_by_order(valid(rows), keys, order, columns)
    single, several = split_repeated(rows, keys[-1], repeated)
    return valid(single).select(*columns).unionByName(first_by_order(valid(several), keys, order, columns))


# --------------------------------------------------------------------------- store lines

def type_store_lines(raw: DataFrame) -> DataFrame:
    """Typed point-of-sale lines with the missing totals imputed; every row kept."""
    typed = raw.select(
        "transaction_id", "store_id", "product_id",
        int_part("quantity").alias("quantity"),
        to_decimal("unit_price").alias("unit_price"),
        to_decimal("discount_pct", PERCENT).alias("discount_pct"),
        to_decimal("total_amount").alias("total_amount"),
        "payment_method",
        strict_timestamp("transaction_ts").alias("transaction_ts"),
        "customer_id", "load_date",
    )
    return typed.withColumns({
        "total_amount": F.coalesce(F.col("total_amount"),
                                   line_total("quantity", "unit_price", "discount_pct")),
        "sale_date": F.to_date("transaction_ts"),
        "channel": F.lit(IN_STORE),
    })


def store_row_rules() -> list[tuple[str, Column]]:
    """Named keep rules of a typed line, except the store lookup."""
    q, t = F.col("quantity"), F.col("total_amount")
    return [
        ("missing_id", is_blank("transaction_id")),
        ("bad_quantity", q <= 0),
        ("missing_total", t.isNull()),
        ("negative_total", t < 0),
        ("bad_time", F.col("transaction_ts").isNull()),
    ]


def cleanse_store_sales(raw: DataFrame, store_directory: DataFrame,
                        per_load: bool = False, repeated: DataFrame | None = None) -> DataFrame:
    """Silver in-store sales: typed, imputed, valid, known store, one row per transaction.

    Row rules run first (they push into the scan's projection), then a semi
    join against the distinct store ids, then one survivor per transaction id.
    With ``per_load`` the survivor is chosen within each load and ``load_date``
    is kept: the form an incremental upsert applies.  ``repeated`` may list the
    ``repeated_ids`` of ``raw``, so that only their lines are grouped.
    """
    def valid(lines: DataFrame) -> DataFrame:
        return drop_orphans(type_store_lines(lines).where(_none_of(store_row_rules())), "store_id", store_directory, "store_id")

    keys = ["load_date", "transaction_id"] if per_load else ["transaction_id"]
    out = _one_per_id(raw, valid, keys, STORE_SALES_ORDER, STORE_SALES_COLUMNS + ("load_date",), repeated)
    return out if per_load else out.select(*STORE_SALES_COLUMNS)


# --------------------------------------------------------------------------- online orders

def type_web_orders(raw: DataFrame) -> DataFrame:
    """Typed web orders (text values parsed) in the online layout plus ``dataset``."""
    return raw.select(
        "order_id", "product_id",
        int_part("quantity").alias("quantity"),
        to_decimal("unit_price").alias("unit_price"),
        "shipping_region", "channel",
        to_decimal("order_total").alias("order_total"),
        strict_timestamp("order_ts").alias("order_ts"),
        "customer_id",
        to_flag("is_returned").alias("is_returned"),
        "load_date",
        F.lit("web_orders").alias("dataset"),
    )


def type_api_records(records: DataFrame) -> DataFrame:
    """Flattened order-API records (already typed) in the online layout plus ``dataset``."""
    return records.select(
        "order_id", "product_id",
        F.col("quantity").cast(T.IntegerType()).alias("quantity"),
        F.col("unit_price").cast(MONEY).alias("unit_price"),
        "shipping_region", "channel",
        F.col("order_total").cast(MONEY).alias("order_total"),
        strict_timestamp("order_ts").alias("order_ts"),
        "customer_id",
        F.col("is_returned").cast(T.IntegerType()).alias("is_returned"),
        "load_date",
        F.lit("order_api_pages").alias("dataset"),
    )


def type_online_orders(web_orders: DataFrame, api_records: DataFrame | None) -> DataFrame:
    typed = type_web_orders(web_orders)
    if api_records is not None:
        typed = typed.unionByName(type_api_records(api_records))
    return typed.withColumn("sale_date", F.to_date("order_ts"))


def online_row_rules() -> list[tuple[str, Column]]:
    """Named keep rules of a typed order, except the product lookup."""
    q, t = F.col("quantity"), F.col("order_total")
    return [
        ("missing_id", is_blank("order_id")),
        ("missing_region", is_blank("shipping_region")),
        ("bad_quantity", q.isNull() | (q <= 0)),
        ("missing_total", t.isNull()),
        ("negative_total", t < 0),
    ]


def cleanse_online_sales(web_orders: DataFrame, api_records: DataFrame | None,
                         product_master: DataFrame, per_load: bool = False,
                         repeated: DataFrame | None = None) -> DataFrame:
    """Silver online sales from web orders and order-API records, one row per order.

    A bad order time is kept as a NULL time and date; returned orders stay.
    Region and channel text pass unchanged.  ``per_load`` and ``repeated`` as for store sales.
    """
    def valid(orders: DataFrame) -> DataFrame:
        return drop_orphans(orders.where(_none_of(online_row_rules())), "product_id", product_master, "product_id")

    keys = ["load_date", "order_id"] if per_load else ["order_id"]
    out = _one_per_id(type_online_orders(web_orders, api_records), valid, keys, ONLINE_SALES_ORDER,
                      ONLINE_SALES_COLUMNS + ("load_date",), repeated)
    return out if per_load else out.select(*ONLINE_SALES_COLUMNS)


# --------------------------------------------------------------------------- master tables

def cleanse_product_catalog(raw: DataFrame) -> DataFrame:
    """Silver catalog: decimal cost and price, title-cased category, priced rows, one per id."""
    typed = raw.select(
        "product_id", "product_name",
        title_case("category").alias("category"),
        "sub_category",
        to_decimal("unit_cost").alias("unit_cost"),
        to_decimal("unit_price").alias("unit_price"),
        "supplier",
        F.try_to_date(F.col("launch_date"), "yyyy-MM-dd").alias("launch_date"),
    ).where(F.col("unit_price").isNotNull())
    return first_by_order(typed, ["product_id"], CATALOG_ORDER, CATALOG_COLUMNS)


def cleanse_store_master(raw: DataFrame) -> DataFrame:
    """Silver store master: region trimmed of spaces, one row per store id."""
    typed = raw.select(
        "store_id", "store_name",
        F.trim(F.col("region")).alias("region"),
        "country", "store_type",
        F.try_to_date(F.col("opened_date"), "yyyy-MM-dd").alias("opened_date"),
    )
    return first_by_order(typed, ["store_id"], STORE_MASTER_ORDER, STORE_MASTER_COLUMNS)


# --------------------------------------------------------------------------- the sales fact

def missing_region(c: str | Column = "region") -> Column:
    """NULL, blank after trimming spaces, or the text 'NaN'."""
    return missing_value(c)


def attach_region(sales: DataFrame, store_master: DataFrame) -> DataFrame:
    """Attach each line's region from the store master (NULL for an unknown store).

    The store master holds one row per store, so the join never multiplies
    lines; it is small and bounded by the store count, and Spark broadcasts it
    when its size allows.
    """
    regions = store_master.select("store_id", "region")
    return sales.join(regions, "store_id", "left")


def conform_store(store_sales: DataFrame, store_master: DataFrame,
                  extra: Sequence[str] = ()) -> DataFrame:
    return attach_region(store_sales, store_master).select(
        F.col("transaction_id").alias("sale_id"), "store_id", "product_id", "quantity",
        "unit_price", "total_amount", "sale_date", F.lit(IN_STORE).alias("channel"),
        "customer_id", "region", *extra)


def conform_online(online_sales: DataFrame, extra: Sequence[str] = (),
                   keep_subchannel: bool = False) -> DataFrame:
    channel = F.col("channel") if keep_subchannel else F.lit(ONLINE)
    return online_sales.select(
        F.col("order_id").alias("sale_id"), F.lit(None).cast(T.StringType()).alias("store_id"),
        "product_id", "quantity", "unit_price", F.col("order_total").alias("total_amount"),
        "sale_date", channel.alias("channel"), "customer_id",
        F.col("shipping_region").alias("region"), *extra)


def build_sales_unified(store_sales: DataFrame, online_sales: DataFrame,
                        store_master: DataFrame, extra: Sequence[str] = (),
                        keep_subchannel: bool = False) -> DataFrame:
    """One fact row per sale of either channel, with its region; regionless rows dropped.

    Both channels are kept side by side (no dedupe across channels), so
    ``(sale_id, channel)`` is the key.  Web and app orders merge as 'Online'
    unless ``keep_subchannel`` keeps their own channel text.  ``extra``
    columns present on both inputs (such as ``load_date``) are kept.
    """
    unified = (conform_store(store_sales, store_master, extra)
               .unionByName(conform_online(online_sales, extra, keep_subchannel)))
    return unified.where(~missing_region("region")).select(*FACT_COLUMNS, *extra)


def enrich_products(fact: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add product name, category, sub-category and unit cost; the sale keeps its price."""
    attrs = catalog.select("product_id", "product_name", "category", "sub_category", "unit_cost")
    return fact.join(attrs, "product_id", "left").select(*ENRICHED_COLUMNS)


def slice_by_dimensions(enriched: DataFrame, date_from=None, date_to=None,
                        regions: Sequence[str] | None = None,
                        channel: str | None = None) -> DataFrame:
    """Restrict the fact to a date range, a set of regions and a channel (exact text)."""
    cond = F.lit(True)
    if date_from is not None:
        cond = cond & (F.col("sale_date") >= F.lit(date_from).cast("date"))
    if date_to is not None:
        cond = cond & (F.col("sale_date") <= F.lit(date_to).cast("date"))
    if regions is not None:
        cond = cond & F.col("region").isin(*regions)
    if channel is not None:
        cond = cond & (F.col("channel") == channel)
    return enriched.where(_true(cond))


# --------------------------------------------------------------------------- quarantine

#: Copies of a rejected row are written out in runs of this length.
COPIES_PER_RUN = 100_000


def _rejected(typed: DataFrame, key: str, order: Sequence[str], region: str,
              master: DataFrame | None = None) -> DataFrame:
    """Rejected rows of one sales source, read once; ``typed`` has ``dataset`` and ``reasons``.

    Rows are counted per id, dataset, load and reasons before the shuffle.  The survivor of
    an id is the first of its valid groups, so the ranking sees one row per load of an id and
    never its copies.  ``region`` names the survivor's region or, with ``master``, its store.
    """
    others = [] if region in order else [region]
    groups = (typed.groupBy(key, "dataset", "load_date", "reasons")
              .agg(F.count(F.lit(1)).alias("copies"),
                   F.min(F.struct(*nulls_last_key(order), *others)).alias("best")))
    held = F.col(f"best._v{order.index(region)}" if region in order else f"best.{region}")
    valid = F.size("reasons") == 0
    place = F.row_number().over(Window.partitionBy(key, valid).orderBy("best", "dataset"))
    ranked = groups.select("dataset", F.col(key).alias("record_id"), "load_date", "reasons", "copies",
                           (valid & (place == 1)).alias("survives"), held.alias(region))
    if master is not None:
        ranked, region = attach_region(ranked, master), "region"
    lost = F.struct(F.when(valid, F.array(F.lit("duplicate"))).otherwise(F.col("reasons")).alias("reasons"),
                    (F.col("copies") - F.col("survives").cast("long")).alias("copies"))
    regionless = F.struct(F.array(F.lit("missing_region")).alias("reasons"),
                          (F.col("survives") & missing_region(region)).cast("long").alias("copies"))
    counted = (ranked.select("dataset", "record_id", "load_date", F.inline(F.array(lost, regionless)))
               .where(F.col("copies") > 0))
    return one_row_per_copy(counted)


def _rejected_alone(judged: DataFrame, key: str, region: str, master: DataFrame | None = None) -> DataFrame:
    """As ``_rejected``, for rows whose ids come once: each valid one survives, so nothing is grouped."""
    if master is not None:
        judged, region = attach_region(judged, master), "region"
    reasons = F.when(F.size("reasons") > 0, F.col("reasons")).when(missing_region(region), F.array(F.lit("missing_region")))
    return judged.select("dataset", F.col(key).alias("record_id"), "load_date", reasons.alias("reasons")).where("reasons IS NOT NULL")


def one_row_per_copy(counted: DataFrame) -> DataFrame:
    """The quarantine rows that ``counted`` holds with their number of ``copies``."""
    runs = counted.withColumn("start", F.explode(F.sequence(F.lit(1).cast("long"), "copies", F.lit(COPIES_PER_RUN).cast("long"))))
    last = F.least(F.col("start") + (COPIES_PER_RUN - 1), F.col("copies"))
    return runs.withColumn("copy", F.explode(F.sequence("start", last))).select(*QUARANTINE_COLUMNS)


def judge_store_lines(raw: DataFrame, store_directory: DataFrame) -> DataFrame:
    """Typed point-of-sale lines with the ``reasons`` for which each is rejected (none if valid)."""
    flagged = flag_orphans(type_store_lines(raw), "store_id", store_directory, "store_id", "_orphan")
    return flagged.withColumn("reasons", _reasons(store_row_rules() + [("orphan_store", F.col("_orphan"))])).drop("_orphan")


def quarantine_rejects(store_lines: DataFrame, web_orders: DataFrame,
                       api_records: DataFrame | None, store_directory: DataFrame,
                       product_master: DataFrame, store_master: DataFrame,
                       repeated_lines: DataFrame | None = None, repeated_orders: DataFrame | None = None) -> DataFrame:
    """Every sales row the cleansing rejects, with every rule it breaks.

    A row that breaks no rule but loses the one-row-per-id choice gets only
    'duplicate'; a survivor that the fact drops for lack of a region gets only
    'missing_region'.  Per dataset, raw rows = these rows + the fact's rows.
    The lists of ``repeated_ids`` may be given, so that only their rows are grouped.
    """
    def judge_lines(lines: DataFrame) -> DataFrame:
        return judge_store_lines(lines, store_directory).withColumn("dataset", F.lit("store_pos_lines"))

    def judge_orders(orders: DataFrame) -> DataFrame:
        flagged = flag_orphans(orders, "product_id", product_master, "product_id", "_orphan")
        return flagged.withColumn("reasons", _reasons(online_row_rules() + [("orphan_product", F.col("_orphan"))]))

    parts = []
    for rows, judge, repeated, key, order, place in (
            (store_lines, judge_lines, repeated_lines, "transaction_id", STORE_SALES_ORDER, ("store_id", store_master)),
            (type_online_orders(web_orders, api_records), judge_orders, repeated_orders, "order_id", ONLINE_SALES_ORDER, ("shipping_region",))):
        if repeated is not None:
            single, rows = split_repeated(rows, key, repeated)
            parts.append(_rejected_alone(judge(single), key, *place))
        parts.append(_rejected(judge(rows), key, order, *place))
    return reduce(DataFrame.unionByName, parts)
