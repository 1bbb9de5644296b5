"""Order-API pages: unnest the saved JSON responses into one row per order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit import schemas
from martkit.functions.columns import integer_text, to_decimal, to_flag

#: Columns of one flattened order record.
ORDER_RECORD_COLUMNS = (
    "page_id", "position", "load_date", "order_id", "product_id", "quantity", "unit_price",
    "shipping_region", "channel", "order_total", "order_ts", "customer_id", "is_returned",
)


def _parse(pages: DataFrame) -> DataFrame:
    """Each page with the JSON text of its order elements, NULL unless the body is one valid document.

    Spark's parsers stop after the first complete value.  Inside brackets, text after the document
    breaks the whole, so such a body is invalid too.
    """
    body = F.col("body")
    valid = F.try_parse_json(F.concat(F.lit('[{"page":'), body, F.lit("}]"))).isNotNull()
    orders = F.from_json(body, "orders array<string>").getField("orders")
    return pages.select("page_id", "load_date", F.when(valid, orders).alias("_orders"), valid.alias("_is_json"))


def flatten_order_pages(pages: DataFrame) -> DataFrame:
    """One typed row per element of ``orders`` of every page whose body parses.

    Fields are read by name; an absent field or JSON null gives NULL and extra
    fields are ignored.  ``quantity`` keeps only JSON integers or integer text,
    amounts become exact decimals and ``is_returned`` accepts true/false or 1/0.
    A page fetched twice yields its records under both page ids.  An element that is no
    object has only NULL fields, and leaves the other elements of its page alone.
    """
    exploded = (_parse(pages)
                .where(F.col("_orders").isNotNull())
                .select("page_id", "load_date", F.posexplode("_orders").alias("position", "element"))
                .withColumn("o", F.from_json("element", schemas.ORDER_API_RECORD)))
    o = F.col("o")
    return exploded.select(
        "page_id",
        F.col("position").cast(T.IntegerType()).alias("position"),
        "load_date",
        o.getField("order_id").alias("order_id"),
        o.getField("product_id").alias("product_id"),
        integer_text(o.getField("quantity")).alias("quantity"),
        to_decimal(o.getField("unit_price")).alias("unit_price"),
        o.getField("shipping_region").alias("shipping_region"),
        o.getField("channel").alias("channel"),
        to_decimal(o.getField("order_total")).alias("order_total"),
        o.getField("order_ts").alias("order_ts"),
        o.getField("customer_id").alias("customer_id"),
        to_flag(o.getField("is_returned")).alias("is_returned"),
    )


def invalid_order_pages(pages: DataFrame) -> DataFrame:
    """Pages that yield no records, with the reason: quarantined, never dropped silently."""
    return (_parse(pages)
            .where(F.col("_orders").isNull())
            .select("page_id", "load_date",
                    F.when(F.col("_is_json"), F.lit("no_orders_array"))
                    .otherwise(F.lit("invalid_json")).alias("reason")))


def read_json_records(documents: DataFrame, collection: str, mapping: dict[str, str],
                      body: str = "body", keep: tuple[str, ...] = ()) -> DataFrame:
    """Unnest the array ``collection`` of each JSON document into one row per element.

    ``mapping`` maps an output column to a field name of the element; values
    are read as text (numbers and booleans keep their JSON spelling) and an
    absent field is NULL.  ``keep`` columns of the document are carried along
    and ``position`` is the element's 0-based index.  Documents that do not
    parse, or whose ``collection`` is not an array, yield no rows.
    """
    fields = dict.fromkeys(mapping.values())
    element = T.StructType([T.StructField(f, T.StringType(), True) for f in fields])
    schema = T.StructType([T.StructField(collection, T.ArrayType(element), True)])
    items = F.from_json(F.col(body), schema).getField(collection)
    parsed = documents.select(*keep, items.alias("_items"))
    rows = parsed.select(*keep, F.posexplode("_items").alias("position", "_item"))
    return rows.select(*keep, F.col("position").cast(T.IntegerType()).alias("position"),
                       *[F.col("_item").getField(src).alias(out) for out, src in mapping.items()])
