"""The raw retail sources as a bundle of DataFrames.

A *source folder* holds one Parquet table per source, named after it
(``store_pos_lines.parquet`` and so on).  Every reader selects the declared
columns explicitly so the scan reads nothing else.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit import schemas

SALES_SOURCES = ("store_pos_lines", "web_orders", "order_api_pages")
CHECKED_SOURCES = ("store_pos_lines", "web_orders")
MASTER_SOURCES = ("product_master", "store_directory")

_DECLARED = {
    "store_pos_lines": schemas.STORE_POS_LINES,
    "web_orders": schemas.WEB_ORDERS,
    "order_api_pages": schemas.ORDER_API_PAGES,
    "product_master": schemas.PRODUCT_MASTER,
    "store_directory": schemas.STORE_DIRECTORY,
    "dq_check_log": schemas.DQ_CHECK_LOG,
}


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one source table with its declared schema (columns in declared order).

    Declaring the schema skips Parquet schema inference, which would run a
    job over the file footers before any query is planned; a declared column
    absent from the files reads as NULL.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = _DECLARED.get(name)
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path)


def read_landed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one source table with the schema its files really have, for checks of that schema."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class RetailSources:
    """The five retail inputs of one run (the quality log is read separately)."""

    store_pos_lines: DataFrame
    web_orders: DataFrame
    order_api_pages: DataFrame
    product_master: DataFrame
    store_directory: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "RetailSources":
        return cls(*(read_source(spark, folder, n) for n in SALES_SOURCES + MASTER_SOURCES))

    @classmethod
    def as_landed(cls, spark: SparkSession, folder: str) -> "RetailSources":
        """The sources for validation: a column absent from the sales lines or web orders is absent here too.

        Only these two have their schema checked, and finding it reads their file footers.
        """
        return cls(*((read_landed if n in CHECKED_SOURCES else read_source)(spark, folder, n) for n in SALES_SOURCES + MASTER_SOURCES))

    def loads_until(self, load_date) -> "RetailSources":
        """Snapshot of the sales rows that arrived on or before ``load_date``."""
        d = F.lit(load_date).cast("date")
        return replace(
            self,
            store_pos_lines=self.store_pos_lines.where(F.col("load_date") <= d),
            web_orders=self.web_orders.where(F.col("load_date") <= d),
            order_api_pages=self.order_api_pages.where(F.col("load_date") <= d),
        )

    def only_loads(self, load_dates) -> "RetailSources":
        """The sales rows of the given loads; master tables stay whole."""
        dates = [F.lit(d).cast("date") for d in load_dates]
        return replace(
            self,
            store_pos_lines=self.store_pos_lines.where(F.col("load_date").isin(*dates)),
            web_orders=self.web_orders.where(F.col("load_date").isin(*dates)),
            order_api_pages=self.order_api_pages.where(F.col("load_date").isin(*dates)),
        )


def read_check_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_source(spark, folder, "dq_check_log")
