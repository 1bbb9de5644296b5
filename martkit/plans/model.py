"""The lazy plan of one full run, from raw sources to the enriched fact.

Nothing here runs a Spark job: each property is a DataFrame built on the
previous ones, so any query that reads, say, ``enriched`` is optimised by
Catalyst end to end (filters and column pruning reach the Parquet scans).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from martkit.operators import marts, retail
from martkit.sources.order_api import flatten_order_pages, invalid_order_pages
from martkit.sources.tables import RetailSources


@dataclass
class SalesModel:
    sources: RetailSources
    #: Stored ``repeated_ids`` of the store lines and of the online orders, where there are any.
    repeated_lines: DataFrame | None = None
    repeated_orders: DataFrame | None = None

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "SalesModel":
        return cls(RetailSources.from_folder(spark, folder))

    @cached_property
    def api_records(self) -> DataFrame:
        return flatten_order_pages(self.sources.order_api_pages)

    @cached_property
    def invalid_pages(self) -> DataFrame:
        return invalid_order_pages(self.sources.order_api_pages)

    @cached_property
    def store_sales(self) -> DataFrame:
        return retail.cleanse_store_sales(self.sources.store_pos_lines, self.sources.store_directory,
                                          repeated=self.repeated_lines)

    @cached_property
    def online_sales(self) -> DataFrame:
        return retail.cleanse_online_sales(self.sources.web_orders, self.api_records,
                                           self.sources.product_master, repeated=self.repeated_orders)

    @cached_property
    def catalog(self) -> DataFrame:
        return retail.cleanse_product_catalog(self.sources.product_master)

    @cached_property
    def store_master(self) -> DataFrame:
        return retail.cleanse_store_master(self.sources.store_directory)

    @cached_property
    def fact(self) -> DataFrame:
        return retail.build_sales_unified(self.store_sales, self.online_sales, self.store_master)

    @cached_property
    def enriched(self) -> DataFrame:
        return retail.enrich_products(self.fact, self.catalog)

    @cached_property
    def quarantine(self) -> DataFrame:
        s = self.sources
        return retail.quarantine_rejects(s.store_pos_lines, s.web_orders, self.api_records,
                                         s.store_directory, s.product_master, self.store_master,
                                         self.repeated_lines, self.repeated_orders)

    # exact (decimal) marts shared by measures and reports
    @cached_property
    def daily(self) -> DataFrame:
        return marts.sales_performance_daily_exact(self.enriched)

    @cached_property
    def products(self) -> DataFrame:
        return marts.product_trends_exact(self.enriched)

    @cached_property
    def regional(self) -> DataFrame:
        return marts.regional_insights_exact(self.enriched)

    @cached_property
    def mix(self) -> DataFrame:
        return marts.regional_channel_mix_exact(self.enriched)
