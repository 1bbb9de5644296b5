"""Jobs over the sales model: silver tables, the fact, marts, measures and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators import approx, customers, marts, measures, reports, restatement, retail
from martkit.plans.incremental import load_increment
from martkit.plans.model import SalesModel
from martkit.session import run_folder
from martkit.sources.files import overwrite_table

#: Slice applied by the dashboard pages in the published example.
SLICE_DATES = ("2025-03-01", "2025-05-31")
SLICE_REGIONS = ("Benelux", "Iberia")
SLICE_CHANNEL = "Online"
#: Dates, products and categories shown by the filtered measures of the published example.
MEASURED_DATES = ("2026-01-01", "2026-05-31")
BEST_SELLER_RANK = 10
SELECTED_CATEGORIES = ("Footwear", "Garden", "Office")
#: The month whose sales tiles are shown in the published example.
TILES_MONTH = "2025-11"
#: Date range of the revenue-versus-margin chart in the published example.
MARGIN_DATES = ("2025-06-01", "2025-08-31")


def _model(spark: SparkSession, folder: str) -> SalesModel:
    return SalesModel.load(spark, folder)


# silver ---------------------------------------------------------------------------

def cleanse_store_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Silver in-store sales: typed, imputed, valid lines of known stores, one per transaction."""
    return _model(spark, folder).store_sales


def cleanse_online_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Silver online sales from web orders and order-API records, one row per order."""
    return _model(spark, folder).online_sales


def cleanse_product_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Silver catalog: priced products with decimal cost and price and a tidy category."""
    return _model(spark, folder).catalog


def cleanse_store_master(spark: SparkSession, folder: str) -> DataFrame:
    """Silver store master: one row per store with its region trimmed."""
    return _model(spark, folder).store_master


def build_sales_unified(spark: SparkSession, folder: str) -> DataFrame:
    """The sales fact of both channels with a region, keyed by sale id and channel."""
    return _model(spark, folder).fact


def enrich_products(spark: SparkSession, folder: str) -> DataFrame:
    """The sales fact with product name, category, sub-category and unit cost attached."""
    return _model(spark, folder).enriched


def flatten_order_pages(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per order record of every valid order-API page; the other pages are stored with the reason."""
    model = _model(spark, folder)
    overwrite_table(model.invalid_pages, f"{run_folder(spark, 'quarantine')}/invalid_order_pages")
    return model.api_records


def quarantine_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Write every rejected sales row, with all the rules it breaks, as a table and return it."""
    return spark.read.parquet(overwrite_table(_model(spark, folder).quarantine, run_folder(spark, "quarantine")))


def slice_by_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched sales of spring 2025 for two regions, online channel only."""
    return retail.slice_by_dimensions(_model(spark, folder).enriched, SLICE_DATES[0],
                                      SLICE_DATES[1], SLICE_REGIONS, SLICE_CHANNEL)


# gold -----------------------------------------------------------------------------

def sales_performance_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily mart per sale date, region and channel."""
    return marts.sales_performance_daily(_model(spark, folder).enriched)


def sales_performance_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mart per month, region and channel."""
    return marts.sales_performance_monthly(_model(spark, folder).enriched)


def product_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Product mart with a unique revenue rank inside each category."""
    return marts.product_trends(_model(spark, folder).enriched)


def category_trends_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Units and revenue per month and category."""
    return marts.category_trends_monthly(_model(spark, folder).enriched)


def regional_insights(spark: SparkSession, folder: str) -> DataFrame:
    """Regional mart with mean transaction value and a unique revenue rank."""
    return marts.regional_insights(_model(spark, folder).enriched)


def regional_channel_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and transactions per region and channel."""
    return marts.regional_channel_mix(_model(spark, folder).enriched)


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Contiguous calendar over the fact's sale dates."""
    return marts.dim_date(_model(spark, folder).fact)


def dim_region(spark: SparkSession, folder: str) -> DataFrame:
    """Region dimension: the regional mart's rows."""
    return marts.dim_region(marts.regional_insights(_model(spark, folder).enriched))


def dim_channel(spark: SparkSession, folder: str) -> DataFrame:
    """The sales channels present in the fact."""
    return marts.dim_channel(_model(spark, folder).fact)


def rolling_mean_7_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue with its mean over the last seven days that had sales."""
    return marts.rolling_mean_rows(_model(spark, folder).daily, 7)


def approx_regional_unique_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers per region (HyperLogLog++)."""
    return approx.approx_unique_customers(_model(spark, folder).fact, "region")


def approx_product_unique_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers per product (HyperLogLog++)."""
    return approx.approx_unique_customers(_model(spark, folder).enriched, "product_id")


# measures -------------------------------------------------------------------------

def headline_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, units, transactions, order value and margin fraction per region and channel."""
    return measures.headline_measures(_model(spark, folder).daily)


def online_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    """Fraction of each region's revenue sold online."""
    return measures.online_revenue_share(_model(spark, folder).daily)


def revenue_mtd(spark: SparkSession, folder: str) -> DataFrame:
    """Month-to-date revenue on every calendar date."""
    m = _model(spark, folder)
    return measures.revenue_mtd(m.daily, m.fact)


def revenue_ytd(spark: SparkSession, folder: str) -> DataFrame:
    """Year-to-date revenue on every calendar date."""
    m = _model(spark, folder)
    return measures.revenue_ytd(m.daily, m.fact)


def rolling_7d_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue over the seven calendar days ending on each date."""
    m = _model(spark, folder)
    return measures.rolling_7d_revenue(m.daily, m.fact)


def revenue_prior_month(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's revenue beside the previous calendar month's."""
    m = _model(spark, folder)
    return measures.revenue_prior_month(m.daily, m.fact)


def revenue_same_period_last_year(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's revenue beside the same month a year earlier."""
    m = _model(spark, folder)
    return measures.revenue_same_period_last_year(m.daily, m.fact)


def revenue_mom_pct(spark: SparkSession, folder: str) -> DataFrame:
    """Month-over-month revenue change as a fraction."""
    m = _model(spark, folder)
    return measures.revenue_mom_pct(m.daily, m.fact)


def revenue_yoy_pct(spark: SparkSession, folder: str) -> DataFrame:
    """Year-over-year revenue change as a fraction."""
    m = _model(spark, folder)
    return measures.revenue_yoy_pct(m.daily, m.fact)


def product_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Per category: revenue, units, summed unique customers and revenue per customer."""
    return measures.product_measures(_model(spark, folder).products)


def top_n_products_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue of the ten best-selling product names, ties at the cut included."""
    return measures.top_n_products_revenue(_model(spark, folder).products, 10)


def category_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's fraction of product revenue."""
    return measures.category_revenue_share(_model(spark, folder).products)


def category_rank_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Tie-sharing revenue rank of every category."""
    return measures.category_rank_by_revenue(_model(spark, folder).products)


def region_revenue_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Tie-sharing revenue rank of every region."""
    return measures.region_revenue_rank(_model(spark, folder).regional)


def region_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each region's fraction of regional revenue."""
    return measures.region_revenue_share(_model(spark, folder).regional)


def avg_transaction_value_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Unweighted mean of the regions' average transaction values."""
    return measures.avg_transaction_value_by_region(_model(spark, folder).regional)


def regions_above_global_average(spark: SparkSession, folder: str) -> DataFrame:
    """How many regions sell more than the mean per region."""
    return measures.regions_above_global_average(_model(spark, folder).regional)


# reports --------------------------------------------------------------------------

def sales_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Sales overview tiles, with the latest month's change."""
    m = _model(spark, folder)
    return reports.sales_kpis(m.daily, m.fact)


def daily_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue and transactions per channel, in date order."""
    return reports.daily_revenue_trend(_model(spark, folder).daily, by_channel=True)


def revenue_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and revenue share per channel."""
    return reports.revenue_by_channel(_model(spark, folder).daily)


def revenue_vs_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue and margin fraction over summer 2025."""
    return reports.revenue_vs_margin(_model(spark, folder).daily, *MARGIN_DATES)


def top_regions(spark: SparkSession, folder: str) -> DataFrame:
    """The six regions with most revenue, with their position."""
    return reports.top_regions(_model(spark, folder).daily, 6)


def product_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Product overview tiles."""
    return reports.product_kpis(_model(spark, folder).products)


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten products with most revenue, with their position."""
    return reports.top_products(_model(spark, folder).products, 10)


def category_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per category: revenue, units, share and rank, ordered by rank."""
    return reports.category_summary(_model(spark, folder).products)


def category_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per category and sub-category with subtotals and a total."""
    return reports.category_hierarchy(_model(spark, folder).products)


def regional_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Regional overview tiles."""
    return reports.regional_kpis(_model(spark, folder).regional)


def region_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Regions by revenue with tie-sharing rank and their totals."""
    return reports.region_leaderboard(_model(spark, folder).regional)


def channel_share_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Each channel's fraction of its region's revenue."""
    return reports.channel_share_by_region(_model(spark, folder).mix)


# measures and reports with arguments ----------------------------------------------

def region_time_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Every time measure per region and day from January to May 2026."""
    return measures.time_measures(_model(spark, folder).daily, ["region"], *MEASURED_DATES)


def category_measures_filtered(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, share and rank of selected categories, from their best sellers only."""
    return measures.category_measures(_model(spark, folder).products, F.col("rank_in_category") <= BEST_SELLER_RANK, SELECTED_CATEGORIES)


def sales_kpis_for_month(spark: SparkSession, folder: str) -> DataFrame:
    """Sales tiles of November 2025."""
    return reports.sales_kpis_for_month(_model(spark, folder).daily, TILES_MONTH)


def daily_revenue_trend_total(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue and transactions over all channels."""
    return reports.daily_revenue_trend(_model(spark, folder).daily, by_channel=False)


def top_product_names(spark: SparkSession, folder: str) -> DataFrame:
    """The ten product names with most revenue."""
    return reports.top_product_names(_model(spark, folder).products)


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers of each first month buy again later, and for how much."""
    return customers.cohort_retention(_model(spark, folder).fact)


def category_returns_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Online returns per month and category."""
    model = _model(spark, folder)
    return customers.category_returns_monthly(model.online_sales, model.catalog)


def month_close_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's revenue when its books closed, and now."""
    return restatement.month_close_restatement(load_increment(_model(spark, folder).sources))
