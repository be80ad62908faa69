"""Queries on revenue, cost and margin."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.functions.numeric import as_doubles
from tillwise.operators import describe, quality, sales
from tillwise.series import STORE_REVENUE
from tillwise.sources import schemas
from tillwise.sources.catalog import Catalog


def ledger_date_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Find the dates missing from each store's ledger between its first and last date."""
    return quality.find_date_gaps(Catalog(spark, tables).raw(schemas.LEDGER))


def order_values(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the line count, undiscounted value and discount of every order that has lines."""
    return as_doubles(sales.order_values(Catalog(spark, tables).lines))


def daily_category_series(spark: SparkSession, tables: str) -> DataFrame:
    """Build gap-filled daily revenue and cost series per category for forecasting."""
    catalog = Catalog(spark, tables)
    return as_doubles(
        sales.daily_category_series(catalog.lines, catalog.orders, catalog.products)
    )


def monthly_pnl(spark: SparkSession, tables: str) -> DataFrame:
    """Compute revenue, cost, gross profit and margin per store and month."""
    return as_doubles(sales.monthly_pnl(Catalog(spark, tables).ledger))


def yearly_growth(spark: SparkSession, tables: str) -> DataFrame:
    """Compute totals, margin and revenue growth per store and year."""
    return as_doubles(sales.yearly_growth(Catalog(spark, tables).ledger))


def seasonality_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each store's mean revenue by calendar month and weekday, with its peaks and troughs."""
    return as_doubles(sales.seasonality_profile(Catalog(spark, tables).revenue_series))


def revenue_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Compute box-plot statistics of daily revenue per store and year."""
    return sales.compute_yearly_distribution(Catalog(spark, tables).revenue_series)


def store_revenue_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the date range and box-plot statistics of each store's full revenue history."""
    return describe.compute_boxplot_stats(
        Catalog(spark, tables).revenue_series, STORE_REVENUE
    )


def revenue_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Compute revenue, revenue share and list-price margin by category and by segment."""
    catalog = Catalog(spark, tables)
    return as_doubles(sales.revenue_mix(catalog.lines, catalog.products))


def region_revenue(spark: SparkSession, tables: str) -> DataFrame:
    """Rank delivery regions by the value of their orders."""
    catalog = Catalog(spark, tables)
    return as_doubles(
        sales.region_revenue(catalog.orders, catalog.lines, catalog.geography)
    )


def approx_order_value_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Compute approximate percentiles of order value per region and year."""
    catalog = Catalog(spark, tables)
    return sales.estimate_order_value_quantiles(
        catalog.orders, catalog.lines, catalog.geography
    )


def payment_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize the payment methods of cancelled orders, and the mean payment by installment count."""
    return as_doubles(sales.compute_payment_mix(Catalog(spark, tables).orders))
