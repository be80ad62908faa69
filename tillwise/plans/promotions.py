"""Queries for promotion campaigns and their effect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.functions.numeric import as_doubles
from tillwise.operators import promotions, uplift
from tillwise.sources import schemas
from tillwise.sources.catalog import Catalog


def _load_promo_days(catalog: Catalog) -> DataFrame:
    return uplift.label_promo_days(catalog.revenue_series, catalog.promotions)


def promo_calendar(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the active campaign count and mean discount for each sales date."""
    catalog = Catalog(spark, tables)
    return promotions.with_promo_calendar(
        catalog.raw(schemas.LEDGER).select("sales_date").distinct(), catalog.promotions
    )


def promo_usage(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize volume, revenue and discount for order lines with and without a promotion."""
    return as_doubles(promotions.summarize_promo_usage(Catalog(spark, tables).lines))


def top_promo_spend(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top ten campaigns by total discount amount."""
    catalog = Catalog(spark, tables)
    return as_doubles(
        promotions.get_top_promos_by_spend(catalog.lines, catalog.promotions)
    )


def promo_regression_uplift(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate promotion uplift per store by calendar-adjusted regression, with confidence interval and significance."""
    return uplift.estimate_regression_uplift(_load_promo_days(Catalog(spark, tables)))


def promo_matched_uplift(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate promotion uplift per store by matching days on calendar month and weekday."""
    return uplift.estimate_matched_uplift(_load_promo_days(Catalog(spark, tables)))


def promo_exposure(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each store's share of days on promotion, along with its revenue."""
    catalog = Catalog(spark, tables)
    return as_doubles(
        promotions.compute_promo_exposure(catalog.revenue_series, catalog.promotions)
    )


def discount_band_economics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute net revenue and ROI per discount band, and the gain from using only the best band."""
    catalog = Catalog(spark, tables)
    return as_doubles(
        promotions.discount_band_economics(catalog.lines, catalog.promotions).drop(
            "has_best_roi"
        )
    )
