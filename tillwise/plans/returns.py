"""Queries for returns, refunds and return rate trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.functions.numeric import as_doubles
from tillwise.operators import decomposition, returns, smoothing
from tillwise.series import CATEGORY_RETURN_RATE
from tillwise.sources.catalog import Catalog
from tillwise.sources.storage import materialize


def _load_monthly_volumes(catalog: Catalog) -> DataFrame:
    return returns.compute_monthly_volumes(
        catalog.returns, catalog.lines, catalog.orders, catalog.products
    )


def _load_return_rate_series(catalog: Catalog) -> DataFrame:
    return returns.build_return_rate_series(_load_monthly_volumes(catalog))


def return_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Compute returns per order line sold, by category and by standard size."""
    catalog = Catalog(spark, tables)
    return returns.return_rates(catalog.returns, catalog.lines, catalog.products)


def category_return_reasons(spark: SparkSession, tables: str) -> DataFrame:
    """Rank return reasons by frequency within each category."""
    catalog = Catalog(spark, tables)
    return returns.rank_category_return_reasons(catalog.returns, catalog.products)


def reason_size_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Compute returns by reason and standard size, as a percentage of the order lines sold in that size."""
    catalog = Catalog(spark, tables)
    return returns.compute_reason_rates_by_size(
        catalog.returns, catalog.lines, catalog.products
    )


def reason_category_shares(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the distribution of each return reason across categories."""
    catalog = Catalog(spark, tables)
    return returns.compute_reason_category_shares(catalog.returns, catalog.products)


def refund_hotspots(spark: SparkSession, tables: str) -> DataFrame:
    """Find the top ten combinations of category, size and reason by refund amount."""
    catalog = Catalog(spark, tables)
    return as_doubles(returns.find_refund_hotspots(catalog.returns, catalog.products))


def monthly_return_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the return rate per category on a monthly date spine."""
    return returns.monthly_return_rate(_load_monthly_volumes(Catalog(spark, tables)))


def return_rate_decomposition(spark: SparkSession, tables: str) -> DataFrame:
    """Decompose each category's monthly return rate into trend, seasonal and residual components."""
    components_df = decomposition.decompose(
        _load_return_rate_series(Catalog(spark, tables)), CATEGORY_RETURN_RATE
    )
    return decomposition.with_decomposition_summary(components_df, CATEGORY_RETURN_RATE)


def return_rate_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Forecast each category's return rate six months ahead, with an 80% prediction interval and a drift baseline."""
    rates_df = materialize(
        _load_return_rate_series(Catalog(spark, tables)), "return-rates"
    )
    return smoothing.forecast_holt_winters(rates_df, CATEGORY_RETURN_RATE).drop(
        "drift_gap"
    )


def return_rate_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    """Flag months whose absolute return rate residual exceeds two standard deviations of the forecast error."""
    rates_df = materialize(
        _load_return_rate_series(Catalog(spark, tables)), "return-rates"
    )
    components_df = decomposition.decompose(rates_df, CATEGORY_RETURN_RATE)
    fits_df = smoothing.fit_holt_winters(rates_df, CATEGORY_RETURN_RATE)
    anomalies_df = decomposition.flag_residual_anomalies(
        components_df, fits_df, CATEGORY_RETURN_RATE
    )
    return anomalies_df.withColumnRenamed("expected", "expected_rate")
