"""Queries on web traffic and conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.functions.numeric import as_doubles
from tillwise.operators import sales, traffic
from tillwise.sources.catalog import Catalog


def _load_revenue_with_traffic(catalog: Catalog) -> DataFrame:
    return traffic.join_daily_traffic(catalog.revenue_series, catalog.traffic)


def _load_orders_with_value(catalog: Catalog) -> DataFrame:
    return sales.with_order_value(catalog.orders, catalog.lines, "left")


def traffic_monthly(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate traffic volume and engagement per store and month."""
    return traffic.aggregate_monthly_traffic(Catalog(spark, tables).traffic)


def traffic_source_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Score and rank each store's traffic sources by engagement."""
    return traffic.score_traffic_sources(Catalog(spark, tables).traffic)


def traffic_source_opportunity(spark: SparkSession, tables: str) -> DataFrame:
    """Find each store's best and worst source by visitors per session, and the sessions a 15% uplift would add."""
    return traffic.source_opportunity(traffic_source_quality(spark, tables))


def traffic_revenue_correlation(spark: SparkSession, tables: str) -> DataFrame:
    """Compute correlations among each store's daily revenue, sessions, visitors and page views."""
    return traffic.compute_traffic_correlation(
        _load_revenue_with_traffic(Catalog(spark, tables))
    )


def lagged_traffic_fit(spark: SparkSession, tables: str) -> DataFrame:
    """Regress each store's daily revenue on the previous day's sessions."""
    fits = traffic.lagged_traffic_fit(
        _load_revenue_with_traffic(Catalog(spark, tables))
    )
    return fits.drop("mean_x", "mean_y").withColumnRenamed("n", "n_pairs")


def traffic_scenarios(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the revenue impact of traffic changes per store, and the sessions needed to meet its revenue target."""
    return traffic.evaluate_traffic_scenarios(
        traffic.lagged_traffic_fit(_load_revenue_with_traffic(Catalog(spark, tables)))
    )


def order_source_value(spark: SparkSession, tables: str) -> DataFrame:
    """Compute order count, revenue and revenue per order for each order source."""
    catalog = Catalog(spark, tables)
    return as_doubles(
        traffic.summarize_order_value(
            _load_orders_with_value(catalog), "order_source"
        ).drop("mean_order_value")
    )


def device_funnel(spark: SparkSession, tables: str) -> DataFrame:
    """Compute order count, order value and revenue per session for each device type."""
    catalog = Catalog(spark, tables)
    return as_doubles(
        traffic.build_device_funnel(_load_orders_with_value(catalog), catalog.traffic)
    )


def device_uplift(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the revenue uplift if every device matched the best conversion rate, using per-device traffic."""
    catalog = Catalog(spark, tables)
    return as_doubles(
        traffic.device_uplift(_load_orders_with_value(catalog), catalog.device_traffic)
    )
