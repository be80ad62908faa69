"""Queries for inventory health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import inventory
from tillwise.sources.catalog import Catalog


def inventory_monthly_health(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize fill rate, stockouts, overstock and units sold per month and overall."""
    return inventory.inventory_health(Catalog(spark, tables).inventory)


def stock_imbalance(spark: SparkSession, tables: str) -> DataFrame:
    """Compare stockouts and overstock per category, with slow movers and the clearance target."""
    return inventory.compute_stock_imbalance(Catalog(spark, tables).inventory)


def stockout_leading_indicator(spark: SparkSession, tables: str) -> DataFrame:
    """Evaluate whether a category's fill rate predicts its stockouts in the following month."""
    return inventory.evaluate_stockout_indicator(
        inventory.stockout_months(Catalog(spark, tables).inventory)
    )


def stock_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Build monthly alerts per category for frequent stockouts and drops in fill rate."""
    return inventory.build_stock_alerts(Catalog(spark, tables).inventory)
