"""Queries for review ratings, their drivers and their financial impact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.functions.numeric import as_doubles
from tillwise.operators import delivery, describe, reviews
from tillwise.sources.catalog import Catalog
from tillwise.sources.storage import materialize


def _load_product_revenue_per_order(catalog: Catalog) -> DataFrame:
    return materialize(
        reviews.product_yields(catalog.reviews, catalog.lines), "product-yields"
    )


def rating_breakdown(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the rating distribution and mean, overall and by product, order and customer attributes."""
    catalog = Catalog(spark, tables)
    return reviews.rating_breakdown(
        catalog.reviews, catalog.products, catalog.orders, catalog.customers
    )


def rating_vs_returns(spark: SparkSession, tables: str) -> DataFrame:
    """Evaluate whether low-rated products have higher return rates."""
    catalog = Catalog(spark, tables)
    return reviews.regress_returns_on_rating(
        catalog.reviews, catalog.lines, catalog.returns
    )


def review_latency(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize how long customers take to review and how ratings vary with that latency."""
    catalog = Catalog(spark, tables)
    latency_df = delivery.latency_grid(
        catalog.reviews, catalog.orders, catalog.shipments
    )
    return delivery.summarize_review_latency(materialize(latency_df, "latency-grid"))


def late_delivery_effect(spark: SparkSession, tables: str) -> DataFrame:
    """Compare ratings for the slowest 10% of deliveries with the rest."""
    catalog = Catalog(spark, tables)
    return delivery.compute_late_delivery_effect(
        delivery.count_ratings_by_transit_time(catalog.reviews, catalog.shipments)
    )


def promo_rating(spark: SparkSession, tables: str) -> DataFrame:
    """Compare ratings for orders with and without a promotion, and by order discount size."""
    catalog = Catalog(spark, tables)
    return reviews.compare_promo_ratings(catalog.reviews, catalog.lines)


def reputation_risk(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each category's monthly ratings and rolling share of negative reviews, with alerts and trends."""
    catalog = Catalog(spark, tables)
    return reviews.compute_reputation_risk(catalog.reviews, catalog.products)


def returner_rating(spark: SparkSession, tables: str) -> DataFrame:
    """Compare ratings between customers with at least one return and those with none."""
    catalog = Catalog(spark, tables)
    return reviews.compare_returner_ratings(
        catalog.reviews, catalog.returns, catalog.orders
    )


def rating_vs_revenue(spark: SparkSession, tables: str) -> DataFrame:
    """Evaluate whether higher-rated products generate more revenue per order."""
    return as_doubles(
        reviews.regress_revenue_on_rating(
            _load_product_revenue_per_order(Catalog(spark, tables))
        )
    )


def rating_yield_density(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a 2D histogram of products by mean rating (10 bins) and revenue per order (20 bins)."""
    return describe.compute_histogram(
        _load_product_revenue_per_order(Catalog(spark, tables)),
        {"mean_rating": 10, "order_yield": 20},
    )


def rating_uplift(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate revenue uplift per category if low-rated products matched the revenue per order of high-rated ones."""
    catalog = Catalog(spark, tables)
    return as_doubles(
        reviews.estimate_rating_uplift(
            _load_product_revenue_per_order(catalog), catalog.products
        )
    )


def poor_product_refunds(spark: SparkSession, tables: str) -> DataFrame:
    """List each low-rated product with its refunds and quality-check flag."""
    catalog = Catalog(spark, tables)
    return as_doubles(reviews.poor_products(catalog.reviews, catalog.returns))
