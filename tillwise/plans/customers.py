"""Queries for customer activity, lifetime value and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.functions.numeric import as_doubles
from tillwise.operators import cohorts, customers, sales
from tillwise.sources import schemas
from tillwise.sources.catalog import Catalog
from tillwise.sources.storage import create_scratch_folder
from tillwise.streaming.cohort_merge import CohortStore


def _load_order_counts(catalog: Catalog) -> DataFrame:
    return customers.lifetime_value(
        catalog.customers, customers.buyer_totals(catalog.orders)
    )


def signup_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Count customers by signup year, acquisition channel and gender."""
    return customers.signup_mix(Catalog(spark, tables).customers)


def order_frequency(spark: SparkSession, tables: str) -> DataFrame:
    """Count customers by number of orders, including those with none."""
    return customers.compute_order_frequency(_load_order_counts(Catalog(spark, tables)))


def repeat_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Compute repeat and one-time purchase rates overall, by acquisition channel and by age group."""
    return customers.compute_repeat_rates(_load_order_counts(Catalog(spark, tables)))


def order_gap_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a histogram and exact percentiles of the days between a customer's consecutive orders."""
    return customers.compute_gap_distribution(
        customers.count_order_gaps(Catalog(spark, tables).orders)
    )


def ltv_by_age_group(spark: SparkSession, tables: str) -> DataFrame:
    """Compute lifetime value per age group and the potential gain from improving the lowest-value group."""
    catalog = Catalog(spark, tables)
    ltv_df = customers.lifetime_value(
        catalog.customers, customers.buyer_totals(catalog.orders, catalog.lines)
    )
    return as_doubles(customers.compute_ltv_by_segment(ltv_df).drop("bottom_two_gain"))


def approx_active_customers(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate distinct buyers per category by month, by year and over all time."""
    catalog = Catalog(spark, tables)
    return customers.estimate_active_customers(
        catalog.lines, catalog.orders, catalog.products
    )


def cohort_retention(spark: SparkSession, tables: str) -> DataFrame:
    """Compute monthly retention for each first-order cohort."""
    return cohorts.cohort_retention(Catalog(spark, tables).raw(schemas.ORDERS))


def incremental_cohort_merge(spark: SparkSession, tables: str) -> DataFrame:
    """Merge yearly order loads incrementally and return the cohort retention snapshot after each load."""
    store = CohortStore(spark, create_scratch_folder(spark, "cohorts"))
    store.merge_yearly_loads(Catalog(spark, tables).raw(schemas.ORDERS))
    return store.cells().selectExpr("load_no as load_year", "* except (load_no)")


def retention_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the mean retention curve with its spread and churn cliff."""
    return cohorts.retention_curve(cohort_retention(spark, tables))


def retention_milestones(spark: SparkSession, tables: str) -> DataFrame:
    """Return mean retention after 1, 3, 6 and 12 months."""
    return cohorts.retention_milestones(retention_curve(spark, tables))


def cohort_scorecard(spark: SparkSession, tables: str) -> DataFrame:
    """Rank the latest 36 cohorts by early retention and report the trend in cohort quality."""
    return cohorts.cohort_scorecard(cohort_retention(spark, tables))


def cohort_period_leaders(spark: SparkSession, tables: str) -> DataFrame:
    """Find which of the latest 36 cohorts has the highest retention in each period."""
    return cohorts.period_leaders(cohort_retention(spark, tables))


def cohort_dropoff_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the mean, minimum and maximum retention drop-off from month 1 to month 12 for the latest cohorts."""
    return cohorts.dropoff_summary(cohort_scorecard(spark, tables))


def revenue_at_risk(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the revenue lost at the churn cliff, per cohort and per year."""
    catalog = Catalog(spark, tables)
    return cohorts.revenue_at_risk(
        cohort_retention(spark, tables),
        sales.with_order_value(catalog.orders, catalog.lines),
    )
