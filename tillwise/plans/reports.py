"""Queries that run a report job, write its output to scratch storage and return its main table.

To persist all of a report's tables, call the job in ``tillwise.jobs.reports`` with your own output directory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillwise.jobs import reports
from tillwise.sources.catalog import Catalog
from tillwise.sources.storage import Report, create_scratch_folder


def _run_report_job(
    job: Callable[[Catalog, str], Report], spark: SparkSession, tables: str
) -> Report:
    return job(Catalog(spark, tables), create_scratch_folder(spark, job.__name__))


def data_quality_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Audit all raw tables for size, nulls, orphan records, duplicate keys, business rule violations and date gaps."""
    return _run_report_job(reports.data_quality, spark, tables)["findings"]


def ten_business_questions(spark: SparkSession, tables: str) -> DataFrame:
    """Answer the ten standard business questions on customers, margins, returns, traffic and payments."""
    return _run_report_job(reports.business_questions, spark, tables)["answers"].drop(
        "wording"
    )


def executive_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Report the headline KPIs across all business areas."""
    return _run_report_job(reports.executive_summary, spark, tables)["kpis"]


def customer_lifetime_value(spark: SparkSession, tables: str) -> DataFrame:
    """Report each customer's lifetime value, computed from order lines and from payments."""
    return _run_report_job(reports.lifetime_value, spark, tables)["customers"]


def customer_value_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report lifetime value and loyalty per acquisition channel, and the gain from reallocating budget to the best."""
    return _run_report_job(reports.customer_value, spark, tables)["channels"]


def promotion_effect_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report naive, regression-adjusted and matched uplift per store, and the naive estimate's bias."""
    return _run_report_job(reports.promotion_effect, spark, tables)["uplift"]


def returns_cost_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report refunds per return reason, with the savings, ROI and payback from addressing it."""
    return _run_report_job(reports.returns_cost, spark, tables)["reasons"]


def stockout_loss_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report revenue lost to stockouts per category, with the recoverable amount and priority."""
    return _run_report_job(reports.stockout_loss, spark, tables)["losses"]


def traffic_funnel_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report the conversion funnel: sessions, visitors, orders and revenue."""
    return _run_report_job(reports.traffic_funnel, spark, tables)["funnel"]


def delivery_rating(spark: SparkSession, tables: str) -> DataFrame:
    """Report ratings by shipment transit time in days."""
    return _run_report_job(reports.delivery_rating, spark, tables)["bins"]


def review_action_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report review coverage, low-rated products, their refunds and the savings from fixing them."""
    return _run_report_job(reports.review_actions, spark, tables)["summary"]


def win_back_customers(spark: SparkSession, tables: str) -> DataFrame:
    """List customers who have been inactive for longer than the 75th percentile of gaps between orders."""
    return _run_report_job(reports.win_back, spark, tables)["customers"]


def company_driver_report(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize the company-wide drivers of revenue and stockouts in one row."""
    return _run_report_job(reports.company_influences, spark, tables)["summary"]


def company_return_outlook(spark: SparkSession, tables: str) -> DataFrame:
    """Report the company-wide monthly return rate with its decomposition, anomalies and a six-month forecast."""
    return _run_report_job(reports.return_outlook, spark, tables)["months"]
