"""The standing reports. Each writes one Parquet table per result under a report folder."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame

from tillwise.jobs import releasing_scratch
from tillwise.operators import (
    cohorts,
    company,
    customers,
    delivery,
    inventory,
    overview,
    promotions,
    quality,
    returns,
    reviews,
    sales,
    traffic,
    uplift,
)
from tillwise.operators.reshape import explode_dimensions
from tillwise.session import run_concurrently
from tillwise.sources import schemas
from tillwise.sources.catalog import Catalog
from tillwise.sources.storage import Report, materialize, new_version, write_report

REPORTS: dict[str, Callable[[Catalog, str], Report]] = {}


def _report(job: Callable[..., Report]) -> Callable[..., Report]:
    """List a job in ``REPORTS`` and give each of its runs a new version of the report folder."""

    @releasing_scratch
    @wraps(job)
    def run(shop: Catalog, folder: str, **options: object) -> Report:
        with new_version(shop.spark, folder) as version:
            return job(shop, version, **options)

    REPORTS[job.__name__] = run
    return run


def _distinct_orders(shop: Catalog, *more: str) -> DataFrame:
    """Who ordered when and paid what, and the named columns, without copies: computed once for a whole report."""
    return materialize(
        shop.orders.select(
            "order_id", "customer_id", "order_date", "payment_value", *more
        ),
        "orders",
    )


@_report
def data_quality(shop: Catalog, folder: str) -> Report:
    """Audit every stored row of the catalog; list each table's columns and the missing ledger days."""
    tables = run_concurrently(shop.spark, shop.stored, schemas.TABLES)
    listings = {
        "columns": quality.list_table_columns(tables),
        "missing_ledger_days": quality.find_date_gaps(tables[schemas.LEDGER]),
    }
    report = write_report(folder, listings)
    return report | write_report(
        folder,
        {
            "findings": quality.run_quality_checks(
                tables, ledger_gaps=report["missing_ledger_days"]
            )
        },
    )


@_report
def business_questions(shop: Catalog, folder: str) -> Report:
    """Answer the ten standing questions, with the full ranking behind each answer."""
    orders = _distinct_orders(
        shop, "zip", "order_status", "payment_method", "installments"
    )
    report = write_report(
        folder, {"rankings": overview.rank_candidate_answers(shop, orders)}
    )
    return report | write_report(
        folder, {"answers": overview.select_top_answers(report["rankings"])}
    )


@_report
def executive_summary(shop: Catalog, folder: str) -> Report:
    """The headline KPIs and the company-wide tables behind them."""
    takings = materialize(
        sales.compute_profit_and_loss(shop.ledger, "sales_date"), "company-days"
    )
    return write_report(
        folder,
        {
            "kpis": overview.summarize_kpis(shop, _distinct_orders(shop), takings),
            "monthly_pnl": sales.monthly_pnl(takings, keys=()),
            "yearly_growth": sales.yearly_growth(takings, keys=()),
            "revenue_mix": sales.revenue_mix(shop.lines, shop.products),
            "inventory_health": inventory.inventory_health(shop.inventory),
            "monthly_traffic": traffic.aggregate_monthly_traffic(shop.traffic, keys=()),
        },
    )


@_report
def lifetime_value(shop: Catalog, folder: str) -> Report:
    """Every customer's all-time value from lines and from payments, with the mean and median of each."""
    values = customers.lifetime_value(
        shop.customers.select("customer_id"),
        customers.buyer_totals(shop.orders, shop.lines),
    )
    report = write_report(folder, {"customers": values})
    measures = explode_dimensions(
        report["customers"],
        {name: name for name in ("order_ltv", "payment_ltv")},
        "ltv",
    )
    return report | write_report(
        folder, {"summary": customers.ltv_summary(measures, "ltv", ["dimension"])}
    )


@_report
def customer_value(shop: Catalog, folder: str) -> Report:
    """Signups, purchase rhythm, retention and lifetime value by age group and acquisition channel."""
    orders = _distinct_orders(shop)
    buyers = materialize(customers.buyer_totals(orders, shop.lines), "buyers")
    report = write_report(
        folder,
        {
            "channels": customers.compute_channel_value(shop.customers, buyers),
            "age_groups": customers.compute_ltv_by_segment(
                customers.lifetime_value(shop.customers, buyers)
            ),
            "signups": customers.signup_mix(shop.customers),
            "order_gap_quantiles": customers.compute_gap_quantiles(
                customers.count_order_gaps(orders)
            ),
            "retention_cells": cohorts.cohort_retention(orders),
        },
    )
    return report | write_report(
        folder,
        {"retention_matrix": cohorts.retention_matrix(report["retention_cells"])},
    )


@_report
def win_back(shop: Catalog, folder: str, *, quantile: float = 0.75) -> Report:
    """The whole list for a win-back campaign: customers silent for longer than most gaps between orders."""
    return write_report(
        folder,
        {
            "customers": customers.find_lapsed_customers(
                _distinct_orders(shop), quantile
            )
        },
    )


@_report
def company_influences(shop: Catalog, folder: str) -> Report:
    """What moves the whole business's revenue and stockouts: season, weekday, promotions, traffic and fill rate."""
    days = materialize(company.daily_revenue(shop.revenue_series), "company-days")
    report = write_report(
        folder,
        {
            "seasonality": sales.seasonality_profile(days, keys=()),
            "uplifts": company.promotion_uplifts(days, shop.promotions),
            "traffic_fit": company.traffic_fit(days, shop.traffic),
            "stock_months": inventory.stockout_months(shop.inventory, keys=()),
        },
    )
    return report | write_report(
        folder, {"summary": company.influence_summary(*report.values())}
    )


@_report
def return_outlook(shop: Catalog, folder: str) -> Report:
    """The whole business's monthly return rate: trend, season, unusual months and a six-month forecast."""
    volumes = returns.compute_monthly_volumes(
        shop.returns, shop.lines, shop.orders, shop.products, keys=()
    )
    rates = materialize(company.return_rates(volumes), "return-rates")
    report = write_report(folder, {"months": company.return_outlook(rates)})
    return report | write_report(
        folder, {"summary": company.outlook_summary(report["months"])}
    )


@_report
def promotion_effect(shop: Catalog, folder: str) -> Report:
    """The campaign portfolio, what it gave away, and three estimates of what it earned."""
    return write_report(
        folder,
        {
            "uplift": uplift.compare_uplift_estimates(
                uplift.label_promo_days(shop.revenue_series, shop.promotions)
            ),
            "campaign_counts": promotions.summarize_promo_portfolio(shop.promotions),
            "discount_histogram": promotions.discount_histogram(shop.promotions),
            "top_campaigns": promotions.get_top_promos_by_spend(
                shop.lines, shop.promotions
            ),
            "discount_bands": promotions.discount_band_economics(
                shop.lines, shop.promotions
            ),
        },
    )


@_report
def returns_cost(
    shop: Catalog, folder: str, *, size_guide_reduction: float = 0.2
) -> Report:
    """Return rates, refund hotspots and the payback of fixing each reason, a size guide among them."""
    volumes = returns.compute_monthly_volumes(
        shop.returns, shop.lines, shop.orders, shop.products
    )
    reasons = materialize(returns.summarize_refunds_by_reason(shop.returns), "refunds")
    interventions = returns.with_intervention_roi(reasons)
    size_guide = returns.with_intervention_roi(reasons, size_guide_reduction).filter(
        "return_reason = 'wrong_size'"
    )
    return write_report(
        folder,
        {
            "reasons": interventions,
            "return_rates": returns.return_rates(
                shop.returns, shop.lines, shop.products
            ),
            "monthly_return_rate": returns.monthly_return_rate(volumes),
            "hotspots": returns.find_refund_hotspots(shop.returns, shop.products),
            "size_guide": size_guide.select(
                "return_reason", "intervention_cost", "saving", "payback_months"
            ),
            "totals": returns.compute_refund_totals(shop.returns, interventions),
        },
    )


@_report
def stockout_loss(shop: Catalog, folder: str) -> Report:
    """Stock health, overstock and the revenue lost to stockouts."""
    report = write_report(
        folder,
        {
            "losses": inventory.estimate_stockout_loss(shop.inventory, shop.products),
            "monthly_health": inventory.inventory_health(shop.inventory),
            "imbalance": inventory.compute_stock_imbalance(shop.inventory),
        },
    )
    return report | write_report(
        folder, {"totals": inventory.summarize_stockout_losses(report["losses"])}
    )


@_report
def traffic_funnel(shop: Catalog, folder: str) -> Report:
    """The funnel from sessions to revenue, by traffic source, order source and device.

    The devices' uplift is written if the catalog has traffic measured per device.
    """
    labelled = shop.orders.select("order_id", "order_source", "device_type")
    valued = materialize(
        sales.with_order_value(labelled, shop.lines, "left").drop("order_id"),
        "order-values",
    )
    report = write_report(
        folder,
        {
            "funnel": traffic.build_conversion_funnel(
                shop.traffic, valued, shop.ledger
            ),
            "traffic_sources": traffic.score_traffic_sources(shop.traffic, keys=()),
            "order_sources": traffic.summarize_order_value(valued, "order_source"),
            "devices": traffic.build_device_funnel(valued, shop.traffic),
            "correlations": traffic.compute_traffic_correlation(
                traffic.join_daily_traffic(shop.revenue_series, shop.traffic)
            ),
        },
    )
    opportunities = {
        "source_opportunity": traffic.source_opportunity(
            report["traffic_sources"], keys=()
        )
    }
    if shop.has(schemas.DEVICE_TRAFFIC):
        opportunities["device_uplift"] = traffic.device_uplift(
            valued, shop.device_traffic
        )
    return report | write_report(folder, opportunities)


@_report
def delivery_rating(shop: Catalog, folder: str) -> Report:
    """Ratings against days in transit, as a grid of counts and by transit bin."""
    report = write_report(
        folder,
        {"grid": delivery.count_ratings_by_transit_time(shop.reviews, shop.shipments)},
    )
    return report | write_report(
        folder, {"bins": delivery.delivery_rating(report["grid"])}
    )


@_report
def review_actions(shop: Catalog, folder: str) -> Report:
    """Review coverage and sentiment, and the poorly rated products worth fixing."""
    report = write_report(
        folder,
        {
            "poor_products": reviews.poor_products(shop.reviews, shop.returns),
            "category_stars": reviews.compute_star_distribution(
                shop.reviews, shop.products
            ),
            "late_deliveries": delivery.compute_late_delivery_effect(
                delivery.count_ratings_by_transit_time(shop.reviews, shop.shipments)
            ),
            "monthly_sentiment": reviews.compute_reputation_risk(shop.reviews),
        },
    )
    summary = reviews.summarize_reviews(
        shop.reviews, shop.orders, report["poor_products"]
    )
    return report | write_report(folder, {"summary": summary})
