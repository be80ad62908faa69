"""Tests for company-level reports, which aggregate the whole business into a single time series."""

import numpy as np
import pytest

from tests.made_up import make_edge_case_tables
from tests.support import day, collect_rows, write_catalog
from tillwise import Catalog
from tillwise.jobs import reports as jobs
from tillwise.plans import all_queries, reports
from tillwise.session import run_concurrently
from tillwise.sources import schemas


def test_return_rate_includes_uncategorised_and_unknown_products(spark, tmp_path):
    order_dates = {1: "2020-01-05", 2: "2020-02-05", 3: "2020-04-05", 4: "2020-05-05"}
    order_lines = [
        (1, 7),
        (2, 7),
        (2, 8),
        (2, 99),
        (2, None),
        (3, 8),
        (3, 8),
        (4, 7),
        (404, 7),
    ]
    returns = [
        (8, "2020-02-09"),
        (None, "2020-03-01"),
        (99, "2020-04-01"),
        (99, "2020-04-01"),
        (7, "2020-06-01"),
    ]
    tables = {
        schemas.ORDERS: [
            {"order_id": order_id, "order_date": date}
            for order_id, date in order_dates.items()
        ]
        * 2,
        schemas.PRODUCTS: [{"product_id": 7, "category": "Shoes"}, {"product_id": 8}],
        schemas.LINES: [
            {"order_id": order_id, "product_id": product_id}
            for order_id, product_id in order_lines
        ],
        schemas.RETURNS: [
            {"order_id": 404, "product_id": product_id, "return_date": date}
            for product_id, date in returns
        ],
    }
    outlook_df = reports.company_return_outlook(spark, write_catalog(tmp_path, tables))
    rows = collect_rows(
        outlook_df,
        "month_start",
        "step",
        "n_lines",
        "n_returns",
        "return_rate",
        "drift_forecast",
    )
    assert rows[:4] == [
        (day("2020-02-01"), 0, 4, 1, 0.25, None),
        (day("2020-03-01"), 0, 0, 1, 0, None),
        (day("2020-04-01"), 0, 2, 2, 1, None),
        (day("2020-05-01"), 1, None, None, None, pytest.approx(1.375)),
    ]
    assert (
        collect_rows(
            outlook_df, "trend", "is_anomaly", "forecast", "sigma", "peak_month"
        )
        == [(None,) * 5] * 9
    )


def test_outlook_detects_injected_trend_seasonality_and_spike(spark, tmp_path):
    month_starts = [f"{2015 + i // 12}-{i % 12 + 1:02d}-01" for i in range(72)]
    return_counts = [10 + i + 20 * (i % 12 == 11) + 80 * (i == 40) for i in range(72)]
    tables = {
        schemas.ORDERS: [
            {"order_id": i, "order_date": start} for i, start in enumerate(month_starts)
        ],
        schemas.LINES: [{"order_id": i} for i in range(72)] * 200,
        schemas.RETURNS: [
            {"return_date": start}
            for start, n in zip(month_starts, return_counts)
            for _ in range(n)
        ],
    }
    report = jobs.return_outlook(
        Catalog(spark, write_catalog(tmp_path / "tables", tables)),
        str(tmp_path / "report"),
    )
    summary = report["summary"].first()
    months = report["months"].orderBy("month_start").toPandas()
    history, forecast = months[:72], months[72:]
    assert (summary.direction, summary.anomalous_months) == (
        "rising",
        [day(month_starts[40])],
    )
    assert summary.annual_change == pytest.approx(12 / 200, rel=0.02)
    assert (
        summary.drift_gap
        == abs(forecast["forecast"] - forecast["drift_forecast"]).iloc[-1]
    )
    assert (
        set(months["peak_month"]) == {12} and months["sigma"].nunique(dropna=False) == 1
    )
    np.testing.assert_allclose(
        history[["trend", "seasonal", "residual"]].sum(axis=1),
        np.divide(return_counts, 200),
    )
    np.testing.assert_allclose(forecast["forecast"], np.arange(82, 88) / 200, atol=0.08)
    np.testing.assert_allclose(
        forecast["band_high"] - forecast["forecast"], 1.28 * forecast["sigma"]
    )
    assert forecast["is_anomaly"].isna().all() and history["forecast"].isna().all()


def test_company_metrics_match_single_merged_store_and_category(
    spark, awkward, tmp_path
):
    tables = make_edge_case_tables(seed=1)
    daily_totals = awkward.revenue_series.groupBy("sales_date").sum("revenue").collect()
    tables[schemas.LEDGER] = [
        {"store_id": 1, "sales_date": date, "revenue": revenue}
        for date, revenue in daily_totals
    ]
    tables[schemas.TRAFFIC] = [row | {"store_id": 1} for row in tables[schemas.TRAFFIC]]
    tables[schemas.INVENTORY] = [
        row | {"category": "all"} for row in tables[schemas.INVENTORY]
    ]
    merged_root = write_catalog(tmp_path, tables)
    prefixes = {
        "promotion_effect_report": "",
        "promo_regression_uplift": "promo_",
        "lagged_traffic_fit": "traffic_",
        "stockout_leading_indicator": "stock_",
    }
    query_names = [*prefixes, "seasonality_profile"]
    results = run_concurrently(
        spark,
        lambda name: all_queries()[name](spark, merged_root).collect(),
        query_names,
    )
    expected = {
        prefixes[name] + key: value
        for name in prefixes
        for key, value in results[name][0].asDict().items()
    }
    for row in results["seasonality_profile"]:
        expected |= {
            f"{extremum}_{row.dimension}": row.bucket
            for extremum in ("peak", "low")
            if row[f"is_{extremum}"]
        }
        if row.is_peak and row.dimension == "weekday":
            expected |= {"workday_lift": row.workday_lift, "n_days": len(daily_totals)}

    (actual,) = reports.company_driver_report(spark, awkward.root).collect()
    assert len(actual) == 22 and None not in actual
    assert actual.asDict() == pytest.approx(
        {name: expected[name] for name in actual.asDict()}
    )
