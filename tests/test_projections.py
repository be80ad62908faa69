import datetime as dt
from collections import defaultdict
from statistics import fmean

import pytest

from tests.support import day, collect_rows, run_sql, table
from tillwise.forecasting import projections
from tillwise.forecasting.covariates import COVARIATE_FEATURES, with_inventory_features
from tillwise.forecasting.horizon import PLANNING_HORIZON, Horizon
from tillwise.operators.inventory import aggregate_monthly_inventory
from tillwise.operators.traffic import aggregate_daily_traffic
from tillwise.plans import equivalent_sql
from tillwise.plans import features as feature_queries
from tillwise.sources import schemas

HORIZON_DAYS = [day("2023-01-01", i) for i in range(548)]


def mean_or_none(values):
    non_null = [value for value in values if value is not None]
    return fmean(non_null) if non_null else None


@pytest.fixture(scope="module")
def walked_traffic(awkward) -> dict[int, dict[dt.date, dict]]:
    """Return actual and projected traffic per store, computed day by day as a reference."""
    traffic_by_store = defaultdict(dict)
    for row in aggregate_daily_traffic(awkward.traffic).collect():
        traffic_by_store[row.store_id][row.traffic_date] = {
            name: row[name] for name in projections.TRAFFIC_MEASURES
        }
    for traffic in traffic_by_store.values():
        for date in HORIZON_DAYS:
            same_month = [
                row
                for traffic_date, row in traffic.items()
                if traffic_date.month == date.month
            ]
            traffic[date] = {
                name: mean_or_none(row[name] for row in same_month)
                for name in projections.TRAFFIC_MEASURES
            }
            traffic[date]["basis"] = "month_mean"
            for lag_days in (364, 365):
                if lagged_row := traffic.get(date - dt.timedelta(days=lag_days)):
                    traffic[date] = lagged_row | {"basis": f"lag_{lag_days}"}
    return traffic_by_store


def test_projected_traffic_matches_reference(spark, awkward, walked_traffic):
    rows = feature_queries.project_traffic(spark, awkward.root).collect()
    assert len(rows) == 548 * len(walked_traffic)
    assert {row.basis for row in rows} == {"lag_365", "lag_364", "month_mean"}
    for row in rows:
        expected = walked_traffic[row.store_id][row.traffic_date]
        assert {name: row[name] for name in expected} == pytest.approx(expected)


def test_traffic_within_horizon_is_ignored_and_months_without_history_are_null(spark):
    rows = [(1, "2015-03-09", 10), (1, "2023-03-01", 999), (2, "2023-01-01", 5)]
    daily = aggregate_daily_traffic(
        table(spark, schemas.TRAFFIC, "store_id traffic_date sessions", rows)
    )
    projected = projections.project_traffic(daily, PLANNING_HORIZON)
    first_year_date = "if(year(traffic_date) = 2023, traffic_date, traffic_date - 365)"
    actual = projected.selectExpr(
        "store_id", f"month({first_year_date}) = 3 as from_march", "sessions"
    ).distinct()
    assert collect_rows(actual, *actual.columns) == [(1, False, None), (1, True, 10)]


def test_future_covariates_match_reference(spark, awkward, walked_traffic):
    def fetch_rows(sql):
        return run_sql(sql, awkward.root).to_pylist()

    sql = equivalent_sql()
    campaigns = fetch_rows(sql["project_promotions"])
    inventory_by_month = {
        row["month_start"]: row for row in fetch_rows(sql["project_inventory"])
    }
    recent_means = fetch_rows(
        f"""SELECT store_id, avg(COLUMNS(* EXCLUDE (store_id, sales_date))) FROM (
                SELECT * FROM ({sql["covariate_features"]})
                SEMI JOIN (FROM shop_daily_ledger WHERE revenue IS NOT NULL) USING (store_id, sales_date)
                QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY sales_date DESC) <= 30
            ) GROUP BY store_id"""
    )
    fallback = {row["store_id"]: row for row in recent_means}

    rows = feature_queries.future_covariates(spark, awkward.root).collect()
    assert len(rows) == 548 * len(fallback)
    for row in rows:
        date, expected = row.forecast_date, dict(
            inventory_by_month.get(row.forecast_date.replace(day=1), {})
        )
        active = [
            campaign
            for campaign in campaigns
            if campaign["start_date"] <= date <= campaign["end_date"]
        ]
        expected["n_active_promos"] = sum(
            campaign["discount_value"] is not None for campaign in active
        )
        expected["has_stackable_promo"] = int(
            any(campaign["stackable_flag"] for campaign in active)
        )
        expected["promo_discount_avg"] = (
            mean_or_none(campaign["discount_value"] for campaign in active) or 0
        )
        if traffic := walked_traffic.get(row.store_id):
            week = [
                traffic[traffic_date]
                for traffic_date in sorted(traffic)
                if traffic_date <= date
            ][-7:]
            bounce_rates = [daily["bounce_rate"] for daily in week]
            expected["bounce_rate_7d"] = (
                None if None in bounce_rates else fmean(bounce_rates)
            )
            expected["session_lag_1"], expected["visitors_lag_1"] = (
                week[-2]["sessions"],
                week[-2]["unique_visitors"],
            )
        for name in COVARIATE_FEATURES:
            expected_value = (
                fallback[row.store_id][name]
                if expected.get(name) is None
                else expected[name]
            )
            assert row[name] == pytest.approx(expected_value), (
                row.store_id,
                date,
                name,
            )


def test_campaigns_repeat_across_full_horizon(spark):
    rows = [("old", "2018-12-31", "2019-01-02"), ("leap", "2020-02-29", "2020-03-02")]
    promotions = table(spark, schemas.PROMOTIONS, "promo_id start_date end_date", rows)
    long_horizon = Horizon(day("2021-01-01"), day("2024-06-30"))
    projected = projections.project_promotions(promotions, long_horizon).filter(
        "is_projected"
    )
    assert collect_rows(projected, "promo_id", "start_date") == [
        ("leap", day("2022-02-28")),
        ("leap", day("2024-02-29")),
    ]


def test_inventory_can_be_lagged_to_completed_months(spark):
    stock = table(
        spark,
        schemas.INVENTORY,
        "snapshot_date fill_rate",
        [("2020-01-31", 0.5), ("2020-02-29", 0.9)],
    )
    days = table(spark, schemas.LEDGER, "sales_date", [("2020-02-10",)])
    rows = [
        with_inventory_features(
            days, aggregate_monthly_inventory(stock), "sales_date", lag
        ).first()
        for lag in (0, 1, 2)
    ]
    assert [row.avg_fill_rate for row in rows] == [0.9, 0.5, None]


def test_horizon_spans_template_dates_and_rejects_end_before_start(spark):
    template = table(
        spark, schemas.LEDGER, "sales_date", [("2024-07-01",), ("2023-01-01",)]
    )
    assert Horizon.spanning(template, "sales_date") == PLANNING_HORIZON
    assert PLANNING_HORIZON.n_days == 548
    with pytest.raises(ValueError, match="before its start"):
        Horizon(day("2023-01-02"), day("2023-01-01"))
