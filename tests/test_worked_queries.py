"""End-to-end query tests on small catalogs with hand-computed results, which also cross-check the equivalent SQL."""

import pytest

from tests.support import day, collect_rows, write_catalog
from tillwise.plans import customers, inventory, reviews, traffic
from tillwise.sources import schemas


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on tables given as (column names, rows) pairs."""

    def run_query(query, tables):
        records = {
            name: [dict(zip(columns.split(), row)) for row in rows]
            for name, (columns, rows) in tables.items()
        }
        return query(spark, write_catalog(tmp_path, records))

    return run_query


# The December 2019 cohort has four customers: one is active in month 1 and two in month 12. The January 2020
# cohort has two customers: one is active in month 1.
PURCHASES = [
    *[(customer, "2019-12-15") for customer in (1, 2, 3, 4)],
    *[
        (1, "2020-01-02"),
        (1, "2020-12-01"),
        (2, "2020-12-31"),
        (5, "2020-01-09"),
        (6, "2020-01-31"),
        (6, "2020-02-01"),
    ],
]
ORDERS = (
    "order_id customer_id order_date",
    [(order_id, *purchase) for order_id, purchase in enumerate(PURCHASES)],
)


def test_cohort_scorecard(run):
    cohorts = run(customers.cohort_scorecard, {schemas.ORDERS: ORDERS})
    assert collect_rows(cohorts, *cohorts.columns) == [
        (day("2019-12-01"), 4, 0.25, 0.5, -0.25, 2, 1, 2, 0.25, True),
        (day("2020-01-01"), 2, 0.5, None, None, 1, 2, 1, 0.5, True),
    ]


def test_revenue_at_risk(run):
    lines = (
        "order_id quantity unit_price",
        [(0, 2, 30), (0, 1, 40), (1, 1, 60), (404, 1, 999)],
    )
    (risk,) = run(
        customers.revenue_at_risk, {schemas.ORDERS: ORDERS, schemas.LINES: lines}
    ).collect()
    churners = 3 * 0.375 * 0.625
    assert risk == pytest.approx(
        (1, 0.625, 0.375, 3, 80, churners, 80 * churners, 2, 12 * 2 * 80 * churners)
    )


def test_reputation_risk(run):
    ratings_by_date = {
        "2020-01-10": [5, 5],
        "2020-03-10": [1, 4, 4, None],
        "2020-04-10": [1, 1],
    }
    tables = {
        schemas.PRODUCTS: ("product_id category", [(1, "Shoes")]),
        schemas.REVIEWS: (
            "product_id review_date rating",
            [
                (1, date, rating)
                for date, ratings in ratings_by_date.items()
                for rating in ratings
            ],
        ),
    }
    monthly_risk = run(reviews.reputation_risk, tables)
    columns = (
        "month_start",
        "n_rated",
        "pct_negative",
        "rolling_rating",
        "risk",
        "rating_trend",
        "negative_trend",
    )
    assert [row[1:] for row in collect_rows(monthly_risk, *columns)] == [
        pytest.approx((2, 0, 5, 0, -24, 600)),
        pytest.approx((3, 25, 4, 12.5, -24, 600)),
        pytest.approx((2, 100, 3, 125 / 3, -24, 600)),
    ]
    assert collect_rows(monthly_risk.filter("alert"), "month_start") == [
        (day("2020-04-01"),)
    ]


def test_review_latency(run):
    review_rows = [
        (1, 3, 5),
        (2, 4, 3),
        (2, 365, 1),
        (2, 366, 1),
        (2, -1, 1),
        (2, 5, None),
        (404, 1, 1),
    ]
    tables = {
        schemas.ORDERS: ("order_id order_date", [(1, "2020-01-01"), (2, "2020-01-01")]),
        schemas.SHIPMENTS: (
            "order_id delivery_date",
            [(1, "2020-01-02"), (1, "2020-01-05"), (2, None)],
        ),
        schemas.REVIEWS: (
            "order_id review_date rating",
            [
                (order_id, day("2020-01-01", lag), rating)
                for order_id, lag, rating in review_rows
            ],
        ),
    }
    bins = run(reviews.review_latency, tables)
    assert collect_rows(bins, *bins.columns[:4]) == [
        (3, 2, 5, 0.5),
        (7, 1, 3, None),
        (365, 1, 1, None),
    ]
    assert set(collect_rows(bins, "p25", "p50", "p75", "share_within_7")) == {
        (3, 3.5, 94.25, 0.75)
    }


def test_rating_uplift(run):
    review_rows = [(1, 4), (2, 2), (3, 1), (4, 3)] * 5 + [(5, 1)] * 4
    lines = [
        (1, 1, 1, 100),
        (2, 2, 1, 30),
        (2, 2, 1, 30),
        (3, 2, 1, 20),
        (4, 3, 1, 500),
        (5, 4, 1, 1),
        (6, 5, 1, 1),
    ]
    tables = {
        schemas.PRODUCTS: (
            "product_id category",
            [(product, "Shoes") for product in (1, 2, 4, 5)],
        ),
        schemas.REVIEWS: ("product_id rating", review_rows),
        schemas.LINES: ("order_id product_id quantity unit_price", lines),
    }
    uplift = run(reviews.rating_uplift, tables)
    assert collect_rows(uplift, *uplift.columns) == [
        (1, None, 100, 1, 500, 0, 0),
        (2, "Shoes", 100, 1, 80, 120, 12),
    ]


def test_stock_alerts(run):
    months = {
        "2020-01-31": (1.0, 3),
        "2020-02-29": (0.9, 4),
        "2020-05-31": (0.8, 0),
        "2020-06-30": (0.7, 0),
    }
    snapshots = [
        ("Shoes", date, fill_rate, int(i < n_stockouts))
        for date, (fill_rate, n_stockouts) in months.items()
        for i in range(10)
    ]
    tables = {
        schemas.INVENTORY: ("category snapshot_date fill_rate stockout_flag", snapshots)
    }
    alerts = collect_rows(
        run(inventory.stock_alerts, tables),
        "month_start",
        "stockout_alert",
        "fill_3m",
        "fill_alert",
    )
    assert [row[1:] for row in alerts] == [
        (False, None, False),
        (True, None, False),
        (False, pytest.approx(0.9), False),
        (False, pytest.approx(0.8), True),
    ]


def test_traffic_scenarios(run):
    days = [day("2020-01-01", i) for i in (0, 1, 2, 9)]
    tables = {
        schemas.TRAFFIC: (
            "store_id traffic_date sessions",
            [(1, *row) for row in zip(days, (50, 100, 150, 7))],
        ),
        schemas.LEDGER: (
            "store_id sales_date revenue",
            [(1, *row) for row in zip(days, (1, 1_100, 1_200, 1_300))],
        ),
    }
    scenarios = run(traffic.traffic_scenarios, tables).filter(
        "change_pct in (-30, 0, 50)"
    )
    assert collect_rows(scenarios, *scenarios.columns[1:]) == [
        pytest.approx((-30, 70, 1_140, -60, 4_999_500)),
        pytest.approx((0, 100, 1_200, 0, 4_999_500)),
        pytest.approx((50, 150, 1_300, 100, 4_999_500)),
    ]
