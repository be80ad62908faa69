"""Test data generators. All rows are synthetic."""

import datetime as dt
import math
import random

from tests.support import day
from tillwise.sources import schemas


def make_edge_case_tables(seed: int, n_orders: int = 240) -> dict[str, list[dict]]:
    """Generate a small catalog with nulls, duplicates, unmatched keys, inconsistent labels, ties and boundary values."""
    rng = random.Random(seed)

    def choice_or_null(*values):
        return rng.choice([*values, *values, None])

    def make_rows_with_duplicates(n, row_factory):
        rows = [row_factory(i) for i in range(n)]
        return rng.sample(rows + rng.sample(rows, n // 5), n + n // 5)

    def random_date(n_days, start="2019-01-01"):
        return day(start, rng.randrange(n_days))

    order_dates = [random_date(1300) for _ in range(n_orders + 3)]

    def random_order_id():
        return 0 if rng.random() < 0.1 else rng.randrange(len(order_dates))

    def random_product_id():
        return 0 if rng.random() < 0.3 else choice_or_null(*range(16))

    def make_order(i):
        return {
            "order_id": i,
            "customer_id": (
                0 if rng.random() < 0.3 else choice_or_null(*range(n_orders // 3))
            ),
            "order_date": order_dates[i],
            "zip": choice_or_null(1, 2, 3, 4, 5, 99),
            "order_status": choice_or_null("cancelled", "Cancelled", "placed"),
            "payment_method": choice_or_null("card", "wire", "Card"),
            "device_type": choice_or_null("phone", "Phone ", "desk"),
            "order_source": choice_or_null("mail", "search"),
            "payment_value": choice_or_null(0, 100, "100.0001", 250),
            "installments": choice_or_null(1, 3, 12),
            "loaded_at": order_dates[i] + dt.timedelta(days=rng.choice([0, 0, 0, 400])),
        }

    def make_order_line(_):
        return {
            "order_id": random_order_id(),
            "product_id": random_product_id(),
            "quantity": choice_or_null(-1, 0, 1, 2, 3),
            "unit_price": choice_or_null(0, "19.99", 100),
            "discount_amount": choice_or_null(-1, 0, 0, 5, 50_000, 200_000),
            "promo_id": choice_or_null(
                None,
                None,
                "P0",
                "P1",
                "P2",
                "P3",
                "P4",
                "P5",
                "P6",
                "P7",
                "P8",
                "P9",
                "p1",
                "Pé",
            ),
        }

    def make_shipment(_):
        ship_date = order_dates[order_id := random_order_id()]
        delivery_date = ship_date + dt.timedelta(
            days=rng.choice([-1, 0, 1, 2, 3, 7, 10, 15, 16, 60, 61])
        )
        return {
            "order_id": order_id,
            "ship_date": choice_or_null(ship_date),
            "delivery_date": choice_or_null(delivery_date),
            "loaded_at": ship_date,
        }

    def make_review(_):
        review_date = order_dates[order_id := random_order_id()] + dt.timedelta(
            days=rng.choice([-1, 0, 3, 4, 7, 30, 91, 365, 366])
        )
        return {
            "order_id": order_id,
            "product_id": random_product_id(),
            "customer_id": choice_or_null(*range(n_orders // 3)),
            "review_date": review_date,
            "rating": choice_or_null(1, 2, 3, 4, 5),
            "review_text": choice_or_null("", 'so "so",\nreally '),
            "loaded_at": review_date,
        }

    def make_product(i):
        return {
            "product_id": i,
            "category": choice_or_null("Streetwear", "streetwear", "Denim", "Écru"),
            "segment": choice_or_null("Basic", "Luxe"),
            "size_label": choice_or_null("S", "M", "m", "XL"),
            "price": choice_or_null(0, 40, 100),
            "cogs": choice_or_null(20, 40, 50),
        }

    def make_customer(i):
        return {
            "customer_id": 2 * i,
            "signup_date": choice_or_null(random_date(900)),
            "gender": choice_or_null("", "woman", "man"),
            "age_group": choice_or_null("16-22", "23-30", "53+"),
            "acquisition_channel": choice_or_null("Unknown", "mail", "search"),
        }

    def make_promotion(i):
        start = random_date(1460)
        return {
            "promo_id": f"P{i}",
            "promo_name": choice_or_null(f"Sale {i}"),
            "promo_type": choice_or_null("percentage", "percentage", "fixed"),
            "discount_value": choice_or_null(0.0, 10.0, 10.5, 20.0, 50.0, 100.0, 101.0),
            "start_date": start,
            "end_date": start + dt.timedelta(days=rng.choice([-2, 0, 9, 45])),
            "applicable_category": choice_or_null("Denim"),
            "stackable_flag": choice_or_null(0, 1),
        }

    def make_return(i):
        return {
            "return_id": f"R{i // 2}",
            "order_id": random_order_id(),
            "product_id": random_product_id(),
            "return_date": random_date(1400),
            "return_reason": choice_or_null(
                "wrong_size", "Wrong_Size", "damaged", "other"
            ),
            "refund_amount": choice_or_null(0, 10, 30),
        }

    def make_inventory_snapshot(_):
        category = choice_or_null("Denim", "Streetwear", "Steady")
        return {
            "product_id": rng.randrange(16),
            "snapshot_date": random_date(600, "2021-05-01"),
            "category": category,
            "stock_on_hand": choice_or_null(-5, 0, 70),
            "units_sold": choice_or_null(0, 60, 7),
            "stockout_days": choice_or_null(-1, 0, 3),
            "stockout_flag": choice_or_null(0, 0, 1),
            "overstock_flag": choice_or_null(0, 1),
            "fill_rate": (
                0.9 if category == "Steady" else choice_or_null(0.85, 0.95, 1.0)
            ),
            "sell_through_rate": choice_or_null(0.1, 0.3, 0.8),
        }

    def make_traffic_row(_):
        return {
            "store_id": rng.choice([1, 1, 2, 3, 9]),
            "traffic_date": random_date(420, "2021-11-07"),
            "traffic_source": choice_or_null("search", "Search", "mail"),
            "sessions": choice_or_null(0, 10, 25),
            "unique_visitors": choice_or_null(0, 8),
            "page_views": choice_or_null(30, 70),
            "bounce_rate": choice_or_null(0.0, 0.25, 0.4, 0.5, 0.6),
            "avg_session_duration_sec": choice_or_null(60.0, 95.0),
        }

    def make_ledger_rows(store_id, start, n_days, revenue_fn, step=1):
        dates = [
            day(start, i)
            for i in range(0, n_days, step)
            if i == 0 or rng.random() > 0.03
        ]
        return [
            {
                "store_id": store_id,
                "sales_date": d,
                "revenue": revenue_fn(),
                "cogs": choice_or_null(0, 60),
            }
            for d in dates
        ]

    ledger = [
        *make_ledger_rows(
            1,
            "2019-10-01",
            1180,
            lambda: choice_or_null(
                -5, 0, 900, *(f"{100 + 0.1 * i:.1f}" for i in range(9))
            ),
        ),
        *make_ledger_rows(2, "2020-09-01", 850, lambda: "1234.57"),
        *make_ledger_rows(
            3, "2022-01-03", 300, lambda: choice_or_null(0, 10, 20), step=7
        ),
        *make_ledger_rows(4, "2022-12-31", 1, lambda: 5),
        *make_ledger_rows(5, "2020-12-20", 20, lambda: 0),
        *make_ledger_rows(6, "2021-03-01", 5, lambda: None),
    ]
    return {
        schemas.ORDERS: make_rows_with_duplicates(n_orders, make_order),
        schemas.LINES: make_rows_with_duplicates(2 * n_orders, make_order_line),
        schemas.CUSTOMERS: make_rows_with_duplicates(n_orders // 4, make_customer),
        schemas.PRODUCTS: make_rows_with_duplicates(14, make_product),
        schemas.GEOGRAPHY: make_rows_with_duplicates(
            6,
            lambda i: {
                "zip": i,
                "region_name": choice_or_null("North", "north", "South"),
            },
        ),
        schemas.PROMOTIONS: [make_promotion(i) for i in range(30)],
        schemas.SHIPMENTS: make_rows_with_duplicates(n_orders, make_shipment),
        schemas.RETURNS: make_rows_with_duplicates(n_orders // 2, make_return),
        schemas.REVIEWS: make_rows_with_duplicates(n_orders, make_review),
        schemas.INVENTORY: make_rows_with_duplicates(n_orders, make_inventory_snapshot),
        schemas.LEDGER: make_rows_with_duplicates(len(ledger), ledger.__getitem__),
        schemas.TRAFFIC: make_rows_with_duplicates(5 * n_orders, make_traffic_row),
        schemas.DEVICE_TRAFFIC: make_rows_with_duplicates(
            n_orders,
            lambda i: make_traffic_row(i)
            | {"device_type": choice_or_null("phone", "desk", "watch")},
        ),
    }


def make_synthetic_tables(
    base_revenues=(1_000, 40_000, 7_500_000), start="2018-10-01", promo_lift=0.25
) -> dict[str, list[dict]]:
    """Generate stores of widely varying size with known trend, weekly and yearly seasonality, and promotion lift.

    Promotions run in peak season. Three more stores cover edge cases: 7 is new, 8 closed long ago and 9 has no sales.
    """
    rng = random.Random(7)
    all_dates = [
        day(start, i) for i in range((day("2022-12-31") - day(start)).days + 1)
    ]
    promotions = [
        {
            "promo_id": f"P{year}-{month}",
            "discount_value": 20.0,
            "stackable_flag": 0,
            "start_date": (promo_start := dt.date(year, month, 2 + 14 * (year % 2))),
            "end_date": promo_start + dt.timedelta(days=11),
        }
        for year in range(2018, 2023)
        for month in (2, 3, 4, 5)
    ]
    ledger, traffic = [], []
    for store_id, base_revenue in enumerate(base_revenues, start=1):
        for i, date in enumerate(all_dates):
            seasonality = (
                1
                + 0.3 * math.sin(2 * math.pi * date.timetuple().tm_yday / 365.25)
                + 0.2 * (date.weekday() >= 5)
            )
            on_promo = any(
                promo["start_date"] <= date <= promo["end_date"] for promo in promotions
            )
            revenue = (
                base_revenue
                * (1 + i / 20_000)
                * seasonality
                * (1 + promo_lift * on_promo)
                * rng.gauss(1, 0.03)
            )
            ledger.append(
                {
                    "store_id": store_id,
                    "sales_date": date,
                    "revenue": revenue,
                    "cogs": 0.8 * revenue,
                }
            )
            if store_id != len(base_revenues):
                traffic_metrics = {
                    "sessions": rng.randrange(90, 110),
                    "unique_visitors": 70,
                    "bounce_rate": 0.4,
                }
                traffic.append(
                    {"store_id": store_id, "traffic_date": date, **traffic_metrics}
                )
    for store_id, dates, revenue in (
        (7, all_dates[-3:], 500),
        (8, all_dates[:40], 900),
        (9, all_dates[-60:], 0),
    ):
        ledger += [
            {
                "store_id": store_id,
                "sales_date": date,
                "revenue": revenue,
                "cogs": revenue,
            }
            for date in dates
        ]
    inventory_fields = {
        "product_id": 1,
        "fill_rate": 0.9,
        "stockout_flag": 0,
        "overstock_flag": 1,
        "units_sold": 5,
    }
    return {
        schemas.LEDGER: ledger + ledger[::50],
        schemas.TRAFFIC: traffic,
        schemas.PROMOTIONS: promotions,
        schemas.INVENTORY: [
            {"snapshot_date": date, **inventory_fields}
            for date in all_dates
            if date.day == 28
        ],
    }
