"""Schema definitions for the retailer's tables."""

from __future__ import annotations

from dataclasses import dataclass

MONEY_TYPE = "decimal(18,4)"


@dataclass(frozen=True)
class TableSchema:
    """A table's column names, SQL types and deduplication key.

    Rows with the same ``key`` are duplicates. Event tables have no key and are not
    deduplicated.
    """

    columns: dict[str, str]
    key: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


ORDERS = "shop_orders"
LINES = "shop_order_lines"
CUSTOMERS = "shop_customers"
PRODUCTS = "shop_products"
GEOGRAPHY = "shop_geography"
PROMOTIONS = "shop_promotions"
SHIPMENTS = "shop_shipments"
RETURNS = "shop_returns"
REVIEWS = "shop_reviews"
INVENTORY = "shop_inventory"
LEDGER = "shop_daily_ledger"
TRAFFIC = "shop_web_traffic"
DEVICE_TRAFFIC = "shop_device_traffic"

TABLES = {
    ORDERS: TableSchema(
        {
            "order_id": "bigint",
            "customer_id": "bigint",
            "order_date": "date",
            "zip": "bigint",
            "order_status": "string",
            "payment_method": "string",
            "device_type": "string",
            "order_source": "string",
            "payment_value": MONEY_TYPE,
            "installments": "int",
            "loaded_at": "timestamp_ntz",
        },
        key=("order_id",),
    ),
    LINES: TableSchema(
        {
            "order_id": "bigint",
            "product_id": "bigint",
            "quantity": "int",
            "unit_price": MONEY_TYPE,
            "discount_amount": MONEY_TYPE,
            "promo_id": "string",
            "promo_id_2": "string",
        }
    ),
    CUSTOMERS: TableSchema(
        {
            "customer_id": "bigint",
            "signup_date": "date",
            "gender": "string",
            "age_group": "string",
            "acquisition_channel": "string",
        },
        key=("customer_id",),
    ),
    PRODUCTS: TableSchema(
        {
            "product_id": "bigint",
            "product_name": "string",
            "category": "string",
            "segment": "string",
            "color": "string",
            "size_label": "string",
            "price": MONEY_TYPE,
            "cogs": MONEY_TYPE,
        },
        key=("product_id",),
    ),
    GEOGRAPHY: TableSchema(
        {"zip": "bigint", "city": "string", "region_name": "string"}, key=("zip",)
    ),
    PROMOTIONS: TableSchema(
        {
            "promo_id": "string",
            "promo_name": "string",
            "promo_type": "string",
            "discount_value": "double",
            "start_date": "date",
            "end_date": "date",
            "applicable_category": "string",
            "promo_channel": "string",
            "stackable_flag": "int",
            "min_order_value": MONEY_TYPE,
        }
    ),
    SHIPMENTS: TableSchema(
        {
            "order_id": "bigint",
            "ship_date": "date",
            "delivery_date": "date",
            "loaded_at": "timestamp_ntz",
        }
    ),
    RETURNS: TableSchema(
        {
            "return_id": "string",
            "order_id": "bigint",
            "product_id": "bigint",
            "return_date": "date",
            "return_reason": "string",
            "refund_amount": MONEY_TYPE,
        }
    ),
    REVIEWS: TableSchema(
        {
            "order_id": "bigint",
            "product_id": "bigint",
            "customer_id": "bigint",
            "review_date": "date",
            "rating": "int",
            "review_text": "string",
            "loaded_at": "timestamp_ntz",
        }
    ),
    INVENTORY: TableSchema(
        {
            "product_id": "bigint",
            "snapshot_date": "date",
            "category": "string",
            "snapshot_year": "int",
            "snapshot_month": "int",
            "stock_on_hand": "bigint",
            "units_sold": "bigint",
            "stockout_days": "int",
            "stockout_flag": "int",
            "overstock_flag": "int",
            "fill_rate": "double",
            "sell_through_rate": "double",
        }
    ),
    LEDGER: TableSchema(
        {
            "store_id": "bigint",
            "sales_date": "date",
            "revenue": MONEY_TYPE,
            "cogs": MONEY_TYPE,
        },
        key=("store_id", "sales_date"),
    ),
    TRAFFIC: TableSchema(
        {
            "store_id": "bigint",
            "traffic_date": "date",
            "traffic_source": "string",
            "sessions": "bigint",
            "unique_visitors": "bigint",
            "page_views": "bigint",
            "bounce_rate": "double",
            "avg_session_duration_sec": "double",
        }
    ),
}
# Tables that may be absent from the source data. They are loaded only on request and are not audited.
OPTIONAL_TABLES = {
    DEVICE_TRAFFIC: TableSchema(
        {
            "store_id": "bigint",
            "traffic_date": "date",
            "device_type": "string",
            "sessions": "bigint",
            "unique_visitors": "bigint",
        }
    ),
}
ALL_TABLES = TABLES | OPTIONAL_TABLES
