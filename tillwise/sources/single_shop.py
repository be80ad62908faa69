"""Import a single web shop's CSV export into the catalog.

The export has no store IDs or load timestamps, stores payments in a separate file and names a
few columns differently. Once imported, every job treats it as a retail chain with one store.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillwise.operators.joins import join_dimensions
from tillwise.session import run_concurrently
from tillwise.sources import schemas
from tillwise.sources.catalog import Catalog
from tillwise.sources.csv_files import read_csv
from tillwise.sources.staging import StagedTable, stage_table

STORE_ID = 1
_PAYMENT_COLUMNS = ("payment_value", "installments")


@dataclass(frozen=True)
class _ExportFile:
    """``headers`` maps catalog columns to CSV headers; ``derived`` maps missing columns to SQL expressions."""

    name: str
    headers: dict[str, str] = field(default_factory=dict)
    derived: dict[str, str] = field(default_factory=dict)


_FILES = {
    schemas.ORDERS: _ExportFile("orders", derived={"loaded_at": "order_date"}),
    schemas.LINES: _ExportFile("order_items"),
    schemas.CUSTOMERS: _ExportFile("customers"),
    schemas.PRODUCTS: _ExportFile(
        "products", {"size_label": "size"}, {"product_name": "null"}
    ),
    schemas.GEOGRAPHY: _ExportFile(
        "geography", {"region_name": "region"}, {"city": "null"}
    ),
    schemas.PROMOTIONS: _ExportFile("promotions"),
    schemas.SHIPMENTS: _ExportFile(
        "shipments",
        derived={"loaded_at": "coalesce(delivery_date, ship_date, date '1970-01-01')"},
    ),
    schemas.RETURNS: _ExportFile("returns"),
    schemas.REVIEWS: _ExportFile(
        "reviews", derived={"review_text": "null", "loaded_at": "review_date"}
    ),
    schemas.INVENTORY: _ExportFile(
        "inventory", {"snapshot_year": "year", "snapshot_month": "month"}
    ),
    schemas.LEDGER: _ExportFile(
        "sales",
        {"sales_date": "Date", "revenue": "Revenue", "cogs": "COGS"},
        {"store_id": str(STORE_ID)},
    ),
    schemas.TRAFFIC: _ExportFile(
        "web_traffic", {"traffic_date": "date"}, {"store_id": str(STORE_ID)}
    ),
}


def _read_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Read payments, drop exact duplicates and sum partial payments into one row per paid order."""
    order_columns = schemas.TABLES[schemas.ORDERS].columns
    columns = {name: order_columns[name] for name in ("order_id", *_PAYMENT_COLUMNS)}
    payments = (
        read_csv(spark, f"{folder}/payments.csv", columns)
        .distinct()
        .groupBy("order_id")
    )
    return payments.agg(
        F.sum("payment_value").alias("payment_value"),
        F.max("installments").alias("installments"),
    )


def read_export(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one catalog table from the export in ``folder``. Undeclared columns are appended as strings."""
    file = _FILES[table]
    declared_columns = schemas.TABLES[table].columns
    excluded_columns = (
        *file.derived,
        *(_PAYMENT_COLUMNS if table == schemas.ORDERS else ()),
    )
    csv_columns = {
        file.headers.get(name, name): data_type
        for name, data_type in declared_columns.items()
        if name not in excluded_columns
    }
    df = read_csv(spark, f"{folder}/{file.name}.csv", csv_columns)
    df = df.withColumnsRenamed({header: name for name, header in file.headers.items()})
    if table == schemas.ORDERS:
        df = join_dimensions(df, "left", order_id=_read_payments(spark, folder))
    typed_columns = [
        expr(name if name in df.columns else file.derived[name])
        .cast(data_type)
        .alias(name)
        for name, data_type in declared_columns.items()
    ]
    return df.select(
        *typed_columns,
        *[f"`{name}`" for name in df.columns if name not in declared_columns],
    )


def import_export(
    folder: str, catalog: Catalog, refresh: bool = False, decode: bool = False
) -> list[StagedTable]:
    """Stage all tables of an export, reusing those that an earlier import completed."""

    def stage(table: str) -> StagedTable:
        return stage_table(
            catalog,
            table,
            lambda: read_export(catalog.spark, folder, table),
            refresh,
            decode,
        )

    return list(run_concurrently(catalog.spark, stage, _FILES).values())
