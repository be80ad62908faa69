"""Catalog for reading the retailer's Parquet tables by name."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillwise.sources import schemas
from tillwise.sources.storage import get_latest_version, exists


@dataclass(frozen=True)
class Catalog:
    """Lazy access to the tables under ``root``, on any Hadoop file system."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        """Return the path of the latest staged version in ``<root>/<name>``, or else ``<root>/<name>.parquet``."""
        return (
            get_latest_version(self.spark, f"{self.root}/{name}")
            or f"{self.root}/{name}.parquet"
        )

    def has(self, name: str) -> bool:
        return exists(self.spark, self.path(name))

    def stored(self, name: str) -> DataFrame:
        """Read a table as stored, including undeclared columns."""
        return self.spark.read.parquet(self.path(name))

    def raw(self, name: str) -> DataFrame:
        """Read a table with its declared schema, without deduplication. No files are opened during planning."""
        return self.spark.read.schema(schemas.ALL_TABLES[name].ddl).parquet(
            self.path(name)
        )

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema, deduplicated on its key if it has one."""
        key = schemas.ALL_TABLES[name].key
        return self.raw(name).dropDuplicates(list(key)) if key else self.raw(name)

    def create_views(self, names: Iterable[str] = schemas.TABLES) -> None:
        """Register each stored table as a temporary view of the same name."""
        for name in names:
            self.stored(name).createOrReplaceTempView(name)

    @property
    def orders(self) -> DataFrame:
        return self.table(schemas.ORDERS)

    @property
    def lines(self) -> DataFrame:
        return self.table(schemas.LINES)

    @property
    def customers(self) -> DataFrame:
        return self.table(schemas.CUSTOMERS)

    @property
    def products(self) -> DataFrame:
        return self.table(schemas.PRODUCTS)

    @property
    def geography(self) -> DataFrame:
        return self.table(schemas.GEOGRAPHY)

    @property
    def promotions(self) -> DataFrame:
        return self.table(schemas.PROMOTIONS)

    @property
    def shipments(self) -> DataFrame:
        return self.table(schemas.SHIPMENTS)

    @property
    def returns(self) -> DataFrame:
        return self.table(schemas.RETURNS)

    @property
    def reviews(self) -> DataFrame:
        return self.table(schemas.REVIEWS)

    @property
    def inventory(self) -> DataFrame:
        return self.table(schemas.INVENTORY)

    @property
    def traffic(self) -> DataFrame:
        return self.table(schemas.TRAFFIC)

    @property
    def device_traffic(self) -> DataFrame:
        return self.table(schemas.DEVICE_TRAFFIC)

    @property
    def ledger(self) -> DataFrame:
        return self.table(schemas.LEDGER)

    @property
    def revenue_series(self) -> DataFrame:
        """Ledger rows with non-null revenue, deduplicated by store and date."""
        key = schemas.TABLES[schemas.LEDGER].key
        return (
            self.raw(schemas.LEDGER)
            .filter("revenue is not null")
            .dropDuplicates(list(key))
        )
