"""Helpers for building small tables and comparing results."""

import datetime as dt
import math
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tillwise.sources import schemas, storage

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    schemas.MONEY_TYPE: pa.decimal128(18, 4),
}
_PARSERS = {
    "date": lambda value: dt.date.fromisoformat(str(value)),
    "timestamp_ntz": lambda value: dt.datetime.fromisoformat(str(value)),
    schemas.MONEY_TYPE: lambda value: Decimal(str(value)).quantize(Decimal("0.0001")),
}


def day(iso_date: str, offset_days: int = 0) -> dt.date:
    return dt.date.fromisoformat(iso_date) + dt.timedelta(days=offset_days)


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema, filling missing columns with null."""

    def parse_column(column, dtype):
        parse = _PARSERS.get(dtype, lambda value: value)
        return [None if row.get(column) is None else parse(row[column]) for row in rows]

    columns = schemas.ALL_TABLES[name].columns
    return pa.table(
        {
            column: pa.array(parse_column(column, dtype), _ARROW_TYPES[dtype])
            for column, dtype in columns.items()
        }
    )


def table(spark, name: str, columns: str, rows):
    """Create a DataFrame with the named table's schema from tuples of values for the given columns."""
    records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        arrow_table(name, records), schemas.ALL_TABLES[name].ddl
    )


def write_catalog(catalog_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every catalog table as a Parquet file. Tables missing from ``tables`` are written empty."""
    catalog_dir.mkdir(parents=True, exist_ok=True)
    for name in schemas.ALL_TABLES:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), catalog_dir / f"{name}.parquet"
        )
    return str(catalog_dir)


def latest(spark, output_dir) -> Path:
    """Return the local path of the current version of an output directory."""
    return Path(storage.require_version(spark, str(output_dir)).removeprefix("file:"))


def run_sql(sql: str, catalog_dir) -> pa.Table:
    with duckdb.connect() as db:
        for name in schemas.ALL_TABLES:
            path = Path(catalog_dir) / f"{name}.parquet"
            db.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return db.sql(sql).to_arrow_table()


def _sorted_rows(result: pa.Table) -> list[tuple]:
    sort_columns = sorted(
        result.column_names, key=lambda name: pa.types.is_floating(result[name].type)
    )
    sorted_table = result.sort_by([(name, "ascending") for name in sort_columns])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats within ``tolerance``."""
    shapes = [
        (result.num_rows, [f"{field.name} {field.type}" for field in result.schema])
        for result in (actual, expected)
    ]
    assert shapes[0] == shapes[1], shapes
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        for name, a, b in zip(actual.column_names, actual_row, expected_row):
            both_floats = isinstance(a, float) and isinstance(b, float)
            is_match = (
                math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
                if both_floats
                else a == b
            )
            assert is_match, f"{name}: {a!r} != {b!r} in {actual_row}"


def close_to(expected: float | None, **tolerance):
    """Return ``pytest.approx`` with the given tolerance, or None if ``expected`` is None."""
    return None if expected is None else pytest.approx(expected, **tolerance)


def collect_rows(df, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted by those columns."""
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def collect_column(df, name: str, *order_by: str) -> list:
    return [row[name] for row in df.orderBy(*order_by).collect()]


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)
