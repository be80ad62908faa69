"""Data quality checks for raw tables. They report issue counts and never fail a run.

Each check takes tables by name and returns rows of ``check_name``, ``table_name``, ``subject``
and a count ``n``. Checks that reference a missing table are skipped.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count_if,
    date_add,
    date_sub,
    datediff,
    exists,
    explode,
    expr,
    greatest,
    inline,
    lead,
    length,
    lit,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import StringType, StructField, TimestampNTZType

from tillwise.functions.dates import date_range
from tillwise.functions.numeric import total
from tillwise.operators.joins import union_by_name
from tillwise.series import STORE_REVENUE, SeriesSpec
from tillwise.sources import schemas

Tables = Mapping[str, DataFrame]


class TableKey(NamedTuple):
    """The primary key of ``table`` and the child tables that reference it using the same column names."""

    table: str
    columns: tuple[str, ...]
    children: tuple[str, ...] = ()


_CHILD_TABLES = {
    schemas.CUSTOMERS: (schemas.ORDERS,),
    schemas.GEOGRAPHY: (schemas.ORDERS,),
    schemas.ORDERS: (
        schemas.LINES,
        schemas.SHIPMENTS,
        schemas.RETURNS,
        schemas.REVIEWS,
    ),
    schemas.PRODUCTS: (schemas.LINES, schemas.RETURNS, schemas.INVENTORY),
}
KEYS = tuple(
    TableKey(name, table.key, _CHILD_TABLES.get(name, ()))
    for name, table in schemas.TABLES.items()
    if table.key
)
# SQL predicates that match invalid rows.
BUSINESS_RULES = {
    schemas.PRODUCTS: ("cogs>=price",),
    schemas.LEDGER: ("revenue<=0", "cogs<=0"),
}


def _finding_columns(
    check_name: str, table_name: str, subject: str, count: Column
) -> list[Column]:
    labels = {"check_name": check_name, "table_name": table_name, "subject": subject}
    return [
        *[lit(value).alias(name) for name, value in labels.items()],
        count.alias("n"),
    ]


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _type_name(field: StructField) -> str:
    return (
        "timestamp"
        if isinstance(field.dataType, TimestampNTZType)
        else field.dataType.simpleString()
    )


def run_row_checks(
    tables: Tables, rules: Mapping[str, Sequence[str]] = BUSINESS_RULES
) -> DataFrame:
    """Count rows, nulls and rule violations in one scan per table.

    Null counts include a percentage (``pct``) and are reported only for columns that contain nulls.
    """

    def aggregate_checks(name: str, df: DataFrame) -> DataFrame:
        checks = [
            ("rows", "*", "count(*)"),
            *[
                ("nulls", column, f"count_if({_quote_identifier(column)} is null)")
                for column in df.columns
            ],
            *[("rule", rule, f"count_if({rule})") for rule in rules.get(name, ())],
        ]
        check_names, subjects, count_exprs = zip(*checks)
        return df.agg(expr(f"array({', '.join(count_exprs)})").alias("n")).select(
            "n",
            lit(name).alias("table_name"),
            lit(list(check_names)).alias("check_name"),
            lit(list(subjects)).alias("subject"),
        )

    findings = union_by_name(
        aggregate_checks(name, df) for name, df in tables.items()
    ).select(
        "table_name",
        col("n")[0].alias("n_rows"),
        inline(arrays_zip("check_name", "subject", "n")),
    )
    is_null_check = col("check_name") == "nulls"
    percent = F.round(
        try_divide(col("n").cast("decimal(20,0)") * 100, col("n_rows")), 2
    )
    return findings.filter(~is_null_check | (col("n") > 0)).select(
        "check_name",
        "table_name",
        "subject",
        "n",
        when(is_null_check, percent).alias("pct"),
    )


def run_key_checks(tables: Tables, keys: Sequence[TableKey]) -> DataFrame:
    """Count duplicates (rows beyond the first per key) and orphans (child rows with a null or unmatched key).

    Each table is scanned once for all its keys, and rows are counted per key value in one aggregation,
    which avoids joins and is robust to data skew.
    """
    table_groups = [
        [key.table, *(child for child in key.children if child in tables)]
        for key in keys
    ]
    key_structs, findings = defaultdict(list), []
    is_orphan = (col("n0") == 0) | exists("value", lambda part: part.isNull())
    for key_idx, (key, table_group) in enumerate(zip(keys, table_groups)):
        key_value = array(
            *[col(_quote_identifier(name)).cast("string") for name in key.columns]
        ).alias("value")
        for table_idx, name in enumerate(table_group):
            key_structs[name].append(
                struct(
                    lit(key_idx).alias("key_no"),
                    lit(table_idx).alias("member"),
                    key_value,
                )
            )
            check = (
                ("orphans", name, ",".join(key.columns))
                if table_idx
                else ("duplicate_keys", name, "*")
            )
            n_violations = (
                when(is_orphan, col(f"n{table_idx}"))
                if table_idx
                else greatest(col("n0") - 1, lit(0))
            )
            findings.append(
                struct(
                    *_finding_columns(
                        *check, total(when(col("key_no") == key_idx, n_violations))
                    )
                )
            )

    key_rows = union_by_name(
        tables[name].select(inline(array(*structs)))
        for name, structs in key_structs.items()
    )
    count_aggs = [
        count_if(col("member") == i).alias(f"n{i}")
        for i in range(max(map(len, table_groups)))
    ]
    key_counts = key_rows.groupBy("key_no", "value").agg(*count_aggs)
    return key_counts.agg(array(*findings).alias("all")).select(inline("all"))


def run_quality_checks(
    tables: Tables,
    keys: Sequence[TableKey] = KEYS,
    rules: Mapping[str, Sequence[str]] = BUSINESS_RULES,
    ledger_gaps: DataFrame | None = None,
) -> DataFrame:
    """Run all checks and union their findings. Pass ``ledger_gaps`` to reuse the ledger's ``find_date_gaps`` result."""
    findings = [run_row_checks(tables, rules)]
    if applicable_keys := [key for key in keys if key.table in tables]:
        findings.append(run_key_checks(tables, applicable_keys))
    if schemas.LEDGER in tables:
        gaps = (
            find_date_gaps(tables[schemas.LEDGER])
            if ledger_gaps is None
            else ledger_gaps
        )
        findings.append(
            gaps.agg(
                *_finding_columns("missing_days", schemas.LEDGER, "*", F.count("*"))
            )
        )
    return union_by_name(findings)


def find_date_gaps(df: DataFrame, series: SeriesSpec = STORE_REVENUE) -> DataFrame:
    """Return one row per missing date in each series, with the gap length and the series' date range."""
    date = col(series.date)
    days = (
        df.select(*series.keys, date)
        .distinct()
        .withColumns(
            {
                "next_date": lead(date).over(series.in_order),
                "first_date": F.min(date).over(series.whole),
                "last_date": F.max(date).over(series.whole),
                "n_days": F.count("*").over(series.whole),
            }
        )
    )
    return days.select(
        *series.keys,
        explode(date_range(date_add(date, 1), date_sub("next_date", 1))).alias(
            "missing_date"
        ),
        (datediff("next_date", date) - 1).alias("gap_days"),
        "first_date",
        "last_date",
        "n_days",
    )


def list_table_columns(tables: Tables) -> DataFrame:
    """List the position, name and type of every column from the schemas, without scanning any data."""
    rows = [
        (name, position, field.name, _type_name(field))
        for name, df in tables.items()
        for position, field in enumerate(df.schema, start=1)
    ]
    spark = next(iter(tables.values())).sparkSession
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, column_type string"
    )


def profile_columns(tables: Tables) -> DataFrame:
    """Return each column's type, row count, null count, exact distinct count and (for strings) total length."""

    def unpivot_columns(name: str, df: DataFrame) -> DataFrame:
        cast_exprs = ", ".join(
            f"cast({_quote_identifier(column)} as string)" for column in df.columns
        )
        return df.select(
            lit(name).alias("table_name"),
            expr(f"posexplode(array({cast_exprs})) as (offset, value)"),
        )

    value_counts = (
        union_by_name(unpivot_columns(name, df) for name, df in tables.items())
        .groupBy("table_name", "offset", "value")
        .count()
    )
    column_stats = value_counts.groupBy(
        "table_name", (col("offset") + 1).alias("position")
    ).agg(
        F.sum("count").alias("n_rows"),
        F.sum(when(col("value").isNull(), col("count"))).alias("n_null"),
        F.count("value").alias("n_distinct"),
        F.sum(length("value") * col("count")).alias("n_chars"),
    )
    profile = (
        list_table_columns(tables)
        .join(column_stats, ["table_name", "position"], "left")
        .drop("position")
        .fillna(0)
    )
    return profile.withColumn(
        "n_chars", when(col("column_type") == StringType.typeName(), col("n_chars"))
    )
