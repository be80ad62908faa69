"""Reshaping operators: dimension unpivoting, calendar gap filling and top-N selection."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_sub,
    desc,
    explode,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
)

from tillwise.functions.dates import date_range
from tillwise.functions.numeric import ColumnOrName, column
from tillwise.functions.windows import rank_by
from tillwise.series import SeriesSpec


def explode_dimensions(
    df: DataFrame, dimensions: Mapping[str, ColumnOrName], label_col: str = "label"
) -> DataFrame:
    """Explode each row into one row per non-null dimension, adding ``dimension`` and ``label_col``.

    One ``groupBy("dimension", label_col)`` then aggregates all dimensions in a single scan.
    """
    structs = [
        struct(lit(name).alias("dimension"), column(value).alias(label_col))
        for name, value in dimensions.items()
    ]
    return df.select("*", inline(array(*structs))).filter(col(label_col).isNotNull())


def fill_calendar(
    df: DataFrame,
    series: SeriesSpec,
    measures: Sequence[str],
    unit: str = "day",
    span: tuple[str, str] | None = None,
) -> DataFrame:
    """Add a row for each missing day or month in each series, with all measures set to zero.

    ``span`` names the start and end date columns used to extend a series beyond its first and last row.
    """
    date = col(series.date)
    span_start, span_end = map(col, span) if span else (date, date)
    start = when(lag(date).over(series.in_order).isNull(), span_start).otherwise(date)
    end = coalesce(date_sub(lead(date).over(series.in_order), 1), span_end)
    intervals = df.withColumns({"_start": start, "_end": end})
    spine = intervals.withColumn("_slot", explode(date_range("_start", "_end", unit)))
    filled_measures = [
        when(col("_slot") == date, col(name)).otherwise(0).alias(name)
        for name in measures
    ]
    return spine.select(*series.keys, col("_slot").alias(series.date), *filled_measures)


def get_top_n_per_group(
    df: DataFrame, n: int, *order_by: ColumnOrName, within: Sequence[str]
) -> DataFrame:
    """Return the top ``n`` rows of each group. Spark also applies the limit before the shuffle."""
    return (
        df.withColumn("_rank", rank_by(*order_by, within=within))
        .filter(col("_rank") <= n)
        .drop("_rank")
    )


def get_latest_rows(df: DataFrame, series: SeriesSpec, n: int) -> DataFrame:
    return get_top_n_per_group(df, n, desc(series.date), within=series.keys)


def top(df: DataFrame, k: int, *order_by: ColumnOrName, rank: str) -> DataFrame:
    """Return the global top ``k`` rows, numbered in column ``rank``. Each task keeps only its local top ``k``."""
    return df.orderBy(*order_by).limit(k).withColumn(rank, rank_by(*order_by))
