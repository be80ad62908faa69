"""Grouped-map helpers that process series in parallel, for recurrences and fits that SQL cannot express."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame

from tillwise.series import SeriesSpec
from tillwise.session import repartition_by_keys


def columns_ddl(df: DataFrame, columns: Sequence[str]) -> str:
    """Return a DDL schema string for ``columns``, for a function that passes them through."""
    dtypes = dict(df.dtypes)
    return ", ".join(f"`{name}` {dtypes[name]}" for name in columns)


def apply_per_series(
    df: DataFrame,
    series: SeriesSpec,
    func: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each series and prepend the series' key columns to the output ``schema``.

    Rows are sorted by date if the date column is present. ``df`` must already be aggregated to
    one row per key and date, so that the number of dates bounds the size of each group.
    """
    keys, date_col = series.keys, series.date

    def apply_to_group(key, pdf):
        ordered = (
            pdf.sort_values(date_col, ignore_index=True) if date_col in pdf else pdf
        )
        return func(ordered).assign(**dict(zip(keys, key)))

    return (
        repartition_by_keys(df, *keys)
        .groupBy(*keys)
        .applyInPandas(apply_to_group, f"{columns_ddl(df, keys)}, {schema}")
    )
