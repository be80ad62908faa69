"""Time series splits for training, validation and early stopping, and sampling for feature attribution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    exp,
    floor,
    greatest,
    lit,
    row_number,
    try_divide,
    when,
    xxhash64,
    year,
)

from tillwise.forecasting.features import LAGS
from tillwise.operators.reshape import get_top_n_per_group
from tillwise.series import STORE_REVENUE, SeriesSpec

WARM_UP_ROWS = max(LAGS)
N_FOLDS = 5


def with_positions(df: DataFrame, series: SeriesSpec = STORE_REVENUE) -> DataFrame:
    """Add ``row_no``, the 1-based row number in date order, and ``n_rows``, the series length."""
    window = series.in_order
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {"row_no": row_number().over(window), "n_rows": count("*").over(full_window)}
    )


def position_after_warm_up(warm_up: int = WARM_UP_ROWS) -> Column:
    """Return ``row_no`` counted from the first row with all lags available; zero or negative during warm-up."""
    return col("row_no") - warm_up


def is_in_last_rows(n: int | Column) -> Column:
    return col("row_no") > col("n_rows") - n


def fold_number(n_folds: int = N_FOLDS, warm_up: int = WARM_UP_ROWS) -> Column:
    """Return the validation fold of a row from ``with_positions``, or 0 for training-only rows.

    Rows after the warm-up are split into ``n_folds + 1`` equal blocks, aligned to the end of the series.
    Fold ``k`` trains on all rows with a lower fold number.
    """
    fold_size = floor((col("n_rows") - warm_up) / (n_folds + 1))
    folds_from_end = floor(try_divide(col("n_rows") - col("row_no"), fold_size))
    return (
        when(is_in_last_rows(n_folds * fold_size), n_folds - folds_from_end)
        .otherwise(0)
        .cast("int")
    )


def is_early_stopping_row(
    warm_up: int = WARM_UP_ROWS, percent: int = 10, min_rows: int = 60
) -> Column:
    """Return whether a row from ``with_positions`` is in the early-stopping holdout at the end of its series."""
    return is_in_last_rows(
        greatest(floor((col("n_rows") - warm_up) * percent / 100), lit(min_rows))
    )


def recency_weight(date_col: str, decay: float = 0.1, base_year: int = 2012) -> Column:
    """Return a sample weight that grows by a factor of ``exp(decay)`` with each calendar year."""
    return exp(decay * (year(date_col) - base_year))


def time_series_splits(
    df: DataFrame, series: SeriesSpec = STORE_REVENUE, warm_up: int = WARM_UP_ROWS
) -> DataFrame:
    """Return the fold, early-stopping flag and recency weight of every row after the warm-up."""
    return (
        with_positions(df, series)
        .filter(position_after_warm_up(warm_up) > 0)
        .select(
            *series.keys,
            series.date,
            fold_number(warm_up=warm_up).alias("fold"),
            is_early_stopping_row(warm_up).alias("is_tail"),
            recency_weight(series.date).alias("weight"),
        )
    )


def sample_rows(
    df: DataFrame, series: SeriesSpec = STORE_REVENUE, n: int = 500, seed: int = 42
) -> DataFrame:
    """Uniformly sample up to ``n`` rows per series. The result depends only on the seed, keys and dates."""
    return get_top_n_per_group(
        df,
        n,
        xxhash64(lit(seed), *series.keys, series.date),
        series.date,
        within=series.keys,
    )
