"""Calendar and autoregressive features for daily time series.

Offsets and window sizes are measured in rows. Lag, rolling and smoothed features all exclude the
current row. All windows share one partitioning, so the full feature set needs a single shuffle.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    count,
    datediff,
    dayofmonth,
    dayofyear,
    last,
    last_day,
    lit,
    log1p,
    month,
    pmod,
    quarter,
    row_number,
    sin,
    var_pop,
    weekday,
    weekofyear,
    when,
    year,
)

from tillwise.functions.dates import DAYS_PER_YEAR
from tillwise.functions.numeric import (
    clamp,
    double,
    or_zero,
    safe_divide,
    decimal_scale_factor,
    zero_if_tiny,
)
from tillwise.series import STORE_REVENUE, SeriesSpec

LAGS = (7, 14, 30, 90, 180, 365, 730)
WINDOWS = (7, 14, 30, 90, 180)
EWM_SPANS = (7, 30)
YOY_WINDOWS = (7, 30)
YOY_SHIFT = 364  # exactly 52 weeks, so both windows cover the same weekdays
YOY_EPSILON = 1e-6
LOG_SOURCE_COLUMNS = ("lag_7", "lag_30", "lag_365", "roll_mean_7", "roll_mean_30")
TREND_ORIGIN = dt.date(2020, 1, 1)
_MAX_BLOCKS = 6

# Retail seasons as (calendar feature, start, end). Lunar New Year is approximated as all of January and February.
SEASONS = {
    "is_sale_season": ("month_no", 11, 12),
    "is_spring_peak": ("month_no", 3, 6),
    "is_mid_month": ("day_of_month", 13, 17),
    "is_month_start": ("day_of_month", 1, 5),
    "is_tet": ("month_no", 1, 2),
}
_DATE_PARTS = {
    "day_of_week": weekday,
    "day_of_month": dayofmonth,
    "day_of_year": dayofyear,
    "week_of_year": weekofyear,
    "month_no": month,
    "quarter_no": quarter,
    "year_no": year,
    "is_weekend": lambda date_col: (weekday(date_col) >= 5).cast("int"),
    "is_month_end": lambda date_col: (last_day(date_col) == col(date_col)).cast("int"),
}
_CYCLES = {"doy": (dayofyear, DAYS_PER_YEAR), "month": (month, 12)}

CALENDAR_FEATURES = (
    *_DATE_PARTS,
    *(f"{func}_{cycle}" for cycle in _CYCLES for func in ("sin", "cos")),
    *SEASONS,
)
LAG_FEATURES = tuple(f"lag_{lag}" for lag in LAGS)
ROLLING_FEATURES = tuple(
    f"roll_{statistic}_{size}"
    for size in WINDOWS
    for statistic in ("mean", "std", "max")
)
EWM_FEATURES = tuple(f"ewm_{span}" for span in EWM_SPANS)
YOY_FEATURES = tuple(f"yoy_{size}" for size in YOY_WINDOWS)
LOG_FEATURES = tuple(f"log_{name}" for name in LOG_SOURCE_COLUMNS)
LEVEL_FEATURES = ("month_mean", f"days_since_{TREND_ORIGIN.year}")
HISTORY_FEATURES = (
    *LAG_FEATURES,
    *ROLLING_FEATURES,
    *EWM_FEATURES,
    *YOY_FEATURES,
    *LOG_FEATURES,
)


def calendar_features(
    df: DataFrame,
    date_col: str = STORE_REVENUE.date,
    seasons: Mapping[str, tuple[str, int, int]] = SEASONS,
) -> DataFrame:
    """Add date parts (Monday is 0), sine/cosine encodings of the yearly cycle and a 0/1 flag per retail season."""
    features = {name: part(date_col) for name, part in _DATE_PARTS.items()}
    for cycle, (part, period) in _CYCLES.items():
        angle = 2 * math.pi * part(date_col) / period
        features |= {
            f"sin_{cycle}": zero_if_tiny(sin(angle)),
            f"cos_{cycle}": zero_if_tiny(cos(angle)),
        }
    flags = {
        name: features[part].between(start, end).cast("int")
        for name, (part, start, end) in seasons.items()
    }
    return df.withColumns(features | flags)


def lag_features(
    df: DataFrame, series: SeriesSpec = STORE_REVENUE, lags: Sequence[int] = LAGS
) -> DataFrame:
    """Add ``lag_<k>``, the series value ``k`` rows earlier, for each lag."""
    value = double(series.value)
    window = series.in_order
    return df.withColumns(
        {f"lag_{lag}": F.lag(value, lag).over(window) for lag in lags}
    )


def _window_aggregates(series: SeriesSpec, size: int) -> dict[str, Column]:
    """Return the sum, sum of squared deviations and maximum of the previous ``size`` values.

    The sum is null unless the window contains ``size`` non-null values.
    """
    window = series.in_order.rowsBetween(-size, -1)
    return {
        f"_sum_{size}": when(
            count("_units").over(window) == size, F.sum("_units").over(window)
        ),
        f"_squares_{size}": var_pop("_units").over(window) * size,
        f"_max_{size}": F.max("_units").over(window),
    }


def _merge_block_statistics(blocks: Sequence[str], size: int, scale: int) -> list[str]:
    """Build SQL that merges equal-sized block aggregates into window statistics (Chan, Golub and LeVeque, 1979)."""
    sums, within_ss, maxima = (
        [f"_{stat}_{block}" for block in blocks] for stat in ("sum", "squares", "max")
    )
    # Center on the first block's sum so that equal blocks have exactly zero between-block variance.
    deltas = [f"({block_sum} - {sums[0]})" for block_sum in sums]
    between_ss = f"{len(blocks)} * ({' + '.join(f'pow({x}, 2)' for x in deltas)}) - pow({' + '.join(deltas)}, 2)"
    variance = (
        f"try_divide({' + '.join(within_ss)} + ({between_ss}) / {size}, {size - 1})"
    )
    return [
        f"({' + '.join(sums)}) / {size * scale} as roll_mean_{size}",
        f"sqrt({variance}) / {scale} as roll_std_{size}",
        f"nvl2({' + '.join(sums)}, greatest({', '.join(maxima)}, null), null) / {scale} as roll_max_{size}",
    ]


def rolling_features(
    df: DataFrame, series: SeriesSpec = STORE_REVENUE, windows: Sequence[int] = WINDOWS
) -> DataFrame:
    """Add ``roll_mean_<w>``, ``roll_std_<w>`` and ``roll_max_<w>`` over the previous ``w`` rows; null if incomplete.

    Spark rescans a sliding frame for every row, so a window that is a small multiple of a shorter
    one reuses the shorter window's aggregates. By default this scans 37 values per row instead of 321.
    Decimals are scaled to whole numbers before summing, so means do not depend on summation order.
    """
    scale = decimal_scale_factor(df, series.value)
    window = series.in_order
    block_aggs, lagged_aggs, stat_exprs = {}, {}, []
    for size in windows:
        block_size = min(
            candidate
            for candidate in windows
            if size % candidate == 0 and size <= _MAX_BLOCKS * candidate
        )
        if f"_sum_{block_size}" not in block_aggs:
            block_aggs |= _window_aggregates(series, block_size)
        lags = range(block_size, size, block_size)
        for lag, stat in product(lags, ("sum", "squares", "max")):
            lagged_aggs[f"_{stat}_{block_size}_back_{lag}"] = F.lag(
                f"_{stat}_{block_size}", lag
            ).over(window)
        stat_exprs += _merge_block_statistics(
            [f"{block_size}", *(f"{block_size}_back_{lag}" for lag in lags)],
            size,
            scale,
        )
    blocks_df = (
        df.withColumn("_units", double(col(series.value) * scale))
        .withColumns(block_aggs)
        .withColumns(lagged_aggs)
    )
    return blocks_df.selectExpr("*", *stat_exprs).drop(
        "_units", *block_aggs, *lagged_aggs
    )


def ewm_alpha(span: int) -> float:
    """Return the smoothing factor (the weight of the latest value) of an exponentially weighted mean."""
    return 2 / (span + 1)


def _ewm_lookback_rows(span: int, min_weight: float) -> int:
    return math.ceil(math.log(min_weight) / math.log(1 - ewm_alpha(span)))


def ewm_features(
    df: DataFrame, series: SeriesSpec = STORE_REVENUE, spans: Sequence[int] = EWM_SPANS
) -> DataFrame:
    """Add ``ewm_<span>``, the exponentially weighted mean of all earlier values, initialized with the first.

    The recurrence is computed as a running sum of values divided by powers of the decay factor. This
    would overflow on a long series, so the sum restarts in blocks, each carrying over the final state
    of the previous block. Blocks are long enough that any older block has a weight below 1e-30.
    Values must not be null.
    """
    window = series.in_order
    step = col("_step")
    running_bounds = (Window.unboundedPreceding, Window.currentRow)
    input_cols = {
        "_step": row_number().over(window) - 2,
        "_previous": F.lag(double(series.value)).over(window),
    }
    block_cols, partial_cols, ewm_cols = {}, {}, {}
    for span in spans:
        alpha = ewm_alpha(span)
        partial_ewm = col(f"_own_{span}")
        # Spans share a block size so they can share a sort, unless that size would cause an overflow.
        block_size = min(
            _ewm_lookback_rows(max(spans), 1e-30), _ewm_lookback_rows(span, 1e-200)
        )
        offset = pmod(step, block_size)
        decay = F.pow(1 - alpha, offset)
        block_cols[f"_block_{block_size}"] = step - offset
        block_window = (
            Window.partitionBy(*series.keys, f"_block_{block_size}")
            .orderBy(series.date)
            .rowsBetween(*running_bounds)
        )
        weighted_value = (
            col("_previous") * when(step == 0, 1.0).otherwise(alpha) / decay
        )
        partial_cols[f"_own_{span}"] = F.sum(weighted_value).over(block_window) * decay
        block_end_state = last(
            when(offset == block_size - 1, partial_ewm), ignorenulls=True
        )
        previous_state = or_zero(
            block_end_state.over(window.rowsBetween(Window.unboundedPreceding, -1))
        )
        ewm_cols[f"ewm_{span}"] = partial_ewm + previous_state * decay * (1 - alpha)
    ewm_df = (
        df.withColumns(input_cols)
        .withColumns(block_cols)
        .withColumns(partial_cols)
        .withColumns(ewm_cols)
    )
    return ewm_df.select(*df.columns, *ewm_cols)


def yoy_features(
    df: DataFrame,
    series: SeriesSpec = STORE_REVENUE,
    windows: Sequence[int] = YOY_WINDOWS,
) -> DataFrame:
    """Add ``yoy_<w>``, the ratio of a ``rolling_features`` mean to its value 364 rows (52 weeks) earlier."""

    def compute_yoy_ratio(mean_col: str) -> Column:
        return safe_divide(
            mean_col, F.lag(mean_col, YOY_SHIFT).over(series.in_order) + YOY_EPSILON
        )

    return df.withColumns(
        {f"yoy_{size}": compute_yoy_ratio(f"roll_mean_{size}") for size in windows}
    )


def log_features(
    df: DataFrame, columns: Sequence[str] = LOG_SOURCE_COLUMNS
) -> DataFrame:
    """Add ``log_<column>``, the ``log1p`` of each column with negative values clipped to 0."""
    return df.withColumns(
        {f"log_{name}": log1p(clamp(name, low=0.0)) for name in columns}
    )


def trend_feature(
    df: DataFrame, date_col: str = STORE_REVENUE.date, origin: dt.date = TREND_ORIGIN
) -> DataFrame:
    """Add ``days_since_<year>``, the number of days since ``origin`` (0 for earlier dates)."""
    return df.withColumn(
        f"days_since_{origin.year}", clamp(datediff(date_col, lit(origin)), low=0)
    )


def level_features(df: DataFrame, series: SeriesSpec = STORE_REVENUE) -> DataFrame:
    """Add the trend feature and ``month_mean``, the series mean for the row's calendar month across all years.

    The mean includes future rows, so models recompute it from their training history to avoid leakage.
    """
    month_window = Window.partitionBy(*series.keys, month(series.date))
    return trend_feature(
        df.withColumn("month_mean", avg(double(series.value)).over(month_window)),
        series.date,
    )


def history_features(df: DataFrame, series: SeriesSpec = STORE_REVENUE) -> DataFrame:
    """Add all ``HISTORY_FEATURES``. EWM features need a sort by block, so they run first, while rows are narrow."""
    for add_features in (ewm_features, rolling_features, lag_features, yoy_features):
        df = add_features(df, series)
    return log_features(df)
