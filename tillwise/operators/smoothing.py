"""Short-term forecasts for many monthly series: additive Holt-Winters (Winters, 1960) and a drift baseline.

Fitting produces one row of state per series; forecasts are then native Spark expressions on that table.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    explode,
    get,
    lit,
    max_by,
    regr_slope,
    sequence,
)

from tillwise.functions.dates import month_index
from tillwise.functions.numeric import clamp, double
from tillwise.operators.grouped import apply_per_series
from tillwise.series import SeriesSpec

_STATE_SCHEMA = "weights array<double>, level double, slope double, season array<double>, sigma double"
_SEARCH_OFFSETS = np.array(list(product((-1, -0.5, 0, 0.5, 1), repeat=3)))
_SEARCH_RADII = 0.5 / 2.5 ** np.arange(6)


def _run_holt_winters(
    values: np.ndarray, weights: np.ndarray, period: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the one-step-ahead errors and final state for each row of (level, trend, season) smoothing weights.

    Each run uses its optimal initial state. The recursion is linear in that state, so every quantity is
    stored as coefficients on it plus a constant, and the optimum is found by least squares.
    """
    state_size = period + 2
    gains = np.column_stack(
        [
            weights[:, 0],
            weights[:, 0] * weights[:, 1],
            (1 - weights[:, 0]) * weights[:, 2],
        ]
    )
    state = np.tile(np.eye(state_size, state_size + 1), (len(weights), 1, 1))
    errors = np.empty((len(weights), len(values), state_size + 1))
    for t, value in enumerate(values):
        active_idx = [0, 1, 2 + t % period]
        errors[:, t] = -state[:, active_idx].sum(axis=1)
        errors[:, t, -1] += value
        state[:, 0] += state[:, 1]
        state[:, active_idx] += gains[:, :, None] * errors[:, t, None]

    # Level and seasonal terms are perfectly collinear, so fix the initial level at zero.
    initial_state = np.zeros((len(weights), state_size + 1, 1))
    initial_state[:, -1] = 1
    initial_state[:, 1:-1] = -np.linalg.pinv(errors[:, :, 1:-1]) @ errors[:, :, -1:]
    return (errors @ initial_state)[..., 0], (state @ initial_state)[..., 0]


def _fit_state(values: np.ndarray, period: int) -> pd.DataFrame:
    """Fit smoothing weights in [0, 1] by coarse-to-fine grid search, minimizing squared one-step-ahead error."""
    best_weights = np.full(3, 0.5)
    for radius in _SEARCH_RADII:
        candidates = np.unique(
            np.clip(best_weights + radius * _SEARCH_OFFSETS, 0, 1), axis=0
        )
        errors, states = _run_holt_winters(values, candidates, period)
        best_idx = np.square(errors).sum(axis=1).argmin()
        best_weights = candidates[best_idx]
    level, slope, *season = states[best_idx]
    next_season = np.roll(season, -len(values))
    return pd.DataFrame(
        [
            {
                "weights": best_weights,
                "level": level,
                "slope": slope,
                "season": next_season,
                "sigma": errors[best_idx].std(ddof=1),
            }
        ]
    )


def fit_holt_winters(
    monthly_df: DataFrame, series: SeriesSpec, period: int = 12
) -> DataFrame:
    """Return the fitted Holt-Winters state of each series with no missing values and at least two seasonal periods.

    ``season`` starts at the first forecast month; ``sigma`` is the standard deviation of the one-step-ahead errors.
    """
    values_df = monthly_df.select(
        *series.keys, series.date, double(series.value).alias("_value")
    )
    n_non_null = count("_value").over(series.whole)
    n_months = count("*").over(series.whole)
    valid_df = values_df.withColumn(
        "_usable", (n_non_null == n_months) & (n_months >= 2 * period)
    ).where("_usable")
    return apply_per_series(
        valid_df,
        series,
        lambda pdf: _fit_state(pdf["_value"].to_numpy(), period),
        _STATE_SCHEMA,
    )


def forecast_holt_winters(
    monthly_df: DataFrame,
    series: SeriesSpec,
    steps: int = 6,
    period: int = 12,
    z: float = 1.28,
) -> DataFrame:
    """Forecast each series ``steps`` months ahead, with an interval of ``z`` standard deviations (80% by default).

    ``drift_forecast`` extrapolates the least-squares slope from the last value. It ignores seasonality but is
    also available for series too short for Holt-Winters; ``drift_gap`` is the absolute difference between the two.
    """
    drift_df = monthly_df.groupBy(*series.keys).agg(
        count("*").cast("int").alias("n_months"),
        F.max(series.date).alias("last_month"),
        max_by(series.value, series.date).alias("last_value"),
        regr_slope(series.value, month_index(series.date)).alias("drift"),
    )
    states_df = drift_df.join(
        fit_holt_winters(monthly_df, series, period), list(series.keys), "left"
    )
    step, sigma = col("step"), col("sigma")
    forecast = col("level") + step * col("slope") + get("season", (step - 1) % period)
    drift_forecast = col("last_value") + step * col("drift")
    return states_df.withColumn("step", explode(sequence(lit(1), lit(steps)))).select(
        *series.keys,
        "step",
        add_months("last_month", step).alias(series.date),
        "n_months",
        forecast.alias("forecast"),
        "sigma",
        clamp(forecast - z * sigma, low=0.0).alias("band_low"),
        (forecast + z * sigma).alias("band_high"),
        drift_forecast.alias("drift_forecast"),
        F.abs(forecast - drift_forecast).alias("drift_gap"),
    )
