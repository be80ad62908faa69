"""Robust seasonal-trend decomposition of many monthly series.

The method is STL (Cleveland, Cleveland, McRae and Terpenning, 1990). Spark aggregates the facts into
gap-free series and distributes them across executors; each series then takes a few matrix products.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, min_by, regr_slope, struct, when

from tillwise.functions.dates import month_index
from tillwise.functions.numeric import round_off_noise, double, zero_if_tiny
from tillwise.functions.windows import over_partition, gap
from tillwise.operators.grouped import apply_per_series
from tillwise.series import SeriesSpec


def _next_odd_above(bound: float) -> int:
    return math.floor(bound) + 1 | 1


class _Loess:
    """Locally linear smoother fitted on positions ``0 .. n-1`` and evaluated at ``eval_points``."""

    def __init__(self, n: int, span: int, eval_points: np.ndarray):
        self.offset = np.arange(n) - eval_points[:, None]
        distance = np.abs(self.offset)
        bandwidth = np.sort(distance)[:, [min(span, n) - 1]] + max(span - n, 0) // 2
        self.closeness = (1 - np.minimum(distance / bandwidth, 1) ** 3) ** 3
        self.nearest = distance.argmin(axis=1)
        self.min_spread = (1e-3 * (n - 1)) ** 2

    def __call__(self, values: np.ndarray, robust_weights: np.ndarray) -> np.ndarray:
        weights = self.closeness * robust_weights
        weight_sum = weights.sum(axis=1, keepdims=True)
        weights = weights / np.where(weight_sum > 0, weight_sum, 1)
        mean_offset = (weights * self.offset).sum(axis=1, keepdims=True)
        variance = (weights * (self.offset - mean_offset) ** 2).sum(
            axis=1, keepdims=True
        )
        slope_factor = mean_offset / np.where(
            variance > self.min_spread, variance, np.inf
        )
        fitted = (weights * (1 - slope_factor * (self.offset - mean_offset))) @ values
        return np.where(weight_sum[:, 0] > 0, fitted, values[self.nearest])


def _bisquare_weights(residual: np.ndarray, min_scale: float) -> np.ndarray:
    """Return bisquare weights. ``min_scale`` stops an exact fit from treating floating-point noise as outliers."""
    abs_residual = np.abs(residual)
    return (
        1
        - np.minimum(abs_residual / max(6 * np.median(abs_residual), min_scale), 1) ** 2
    ) ** 2


@dataclass(frozen=True)
class StlConfig:
    """STL parameters. The trend and low-pass spans are derived from ``period`` and ``seasonal_span``."""

    period: int = 12
    seasonal_span: int = 7
    inner_passes: int = 2
    robust_passes: int = 15

    @property
    def trend_span(self) -> int:
        return _next_odd_above(1.5 * self.period / (1 - 1.5 / self.seasonal_span))

    @property
    def low_pass_span(self) -> int:
        return _next_odd_above(self.period)

    def split(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return trend and seasonal components; both NaN if the series has gaps or fewer than two periods."""
        n, period = len(values), self.period
        if n < 2 * period or np.isnan(values).any():
            return np.full(n, np.nan), np.full(n, np.nan)
        trend_loess = _Loess(n, self.trend_span, np.arange(n))
        low_pass_loess = _Loess(n, self.low_pass_span, np.arange(n))
        cycle_loess = {
            k: _Loess(k, self.seasonal_span, np.arange(-1, k + 1))
            for k in (n // period, n // period + 1)
        }
        kernel = np.convolve(
            np.convolve(np.ones(period), np.ones(period)), np.ones(3)
        ) / (3 * period**2)
        min_scale = 1e-9 * np.abs(values).max() or 1.0

        trend = np.zeros(n)
        robust_weights = np.ones(n)
        cycle = np.empty(n + 2 * period)
        for _ in range(self.robust_passes + 1):
            for _ in range(self.inner_passes):
                for phase in range(period):
                    subseries = (values - trend)[phase::period]
                    cycle[phase::period] = cycle_loess[len(subseries)](
                        subseries, robust_weights[phase::period]
                    )
                seasonal = cycle[period:-period] - low_pass_loess(
                    np.convolve(cycle, kernel, "valid"), np.ones(n)
                )
                trend = trend_loess(values - seasonal, robust_weights)
            robust_weights = _bisquare_weights(values - trend - seasonal, min_scale)
        return trend, seasonal


def decompose(
    monthly: DataFrame, series: SeriesSpec, stl: StlConfig = StlConfig()
) -> DataFrame:
    """Decompose each gap-free series into additive ``trend``, ``seasonal`` and ``residual`` components."""

    def decompose_series(pdf: pd.DataFrame) -> pd.DataFrame:
        trend, seasonal = stl.split(pdf[series.value].to_numpy())
        return pdf.assign(trend=trend, seasonal=seasonal)

    values = monthly.select(
        *series.keys, series.date, double(series.value).alias(series.value)
    )
    schema = f"{series.date} date, {series.value} double, trend double, seasonal double"
    components = apply_per_series(values, series, decompose_series, schema)
    return components.withColumn(
        "residual", col(series.value) - (col("trend") + col("seasonal"))
    )


def with_decomposition_summary(components: DataFrame, series: SeriesSpec) -> DataFrame:
    """Add each series' annual trend change and its seasonal peak month, trough month and amplitude."""
    keys = series.keys
    month = col("_month")
    effect = col("_effect")
    effects = components.withColumn("_month", F.month(series.date)).withColumn(
        "_effect", over_partition(avg("seasonal"), *keys, "_month")
    )

    def find_extreme_month(sign: int):
        return over_partition(
            min_by(
                month,
                when(effect.isNotNull(), struct(round_off_noise(sign * effect), month)),
            ),
            *keys,
        )

    return effects.withColumns(
        {
            "annual_change": 12
            * over_partition(regr_slope("trend", month_index(series.date)), *keys),
            "peak_month": find_extreme_month(-1),
            "trough_month": find_extreme_month(1),
            "amplitude": gap(effect, *keys),
        }
    ).drop("_month", "_effect")


def is_anomaly(sigmas: float) -> Column:
    return (F.abs(zero_if_tiny("residual")) > sigmas * col("sigma")).alias("is_anomaly")


def flag_residual_anomalies(
    components: DataFrame, errors: DataFrame, series: SeriesSpec, sigmas: float = 2
) -> DataFrame:
    """Flag months whose absolute residual exceeds ``sigmas`` times the series' ``sigma`` in ``errors``."""
    joined = components.where("residual is not null").join(
        errors.select(*series.keys, "sigma"), list(series.keys)
    )
    return joined.select(
        *series.columns,
        (col("trend") + col("seasonal")).alias("expected"),
        zero_if_tiny("residual").alias("residual"),
        "sigma",
        is_anomaly(sigmas),
    )
