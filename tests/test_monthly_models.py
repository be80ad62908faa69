import datetime as dt

import numpy as np
import pandas as pd
import pytest

from tillwise.operators import decomposition, smoothing
from tillwise.operators.decomposition import StlConfig
from tillwise.plans import returns as return_queries
from tillwise.series import CATEGORY_RETURN_RATE as RATE

PATTERN = np.array([3, 1, 0, -1, -4, -2, 0, 1, 5, 0, -1, -2]) / 100
SPIKE_AT = 50


def pure(n: int) -> np.ndarray:
    return 0.1 + 0.001 * np.arange(n) + np.resize(PATTERN, n)


@pytest.fixture(scope="module")
def values() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(11)
    return {
        "pure": pure(61),
        "spiked": pure(120)
        + rng.normal(0, 0.002, 120)
        + 0.2 * (np.arange(120) == SPIKE_AT),
        "wandering": pure(100) + rng.normal(0, 0.01, 100).cumsum(),
        "zero": np.zeros(24),
        "short": pure(23),
        "single": pure(1),
    }


@pytest.fixture(scope="module")
def months(spark, values):
    rows = [
        (name, dt.date(2013 + i // 12, i % 12 + 1, 1), float(value))
        for name, series in values.items()
        for i, value in enumerate(series)
    ]
    return spark.createDataFrame(
        rows[::-1], "category string, month_start date, return_rate double"
    )


def split_by_category(df) -> dict[str, pd.DataFrame]:
    return dict(iter(df.toPandas().sort_values("month_start").groupby("category")))


def pointwise_stl(y: np.ndarray, robust_passes: int) -> tuple[np.ndarray, np.ndarray]:
    """Compute a reference decomposition with the published STL algorithm, using one weighted linear fit per point."""

    def loess(series, robustness_weights, span, positions):
        x = np.arange(len(series))
        for position in positions:
            bandwidth = np.sort(np.abs(x - position))[span - 1]
            weights = (
                np.clip(1 - (np.abs(x - position) / bandwidth) ** 3, 0, None) ** 3
                * robustness_weights
            )
            yield np.polyval(np.polyfit(x, series, 1, w=np.sqrt(weights)), position)

    n, trend, robustness_weights = len(y), np.zeros(len(y)), np.ones(len(y))
    for iteration in range(2 * (robust_passes + 1)):
        cycle = np.empty(n + 24)
        for month in range(12):
            subseries = (y - trend)[month::12]
            cycle[month::12] = list(
                loess(
                    subseries,
                    robustness_weights[month::12],
                    7,
                    range(-1, len(subseries) + 1),
                )
            )
        low_pass = (
            pd.Series(cycle)
            .rolling(12)
            .mean()
            .rolling(12)
            .mean()
            .rolling(3)
            .mean()
            .dropna()
        )
        seasonal = cycle[12:-12] - list(loess(low_pass, 1, 13, range(n)))
        trend = np.array(list(loess(y - seasonal, robustness_weights, 23, range(n))))
        if iteration % 2:
            abs_residuals = np.abs(y - trend - seasonal)
            robustness_weights = (
                np.clip(
                    1 - (abs_residuals / (6 * np.median(abs_residuals))) ** 2, 0, None
                )
                ** 2
            )
    return trend, seasonal


@pytest.mark.parametrize("robust_passes", [0, 2])
def test_decomposition_matches_reference_stl(values, robust_passes):
    actual = StlConfig(robust_passes=robust_passes).split(values["wandering"])
    np.testing.assert_allclose(
        actual, pointwise_stl(values["wandering"], robust_passes), atol=1e-10
    )


@pytest.mark.parametrize("n", [24, 25, 35, 36, 47, 120])
def test_linear_trend_plus_seasonality_has_zero_residual_at_any_length(n):
    trend, seasonal = StlConfig().split(pure(n))
    np.testing.assert_allclose(trend + seasonal, pure(n), atol=1e-12)


def test_decomposition_recovers_known_components(months):
    components = split_by_category(
        decomposition.with_decomposition_summary(
            decomposition.decompose(months, RATE), RATE
        )
    )
    summary_columns = ["annual_change", "peak_month", "trough_month", "amplitude"]
    assert components["pure"]["residual"].abs().max() < 1e-12
    assert components["pure"][summary_columns].iloc[0].tolist() == pytest.approx(
        [0.012, 9, 5, 0.09]
    )
    assert components["spiked"]["residual"].iloc[SPIKE_AT] == pytest.approx(
        0.2, abs=0.01
    )
    assert components["zero"][["trend", "seasonal", *summary_columns]].iloc[
        -1
    ].tolist() == [0, 0, 0, 1, 1, 0]
    assert (
        components["short"][["trend", "seasonal", "residual", *summary_columns]]
        .isna()
        .all(axis=None)
    )


def one_step_errors(y, smoothing_params, initial_state):
    alpha, beta, gamma = smoothing_params
    level, slope, *seasonal = initial_state
    for t, value in enumerate(y):
        yield value - (level + slope + seasonal[t])
        previous_level = level
        level = alpha * (value - seasonal[t]) + (1 - alpha) * (level + slope)
        slope = beta * (level - previous_level) + (1 - beta) * slope
        seasonal.append(gamma * (value - level) + (1 - gamma) * seasonal[t])


def least_squares_errors(y, smoothing_params) -> np.ndarray:
    zero_state_errors = np.array(
        list(one_step_errors(y, smoothing_params, np.zeros(14)))
    )
    responses = np.array(
        [
            list(one_step_errors(0 * y, smoothing_params, basis_vector))
            for basis_vector in np.eye(14)
        ]
    ).T
    return (
        zero_state_errors
        - responses @ np.linalg.lstsq(responses, zero_state_errors, rcond=1e-10)[0]
    )


def test_holt_winters_matches_reference_recursion_and_minimizes_squared_error(
    months, values
):
    y = values["wandering"]
    state = (
        smoothing.fit_holt_winters(months, RATE).where("category = 'wandering'").first()
    )
    errors = least_squares_errors(y, state.weights)
    assert state.sigma == pytest.approx(errors.std(ddof=1))
    for candidate_params in [(0, 0, 0), *np.random.default_rng(0).random((30, 3))]:
        assert (
            errors @ errors
            <= np.square(least_squares_errors(y, candidate_params)).sum()
        )


def test_forecast_extrapolates_trend_and_seasonality(months, values):
    forecasts = split_by_category(smoothing.forecast_holt_winters(months, RATE))
    assert forecasts["pure"]["forecast"].to_numpy() == pytest.approx(pure(67)[61:])
    assert forecasts["pure"]["month_start"].iloc[0] == dt.date(2018, 2, 1)
    random_walk = forecasts["wandering"]
    assert (
        random_walk["band_high"] - random_walk["forecast"]
    ).to_numpy() == pytest.approx(1.28 * random_walk["sigma"])
    expected_drift = values["short"][-1] + np.polyfit(
        np.arange(23), values["short"], 1
    )[0] * np.arange(1, 7)
    assert forecasts["short"]["drift_forecast"].to_numpy() == pytest.approx(
        expected_drift
    )
    assert (
        forecasts["short"][["forecast", "sigma", "band_low", "band_high"]]
        .isna()
        .all(axis=None)
    )
    assert forecasts["single"]["drift_forecast"].isna().all()


def test_only_injected_spike_is_flagged_as_anomaly(months):
    components_df = decomposition.decompose(months, RATE)
    fit_df = smoothing.fit_holt_winters(months, RATE)
    flagged = split_by_category(
        decomposition.flag_residual_anomalies(components_df, fit_df, RATE)
    )
    assert set(flagged) == {"pure", "spiked", "wandering", "zero"}
    assert np.flatnonzero(flagged["spiked"]["is_anomaly"]).tolist() == [SPIKE_AT]
    assert (
        not flagged["pure"]["is_anomaly"].any()
        and not flagged["zero"]["is_anomaly"].any()
    )


def test_sparse_return_rates_are_decomposed_on_regular_monthly_grid(spark, awkward):
    for components in split_by_category(
        return_queries.return_rate_decomposition(spark, awkward.root)
    ).values():
        assert (
            np.diff(
                [month.year * 12 + month.month for month in components["month_start"]]
            )
            == 1
        ).all()
        assert (
            components["trend"]
            + components["seasonal"]
            + components["residual"]
            - components["return_rate"]
        ).abs().max() < 1e-9
