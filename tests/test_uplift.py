import numpy as np
import pandas as pd
import pytest

from tests.support import day, collect_rows, table
from tillwise.functions.numeric import as_doubles
from tillwise.operators import uplift
from tillwise.sources import schemas


def get_promo_days(catalog):
    return uplift.label_promo_days(catalog.revenue_series, catalog.promotions)


@pytest.fixture(scope="module")
def first_store(awkward) -> pd.DataFrame:
    return as_doubles(get_promo_days(awkward)).where("store_id = 1").toPandas()


def test_regression_uplift_matches_ols_on_full_design_matrix(awkward, first_store):
    design = pd.get_dummies(
        first_store[["on_promo", "year", "month", "weekday"]],
        columns=["month", "weekday"],
    )
    x = (
        design.drop(columns="weekday_0")
        .assign(year=design["year"] - 2020)
        .to_numpy(float)
    )
    y = first_store["revenue"].to_numpy()
    coefficients, (rss,), rank, _ = np.linalg.lstsq(x, y)
    std_error = np.sqrt(rss / (len(y) - rank) * np.linalg.inv(x.T @ x)[0, 0])

    fit = (
        uplift.estimate_regression_uplift(get_promo_days(awkward))
        .where("store_id = 1")
        .first()
    )
    assert (fit.n_days, fit.effect, fit.std_error) == pytest.approx(
        (len(y), coefficients[0], std_error)
    )
    assert fit.r2 == pytest.approx(1 - rss / y.var() / len(y))
    assert fit.uplift_pct == pytest.approx(
        100 * coefficients[0] / y[x[:, 0] == 0].mean()
    )
    assert (fit.ci_high - fit.ci_low) / 2 == pytest.approx(1.962 * std_error, rel=1e-3)
    assert fit.significant == (fit.ci_low * fit.ci_high > 0)


def test_matched_uplift_equals_stratified_pandas_estimate(awkward, first_store):
    strata = first_store.pivot_table(
        "revenue", ["month", "weekday"], "on_promo"
    ).dropna()
    uplift_pct = 100 * (strata[True] / strata[False] - 1)
    actual = (
        uplift.estimate_matched_uplift(get_promo_days(awkward))
        .where("store_id = 1")
        .first()
    )
    assert actual.n_strata == len(strata)
    assert (actual.uplift_pct, actual.std_error) == pytest.approx(
        (uplift_pct.mean(), uplift_pct.sem())
    )
    assert actual.uplift_abs == pytest.approx((strata[True] - strata[False]).mean())


def test_adjusted_estimates_recover_true_uplift_and_naive_estimate_overstates_it(
    planted,
):
    for store in (
        uplift.compare_uplift_estimates(get_promo_days(planted))
        .where("store_id <= 3")
        .collect()
    ):
        assert store.matched_pct == pytest.approx(25, abs=1.5)
        assert store.regression_pct == pytest.approx(25 * 1.25, abs=3)
        assert store.naive_pct > 50
        assert store.bias_pct == pytest.approx(
            store.naive_pct - (store.regression_pct + store.matched_pct) / 2
        )


def test_effects_that_cannot_be_estimated_are_null(spark):
    promos = table(
        spark,
        schemas.PROMOTIONS,
        "start_date end_date discount_value",
        [("2020-01-15", "2020-02-29", 5.0)],
    )
    cases = {
        "constant": [(day("2020-01-01", i), 10) for i in range(31)],
        "promoted in one month only": [
            (day("2020-02-01", i), i % 5) for i in range(60)
        ],
        "no freedom left": [(day("2020-01-08"), 1), (day("2020-01-15"), 2)],
        "never promoted": [(day("2021-01-01", i), i % 5) for i in range(60)],
    }
    rows = [
        (store_id, date, revenue)
        for store_id, days in enumerate(cases.values())
        for date, revenue in days
    ]
    days = uplift.label_promo_days(
        table(spark, schemas.LEDGER, "store_id sales_date revenue", rows), promos
    )
    fits = uplift.estimate_regression_uplift(days)
    expected = [
        (store_id, len(days), *[None] * 8)
        for store_id, days in enumerate(cases.values())
    ]
    assert collect_rows(fits, *fits.columns) == expected
    single_stratum = uplift.estimate_matched_uplift(days).where("store_id = 2")
    assert collect_rows(
        single_stratum, "n_strata", "uplift_pct", "std_error", "ci_low"
    ) == [(1, 100, None, None)]
