from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import day, collect_rows, run_sql
from tillwise.forecasting.drift import feature_drift, ks_probability
from tillwise.forecasting.features import LAG_FEATURES, ROLLING_FEATURES
from tillwise.plans import equivalent_sql
from tillwise.plans import features as feature_queries


def scaled_ks_distance(sample_a, sample_b) -> int:
    """Return the two-sample Kolmogorov-Smirnov statistic multiplied by both sample sizes."""
    sample_a = np.sort(sample_a)
    sample_b = np.sort(sample_b)
    pooled = np.concatenate([sample_a, sample_b])
    cdf_diffs = sample_a.searchsorted(pooled, "right") * len(
        sample_b
    ) - sample_b.searchsorted(pooled, "right") * len(sample_a)
    return int(np.abs(cdf_diffs).max())


@settings(max_examples=80, deadline=None, database=None)
@given(st.integers(1, 6), st.integers(1, 6), st.floats(0, 1))
def test_ks_p_values_match_exact_permutation_test(n, m, statistic):
    observed = int(statistic * n * m)
    ranks = set(range(n + m))
    distances = [
        scaled_ks_distance(sample, list(ranks - set(sample)))
        for sample in combinations(ranks, n)
    ]
    assert ks_probability(n, m, observed) == pytest.approx(
        np.mean(np.array(distances) >= observed)
    )


@pytest.mark.parametrize("statistic", [0.001, 0.01, 0.025])
def test_exact_ks_p_values_approach_asymptotic_limit(statistic):
    n = 20_000
    asymptotic_p = 2 * sum(
        (-1) ** (k - 1) * np.exp(-n * (k * statistic) ** 2) for k in range(1, 100)
    )
    assert ks_probability(n, n, int(statistic * n * n)) == pytest.approx(
        asymptotic_p, rel=0.01
    )


def test_window_rows_are_selected_before_dropping_nulls(spark):
    columns = {
        "shifted": [99, 1, 2, 3, 4, 3, 4, 5, 6, -99],
        "holed": [99, None, None, 1, 1, 1, None, 1, 1, 99],
        "late": [1, None, None, None, None, 1, 2, 3, 4, 5],
    }
    rows = [
        (1, day("2020-01-01", i), *values)
        for i, values in enumerate(zip(*columns.values()))
    ]
    df = spark.createDataFrame(
        rows, "store_id int, sales_date date, shifted int, holed int, late int"
    )
    drift_df = feature_drift(df, list(columns), day("2020-01-06"), rows=4)
    assert collect_rows(
        drift_df, "feature_name", "n_train", "n_test", "ks_stat", "p_value"
    ) == [
        ("holed", 2, 3, 0, 1),
        ("shifted", 4, 4, 0.5, pytest.approx(54 / 70)),
    ]


def test_ks_statistics_match_reference_implementation(spark, awkward):
    features_pdf = (
        run_sql(equivalent_sql()["lag_rolling_features"], awkward.root)
        .to_pandas()
        .sort_values("sales_date")
    )
    expected = {}
    for store_id, store_pdf in features_pdf.groupby("store_id"):
        is_train = store_pdf["sales_date"] < day("2022-01-01")
        for name in (*LAG_FEATURES, *ROLLING_FEATURES):
            values = store_pdf[name].round(8)
            train = values[is_train].iloc[-365:].dropna()
            test = values[~is_train].iloc[:365].dropna()
            if len(train) and len(test):
                expected[store_id, name] = (
                    scaled_ks_distance(train, test) / len(train) / len(test)
                )
    actual = feature_queries.feature_drift(spark, awkward.root).collect()
    assert {
        (row.store_id, row.feature_name): row.ks_stat for row in actual
    } == pytest.approx(expected)
    assert not any(row.drifted for row in actual if row.store_id == 2)


def test_drift_report_summarizes_all_61_features(spark, awkward):
    matrix_pdf = (
        feature_queries.training_matrix(spark, awkward.root)
        .toPandas()
        .sort_values("sales_date")
    )
    feature_names = matrix_pdf.columns[4:]
    expected = {}
    for name in feature_names:
        ks_results = []
        for _, store_pdf in matrix_pdf.groupby("store_id"):
            values = store_pdf[name].astype(float).round(6)
            is_train = store_pdf["sales_date"] < day("2022-01-01")
            train = values[is_train].iloc[-365:].dropna()
            test = values[~is_train].iloc[:365].dropna()
            if (n := len(train)) and (m := len(test)):
                ks_results.append(
                    (
                        scaled_ks_distance(train, test) / n / m,
                        ks_probability(n, m, scaled_ks_distance(train, test)) < 0.05,
                    )
                )
        if ks_results:
            statistics, drifted = zip(*ks_results)
            expected[name] = (
                len(ks_results),
                sum(drifted),
                np.mean(drifted),
                np.mean(statistics),
                max(statistics),
            )
    actual = {
        row[0]: row[1:]
        for row in feature_queries.model_drift_report(spark, awkward.root).collect()
    }
    assert len(feature_names) == 61 and actual == {
        name: pytest.approx(metrics) for name, metrics in expected.items()
    }
