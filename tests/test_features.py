import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, count, count_if

from tests.support import (
    assert_same_rows,
    collect_column,
    day,
    collect_rows,
    run_sql,
    table,
)
from tillwise.forecasting import features, splits
from tillwise.plans import equivalent_sql
from tillwise.plans import features as feature_queries
from tillwise.series import SeriesSpec
from tillwise.sources import schemas


def ledger(spark, *store_revenues):
    rows = [
        (store_id, day("2013-01-01", i), x)
        for store_id, values in enumerate(store_revenues)
        for i, x in enumerate(values)
    ]
    return table(spark, schemas.LEDGER, "store_id sales_date revenue", rows[::-1])


def test_short_windows_match_hand_computed_values(spark):
    ledger_df = ledger(spark, [10, 20, 30, 40, 50])
    features_df = features.ewm_features(
        features.rolling_features(ledger_df, windows=[3]), spans=[3]
    )
    assert collect_column(features_df, "roll_mean_3", "sales_date") == [
        None,
        None,
        None,
        20,
        30,
    ]
    assert collect_column(features_df, "roll_std_3", "sales_date") == pytest.approx(
        [None, None, None, 10, 10]
    )
    assert collect_column(features_df, "roll_max_3", "sales_date") == [
        None,
        None,
        None,
        30,
        40,
    ]
    assert collect_column(features_df, "ewm_3", "sales_date") == pytest.approx(
        [None, 10, 15, 22.5, 31.25]
    )


def test_merged_windows_and_blockwise_ewm_match_pandas_on_long_series(spark):
    values = np.random.default_rng(2).normal(1e7, 3e6, 4_000).round(2)
    windows, spans = (12, 2, 5, 24), (2, 30)
    features_df = features.ewm_features(
        features.rolling_features(ledger(spark, values), windows=windows), spans=spans
    )
    actual = features_df.orderBy("sales_date").toPandas()
    lagged = pd.Series([np.nan, *values[:-1]])
    for window_size in windows:
        frames = np.lib.stride_tricks.sliding_window_view(
            np.concatenate([np.full(window_size - 1, np.nan), lagged]), window_size
        )
        expected = {
            "mean": frames.mean(axis=1),
            "std": frames.std(axis=1, ddof=1),
            "max": frames.max(axis=1),
        }
        for name, statistic in expected.items():
            np.testing.assert_allclose(
                actual[f"roll_{name}_{window_size}"], statistic, rtol=1e-9
            )
    for span in spans:
        smoothed = lagged.ewm(alpha=2 / (span + 1), adjust=False).mean()
        np.testing.assert_allclose(actual[f"ewm_{span}"], smoothed, rtol=1e-12)


def test_features_do_not_leak_from_current_day_future_or_other_series(spark):
    values = np.random.default_rng(4).integers(0, 1000, 800).tolist()

    def collect_features_through_cutoff(*store_revenues):
        features_df = features.history_features(ledger(spark, *store_revenues))
        history_df = features_df.where(
            (col("store_id") == 0) & (col("sales_date") <= day("2013-01-01", 760))
        )
        return history_df.select("sales_date", *features.HISTORY_FEATURES).toArrow()

    assert_same_rows(
        collect_features_through_cutoff(values),
        collect_features_through_cutoff(values[:760] + [10**9] * 40, [5] * 800),
        tolerance=0,
    )


def test_features_support_custom_series_keys_and_double_values(spark):
    rows = [
        ("a", kind, day("2020-01-01", i), 0.5 * i + kind)
        for kind in (0, 100)
        for i in range(3)
    ]
    daily_df = spark.createDataFrame(
        rows, "region string, kind int, day date, amount double"
    )
    features_df = features.rolling_features(
        daily_df, SeriesSpec(("region", "kind"), "day", "amount"), windows=[2]
    )
    assert collect_column(features_df, "roll_mean_2", "kind", "day") == [
        None,
        None,
        0.25,
        None,
        None,
        100.25,
    ]


def test_training_matrix_joins_all_61_features(spark, awkward):
    query_names = [
        "lag_rolling_features",
        "smoothed_level_features",
        "calendar_features",
        "covariate_features",
    ]
    matrix_df = feature_queries.training_matrix(spark, awkward.root).drop(
        "revenue", "cogs"
    )
    base_subquery, *other_subqueries = (
        f"({equivalent_sql()[name]})" for name in query_names
    )
    from_clause = base_subquery + "".join(
        f" JOIN {subquery} USING (store_id, sales_date)"
        for subquery in other_subqueries
    )
    assert len(matrix_df.columns) == 2 + 61
    assert_same_rows(
        matrix_df.toArrow(),
        run_sql(
            f"SELECT {', '.join(matrix_df.columns)} FROM {from_clause}", awkward.root
        ),
    )


def test_fold_and_tail_sizes_for_ten_year_series(spark):
    splits_df = splits.time_series_splits(ledger(spark, [1] * 3_833, [1] * 735))
    counts_df = splits_df.groupBy("store_id", "fold").agg(
        count("*").alias("n"), count_if("is_tail").alias("n_tail")
    )
    assert collect_rows(counts_df, *counts_df.columns) == [
        (0, 0, 518, 0),
        *[(0, fold, 517, 0) for fold in (1, 2, 3, 4)],
        (0, 5, 517, 310),
        (1, 0, 5, 5),
    ]


def test_sampling_is_uniform_and_deterministic(spark):
    indexed_df = splits.with_positions(ledger(spark, range(3_000), range(20)))

    def collect_sample(df, seed):
        return collect_rows(splits.sample_rows(df, seed=seed), "store_id", "row_no")

    sample = collect_sample(indexed_df, 42)
    positions = [position for store_id, position in sample if store_id == 0]
    assert (len(set(positions)), len(sample)) == (500, 520)
    assert np.mean(positions) == pytest.approx(1_500, abs=150)
    assert (
        collect_sample(indexed_df.repartition(5), 42)
        == sample
        != collect_sample(indexed_df, 43)
    )
