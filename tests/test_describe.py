import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import day, collect_rows, table
from tillwise.operators import describe
from tillwise.operators.reshape import fill_calendar
from tillwise.series import STORE_REVENUE
from tillwise.sources import schemas


@pytest.fixture(scope="module")
def amounts() -> pd.DataFrame:
    rng = np.random.default_rng(3)
    groups = {
        "skewed": rng.lognormal(10, 2, 3_000),
        "a third tied": np.concatenate([np.zeros(700), rng.normal(0, 1, 1_400)]),
        "two values": np.repeat([1.0, 9.0], 500),
        "just over the sketch's limit": rng.normal(0, 1, 202),
        "tiny": np.array([0.0, 10, 30, 100, np.nan]),
    }
    return pd.concat(
        pd.DataFrame({"name": name, "x": values}) for name, values in groups.items()
    )


@pytest.mark.parametrize("q", [0.0, 0.5, 0.75, 0.99])
def test_bracketed_quantiles_are_exact(spark, amounts, q):
    df = spark.createDataFrame(amounts).repartition(5)
    grouped_df = describe.agg_with_quantile(
        df, ["name"], "x", q, "q", F.max("x").alias("top"), accuracy=50
    )
    for name, quantile, max_value in collect_rows(grouped_df, "name", "q", "top"):
        values = amounts.loc[amounts["name"] == name, "x"]
        assert (quantile, max_value) == pytest.approx(
            (values.quantile(q), values.max())
        )
    overall_df = describe.agg_with_quantile(df, [], "x", q, "q", accuracy=50)
    assert overall_df.first()["q"] == pytest.approx(amounts["x"].quantile(q))


def test_histograms_match_numpy(spark, amounts):
    bins = describe.compute_histogram(
        spark.createDataFrame(amounts), {"x": 20}, by="name"
    ).toPandas()
    for name, values in amounts.dropna().groupby("name")["x"]:
        counts, edges = np.histogram(values, 20)
        actual = bins[bins["name"] == name].sort_values("x_bin")
        assert actual["n"].tolist() == counts[counts > 0].tolist()
        assert actual["x_from"].to_numpy() == pytest.approx(edges[:-1][counts > 0])


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    revenues = {
        1: ["0.1", "0.1", "0.2", "0.3", "0.6"],
        2: ["0.1", "0.1", "0.2", "0.3", "0.6001"],
    }
    rows = [
        (store_id, day("2020-01-01", i), x)
        for store_id, values in revenues.items()
        for i, x in enumerate(values)
    ]
    boxplot_df = describe.compute_boxplot_stats(
        table(spark, schemas.LEDGER, "store_id sales_date revenue", rows), STORE_REVENUE
    )
    assert collect_rows(boxplot_df, "store_id", "whisker_high", "n_outliers") == [
        (1, 0.6, 0),
        (2, 0.3, 1),
    ]


def test_quadrants_classify_value_at_threshold_as_high(spark):
    groups_df = spark.createDataFrame(
        [("a", 1, 10), ("b", 2, 20), ("c", 9, 90)], "name string, x int, y int"
    )
    quadrants_df = describe.assign_priority_quadrants(
        groups_df, "x", "y", y_split="mean"
    )
    assert collect_rows(quadrants_df, "name", "high_x", "high_y") == [
        ("a", False, False),
        ("b", True, False),
        ("c", True, True),
    ]
    assert (
        describe.assign_priority_quadrants(groups_df, "x", "y", x_split=1)
        .where("high_x")
        .count()
        == 3
    )


def test_frequencies_exclude_nulls(spark):
    labels_df = spark.createDataFrame(
        [("a",), ("a",), ("",), ("a",), (None,)], "label string"
    )
    assert collect_rows(
        describe.frequencies(labels_df, "label"), "label", "n", "share"
    ) == [("", 1, 0.25), ("a", 3, 0.75)]


def test_fill_calendar_zero_fills_missing_dates_within_each_series(spark):
    rows = [(1, "2020-02-28", 5), (1, "2020-03-01", None), (2, "2020-03-05", 7)]
    ledger_df = table(spark, schemas.LEDGER, "store_id sales_date revenue", rows)
    assert collect_rows(
        fill_calendar(ledger_df, STORE_REVENUE, ["revenue"]), *STORE_REVENUE.columns
    ) == [
        (1, day("2020-02-28"), 5),
        (1, day("2020-02-29"), 0),
        (1, day("2020-03-01"), None),
        (2, day("2020-03-05"), 7),
    ]
