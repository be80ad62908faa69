import math
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from tests.support import close_to, collect_column, day
from tillwise.functions.dates import date_range, month_index
from tillwise.functions.numeric import (
    bin_label,
    clamp,
    look_up,
    money_mean,
    safe_divide,
    total,
)
from tillwise.functions.student import critical_t, two_sided_p


def evaluate(spark, expression, schema, rows):
    df = spark.createDataFrame(
        [(i, *row) for i, row in enumerate(rows)], f"i int, {schema}"
    )
    return collect_column(df.withColumn("result", expression), "result", "i")


def test_bins_are_right_closed(spark):
    values = [(x,) for x in (0.0, 10.0, 10.01, 100.0, 101.0, None)]
    labels = evaluate(
        spark, bin_label("x", (0, 10, 20, 30, 50, 100)), "x double", values
    )
    assert labels == [None, 10, 20, 100, None, None]


def test_clamp_preserves_nulls(spark):
    assert evaluate(spark, clamp("x", 0, 5), "x int", [(-1,), (3,), (9,), (None,)]) == [
        0,
        3,
        5,
        None,
    ]


def test_look_up_falls_back_to_default(spark):
    assert evaluate(
        spark, look_up("x", {"a": 1}, 7), "x string", [("a",), ("A",), (None,)]
    ) == [1, 7, 7]


def test_empty_sums_are_zero_and_undefined_ratios_are_null(spark):
    null_df = spark.createDataFrame([(None,)], "x int")
    assert tuple(null_df.agg(total("x"), safe_divide(lit(1), total("x"))).first()) == (
        0,
        None,
    )


def test_money_mean_of_equal_values_is_independent_of_group_size(spark):
    rows = [(size, Decimal("1234.57")) for size in range(1, 40) for _ in range(size)]
    means_df = (
        spark.createDataFrame(rows, "size int, x decimal(18,4)")
        .groupBy("size")
        .agg(money_mean("x").alias("mean"))
    )
    assert set(collect_column(means_df, "mean", "size")) == {Decimal("1234.57")}


def test_month_difference_ignores_day_of_month(spark):
    dates = [
        (day("2020-01-31"), day("2020-02-01")),
        (day("2019-12-01"), day("2021-01-31")),
    ]
    assert evaluate(
        spark, month_index("b") - month_index("a"), "a date, b date", dates
    ) == [1, 13]


def test_date_range_is_null_when_start_is_after_end(spark):
    start, end = day("2020-02-28"), day("2020-02-29")
    ranges = evaluate(
        spark, date_range("a", "b"), "a date, b date", [(start, end), (end, start)]
    )
    assert ranges == [[start, end], None]


def test_student_t_p_values_match_closed_forms(spark):
    closed_forms = {
        1: lambda t: 2 / math.pi * math.atan2(1, abs(t)),
        2: lambda t: 2 / (math.sqrt(2 + t * t) * (math.sqrt(2 + t * t) + abs(t))),
        10**14: lambda t: math.erfc(abs(t) / math.sqrt(2)),
    }
    cases = [(t, dof) for dof in closed_forms for t in (0.0, 0.3, -1.96, 5.5, 900.0)]
    expected = [p if (p := closed_forms[dof](t)) >= 1e-9 else 0 for t, dof in cases]
    actual = evaluate(
        spark, two_sided_p("t", lit(1), "dof"), "t double, dof bigint", cases
    )
    assert actual == pytest.approx(expected, rel=1e-10, abs=0)


def test_p_value_is_zero_for_perfect_fit_and_null_for_zero_dof(spark):
    cases = [(1.0, 0.0, 5), (1.0, 1.0, 0), (None, 1.0, 5)]
    assert evaluate(
        spark, two_sided_p("b", "se", "dof"), "b double, se double, dof int", cases
    ) == [0, None, None]


def test_critical_t_matches_published_values(spark):
    published = {
        1: 12.7062047362,
        2: 4.3026527297,
        5: 2.5705818356,
        30: 2.0422724563,
        10**12: 1.9599639845,
        0: None,
    }
    actual = evaluate(
        spark, critical_t("dof"), "dof bigint", [(dof,) for dof in published]
    )
    assert actual == [close_to(value, rel=1e-9) for value in published.values()]
