"""Descriptive statistics: frequencies, histograms, exact quantiles, box plots and quadrants."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    floor,
    get,
    greatest,
    least,
    lit,
    percentile,
    percentile_approx,
    stddev_samp,
    try_divide,
    when,
)

from tillwise.functions.numeric import double, or_zero, decimal_scale_factor
from tillwise.functions.windows import over_partition, meets_threshold, share
from tillwise.operators.joins import join_dimensions, with_scalars
from tillwise.series import SeriesSpec

SKETCH_ACCURACY = 10_000
MAX_BRACKETED_GROUPS = 10_000


def frequencies(df: DataFrame, label: str, within: Sequence[str] = ()) -> DataFrame:
    """Compute the count ``n`` and ``share`` of each non-null label, overall or within groups."""
    counts = (
        df.dropna(subset=[*within, label])
        .groupBy(*within, label)
        .agg(count("*").alias("n"))
    )
    return counts.withColumn("share", share("n", *within))


def agg_with_quantile(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    q: float,
    output_col: str,
    *aggregates: Column,
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Aggregate by ``keys`` with the exact, linearly interpolated quantile of ``column`` as ``output_col``.

    Spark's exact percentile collects a group's distinct values in one task, which can run out of
    memory on high-cardinality monetary amounts. A sketch therefore bounds the quantile first, and
    values are clipped to those bounds. This preserves the quantile but leaves only about
    ``6 / accuracy`` of the values distinct. Small groups need no clipping, and neither do those
    outside the largest ``MAX_BRACKETED_GROUPS``, as each holds at most
    ``1 / MAX_BRACKETED_GROUPS`` of the rows.
    """
    margin = 2 / accuracy
    bounds = percentile_approx(
        double(column), [max(q - margin, 0.0), min(q + margin, 1.0)], accuracy
    )
    group_bounds = (
        df.groupBy(*keys)
        .agg(bounds.alias("_ends"), count(column).alias("_n"))
        .filter(f"_n > {4 * accuracy}")
    )
    if keys:
        largest_groups = group_bounds.orderBy(desc("_n"), *keys).limit(
            MAX_BRACKETED_GROUPS
        )
        with_bounds = df.join(broadcast(largest_groups), list(keys), "left")
    else:
        with_bounds = with_scalars(df, group_bounds)
    clipped = least(greatest(double(column), get("_ends", 0)), get("_ends", 1))
    quantile = percentile(when(col(column).isNotNull(), clipped), q)
    return with_bounds.groupBy(*keys).agg(quantile.alias(output_col), *aggregates)


def equal_width_bin(value: Column, low: Column, high: Column, bins: int) -> Column:
    """Return the zero-based bin index. The maximum falls in the last bin; a zero-width range maps to the first."""
    return least(
        or_zero(floor(try_divide(bins * (value - low), high - low))), lit(bins - 1)
    ).cast("int")


def compute_histogram(
    df: DataFrame, bins: Mapping[str, int], by: str | None = None
) -> DataFrame:
    """Count rows in equal-width bins of one or more columns, overall or for each label in ``by``.

    Each non-empty cell has ``<column>_bin``, ``<column>_from``, ``<column>_to`` and ``n``.
    """
    keys = [by] if by else []
    rows = df.dropna(subset=[*keys, *bins]).select(
        *keys, *[double(name).alias(name) for name in bins]
    )
    bounds = rows.groupBy(*keys).agg(
        *[array(F.min(name), F.max(name)).alias(f"_{name}") for name in bins]
    )
    bin_cols = []
    for name, n_bins in bins.items():
        low = col(f"_{name}")[0]
        high = col(f"_{name}")[1]
        bin_index = equal_width_bin(col(name), low, high, n_bins)
        bin_cols += [
            bin_index.alias(f"{name}_bin"),
            (low + bin_index * (high - low) / n_bins).alias(f"{name}_from"),
            (low + (bin_index + 1) * (high - low) / n_bins).alias(f"{name}_to"),
        ]
    with_bounds = (
        join_dimensions(rows, **{by: bounds}) if by else with_scalars(rows, bounds)
    )
    return with_bounds.groupBy(*keys, *bin_cols).agg(count("*").alias("n"))


def compute_boxplot_stats(
    df: DataFrame, series: SeriesSpec, whisker: float = 1.5
) -> DataFrame:
    """Compute the date range, moments, exact quartiles, whiskers and outlier count of each series.

    Whiskers end at the most extreme values within ``whisker`` interquartile ranges of the box.
    """
    keys, value_col = series.keys, series.value
    # Scaling to whole numbers makes the fences exact, so a value on a fence is never flagged as an outlier.
    scale_factor = decimal_scale_factor(df, value_col)
    value = col("_units")
    scaled = df.dropna(subset=[value_col]).withColumn(
        "_units", double(col(value_col) * scale_factor)
    )
    with_quartiles = scaled.withColumn(
        "_box", over_partition(percentile(value, [0.25, 0.5, 0.75]), *keys)
    )
    q1, q2, q3 = (col("_box")[i] for i in range(3))
    is_inlier = value.between(q1 - whisker * (q3 - q1), q3 + whisker * (q3 - q1))
    aggs = {
        f"mean_{value_col}": avg(value),
        f"std_{value_col}": stddev_samp(value),
        f"min_{value_col}": F.min(value),
        "q1": F.max(q1),
        "q2": F.max(q2),
        "q3": F.max(q3),
        f"max_{value_col}": F.max(value),
        "whisker_low": F.min(when(is_inlier, value)),
        "whisker_high": F.max(when(is_inlier, value)),
    }
    return with_quartiles.groupBy(*keys).agg(
        F.min(series.date).alias("first_date"),
        F.max(series.date).alias("last_date"),
        count("*").alias("n_days"),
        *[(expr / scale_factor).alias(name) for name, expr in aggs.items()],
        count_if(~is_inlier).alias("n_outliers"),
    )


def assign_priority_quadrants(
    summary: DataFrame,
    x: str,
    y: str,
    x_split: str | float = "median",
    y_split: str | float = "median",
) -> DataFrame:
    """Assign each group to a quadrant by adding ``high_<x>`` and ``high_<y>``. Values at the split count as high."""
    return summary.withColumns(
        {
            f"high_{x}": meets_threshold(x, x_split),
            f"high_{y}": meets_threshold(y, y_split),
        }
    )
