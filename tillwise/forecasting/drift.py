"""Feature drift detection using two-sample Kolmogorov-Smirnov (KS) tests around a cutoff date."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, pandas_udf, row_number

from tillwise.functions.numeric import fraction
from tillwise.functions.student import NEGLIGIBLE_P
from tillwise.series import STORE_REVENUE, SeriesSpec


def ks_probability(n: int, m: int, distance: int) -> float:
    """Return the p-value of the KS statistic ``distance / (n * m)`` for sample sizes ``n`` and ``m``, assuming no ties.

    Counts the lattice paths that stay closer than ``distance`` to the diagonal (Hodges, 1958). Exact for any size.
    """
    if distance == 0:
        return 1.0
    if n == m:
        # Reflection principle: take the alternating sum of the fractions of paths reaching each multiple of the distance.
        steps, i = -(-distance // n), np.arange(n)
        crossing_probs = np.cumprod((n - i) / (n + i + 1))[steps - 1 :: steps]
        return min(2 * (crossing_probs[::2].sum() - crossing_probs[1::2].sum()), 1.0)
    total_paths = math.comb(n + m, n)
    paths_in_band = [1] + [0] * m
    for i in range(n + 1):
        low = max((i * m - distance) // n + 1, 0)
        high = min(-(-(i * m + distance) // n), m + 1)
        paths_in_band = (
            [0] * low + list(accumulate(paths_in_band[low:high])) + [0] * (m + 1 - high)
        )
    return (total_paths - paths_in_band[m]) / total_paths


def _ks_probabilities(n: pd.Series, m: pd.Series, distance: pd.Series) -> pd.Series:
    inputs = list(zip(n.tolist(), m.tolist(), distance.tolist()))
    p_value_cache = {args: ks_probability(*args) for args in set(inputs)}
    p_values = pd.Series([p_value_cache[args] for args in inputs], dtype=float)
    return p_values.mask(p_values < NEGLIGIBLE_P, 0.0)


def feature_drift(
    df: DataFrame,
    feature_cols: Sequence[str],
    cutoff: dt.date,
    series: SeriesSpec = STORE_REVENUE,
    rows: int = 365,
    alpha: float = 0.05,
    decimals: int | None = None,
) -> DataFrame:
    """Run a KS test per series and feature, comparing up to ``rows`` rows on each side of the cutoff.

    The cutoff date belongs to the later sample. Nulls are dropped after the rows are selected, and a feature
    is skipped if either sample is empty. If ``decimals`` is set, values that round to the same number are ties.
    """
    is_before = col(series.date) < cutoff
    cutoff_offset = row_number().over(series.in_order) - count_if(is_before).over(
        series.whole
    )
    samples_df = df.withColumns(
        {"_before": is_before, "_near": cutoff_offset.between(1 - rows, rows)}
    ).where("_near")
    unpivoted_df = samples_df.unpivot(
        [*series.keys, "_before"], list(feature_cols), "feature_name", "_value"
    )
    values_df = unpivoted_df.where("_value is not null")
    if decimals is not None:
        values_df = values_df.withColumn("_value", F.round("_value", decimals))

    window = Window.partitionBy(*series.keys, "feature_name").orderBy("_value")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    count_before = count_if("_before")
    count_after = count_if(~col("_before"))
    n_train = count_before.over(full_window)
    n_test = count_after.over(full_window)
    # The default range frame gives tied values the same cumulative count. Integer counts keep the distance exact.
    distance = F.abs(
        count_before.over(window) * n_test - count_after.over(window) * n_train
    )
    distances_df = values_df.withColumns(
        {
            "n_train": n_train.cast("int"),
            "n_test": n_test.cast("int"),
            "_distance": distance,
        }
    )
    max_distance_df = (
        distances_df.where("n_train > 0 and n_test > 0")
        .groupBy(*series.keys, "feature_name", "n_train", "n_test")
        .agg(F.max("_distance").alias("_distance"))
    )
    p_value = pandas_udf(_ks_probabilities, "double")("n_train", "n_test", "_distance")
    ks_stat = col("_distance") / (col("n_train").cast("bigint") * col("n_test"))
    drift_df = max_distance_df.withColumns(
        {"ks_stat": ks_stat, "p_value": p_value}
    ).drop("_distance")
    return drift_df.withColumn("drifted", col("p_value") < alpha)


def drift_by_feature(drift_df: DataFrame) -> DataFrame:
    """Summarize ``feature_drift`` results per feature: stores tested, stores with drift and KS statistics."""
    return drift_df.groupBy("feature_name").agg(
        count("*").alias("n_stores"),
        count_if("drifted").alias("n_drifted"),
        fraction(col("drifted")).alias("drift_share"),
        avg("ks_stat").alias("mean_ks_stat"),
        F.max("ks_stat").alias("max_ks_stat"),
    )


def drift_by_series(
    drift_df: DataFrame, series: SeriesSpec = STORE_REVENUE
) -> DataFrame:
    """Count the tested and drifted features for each series."""
    return drift_df.groupBy(*series.keys).agg(
        count("*").alias("n_features"), count_if("drifted").alias("n_drifted")
    )
