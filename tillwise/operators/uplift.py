"""Naive, regression and matching estimators of promotion uplift in daily revenue.

Campaigns are concentrated in peak season, so comparing promotion days with all other days overstates
their effect. The regression and matching estimators both control for this calendar confounding.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    median,
    month,
    sqrt,
    stddev_samp,
    weekday,
    when,
    year,
)

from tillwise.functions.numeric import double, money_mean, safe_divide, zero_if_tiny
from tillwise.functions.student import critical_t, two_sided_p
from tillwise.operators.grouped import apply_per_series
from tillwise.operators.promotions import with_promo_calendar
from tillwise.series import STORE_REVENUE, SeriesSpec

CALENDAR_CONTROLS = ("month", "weekday")
_REGRESSION_SCHEMA = "n_days bigint, dof bigint, effect double, std_error double, r2 double, other_mean double"
# Residual sum of squares below which the 0/1 promotion flag is treated as collinear with the controls.
_COLLINEARITY_TOLERANCE = 1e-9


def label_promo_days(
    daily_df: DataFrame, promotions: DataFrame, series: SeriesSpec = STORE_REVENUE
) -> DataFrame:
    """Build the estimator input by adding ``on_promo``, ``year``, ``month`` and ``weekday`` to the series."""
    return with_promo_calendar(daily_df, promotions, series.date).select(
        *series.columns,
        (col("n_active_promos") > 0).alias("on_promo"),
        year(series.date).alias("year"),
        month(series.date).alias("month"),
        weekday(series.date).alias("weekday"),
    )


def _split_treatment_control(series: SeriesSpec) -> tuple[Column, Column]:
    return when(col("on_promo"), col(series.value)), when(
        ~col("on_promo"), col(series.value)
    )


def _with_confidence_interval(
    df: DataFrame, estimate: str, dof: Column, confidence: float
) -> DataFrame:
    margin = col("_reach")
    margin_df = df.withColumn("_reach", critical_t(dof, confidence) * col("std_error"))
    return margin_df.withColumns(
        {"ci_low": col(estimate) - margin, "ci_high": col(estimate) + margin}
    ).drop("_reach")


def estimate_naive_uplift(
    daily_df: DataFrame, series: SeriesSpec = STORE_REVENUE
) -> DataFrame:
    """Compare promotion days with all other days: counts, means, medians and percentage difference in means."""
    treatment, control = _split_treatment_control(series)
    return daily_df.groupBy(*series.keys).agg(
        count(treatment).alias("n_promo_days"),
        count(control).alias("n_other_days"),
        money_mean(treatment).alias("promo_mean"),
        money_mean(control).alias("other_mean"),
        median(double(treatment)).alias("promo_median"),
        median(double(control)).alias("other_median"),
        (
            100
            * safe_divide(
                money_mean(treatment) - money_mean(control), money_mean(control)
            )
        ).alias("naive_pct"),
    )


def estimate_matched_uplift(
    daily_df: DataFrame,
    series: SeriesSpec = STORE_REVENUE,
    strata: Sequence[str] = CALENDAR_CONTROLS,
    confidence: float = 0.95,
) -> DataFrame:
    """Average the uplift over strata with both treatment and control days, with a Student's t confidence interval."""
    treatment, control = _split_treatment_control(series)
    strata_df = daily_df.groupBy(*series.keys, *strata).agg(
        double(money_mean(treatment) - money_mean(control)).alias("lift"),
        money_mean(control).alias("base"),
    )
    matched_df = strata_df.withColumn(
        "percent", 100 * safe_divide("lift", "base")
    ).where("percent is not null")
    uplift_df = matched_df.groupBy(*series.keys).agg(
        count("*").alias("n_strata"),
        avg("lift").alias("uplift_abs"),
        avg("percent").alias("uplift_pct"),
        safe_divide(stddev_samp("percent"), sqrt(count("*"))).alias("std_error"),
    )
    return _with_confidence_interval(
        uplift_df, "uplift_pct", col("n_strata") - 1, confidence
    )


def _fit_promo_coefficient(
    pdf: pd.DataFrame, categorical: Sequence[str], numeric: Sequence[str]
) -> pd.DataFrame:
    """Regress the value on the promotion flag after residualizing both on the controls (Frisch-Waugh-Lovell)."""
    value = pdf["_value"].to_numpy()
    flag = pdf["on_promo"].to_numpy(float)
    dummies = [
        pdf[name].to_numpy()[:, None] == pdf[name].unique() for name in categorical
    ]
    trends = [pdf[name] - pdf[name].mean() for name in numeric]
    controls = np.column_stack([np.ones(len(pdf)), *dummies, *trends])
    targets = np.column_stack([value - value.mean(), flag])
    coefficients, _, rank, _ = np.linalg.lstsq(controls, targets, rcond=1e-10)
    value_resid, flag_resid = (targets - controls @ coefficients).T

    fit = dict.fromkeys(["dof", "effect", "std_error", "r2", "other_mean"]) | {
        "n_days": len(pdf)
    }
    dof = len(pdf) - rank - 1
    flag_rss = flag_resid @ flag_resid
    if dof > 0 and flag_rss > _COLLINEARITY_TOLERANCE and np.ptp(value) > 0:
        effect = flag_resid @ value_resid / flag_rss
        rss = np.square(value_resid - effect * flag_resid).sum()
        fit.update(
            dof=dof,
            effect=effect,
            std_error=np.sqrt(rss / dof / flag_rss),
            r2=1 - rss / np.square(targets[:, 0]).sum(),
            other_mean=value[flag == 0].mean(),
        )
    return pd.DataFrame([fit])


def estimate_regression_uplift(
    daily_df: DataFrame,
    series: SeriesSpec = STORE_REVENUE,
    categorical: Sequence[str] = CALENDAR_CONTROLS,
    numeric: Sequence[str] = ("year",),
    confidence: float = 0.95,
) -> DataFrame:
    """Estimate the promotion effect for each series by OLS, adjusting for the control variables.

    Collinear controls are allowed. Estimates are null if the series is constant or too short, or if
    its promotion flag is collinear with the controls.
    """
    fits_df = apply_per_series(
        daily_df.select(
            *series.keys,
            "on_promo",
            *categorical,
            *numeric,
            double(series.value).alias("_value"),
        ),
        series,
        lambda pdf: _fit_promo_coefficient(pdf, categorical, numeric),
        _REGRESSION_SCHEMA,
    )
    intervals_df = _with_confidence_interval(fits_df, "effect", col("dof"), confidence)
    return intervals_df.withColumn(
        "p_value", two_sided_p("effect", "std_error", "dof")
    ).select(
        *series.keys,
        "n_days",
        "effect",
        "std_error",
        "ci_low",
        "ci_high",
        "p_value",
        (col("p_value") < 1 - confidence).alias("significant"),
        "r2",
        (100 * safe_divide("effect", zero_if_tiny("other_mean", 1e-9))).alias(
            "uplift_pct"
        ),
    )


def compare_uplift_estimates(
    daily_df: DataFrame, series: SeriesSpec = STORE_REVENUE
) -> DataFrame:
    """Join all three uplift estimates; ``bias_pct`` is the naive estimate minus the mean of the other two."""
    keys = list(series.keys)
    regression_df = estimate_regression_uplift(daily_df, series).select(
        *keys, col("uplift_pct").alias("regression_pct")
    )
    matched_df = estimate_matched_uplift(daily_df, series).select(
        *keys, col("uplift_pct").alias("matched_pct")
    )
    estimates_df = (
        estimate_naive_uplift(daily_df, series)
        .join(regression_df, keys, "left")
        .join(matched_df, keys, "left")
    )
    return estimates_df.withColumn(
        "bias_pct", expr("naive_pct - (regression_pct + matched_pct) / 2")
    )
