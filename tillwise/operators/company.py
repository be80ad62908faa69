"""Company-level time series analyses.

Facts are aggregated across all stores or products by day or month before modelling, so the input size is bounded
by the date range. No metric here is an average of per-store or per-category results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, max_by, sort_array, when

from tillwise.functions.numeric import or_zero, zero_if_tiny
from tillwise.operators import (
    decomposition,
    inventory,
    returns,
    smoothing,
    traffic,
    uplift,
)
from tillwise.operators.joins import union_by_name, with_scalars
from tillwise.series import CATEGORY_RETURN_RATE, STORE_REVENUE

REVENUE = STORE_REVENUE.keyed_by("scope")
RETURN_RATE = CATEGORY_RETURN_RATE.keyed_by("scope")
_SEASONALITY_COLUMNS = ("annual_change", "peak_month", "trough_month", "amplitude")


def _with_company_scope(df: DataFrame) -> DataFrame:
    return df.withColumn("scope", lit("company"))


def _select_with_prefix(df: DataFrame, prefix: str, *columns: str) -> DataFrame:
    return df.select(*[col(name).alias(f"{prefix}_{name}") for name in columns])


def return_rates(volumes: DataFrame) -> DataFrame:
    """Compute monthly return rates from ``compute_monthly_volumes`` output with no grouping keys.

    Includes every month between the first and last months that have both order lines and returns.
    """
    monthly_rates = returns.monthly_return_rate(volumes, keys=())
    return _with_company_scope(
        monthly_rates.withColumn("return_rate", or_zero("return_rate"))
    )


def return_outlook(
    rates: DataFrame, horizon: int = 6, n_sigmas: float = 2
) -> DataFrame:
    """Decompose and forecast ``return_rates``. Historical months have ``step`` 0; forecasts have later steps."""
    components = decomposition.with_decomposition_summary(
        decomposition.decompose(rates, RETURN_RATE), RETURN_RATE
    )
    history = components.join(
        rates.select("month_start", "n_lines", "n_returns"), "month_start"
    ).withColumn("step", lit(0))
    combined = union_by_name(
        [history, smoothing.forecast_holt_winters(rates, RETURN_RATE, horizon)]
    )
    outlook = combined.withColumns(
        {
            name: F.max(name).over(RETURN_RATE.whole)
            for name in ("sigma", *_SEASONALITY_COLUMNS)
        }
    )
    return outlook.select(
        *(
            "month_start",
            "step",
            "n_lines",
            "n_returns",
            "return_rate",
            "trend",
            "seasonal",
            "residual",
        ),
        decomposition.is_anomaly(n_sigmas),
        *(
            "forecast",
            "band_low",
            "band_high",
            "drift_forecast",
            "sigma",
            *_SEASONALITY_COLUMNS,
        ),
    )


def outlook_summary(outlook: DataFrame) -> DataFrame:
    """Summarise trend direction, anomalous months and the final-step gap between Holt-Winters and drift forecasts."""
    change = zero_if_tiny(F.max("annual_change"))
    return outlook.agg(
        when(change > 0, "rising")
        .when(change < 0, "falling")
        .when(change == 0, "level")
        .alias("direction"),
        change.alias("annual_change"),
        sort_array(collect_list(when(col("is_anomaly"), col("month_start")))).alias(
            "anomalous_months"
        ),
        max_by(F.abs(col("forecast") - col("drift_forecast")), "step").alias(
            "drift_gap"
        ),
    )


def daily_revenue(revenue_series: DataFrame) -> DataFrame:
    """Sum revenue and COGS across stores for each day on which at least one store has revenue data."""
    daily_totals = revenue_series.groupBy("sales_date").agg(
        *[F.sum(name).alias(name) for name in ("revenue", "cogs")]
    )
    return _with_company_scope(daily_totals)


def promotion_uplifts(daily_totals: DataFrame, promotions: DataFrame) -> DataFrame:
    """Estimate naive, regression and matched promotion uplift on ``daily_revenue``.

    The regression confidence interval is in currency units; the matched interval is in percent.
    """
    flagged = uplift.label_promo_days(daily_totals, promotions, REVENUE)
    regression = uplift.estimate_regression_uplift(flagged, REVENUE)
    return with_scalars(
        uplift.compare_uplift_estimates(flagged, REVENUE),
        _select_with_prefix(
            regression, "promo", "effect", "ci_low", "ci_high", "p_value"
        ),
        _select_with_prefix(
            uplift.estimate_matched_uplift(flagged, REVENUE),
            "matched",
            "ci_low",
            "ci_high",
        ),
    )


def traffic_fit(daily_totals: DataFrame, visits: DataFrame) -> DataFrame:
    """Regress ``daily_revenue`` on the previous day's sessions across all stores."""
    joined = traffic.join_daily_traffic(
        daily_totals, _with_company_scope(visits), REVENUE
    )
    return traffic.lagged_traffic_fit(joined, REVENUE).withColumnRenamed("n", "n_pairs")


def influence_summary(
    seasonality: DataFrame, uplifts: DataFrame, fit: DataFrame, monthly_stock: DataFrame
) -> DataFrame:
    """Summarise revenue and stockout drivers in one row. Columns are null for analyses with no data."""

    def flagged_value(dimension: str, flag_col: str, value_col: str = "bucket"):
        return F.max(
            when((col("dimension") == dimension) & col(flag_col), col(value_col))
        )

    seasonality_summary = seasonality.agg(
        or_zero(F.sum(when(col("dimension") == "month", col("n_days")))).alias(
            "n_days"
        ),
        flagged_value("month", "is_peak").alias("peak_month"),
        flagged_value("month", "is_low").alias("low_month"),
        flagged_value("weekday", "is_peak").alias("peak_weekday"),
        flagged_value("weekday", "is_peak", "workday_lift").alias("workday_lift"),
    )
    pct_cols = ("naive_pct", "regression_pct", "matched_pct", "bias_pct")
    stockout_fit = inventory.evaluate_stockout_indicator(monthly_stock, keys=()).filter(
        "n_months > 0"
    )
    return with_scalars(
        seasonality_summary,
        uplifts.select(
            "n_promo_days",
            *pct_cols,
            "promo_effect",
            "promo_ci_low",
            "promo_ci_high",
            "promo_p_value",
        ),
        _select_with_prefix(fit, "traffic", "n_pairs", "slope", "intercept", "r"),
        _select_with_prefix(
            stockout_fit, "stock", "n_months", "r_fill_next", "slope", "intercept"
        ),
    )
