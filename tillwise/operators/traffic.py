"""Web traffic metrics, their correlation with revenue, and the session-to-order conversion funnel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, lit, min_by, struct, when

from tillwise.functions.dates import month_start
from tillwise.functions.numeric import (
    round_off_noise,
    double,
    money_mean,
    safe_divide,
    total,
)
from tillwise.functions.windows import over_partition, rank_by, share
from tillwise.operators.joins import with_scalars
from tillwise.operators.regression import correlation_pairs, line_fit
from tillwise.series import STORE_REVENUE, SeriesSpec

VOLUME_COLUMNS = ("sessions", "unique_visitors", "page_views")
RATE_COLUMNS = ("bounce_rate", "avg_session_duration_sec")
SESSION_CHANGES_PCT = (-30, -20, -10, 0, 10, 20, 30, 50)


def _volume_aggs() -> list[Column]:
    return [total(name).alias(name) for name in VOLUME_COLUMNS]


def _engagement_aggs() -> list[Column]:
    return [
        avg("bounce_rate").alias("mean_bounce_rate"),
        avg("avg_session_duration_sec").alias("mean_duration"),
    ]


def aggregate_daily_traffic(
    traffic: DataFrame, keys: Sequence[str] = STORE_REVENUE.keys
) -> DataFrame:
    """Aggregate to one row per key and ``traffic_date``, summing volumes and averaging rates across sources."""
    return traffic.groupBy(*keys, "traffic_date").agg(
        *_volume_aggs(), *[avg(name).alias(name) for name in RATE_COLUMNS]
    )


def aggregate_monthly_traffic(
    traffic: DataFrame, keys: Sequence[str] = STORE_REVENUE.keys
) -> DataFrame:
    """Compute monthly traffic volumes and unweighted means of the engagement metrics."""
    return traffic.groupBy(*keys, month_start("traffic_date")).agg(
        *_volume_aggs(), *_engagement_aggs()
    )


def score_traffic_sources(
    traffic: DataFrame,
    keys: Sequence[str] = STORE_REVENUE.keys,
    weights: tuple[float, float, float] = (0.4, 0.4, 0.2),
) -> DataFrame:
    """Summarize volume and engagement per traffic source, with a quality score and rank.

    The score is a weighted sum of session duration, one minus bounce rate, and page views. Each metric
    is first normalized by its maximum across sources.
    """
    by_source = traffic.filter("traffic_source is not null").groupBy(
        *keys, "traffic_source"
    )
    summary_df = by_source.agg(
        *_volume_aggs(), *_engagement_aggs(), avg("page_views").alias("mean_page_views")
    )
    mean_cols = ["mean_bounce_rate", "mean_duration", "mean_page_views"]
    bounce, duration, views = (
        safe_divide(name, over_partition(F.max(name), *keys)) for name in mean_cols
    )
    scored_df = summary_df.select(
        *keys,
        "traffic_source",
        "sessions",
        "unique_visitors",
        share("sessions", *keys).alias("session_share"),
        safe_divide("unique_visitors", "sessions").alias("visitor_rate"),
        *mean_cols,
        (weights[0] * duration + weights[1] * (1 - bounce) + weights[2] * views).alias(
            "quality_score"
        ),
    )
    return scored_df.withColumn(
        "quality_rank",
        rank_by(round_off_noise("quality_score").desc(), "traffic_source", within=keys),
    )


def source_opportunity(
    scores_df: DataFrame, keys: Sequence[str] = STORE_REVENUE.keys, boost: float = 0.15
) -> DataFrame:
    """Find the best and worst sources by visitors per session, and the extra sessions from boosting the best."""
    rate = col("visitor_rate")
    best_first, worst_first = (
        when(rate.isNotNull(), struct(sort_key, "traffic_source"))
        for sort_key in (-rate, rate)
    )
    return scores_df.groupBy(*keys).agg(
        min_by("traffic_source", best_first).alias("best_source"),
        min_by("traffic_source", worst_first).alias("worst_source"),
        (boost * min_by("sessions", best_first)).alias("extra_sessions"),
        (F.max("quality_score") - F.min("quality_score")).alias("quality_gap"),
    )


def join_daily_traffic(
    daily_df: DataFrame, traffic: DataFrame, series: SeriesSpec = STORE_REVENUE
) -> DataFrame:
    """Inner join the series to daily traffic volumes on its keys and date."""
    daily_traffic_df = aggregate_daily_traffic(traffic, series.keys).withColumnRenamed(
        "traffic_date", series.date
    )
    return daily_df.join(daily_traffic_df, [*series.keys, series.date]).select(
        *series.columns, *VOLUME_COLUMNS
    )


def compute_traffic_correlation(
    joined_df: DataFrame, series: SeriesSpec = STORE_REVENUE
) -> DataFrame:
    """Compute pairwise correlations between the series value, sessions, visitors and page views."""
    return correlation_pairs(
        joined_df, [series.value, *VOLUME_COLUMNS], series.keys
    ).withColumnRenamed("n", "n_days")


def lagged_traffic_fit(
    joined_df: DataFrame, series: SeriesSpec = STORE_REVENUE, lag: int = 1
) -> DataFrame:
    """Regress the series value on sessions lagged by ``lag`` rows (not calendar days), using ``line_fit``.

    Fits with fewer than three observations or an undefined slope are dropped.
    """
    lagged_df = joined_df.withColumn(
        "earlier_sessions", F.lag("sessions", lag).over(series.in_order)
    )
    return line_fit(lagged_df, "earlier_sessions", series.value, series.keys).filter(
        "n >= 3 and slope is not null"
    )


def evaluate_traffic_scenarios(
    fits_df: DataFrame,
    keys: Sequence[str] = STORE_REVENUE.keys,
    changes_pct: Sequence[int] = SESSION_CHANGES_PCT,
    revenue_target: float = 1e7,
) -> DataFrame:
    """Predict revenue for percentage changes in sessions from each ``lagged_traffic_fit`` result.

    ``sessions_needed`` is the number of sessions required to reach the daily ``revenue_target``.
    """
    slope = col("slope")
    extra_sessions = col("mean_x") * col("change_pct") / 100
    delta_revenue = slope * extra_sessions + 0.0
    return fits_df.withColumn("change_pct", explode(lit(list(changes_pct)))).select(
        *keys,
        "change_pct",
        (col("mean_x") + extra_sessions).alias("new_sessions"),
        (col("mean_y") + delta_revenue).alias("predicted_revenue"),
        delta_revenue.alias("delta_revenue"),
        safe_divide(revenue_target - col("intercept"), slope).alias("sessions_needed"),
    )


def _aggregate_visits(traffic: DataFrame, *keys: str) -> DataFrame:
    return traffic.groupBy(*keys).agg(
        total("sessions").alias("sessions"), total("unique_visitors").alias("visitors")
    )


def build_conversion_funnel(
    traffic: DataFrame, orders: DataFrame, ledger: DataFrame, lift: float = 0.2
) -> DataFrame:
    """Summarize sessions, visitors, orders and revenue in one row, each over its source table's date range.

    ``conversion_gain`` is the extra revenue from a relative conversion increase of ``lift`` at constant traffic.
    """
    stages_df = with_scalars(
        _aggregate_visits(traffic),
        orders.agg(count("*").alias("n_orders")),
        ledger.agg(total("revenue").alias("revenue")),
    )
    visitor_rate = safe_divide("visitors", "sessions")
    order_rate = safe_divide("n_orders", "visitors")
    return stages_df.withColumns(
        {
            "visitor_rate": visitor_rate,
            "order_rate": order_rate,
            "session_order_rate": safe_divide("n_orders", "sessions"),
            "visitor_drop": 1 - visitor_rate,
            "order_drop": 1 - order_rate,
            "revenue_per_order": safe_divide("revenue", "n_orders"),
            "conversion_gain": lift * double("revenue"),
        }
    )


def summarize_order_value(orders: DataFrame, group_col: str) -> DataFrame:
    """Aggregate order count and revenue by ``group_col``.

    Expects all orders with an ``order_value`` column, which is null for orders without line items.
    ``revenue_per_order`` includes those orders; ``mean_order_value`` excludes them.
    """
    return (
        orders.filter(col(group_col).isNotNull())
        .groupBy(group_col)
        .agg(
            count("*").alias("n_orders"),
            total("order_value").alias("revenue"),
            safe_divide(total("order_value"), count("*")).alias("revenue_per_order"),
            money_mean("order_value").alias("mean_order_value"),
        )
    )


def build_device_funnel(orders: DataFrame, traffic: DataFrame) -> DataFrame:
    """Compute orders, conversion rate and revenue per session by device type when traffic has no device breakdown.

    Traffic is allocated by order share, so every device gets the same conversion rate.
    """
    devices_df = summarize_order_value(orders, "device_type").withColumn(
        "order_share", share("n_orders")
    )
    sessions, visitors = (
        col("order_share") * col(name) for name in ("sessions", "visitors")
    )
    return with_scalars(devices_df, _aggregate_visits(traffic)).select(
        "device_type",
        "n_orders",
        "revenue",
        "mean_order_value",
        "order_share",
        sessions.alias("est_sessions"),
        visitors.alias("est_visitors"),
        safe_divide("n_orders", visitors).alias("conversion_rate"),
        safe_divide("revenue", sessions).alias("revenue_per_session"),
    )


def device_uplift(orders: DataFrame, device_traffic: DataFrame) -> DataFrame:
    """Estimate each device type's revenue uplift from matching the best conversion rate.

    The worst device's uplift is the headline metric. Devices with no recorded visitors have a null rate
    and uplift. Ties are broken by ascending ``device_type``.
    """
    devices_df = summarize_order_value(orders, "device_type").select(
        "device_type", "n_orders", "mean_order_value"
    )
    joined_df = devices_df.join(
        _aggregate_visits(device_traffic, "device_type"), "device_type", "left"
    )
    rates_df = joined_df.fillna(0, ["sessions", "visitors"]).withColumn(
        "conversion_rate", safe_divide("n_orders", "visitors")
    )
    rate = col("conversion_rate")
    conversion_gap = over_partition(F.max(rate)) - rate
    return rates_df.withColumns(
        {
            "is_best": rate.isNotNull()
            & (rank_by(rate.desc_nulls_last(), "device_type") == 1),
            "is_worst": rate.isNotNull()
            & (rank_by(rate.asc_nulls_last(), "device_type") == 1),
            "conversion_gap": conversion_gap,
            "extra_orders": col("sessions") * conversion_gap,
            "revenue_uplift": col("sessions")
            * conversion_gap
            * double("mean_order_value"),
        }
    )
