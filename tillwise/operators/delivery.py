"""Analysis of ratings by transit time and review latency.

An order can have many reviews and many shipment records. To avoid a row-level many-to-many join,
each side is pre-aggregated and the counts are multiplied.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    lit,
    percentile,
    unix_date,
    when,
)

from tillwise.functions.numeric import (
    bin_label,
    round_off_noise,
    double,
    safe_divide,
    total,
)
from tillwise.functions.windows import over_partition, share, value_where
from tillwise.operators.joins import with_scalars
from tillwise.operators.regression import grid_line_fit, testable
from tillwise.operators.reviews import (
    REGRESSION_STATS,
    mean_rating,
    count_ratings,
    rating_aggs,
)

TRANSIT_EDGES = (-1, 1, 3, 5, 7, 10, 15, 60)
REVIEW_LAG_EDGES = (-1, 3, 7, 14, 30, 90, 365)


def transit_days() -> Column:
    """Return the days from shipping to delivery, or null if unknown or outside the plausible range."""
    days = datediff("delivery_date", "ship_date")
    return when(days.between(0, TRANSIT_EDGES[-1]), days).alias("transit_days")


def count_ratings_by_transit_time(
    reviews: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Count review-shipment pairs as ``n`` for each transit time and rating."""
    transit_times = shipments.select("order_id", transit_days()).filter(
        "transit_days is not null"
    )
    parcel_counts = transit_times.groupBy("order_id", "transit_days").agg(
        count("*").alias("n_parcels")
    )
    grouped = (
        count_ratings(reviews, "order_id")
        .join(parcel_counts, "order_id")
        .groupBy("transit_days", "rating")
    )
    return grouped.agg(F.sum(col("n") * col("n_parcels")).alias("n"))


def delivery_rating(
    counts: DataFrame, edges: Sequence[int] = TRANSIT_EDGES
) -> DataFrame:
    """Average ratings per transit bin and regress rating on transit days, given ``count_ratings_by_transit_time``."""
    bins = counts.groupBy(bin_label("transit_days", edges).alias("max_days"))
    fit = grid_line_fit(counts, "transit_days", "rating", "n")
    return with_scalars(
        bins.agg(F.sum("n").alias("n_pairs"), mean_rating()),
        testable(fit, *REGRESSION_STATS),
    )


def compute_late_delivery_effect(counts: DataFrame, percent: int = 90) -> DataFrame:
    """Compare ratings of deliveries at or above a transit time percentile with the rest.

    ``overall_gain`` is how far the mean rating would rise if no delivery were late.
    """
    cutoff_col = f"p{percent}_days"
    is_late = col("is_late")
    with_cutoff = counts.withColumn(
        cutoff_col,
        round_off_noise(
            over_partition(percentile("transit_days", percent / 100, col("n"))), 6
        ),
    )
    by_lateness = with_cutoff.groupBy(
        (col("transit_days") >= col(cutoff_col)).alias("is_late"), cutoff_col
    )
    summary = by_lateness.agg(*rating_aggs("n_pairs")).withColumn(
        "pair_share", share("n_pairs")
    )
    drop = value_where(~is_late, "mean_rating") - value_where(is_late, "mean_rating")
    return summary.withColumns(
        {"rating_drop": drop, "overall_gain": drop * value_where(is_late, "pair_share")}
    )


def latency_grid(
    reviews: DataFrame,
    orders: DataFrame,
    shipments: DataFrame,
    max_lag: int = REVIEW_LAG_EDGES[-1],
) -> DataFrame:
    """Count observations as ``n`` for each rating and number of days from order to review (``lag``).

    A review counts once per delivered parcel of its order, or once if there is none.
    ``n_delivered`` and ``days_since_delivery`` are summed over observations with a delivered parcel.
    """
    delivered = (
        shipments.filter("delivery_date is not null")
        .groupBy("order_id")
        .agg(
            count("*").alias("n_parcels"),
            F.sum(unix_date("delivery_date")).alias("delivery_days"),
        )
    )
    lags = (
        count_ratings(reviews, "order_id", "review_date")
        .join(orders.select("order_id", "order_date"), "order_id")
        .withColumn("lag", datediff("review_date", "order_date"))
        .filter(col("lag").between(0, max_lag))
    )
    n, n_parcels = col("n"), col("n_parcels")
    return (
        lags.join(delivered, "order_id", "left")
        .groupBy("lag", "rating")
        .agg(
            F.sum(n * coalesce(n_parcels, lit(1))).alias("n"),
            F.sum(n * n_parcels).alias("n_delivered"),
            F.sum(
                n * double(n_parcels * unix_date("review_date") - col("delivery_days"))
            ).alias("days_since_delivery"),
        )
    )


def summarize_review_latency(
    counts: DataFrame, edges: Sequence[int] = REVIEW_LAG_EDGES, cutoff_days: int = 7
) -> DataFrame:
    """Summarize ``latency_grid`` ratings per lag bin, with lag quartiles and the lag-rating correlation."""
    bins = counts.groupBy(bin_label("lag", edges).alias("max_days")).agg(
        F.sum("n").alias("n_observations"),
        mean_rating(),
        safe_divide(F.sum("days_since_delivery"), F.sum("n_delivered")).alias(
            "mean_days_from_delivery"
        ),
    )
    n_within_cutoff = total(when(col("lag") <= cutoff_days, col("n")))
    lag_stats = counts.agg(
        *[
            percentile("lag", percent / 100, col("n")).alias(f"p{percent}")
            for percent in (25, 50, 75)
        ],
        safe_divide(n_within_cutoff, F.sum("n")).alias(f"share_within_{cutoff_days}"),
    )
    return with_scalars(
        bins,
        lag_stats,
        testable(grid_line_fit(counts, "lag", "rating", "n"), "r", "p_value"),
    )
