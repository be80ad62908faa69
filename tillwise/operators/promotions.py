"""Promotion analytics: campaign calendars, usage and return on discount."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    month,
    sequence,
    struct,
    weekday,
    when,
    year,
)

from tillwise.functions.dates import date_range
from tillwise.functions.numeric import (
    bin_label,
    double,
    money_mean,
    or_zero,
    safe_divide,
    total,
    zero_if_tiny,
)
from tillwise.functions.windows import over_partition, rank_by
from tillwise.operators.describe import frequencies, compute_histogram
from tillwise.operators.joins import join_dimensions
from tillwise.operators.reshape import explode_dimensions, top
from tillwise.operators.sales import line_revenue
from tillwise.series import STORE_REVENUE, SeriesSpec

PROMO_FEATURES = ("n_active_promos", "has_stackable_promo", "promo_discount_avg")
DISCOUNT_BAND_EDGES = (0, 10, 20, 30, 50, 100)


def build_promo_calendar(
    promotions: DataFrame, first_date: Column, last_date: Column
) -> DataFrame:
    """Compute ``PROMO_FEATURES`` for each ``day`` from ``first_date`` to ``last_date`` covered by a campaign.

    A campaign counts as active only if its discount is non-null. The mean discount mixes percentages
    and fixed amounts without conversion, so it is only a unitless indicator of discount depth.
    """
    with_bounds = promotions.withColumns(
        {"_first": first_date, "_last": last_date}
    ).filter("_first <= _last")
    clipped_dates = date_range(
        greatest("start_date", "_first"), least("end_date", "_last")
    )
    promo_days = with_bounds.withColumn("day", explode(clipped_dates))
    return promo_days.groupBy("day").agg(
        count("discount_value").cast("int").alias("n_active_promos"),
        (total("stackable_flag") > 0).cast("int").alias("has_stackable_promo"),
        avg("discount_value").alias("promo_discount_avg"),
    )


def with_promo_calendar(
    df: DataFrame, promotions: DataFrame, date_col: str = "sales_date"
) -> DataFrame:
    """Add ``PROMO_FEATURES`` for each row's date, zero-filling days without a campaign."""
    # Clip to the input's date range so open-ended campaigns add few rows. Spark checks the size before broadcasting.
    bounds = df.agg(
        struct(F.min(date_col).alias("first"), F.max(date_col).alias("last"))
    ).scalar()
    calendar = build_promo_calendar(
        promotions, bounds["first"], bounds["last"]
    ).withColumnRenamed("day", date_col)
    return df.join(calendar, date_col, "left").select(
        *df.columns, *[or_zero(name).alias(name) for name in PROMO_FEATURES]
    )


def summarize_promo_portfolio(promotions: DataFrame) -> DataFrame:
    """Count campaigns by type and by applicable category."""
    exploded = explode_dimensions(
        promotions, {"promo_type": "promo_type", "category": "applicable_category"}
    )
    return frequencies(exploded, "label", within=["dimension"])


def discount_histogram(promotions: DataFrame, bins: int = 20) -> DataFrame:
    """Compute a histogram of discount values per campaign type, since the types use different units."""
    return compute_histogram(promotions, {"discount_value": bins}, by="promo_type")


def summarize_promo_usage(lines: DataFrame) -> DataFrame:
    """Summarize volume, revenue and discount for promoted, non-promoted and ``all`` order lines."""
    aggs = {
        "n_lines": count("*"),
        "n_quantities": count("quantity"),
        "n_revenues": count(line_revenue()),
        "quantity": total("quantity"),
        "total_revenue": total(line_revenue()),
        "total_discount": total("discount_amount"),
    }
    line_group = (
        when(col("promo_id").isNotNull(), "promo").otherwise("no_promo").alias("kind")
    )
    group_totals = lines.groupBy(line_group).agg(
        *[expr.alias(name) for name, expr in aggs.items()]
    )
    rolled_up = group_totals.rollup("kind").agg(
        *[F.sum(name).alias(name) for name in aggs]
    )
    return rolled_up.select(
        coalesce("kind", lit("all")).alias("line_group"),
        "n_lines",
        safe_divide("n_lines", over_partition(F.max("n_lines"))).alias("line_share"),
        safe_divide("quantity", "n_quantities").alias("mean_quantity"),
        safe_divide("total_revenue", "n_revenues").alias("mean_revenue"),
        "total_revenue",
        "total_discount",
        safe_divide("total_discount", "total_revenue").alias("discount_share"),
    )


def get_top_promos_by_spend(
    lines: DataFrame, promotions: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` campaigns by total discount, including IDs missing from ``promotions``."""
    by_promo = lines.filter("promo_id is not null").groupBy("promo_id")
    spend = by_promo.agg(
        count("*").alias("n_lines"), total("discount_amount").alias("total_discount")
    )
    top_promos = top(spend, k, desc("total_discount"), "promo_id", rank="spend_rank")
    enriched = top_promos.join(promotions, "promo_id", "left")
    return enriched.select(
        "promo_id",
        "spend_rank",
        "promo_name",
        "promo_type",
        "n_lines",
        "total_discount",
    )


def discount_band_economics(
    lines: DataFrame, promotions: DataFrame, edges: Sequence[int] = DISCOUNT_BAND_EDGES
) -> DataFrame:
    """Compute revenue and return on discount per discount band for percentage campaigns.

    ``is_best`` flags the band with the highest net revenue. Its ``shift_gain`` is the net revenue
    gained if all promoted lines matched its mean revenue and discount per line. ``has_best_roi``
    flags the band with the highest mean revenue per unit of discount.
    """
    bands = promotions.filter("promo_type = 'percentage'").select(
        "promo_id", bin_label("discount_value", edges).alias("band_top")
    )
    promo_lines = lines.filter("promo_id is not null").select(
        "order_id", "promo_id", "discount_amount", line_revenue().alias("revenue")
    )
    net_revenue = total("revenue") - total("discount_amount")
    band_stats = (
        join_dimensions(promo_lines, promo_id=bands.filter("band_top is not null"))
        .groupBy("band_top")
        .agg(
            count("*").alias("n_lines"),
            count_distinct("order_id").alias("n_orders"),
            money_mean("revenue").alias("mean_revenue"),
            total("revenue").alias("total_revenue"),
            total("discount_amount").alias("total_discount"),
            net_revenue.alias("net_revenue"),
            (100 * safe_divide(net_revenue, total("revenue"))).alias("net_margin_pct"),
            avg(safe_divide("revenue", col("discount_amount") + 1)).alias("mean_roi"),
        )
    )
    is_best = rank_by(desc("net_revenue"), "band_top") == 1
    net_per_line = double("mean_revenue") - safe_divide("total_discount", "n_lines")
    current_net = double(over_partition(F.sum("net_revenue")))
    shift_gain = zero_if_tiny(
        over_partition(F.sum("n_lines")) * net_per_line - current_net,
        1e-14 * F.abs(current_net),
    )
    return band_stats.withColumns(
        {
            "is_best": is_best,
            "shift_gain": when(is_best, shift_gain),
            "has_best_roi": col("mean_roi").isNotNull()
            & (rank_by(desc("mean_roi"), "band_top") == 1),
        }
    )


def compute_promo_exposure(
    daily: DataFrame, promotions: DataFrame, series: SeriesSpec = STORE_REVENUE
) -> DataFrame:
    """Compute each series' promotion coverage by month of year, weekday and year-month.

    Every series has all seven weekdays; weekdays without data are zero-filled.
    """
    date_col, keys = series.date, series.keys
    dimensions = {
        "month": month(date_col),
        "weekday": weekday(date_col),
        "year_month": year(date_col) * 100 + month(date_col),
    }
    exploded = explode_dimensions(
        with_promo_calendar(daily, promotions, date_col), dimensions, "seen"
    )
    aggs = {
        "n_days": count("*"),
        "n_promo_days": count_if(col("n_active_promos") > 0),
        "n_active": F.sum("n_active_promos"),
        series.value: F.sum(series.value),
    }
    observed = exploded.groupBy(*keys, "dimension", "seen").agg(
        *[expr.alias(name) for name, expr in aggs.items()]
    )
    buckets = when(col("dimension") == "weekday", sequence(lit(0), lit(6))).otherwise(
        array("seen")
    )
    zero_filled = (
        observed.repartition(*keys, "dimension")
        .withColumn("bucket", explode(buckets))
        .groupBy(*keys, "dimension", "bucket")
        .agg(
            *[
                total(when(col("bucket") == col("seen"), col(name))).alias(name)
                for name in aggs
            ]
        )
    )
    promo_day_pct = or_zero(safe_divide(100 * col("n_promo_days"), "n_days"))
    return zero_filled.select(
        *keys,
        "dimension",
        "bucket",
        "n_days",
        promo_day_pct.alias("promo_day_pct"),
        or_zero(safe_divide("n_active", "n_days")).alias("mean_active"),
        series.value,
        (
            rank_by(promo_day_pct.desc(), "bucket", within=[*keys, "dimension"]) == 1
        ).alias("is_peak"),
    )
