"""Customer demographics, purchase frequency and lifetime value (LTV)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_format,
    datediff,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    least,
    lit,
    min_by,
    struct,
    when,
)

from tillwise.functions.dates import month_start
from tillwise.functions.numeric import double, fraction, money_mean, or_zero, total
from tillwise.functions.windows import over_partition, gap, rank_by, share, value_where
from tillwise.operators.describe import (
    agg_with_quantile,
    equal_width_bin,
    assign_priority_quadrants,
)
from tillwise.operators.joins import join_dimensions, with_scalars
from tillwise.operators.reshape import explode_dimensions
from tillwise.operators.sales import select_categorised_products, with_order_value

GAP_PERCENTS = (50, 75, 90)


def _or_unknown(col_name: str) -> Column:
    return coalesce(col_name, lit("Unknown"))


def signup_mix(customers: DataFrame) -> DataFrame:
    """Compute customer counts and shares by signup year, acquisition channel and gender."""
    dimensions = {
        "signup_year": date_format("signup_date", "yyyy"),
        "acquisition_channel": _or_unknown("acquisition_channel"),
        "gender": _or_unknown("gender"),
    }
    counts = (
        explode_dimensions(customers, dimensions)
        .groupBy("dimension", "label")
        .agg(count("*").alias("n_customers"))
    )
    return counts.withColumn("customer_share", share("n_customers", "dimension"))


def buyer_totals(orders: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """Aggregate ``n_orders`` and ``payment_ltv`` per customer with orders, plus ``order_ltv`` if ``lines`` is given."""
    customer_orders = orders.filter("customer_id is not null")
    line_aggs = []
    if lines is not None:
        customer_orders = with_order_value(customer_orders, lines, "left")
        line_aggs = [total("order_value").alias("order_ltv")]
    return customer_orders.groupBy("customer_id").agg(
        count("*").alias("n_orders"),
        *line_aggs,
        total("payment_value").alias("payment_ltv"),
    )


def lifetime_value(customers: DataFrame, buyers: DataFrame) -> DataFrame:
    """Left join customers to their ``buyer_totals``, filling in zeros for customers with no orders."""
    measures = {name: or_zero(name) for name in buyers.columns if name != "customer_id"}
    return customers.join(buyers, "customer_id", "left").withColumns(measures)


def ltv_summary(
    ltv: DataFrame,
    ltv_col: str,
    keys: Sequence[str] = (),
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute the customer count, mean LTV and exact median LTV, overall or per group."""
    aggregates = [
        count("*").alias("n_customers"),
        money_mean(ltv_col).alias("mean_ltv"),
        *extra_aggs,
    ]
    return agg_with_quantile(ltv, keys, ltv_col, 0.5, "median_ltv", *aggregates)


def compute_order_frequency(ltv: DataFrame, top_bucket: int = 15) -> DataFrame:
    """Count customers by number of orders. The last bucket covers ``top_bucket`` or more orders."""
    buckets = ltv.groupBy(
        least("n_orders", lit(top_bucket)).cast("int").alias("order_count")
    )
    return buckets.agg(count("*").alias("n_customers")).withColumn(
        "customer_share", share("n_customers")
    )


def repeat_rate() -> Column:
    return fraction(col("n_orders") > 1).alias("repeat_rate")


def compute_repeat_rates(
    ltv: DataFrame, by: Sequence[str] = ("acquisition_channel", "age_group")
) -> DataFrame:
    """Compute repeat and one-time purchase rates, overall and per segment. The denominator includes non-buyers."""
    exploded = explode_dimensions(
        ltv, {"all": lit("all"), **{name: name for name in by}}
    )
    return exploded.groupBy("dimension", "label").agg(
        count("*").alias("n_customers"),
        repeat_rate(),
        fraction(col("n_orders") == 1).alias("one_time_rate"),
        avg("n_orders").alias("mean_orders"),
    )


def count_order_gaps(orders: DataFrame) -> DataFrame:
    """Count the occurrences (``n_gaps``) of each interval in days (``gap``) between a customer's consecutive orders.

    Orders are pre-aggregated by customer and day, so window partitions are bounded by the date range even for
    high-volume customers such as resellers. A day with ``n`` orders contributes ``n - 1`` zero-day gaps.
    """
    daily = (
        orders.filter("customer_id is not null")
        .groupBy("customer_id", "order_date")
        .agg(count("*").alias("n"))
    )
    previous_date = lag("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    gaps = daily.withColumn("pause", datediff("order_date", previous_date)).selectExpr(
        "stack(2, pause, 1L, 0, n - 1) as (gap, n_gaps)"
    )
    return (
        gaps.filter("gap is not null and n_gaps > 0")
        .groupBy("gap")
        .agg(F.sum("n_gaps").alias("n_gaps"))
    )


def _gap_percentile_exprs() -> dict[str, Column]:
    return {
        f"p{percent}": F.percentile("gap", percent / 100, col("n_gaps"))
        for percent in GAP_PERCENTS
    }


def compute_gap_quantiles(gaps: DataFrame) -> DataFrame:
    """Return one row of exact gap percentiles across all customers from ``count_order_gaps`` output."""
    return gaps.agg(
        *[
            percentile.alias(name)
            for name, percentile in _gap_percentile_exprs().items()
        ]
    )


def find_lapsed_customers(orders: DataFrame, quantile: float = 0.75) -> DataFrame:
    """Return customers whose inactivity, as of the latest order date, exceeds the given quantile of all order gaps.

    One-time buyers are included. If no customer has ordered twice, the threshold is null and the result is empty.
    """
    buyers = (
        orders.filter("customer_id is not null")
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order"),
            count("*").alias("n_orders"),
            total("payment_value").alias("payment_ltv"),
        )
    )
    threshold = count_order_gaps(orders).agg(
        F.percentile("gap", quantile, col("n_gaps")).alias("threshold_days")
    )
    enriched = with_scalars(
        buyers, threshold, orders.agg(F.max("order_date").alias("as_of"))
    )
    recency = datediff("as_of", "last_order")
    return enriched.filter(recency > col("threshold_days")).select(
        "customer_id",
        "last_order",
        recency.alias("days_silent"),
        "n_orders",
        "payment_ltv",
        "threshold_days",
        "as_of",
    )


def compute_gap_distribution(
    gaps: DataFrame, n_bins: int = 50, max_gap_days: int = 365
) -> DataFrame:
    """Build a histogram with percentiles from ``count_order_gaps``. Gaps above ``max_gap_days`` go in the last bin."""
    capped = least("gap", lit(max_gap_days))
    percentiles = {
        name: over_partition(percentile)
        for name, percentile in _gap_percentile_exprs().items()
    }
    enriched = gaps.withColumns(
        {
            "low": over_partition(F.min(capped)),
            "high": over_partition(F.max(capped)),
            **percentiles,
        }
    )
    low, high = col("low"), col("high")
    bin_no = equal_width_bin(capped, low, high, n_bins)
    binned = enriched.groupBy(
        bin_no.alias("bin_no"),
        (low + bin_no * (high - low) / n_bins).alias("bin_start"),
    )
    return binned.agg(
        F.sum("n_gaps").alias("n_gaps"),
        *[F.max(name).alias(name) for name in percentiles],
    )


def compute_ltv_by_segment(
    ltv: DataFrame, by: str = "age_group", lift: float = 0.2
) -> DataFrame:
    """Compute order-line LTV per segment, with two estimates of the gain from raising low-LTV segments by ``lift``.

    ``lift_gain`` multiplies the bottom segment's per-customer increase by the top segment's customer count.
    ``bottom_two_gain`` applies the lift to the bottom two segments using their own customer counts.
    """
    mean_ltv = double("mean_ltv")
    n_customers = col("n_customers")
    rank = col("ltv_rank")
    segments = ltv_summary(ltv.dropna(subset=[by]), "order_ltv", [by])
    ranked = segments.select(
        by,
        "n_customers",
        "mean_ltv",
        "median_ltv",
        rank_by(desc("mean_ltv"), by).alias("ltv_rank"),
    )
    return (
        ranked.withColumn("_is_weak", rank > over_partition(count("*")) - 2)
        .withColumns(
            {
                "ltv_gap": gap("mean_ltv"),
                "lift_gain": lift
                * over_partition(F.min(mean_ltv))
                * value_where(rank == 1, n_customers),
                "bottom_two_gain": lift
                * over_partition(F.sum(when(col("_is_weak"), mean_ltv * n_customers))),
            }
        )
        .drop("_is_weak")
    )


def compute_channel_value(
    customers: DataFrame, buyers: DataFrame, reallocation_share: float = 0.15
) -> DataFrame:
    """Compute payment-based LTV and repeat rate per acquisition channel.

    ``reallocation_gain`` is the gain if ``reallocation_share`` of the bottom channel's customers had
    the top channel's mean LTV. ``buyer_mean_ltv`` excludes non-buyers.
    """
    channel_col = "acquisition_channel"
    ltv = lifetime_value(customers, buyers).withColumn(
        channel_col, _or_unknown(channel_col)
    )
    channels = ltv_summary(
        ltv,
        "payment_ltv",
        [channel_col],
        [total("payment_ltv").alias("total_ltv"), repeat_rate()],
    )
    benchmark = buyers.agg(money_mean("payment_ltv").alias("buyer_mean_ltv"))
    bottom_channel_size = over_partition(
        min_by("n_customers", struct("mean_ltv", channel_col))
    )
    return with_scalars(
        assign_priority_quadrants(channels, "mean_ltv", "repeat_rate"), benchmark
    ).select(
        channel_col,
        "n_customers",
        "mean_ltv",
        "median_ltv",
        "total_ltv",
        "repeat_rate",
        col("high_mean_ltv").alias("high_ltv"),
        col("high_repeat_rate").alias("high_repeat"),
        "buyer_mean_ltv",
        (reallocation_share * bottom_channel_size * double(gap("mean_ltv"))).alias(
            "reallocation_gain"
        ),
    )


def estimate_active_customers(
    lines: DataFrame, orders: DataFrame, products: DataFrame, precision: int = 14
) -> DataFrame:
    """Estimate distinct buyers per category by month, by year and over all time.

    Builds one HyperLogLog sketch per category and month with ``2 ** precision`` registers (0.8% standard error by
    default). Yearly and all-time estimates merge those sketches to avoid rescanning the order lines.
    """
    purchases = join_dimensions(
        lines.select("order_id", "product_id"),
        product_id=select_categorised_products(products),
        order_id=orders.filter("customer_id is not null").select(
            "order_id", "customer_id", month_start("order_date")
        ),
    )
    monthly_sketches = purchases.groupBy("category", "month_start").agg(
        count("*").alias("n_lines"),
        hll_sketch_agg("customer_id", precision).alias("buyers"),
    )
    periods = {
        "month": date_format("month_start", "yyyy-MM"),
        "year": date_format("month_start", "yyyy"),
        "all": lit("all"),
    }
    return (
        explode_dimensions(monthly_sketches, periods, "period_label")
        .groupBy("category", "period_label")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_customers"),
        )
    )
