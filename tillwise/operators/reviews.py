"""Rating drivers and the financial impact of poor ratings.

Reviews are pre-aggregated by join key and rating before joining, so a skewed key (a best seller or
a bulk buyer) contributes only a few weighted rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    least,
    lit,
    percentile,
    regr_slope,
    row_number,
    sqrt,
    when,
)

from tillwise.functions.dates import month_start
from tillwise.functions.numeric import (
    bin_label,
    clamp,
    round_off_noise,
    double,
    holds,
    or_zero,
    safe_divide,
    total,
)
from tillwise.functions.windows import (
    over_partition,
    gap,
    rank_by,
    share,
    trailing_mean,
    value_where,
)
from tillwise.operators.describe import agg_with_quantile
from tillwise.operators.joins import join_dimensions, with_scalars
from tillwise.operators.regression import line_fit, testable
from tillwise.operators.reshape import explode_dimensions
from tillwise.operators.returns import compute_product_volumes
from tillwise.operators.sales import (
    select_categorised_products,
    line_revenue,
    order_values,
)

STARS = range(1, 6)
MAX_NEGATIVE_RATING = 2
MIN_POSITIVE_RATING = 4
POOR_RATING_THRESHOLD = 3.0
QA_REVIEW_COUNT_THRESHOLD = 10
RATING_EDGES = (0, 2, 3, 4, 5.01)
ORDER_DISCOUNT_EDGES = (-1, 0, 50_000, 200_000, 500_000, math.inf)
REGRESSION_STATS = ("r", "slope", "intercept", "p_value")


def count_ratings(reviews: DataFrame, *keys: str) -> DataFrame:
    """Count reviews by ``keys`` and rating as ``n``, excluding null ratings."""
    return (
        reviews.filter("rating is not null")
        .groupBy(*keys, "rating")
        .agg(count("*").alias("n"))
    )


def mean_rating() -> Column:
    """Return the weighted mean rating aggregate for ``count_ratings`` output."""
    return safe_divide(F.sum(col("rating") * double("n")), F.sum("n")).alias(
        "mean_rating"
    )


def rating_aggs(count_alias: str = "n_reviews") -> list[Column]:
    """Return the count, mean and interpolated median rating aggregates for ``count_ratings`` output."""
    return [
        F.sum("n").alias(count_alias),
        mean_rating(),
        percentile("rating", 0.5, col("n")).alias("median_rating"),
    ]


def _star_share_aggs() -> list[Column]:
    return [
        safe_divide(total(when(col("rating") == star, col("n"))), F.sum("n")).alias(
            f"share_{star}"
        )
        for star in STARS
    ]


def _rating_bin() -> Column:
    return bin_label("mean_rating", RATING_EDGES, range(1, len(RATING_EDGES))).alias(
        "bin_no"
    )


def compute_star_distribution(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the count and share of each rating within each category."""
    grouped = (
        count_ratings(reviews, "product_id")
        .join(select_categorised_products(products), "product_id")
        .groupBy("category", "rating")
    )
    return grouped.agg(F.sum("n").alias("n_reviews")).withColumn(
        "review_share", share("n_reviews", "category")
    )


def rating_breakdown(
    reviews: DataFrame, products: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate ratings overall and by product, order and customer attributes.

    Segment, device and order source describe a purchase, so they require both a matching product and order.
    """
    enriched = join_dimensions(
        reviews.filter("rating is not null").select(
            "order_id", "product_id", "customer_id", "rating"
        ),
        "left",
        product_id=products.select(
            "product_id", "category", "segment", lit(True).alias("has_product")
        ),
        order_id=orders.select(
            "order_id", "device_type", "order_source", lit(True).alias("has_order")
        ),
        customer_id=customers.select("customer_id", "age_group", "gender"),
    )
    is_purchase = col("has_product") & col("has_order")
    dimensions = {
        "all": lit("all"),
        **{name: name for name in ("category", "age_group", "gender")},
        **{
            name: when(is_purchase, col(name))
            for name in ("segment", "device_type", "order_source")
        },
    }
    grouped = count_ratings(
        explode_dimensions(enriched, dimensions), "dimension", "label"
    ).groupBy("dimension", "label")
    return grouped.agg(*rating_aggs(), *_star_share_aggs()).withColumn(
        "rating_gap", gap("mean_rating", "dimension")
    )


def compare_promo_ratings(
    reviews: DataFrame,
    lines: DataFrame,
    bin_edges: Sequence[float] = ORDER_DISCOUNT_EDGES,
) -> DataFrame:
    """Compare ratings by promotion use and by total order discount, using bucket 0 of each as the baseline."""
    buckets = {
        "promo": col("had_promo").cast("int"),
        "discount": bin_label("total_discount", bin_edges, range(len(bin_edges) - 1)),
    }
    rated_orders = count_ratings(reviews, "order_id").join(
        order_values(lines), "order_id"
    )
    ratings = (
        explode_dimensions(rated_orders, buckets, "bucket")
        .groupBy("dimension", "bucket")
        .agg(*rating_aggs())
    )
    baseline = value_where(col("bucket") == 0, "mean_rating", "dimension")
    return ratings.withColumn("rating_diff", col("mean_rating") - baseline)


def compare_returner_ratings(
    reviews: DataFrame, returns: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compare ratings between customers with at least one return and all other customers."""
    returned_orders = orders.join(returns.select("order_id").distinct(), "order_id")
    returners = returned_orders.select(
        "customer_id", lit(True).alias("returned")
    ).distinct()
    flagged = count_ratings(reviews, "customer_id").join(
        returners, "customer_id", "left"
    )
    counts = flagged.groupBy(holds(col("returned")).alias("is_returner"), "rating").agg(
        F.sum("n").alias("n")
    )
    n = double("n")
    rating = col("rating")
    is_returner = col("is_returner")
    group_mean = over_partition(F.sum(n * rating), "is_returner") / over_partition(
        F.sum(n), "is_returner"
    )
    group_stats = (
        counts.withColumn("squares", n * F.pow(rating - group_mean, 2))
        .groupBy("is_returner")
        .agg(
            *rating_aggs(),
            sqrt(safe_divide(F.sum("squares"), F.sum(n) - 1)).alias("std_rating"),
            *_star_share_aggs(),
        )
    )
    return group_stats.withColumn(
        "rating_gap",
        value_where(~is_returner, "mean_rating")
        - value_where(is_returner, "mean_rating"),
    )


def _aggregate_monthly_sentiment(
    reviews: DataFrame, products: DataFrame | None
) -> DataFrame:
    rating = col("rating")
    measures = {
        "n_reviews": count("*"),
        "n_rated": count(rating),
        "stars": F.sum(rating),
        "n_negative": count_if(rating <= MAX_NEGATIVE_RATING),
        "n_positive": count_if(rating >= MIN_POSITIVE_RATING),
    }
    aggregates = [value.alias(name) for name, value in measures.items()]
    if products is None:
        return reviews.groupBy(month_start("review_date")).agg(*aggregates)
    per_product = reviews.groupBy("product_id", month_start("review_date")).agg(
        *aggregates
    )
    by_category = per_product.join(
        select_categorised_products(products), "product_id"
    ).groupBy("category", "month_start")
    return by_category.agg(*[F.sum(name).alias(name) for name in measures])


def compute_reputation_risk(
    reviews: DataFrame,
    products: DataFrame | None = None,
    window_months: int = 6,
    alert_threshold: float = 15,
    top_n: int = 5,
) -> DataFrame:
    """Compute monthly sentiment, per category if ``products`` is given and company-wide otherwise.

    ``risk`` is the rolling mean percentage of negative reviews over the last ``window_months`` months with data.
    The trends are least-squares slopes, scaled to twelve months with data.
    """
    keys = [] if products is None else ["category"]
    window = Window.partitionBy(*keys).orderBy("month_start")
    monthly = _aggregate_monthly_sentiment(reviews, products).select(
        *keys,
        "month_start",
        "n_rated",
        safe_divide("stars", "n_rated").alias("mean_rating"),
        safe_divide(100 * col("n_negative"), "n_reviews").alias("pct_negative"),
        safe_divide(100 * col("n_positive"), "n_reviews").alias("pct_positive"),
    )
    smoothed = monthly.withColumns(
        {
            "rolling_rating": trailing_mean(
                "mean_rating", window, window_months, minimum=1
            ),
            "risk": trailing_mean("pct_negative", window, window_months, minimum=1),
            "position": row_number().over(window),
        }
    )
    risk = round_off_noise("risk", 9)
    return smoothed.withColumns(
        {
            "alert": risk > alert_threshold,
            f"is_top_{top_n}": rank_by(risk.desc(), "month_start", within=keys)
            <= top_n,
            "rating_trend": 12
            * over_partition(regr_slope("mean_rating", "position"), *keys),
            "negative_trend": 12
            * over_partition(regr_slope("pct_negative", "position"), *keys),
        }
    ).drop("position")


def aggregate_product_ratings(
    reviews: DataFrame, rating_threshold: float = POOR_RATING_THRESHOLD
) -> DataFrame:
    """Aggregate rating metrics per product ID from a batch or streaming DataFrame of reviews.

    ``qa_flag`` marks a poorly rated product with enough reviews to warrant a quality check.
    """
    n_reviews = count("*")
    avg_rating = avg("rating")
    return (
        reviews.filter("product_id is not null and rating is not null")
        .groupBy("product_id")
        .agg(
            n_reviews.alias("n_reviews"),
            avg_rating.alias("mean_rating"),
            safe_divide(
                100 * count_if(col("rating") <= MAX_NEGATIVE_RATING), n_reviews
            ).alias("pct_negative"),
            F.max("review_date").alias("last_review"),
            (
                (avg_rating < rating_threshold)
                & (n_reviews > QA_REVIEW_COUNT_THRESHOLD)
            ).alias("qa_flag"),
        )
    )


def _get_products_with_min_reviews(reviews: DataFrame, min_reviews: int) -> DataFrame:
    return (
        aggregate_product_ratings(reviews)
        .filter(col("n_reviews") >= min_reviews)
        .select("product_id", "mean_rating")
    )


def regress_returns_on_rating(
    reviews: DataFrame,
    lines: DataFrame,
    returns: DataFrame,
    min_reviews: int = 5,
    min_lines: int = 10,
) -> DataFrame:
    """Compute the mean product return rate per rating bin and fit a linear regression of return rate on rating."""
    volumes = compute_product_volumes(lines, returns).filter(
        col("n_lines") >= min_lines
    )
    products = _get_products_with_min_reviews(reviews, min_reviews).join(
        volumes, "product_id"
    )
    return_rate = safe_divide("n_returns", "n_lines")
    bins = products.groupBy(_rating_bin()).agg(
        count("*").alias("n_products"), avg(return_rate).alias("mean_return_rate")
    )
    bin_stats = bins.filter("bin_no is not null").withColumn(
        "rate_gap", gap("mean_return_rate")
    )
    return with_scalars(
        bin_stats,
        testable(line_fit(products, "mean_rating", return_rate), *REGRESSION_STATS),
    )


def product_yields(
    reviews: DataFrame, lines: DataFrame, min_reviews: int = 5
) -> DataFrame:
    """Compute mean rating, revenue, order count and revenue per order (``order_yield``) for each product.

    Only products with at least ``min_reviews`` ratings are included.
    """
    product_sales = lines.groupBy("product_id").agg(
        total(line_revenue()).alias("revenue"),
        count_distinct("order_id").alias("n_orders"),
    )
    products = _get_products_with_min_reviews(reviews, min_reviews).join(
        product_sales, "product_id"
    )
    return products.withColumn("order_yield", safe_divide("revenue", "n_orders"))


def regress_revenue_on_rating(
    yields: DataFrame, winsor_quantile: float = 0.99
) -> DataFrame:
    """Aggregate ``product_yields`` output by rating bin and fit a linear regression of yield on rating.

    For the regression only, yields are winsorised at ``winsor_quantile`` so that a few luxury products
    do not dominate the fit.
    """
    bins = yields.groupBy(_rating_bin()).agg(
        count("*").alias("n_products"),
        avg("order_yield").alias("mean_yield"),
        F.sum("revenue").alias("total_revenue"),
        F.sum("n_orders").alias("n_orders"),
    )
    cap = agg_with_quantile(yields, [], "order_yield", winsor_quantile, "yield_cap")
    fit = line_fit(
        with_scalars(yields, cap), "mean_rating", least("order_yield", "yield_cap")
    )
    return with_scalars(
        bins.filter("bin_no is not null"), cap, testable(fit, *REGRESSION_STATS)
    )


def estimate_rating_uplift(
    yields: DataFrame,
    products: DataFrame,
    rating_threshold: float = POOR_RATING_THRESHOLD,
    benchmark_range: tuple[float, float] = (3, 4),
    years: float = 10,
) -> DataFrame:
    """Estimate revenue uplift per category if poorly rated products reached the benchmark revenue per order.

    The benchmark is the mean yield of products rated in the right-closed ``benchmark_range``,
    or the overall median yield if there are none.
    """
    rating = col("mean_rating")
    order_yield = col("order_yield")
    benchmark_mean = avg(
        when(
            (rating > benchmark_range[0]) & (rating <= benchmark_range[1]), order_yield
        )
    ).alias("good_mean")
    yield_stats = agg_with_quantile(
        yields, [], "order_yield", 0.5, "median", benchmark_mean
    )
    benchmark = yield_stats.select(coalesce("good_mean", "median").alias("benchmark"))
    poorly_rated = yields.filter(rating < rating_threshold).join(
        products.select("product_id", "category"), "product_id", "left"
    )
    per_category = (
        with_scalars(poorly_rated, benchmark)
        .groupBy("category")
        .agg(
            F.max("benchmark").alias("benchmark"),
            count("*").alias("n_poor"),
            F.sum("revenue").alias("poor_revenue"),
            F.sum(
                clamp(col("benchmark") - order_yield, low=0.0) * col("n_orders")
            ).alias("uplift"),
        )
    )
    rank = rank_by(desc("poor_revenue"), asc_nulls_last("category"))
    return per_category.select(
        rank.alias("revenue_rank"), "*", (col("uplift") / years).alias("annual_uplift")
    )


def poor_products(
    reviews: DataFrame,
    returns: DataFrame,
    rating_threshold: float = POOR_RATING_THRESHOLD,
) -> DataFrame:
    """Return poorly rated products, regardless of review count, with their refund totals and QA flag."""
    poorly_rated = aggregate_product_ratings(reviews, rating_threshold).filter(
        col("mean_rating") < rating_threshold
    )
    refunds = returns.groupBy("product_id").agg(F.sum("refund_amount").alias("refund"))
    return poorly_rated.join(refunds, "product_id", "left").select(
        "product_id",
        "n_reviews",
        "mean_rating",
        "qa_flag",
        or_zero("refund").alias("total_refund"),
    )


def summarize_reviews(
    reviews: DataFrame,
    orders: DataFrame,
    poorly_rated: DataFrame,
    extra_coverage: float = 0.05,
    reduction_rate: float = 0.3,
) -> DataFrame:
    """Summarize review coverage and the refunds in ``poor_products`` output in one row."""
    review_stats = reviews.agg(
        count("*").alias("n_reviews"),
        F.min("review_date").alias("first_review"),
        F.max("review_date").alias("last_review"),
        avg("rating").alias("mean_rating"),
        count_distinct("order_id").alias("n_reviewed"),
    )
    poor_product_stats = poorly_rated.agg(
        count("*").alias("n_poor_products"),
        count_if("qa_flag").alias("n_qa_products"),
        total("total_refund").alias("poor_refund"),
    )
    return with_scalars(
        review_stats, orders.agg(count("*").alias("n_orders")), poor_product_stats
    ).select(
        "n_reviews",
        "first_review",
        "last_review",
        "mean_rating",
        safe_divide("n_reviewed", "n_orders").alias("coverage"),
        (extra_coverage * col("n_orders")).alias("extra_reviews"),
        *poor_product_stats.columns,
        (reduction_rate * double("poor_refund")).alias("refund_saving"),
    )
