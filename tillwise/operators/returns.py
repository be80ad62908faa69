"""Return rates, return reasons and refund costs. Rates are based on row counts, not units."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    desc,
    explode,
    expr,
    greatest,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from tillwise.functions.dates import month_start
from tillwise.functions.numeric import (
    double,
    look_up,
    money_mean,
    or_zero,
    safe_divide,
    total,
)
from tillwise.functions.windows import over_partition, rank_by, share
from tillwise.operators.describe import assign_priority_quadrants
from tillwise.operators.joins import join_dimensions, union_by_name, with_scalars
from tillwise.operators.reshape import explode_dimensions, fill_calendar, top
from tillwise.operators.sales import select_categorised_products
from tillwise.series import CATEGORY_RETURN_RATE

BY_CATEGORY = CATEGORY_RETURN_RATE.keys
STANDARD_SIZES = ("S", "M", "L", "XL")

# One-off cost, in currency units, of addressing each return reason.
INTERVENTION_COSTS = {
    "wrong_size": 500e6,
    "not_as_described": 400e6,
    "defective": 300e6,
    "damaged": 300e6,
    "wrong_item": 250e6,
    "changed_mind": 200e6,
}
DEFAULT_INTERVENTION_COST = 350e6


def _is_standard_size() -> Column:
    return col("size_label").isin(*STANDARD_SIZES)


def _volume_aggs() -> list[Column]:
    return [total("n_lines").alias("n_lines"), total("n_returns").alias("n_returns")]


def compute_product_volumes(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute ``n_lines`` and ``n_returns`` for each product ID present in either input."""
    sold = lines.select("product_id", lit(1).alias("n_lines"))
    returned = returns.select("product_id", lit(1).alias("n_returns"))
    return (
        union_by_name([sold, returned])
        .filter("product_id is not null")
        .groupBy("product_id")
        .agg(*_volume_aggs())
    )


def _aggregate_product_reasons(returns: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate returns and refunds by product and non-null reason, then join the product attributes."""
    grouped = returns.filter("return_reason is not null").groupBy(
        "product_id", "return_reason"
    )
    totals = grouped.agg(
        F.count("*").alias("n_returns"), total("refund_amount").alias("total_refund")
    )
    return totals.join(products, "product_id")


def return_rates(
    returns: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute returns per order line, by category and by standard size."""
    dimensions = {
        "category": "category",
        "size": when(_is_standard_size(), col("size_label")),
    }
    exploded = explode_dimensions(
        compute_product_volumes(lines, returns).join(products, "product_id"), dimensions
    )
    volumes = exploded.groupBy("dimension", "label").agg(*_volume_aggs())
    return volumes.withColumn("return_rate", safe_divide("n_returns", "n_lines"))


def rank_category_return_reasons(returns: DataFrame, products: DataFrame) -> DataFrame:
    """Count returns by category and reason, with each reason's share and rank within the category."""
    grouped = _aggregate_product_reasons(
        returns, select_categorised_products(products)
    ).groupBy("category", "return_reason")
    return grouped.agg(F.sum("n_returns").alias("n_returns")).withColumns(
        {
            "reason_share": share("n_returns", "category"),
            "reason_rank": rank_by(
                desc("n_returns"), "return_reason", within=["category"]
            ),
        }
    )


def compute_reason_rates_by_size(
    returns: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute returns per reason as a percentage of the lines sold in each standard size.

    ``worst_size`` is the size with the highest rate.
    """
    product_sizes = products.filter(_is_standard_size()).select(
        "product_id", "size_label"
    )

    def sum_by_size(count_col: str) -> list[Column]:
        return [
            total(when(col("size_label") == size, col(count_col))).alias(
                f"{count_col}_{size}"
            )
            for size in STANDARD_SIZES
        ]

    line_counts = (
        lines.groupBy("product_id")
        .agg(F.count("*").alias("n_lines"))
        .join(product_sizes, "product_id")
    )
    return_counts = (
        _aggregate_product_reasons(returns, product_sizes)
        .groupBy("return_reason")
        .agg(*sum_by_size("n_returns"))
    )
    pct_cols = {
        f"pct_{size.lower()}": safe_divide(
            100 * col(f"n_returns_{size}"), f"n_lines_{size}"
        )
        for size in STANDARD_SIZES
    }
    rates = with_scalars(
        return_counts, line_counts.agg(*sum_by_size("n_lines"))
    ).withColumns(pct_cols)
    worst_size_exprs = [
        when(col(name) == greatest(*pct_cols), size)
        for name, size in zip(pct_cols, STANDARD_SIZES)
    ]
    return rates.select(
        "return_reason", *pct_cols, coalesce(*worst_size_exprs).alias("worst_size")
    )


def compute_reason_category_shares(
    returns: DataFrame, products: DataFrame
) -> DataFrame:
    """Build a dense reason-by-category crosstab for standard sizes; each reason's shares sum to 100 percent."""
    product_reasons = _aggregate_product_reasons(
        returns, select_categorised_products(products.filter(_is_standard_size()))
    )
    counts = product_reasons.groupBy("return_reason", "category").agg(
        F.sum("n_returns").alias("n_returns")
    )
    # Look up every observed category in each reason's count map, so missing combinations get a zero count.
    categories = counts.filter("n_returns > 0").agg(
        collect_set("category").alias("categories")
    )
    per_reason = counts.groupBy("return_reason").agg(
        map_from_entries(collect_list(struct("category", "n_returns"))).alias("cells"),
        F.sum("n_returns").alias("reason_total"),
    )
    count = or_zero(try_element_at("cells", col("category")))
    crosstab = (
        with_scalars(per_reason, categories)
        .withColumn("category", explode("categories"))
        .select(
            "return_reason",
            "category",
            count.alias("n_returns"),
            safe_divide(100 * count, "reason_total").alias("share_pct"),
        )
    )
    return crosstab.withColumn(
        "is_most_concentrated",
        rank_by(desc("share_pct"), "return_reason", "category") == 1,
    )


def find_refund_hotspots(
    returns: DataFrame, products: DataFrame, k: int = 10, reduction_rate: float = 0.3
) -> DataFrame:
    """Return the top ``k`` (category, standard size, reason) groups by refund total, with their share of all refunds."""
    group_cols = ["category", "size_label", "return_reason"]
    standard_size_products = select_categorised_products(
        products.filter(_is_standard_size()), "size_label"
    )
    refunds = (
        _aggregate_product_reasons(returns, standard_size_products)
        .groupBy(*group_cols)
        .agg(
            concat_ws(" / ", *group_cols).alias("label"),
            F.sum("n_returns").alias("n_returns"),
            F.sum("total_refund").alias("total_refund"),
        )
    )
    hotspots = top(
        refunds, k, desc("total_refund"), "label", *group_cols, rank="refund_rank"
    )
    running_total = F.sum("total_refund").over(Window.orderBy("refund_rank"))
    return with_scalars(
        hotspots, returns.agg(total("refund_amount").alias("all_refunds"))
    ).select(
        "refund_rank",
        *refunds.columns,
        safe_divide("total_refund", "all_refunds").alias("refund_share"),
        safe_divide(running_total, "all_refunds").alias("cumulative_share"),
        (reduction_rate * double("total_refund")).alias("saving"),
    )


def summarize_refunds_by_reason(returns: DataFrame) -> DataFrame:
    """Aggregate refunds by non-null reason. The share denominator includes refunds with a null reason."""
    per_reason = returns.groupBy("return_reason").agg(
        F.count("*").alias("n_returns"),
        total("refund_amount").alias("total_refund"),
        money_mean("refund_amount").alias("mean_refund"),
    )
    known_reasons = per_reason.withColumn("refund_share", share("total_refund")).filter(
        "return_reason is not null"
    )
    return known_reasons.withColumn(
        "refund_rank", rank_by(desc("total_refund"), "return_reason")
    )


def with_intervention_roi(
    refunds_by_reason: DataFrame,
    reduction_rate: float = 0.25,
    costs: Mapping[str, float] = INTERVENTION_COSTS,
    default_cost: float = DEFAULT_INTERVENTION_COST,
    years: float = 1.0,
) -> DataFrame:
    """Add the savings, ROI and payback period of reducing refunds to ``summarize_refunds_by_reason`` output.

    ``years`` is the period over which the refunds accrued; it is used to derive monthly savings.
    """
    cost = double(look_up("return_reason", costs, default_cost))
    saving = reduction_rate * double("total_refund")
    with_roi = refunds_by_reason.withColumns(
        {
            "intervention_cost": cost,
            "saving": saving,
            "roi": safe_divide(saving, cost),
            "payback_months": safe_divide(12 * years * cost, saving),
        }
    )
    quadrants = assign_priority_quadrants(with_roi, "n_returns", "mean_refund")
    return quadrants.withColumnsRenamed(
        {"high_n_returns": "high_count", "high_mean_refund": "high_refund"}
    )


def compute_refund_totals(
    returns: DataFrame, interventions: DataFrame, top_n: int = 2
) -> DataFrame:
    """Summarize all returns and refunds in one row, with the savings for the ``top_n`` reasons by refund total."""
    totals = returns.agg(
        F.count("*").alias("n_returns"),
        total("refund_amount").alias("total_refund"),
        money_mean("refund_amount").alias("mean_refund"),
    )
    top_reasons = interventions.filter(col("refund_rank") <= top_n)
    return with_scalars(
        totals, top_reasons.agg(total("saving").alias("leading_saving"))
    )


def compute_monthly_volumes(
    returns: DataFrame,
    lines: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    keys: Sequence[str] = BY_CATEGORY,
) -> DataFrame:
    """Count lines ordered and returns received by month and the product columns in ``keys``, excluding null keys.

    With no keys, the counts are company-wide and include unmatched and uncategorised products.
    """
    return_counts = returns.groupBy("product_id", month_start("return_date")).agg(
        F.count("*").alias("n_returns")
    )
    dimensions = {"order_id": orders.select("order_id", month_start("order_date"))}
    if keys:
        product_dim = products.select("product_id", *keys).dropna()
        return_counts = return_counts.join(product_dim, "product_id")
        dimensions = {"product_id": product_dim} | dimensions
    sold = join_dimensions(lines.select(*dimensions), **dimensions).select(
        *keys, "month_start", lit(1).alias("n_lines")
    )
    return (
        union_by_name([sold, return_counts.drop("product_id")])
        .groupBy(*keys, "month_start")
        .agg(*_volume_aggs())
    )


def _build_month_spine(
    volumes: DataFrame, condition: Column, keys: Sequence[str]
) -> DataFrame:
    """Trim each series to the first and last month matching ``condition`` and zero-fill missing months."""
    matching_month = when(condition, col("month_start"))
    in_range = col("month_start").between(
        over_partition(F.min(matching_month), *keys),
        over_partition(F.max(matching_month), *keys),
    )
    trimmed = volumes.withColumn("inside", in_range).filter("inside")
    return fill_calendar(
        trimmed,
        CATEGORY_RETURN_RATE.keyed_by(*keys),
        ["n_lines", "n_returns"],
        unit="month",
    )


def monthly_return_rate(
    volumes: DataFrame, keys: Sequence[str] = BY_CATEGORY
) -> DataFrame:
    """Compute the monthly return rate for reporting; it is null for months with no lines or no returns."""
    has_lines_and_returns = expr("n_lines > 0 and n_returns > 0")
    spine = _build_month_spine(volumes, has_lines_and_returns, keys)
    return spine.withColumn(
        "return_rate", when(has_lines_and_returns, safe_divide("n_returns", "n_lines"))
    )


def build_return_rate_series(
    volumes: DataFrame, keys: Sequence[str] = BY_CATEGORY
) -> DataFrame:
    """Build a gap-free monthly return rate for modelling, from first to last sale; inactive months are 0."""
    spine = _build_month_spine(volumes, col("n_lines") > 0, keys)
    return spine.select(
        *keys,
        "month_start",
        or_zero(safe_divide("n_returns", "n_lines")).alias("return_rate"),
    )
