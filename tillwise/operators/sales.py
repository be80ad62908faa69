"""Revenue, cost and margin from order lines and from the daily ledger."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    lag,
    month,
    percentile_approx,
    weekday,
    when,
    year,
)

from tillwise.functions.dates import month_start
from tillwise.functions.numeric import double, money_mean, safe_divide, total
from tillwise.functions.windows import over_partition, rank_by, share
from tillwise.operators.describe import compute_boxplot_stats
from tillwise.operators.joins import join_dimensions, with_scalars
from tillwise.operators.reshape import explode_dimensions, fill_calendar
from tillwise.series import STORE_REVENUE, SeriesSpec

CATEGORY_REVENUE = STORE_REVENUE.keyed_by("category")
FRIDAY = 4


def line_revenue() -> Column:
    """Return line revenue before discount. Order status is ignored; filter the input to exclude statuses."""
    return col("quantity") * col("unit_price")


def order_values(lines: DataFrame) -> DataFrame:
    """Aggregate lines to one row per order with its line count, value, discount and promotion flag.

    Order-level analyses join to this rather than to the lines, so large orders do not skew the join.
    """
    return lines.groupBy("order_id").agg(
        count("*").alias("n_lines"),
        total(line_revenue()).alias("order_value"),
        total("discount_amount").alias("total_discount"),
        (count("promo_id") > 0).alias("had_promo"),
    )


def with_order_value(
    orders: DataFrame, lines: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``order_value`` to orders; a left join keeps orders without lines, with a null value."""
    return orders.join(
        order_values(lines).select("order_id", "order_value"), "order_id", how
    )


def select_categorised_products(products: DataFrame, *columns: str) -> DataFrame:
    """Select the ID, category and given columns of products with a non-null category."""
    return products.filter("category is not null").select(
        "product_id", "category", *columns
    )


def line_total_aggs() -> list[Column]:
    """Return line count, revenue and cost aggregates. The lines must include the product's unit ``cogs``."""
    return [
        count("*").alias("n_lines"),
        total(line_revenue()).alias("revenue"),
        total(col("quantity") * col("cogs")).alias("cogs"),
    ]


def aggregate_daily_sales(
    lines: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate line count, revenue, cost and discount by order date. Unmatched products add revenue but no cost."""
    enriched_lines = join_dimensions(
        lines.select(
            "order_id", "product_id", "quantity", "unit_price", "discount_amount"
        ),
        "left",
        product_id=products.select("product_id", "cogs"),
        order_id=orders.select("order_id", "order_date"),
    )
    dated_lines = enriched_lines.filter("order_date is not null")
    return dated_lines.groupBy("order_date").agg(
        *line_total_aggs(), total("discount_amount").alias("total_discount")
    )


def daily_category_series(
    lines: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute daily line count, revenue and cost per category, zero-filled over the full order date range."""
    order_dates = orders.filter("order_id is not null").select(
        "order_id", col("order_date").alias("sales_date")
    )
    enriched_lines = join_dimensions(
        lines.select("order_id", "product_id", "quantity", "unit_price"),
        product_id=select_categorised_products(products, "cogs"),
        order_id=order_dates,
    )
    daily_sales = enriched_lines.groupBy("category", "sales_date").agg(
        *line_total_aggs()
    )
    date_bounds = order_dates.agg(
        F.min("sales_date").alias("_first"), F.max("sales_date").alias("_last")
    )
    return fill_calendar(
        with_scalars(daily_sales, date_bounds),
        CATEGORY_REVENUE,
        ["n_lines", "revenue", "cogs"],
        span=("_first", "_last"),
    )


def compute_profit_and_loss(ledger: DataFrame, *group_cols: str | Column) -> DataFrame:
    """Compute revenue, cost, gross profit and margin for each group."""
    profit = col("revenue") - col("cogs")
    totals = ledger.groupBy(*group_cols).agg(
        total("revenue").alias("revenue"), total("cogs").alias("cogs")
    )
    return totals.withColumns(
        {"gross_profit": profit, "margin": safe_divide(profit, "revenue")}
    )


def monthly_pnl(
    ledger: DataFrame, keys: Sequence[str] = STORE_REVENUE.keys
) -> DataFrame:
    """Compute monthly profit and loss, with the unweighted mean of the monthly margins."""
    monthly = compute_profit_and_loss(ledger, *keys, month_start("sales_date"))
    return monthly.withColumn("mean_margin", over_partition(avg("margin"), *keys))


def yearly_growth(
    ledger: DataFrame, keys: Sequence[str] = STORE_REVENUE.keys
) -> DataFrame:
    """Compute yearly P&L and revenue growth over the previous year with data. Partial years are not annualised."""
    yearly = compute_profit_and_loss(
        ledger, *keys, year("sales_date").alias("sales_year")
    )
    previous_revenue = lag("revenue").over(
        Window.partitionBy(*keys).orderBy("sales_year")
    )
    return yearly.withColumn("growth", safe_divide("revenue", previous_revenue) - 1)


def seasonality_profile(
    daily_sales: DataFrame, keys: Sequence[str] = STORE_REVENUE.keys
) -> DataFrame:
    """Compute mean revenue and cost ratio by calendar month and by weekday (0 is Monday), flagging peaks and lows.

    ``workday_lift`` compares a weekday with the mean of the Monday to Friday means.
    """
    exploded = explode_dimensions(
        daily_sales,
        {"month": month("sales_date"), "weekday": weekday("sales_date")},
        "bucket",
    )
    profile = exploded.groupBy(*keys, "dimension", "bucket").agg(
        count("*").alias("n_days"),
        money_mean("revenue").alias("mean_revenue"),
        safe_divide(total("cogs"), total("revenue")).alias("cost_ratio"),
    )
    partition_cols = [*keys, "dimension"]
    mean_revenue = col("mean_revenue")
    is_workday = (col("dimension") == "weekday") & (col("bucket") <= FRIDAY)
    return profile.withColumns(
        {
            "is_peak": rank_by(mean_revenue.desc(), "bucket", within=partition_cols)
            == 1,
            "is_low": rank_by(mean_revenue, "bucket", within=partition_cols) == 1,
            "workday_lift": safe_divide(
                mean_revenue,
                over_partition(avg(when(is_workday, mean_revenue)), *partition_cols),
            )
            - 1,
        }
    )


def compute_yearly_distribution(
    daily_sales: DataFrame, series: SeriesSpec = STORE_REVENUE
) -> DataFrame:
    """Compute box plot statistics for each series per ``sales_year``."""
    with_year = daily_sales.withColumn("sales_year", year(series.date))
    return compute_boxplot_stats(with_year, series.keyed_by(*series.keys, "sales_year"))


def catalog_margin() -> Column:
    """Return an aggregate for the unweighted mean list-price margin, excluding zero-price products."""
    return avg(safe_divide(col("price") - col("cogs"), "price"))


def revenue_mix(
    lines: DataFrame,
    products: DataFrame,
    dimensions: Sequence[str] = ("category", "segment"),
) -> DataFrame:
    """Compute product count, line revenue, revenue share and list-price margin per value of each product dimension."""
    product_revenue = lines.groupBy("product_id").agg(
        F.sum(line_revenue()).alias("revenue")
    )
    exploded = explode_dimensions(
        products.join(product_revenue, "product_id", "left"),
        {name: name for name in dimensions},
    )
    mix = exploded.groupBy("dimension", "label").agg(
        count("*").alias("n_products"),
        total("revenue").alias("revenue"),
        catalog_margin().alias("catalog_margin"),
    )
    revenue_share = share("revenue", "dimension").alias("revenue_share")
    return mix.select(
        "dimension", "label", "n_products", "revenue", revenue_share, "catalog_margin"
    )


def _select_regions(geography: DataFrame) -> DataFrame:
    return geography.filter("region_name is not null").select("zip", "region_name")


def region_revenue(
    orders: DataFrame, lines: DataFrame, geography: DataFrame
) -> DataFrame:
    """Rank delivery regions by total order value."""
    by_zip = with_order_value(orders, lines).groupBy("zip")
    zip_totals = by_zip.agg(
        count("*").alias("n_orders"), F.sum("order_value").alias("revenue")
    )
    by_region = zip_totals.join(_select_regions(geography), "zip").groupBy(
        "region_name"
    )
    region_totals = by_region.agg(
        F.sum("n_orders").alias("n_orders"), F.sum("revenue").alias("revenue")
    )
    return region_totals.withColumn(
        "revenue_rank", rank_by(desc("revenue"), "region_name")
    )


def estimate_order_value_quantiles(
    orders: DataFrame,
    lines: DataFrame,
    geography: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    accuracy: int = 5_000,
) -> DataFrame:
    """Compute approximate order value percentiles per region and year; rank error is at most ``n / accuracy``."""
    orders_with_region = join_dimensions(
        orders.select("order_id", "order_date", "zip"), zip=_select_regions(geography)
    )
    quantiles = percentile_approx(
        double("order_value"), [p / 100 for p in percentiles], accuracy
    )
    grouped = with_order_value(orders_with_region, lines).groupBy(
        "region_name", year("order_date").alias("order_year")
    )
    return grouped.agg(
        count("*").alias("n_orders"),
        *[quantiles[i].alias(f"p{p}") for i, p in enumerate(percentiles)],
    )


def compute_payment_mix(orders: DataFrame, status: str = "cancelled") -> DataFrame:
    """Aggregate orders with the given status by payment method, and all orders by number of instalments."""
    dimensions = {
        f"{status}_method": when(col("order_status") == status, col("payment_method")),
        "installments": col("installments").cast("string"),
    }
    grouped = explode_dimensions(orders, dimensions).groupBy("dimension", "label")
    mix = grouped.agg(
        count("*").alias("n_orders"), money_mean("payment_value").alias("mean_payment")
    )
    order_share = share("n_orders", "dimension").alias("order_share")
    return mix.select("dimension", "label", "n_orders", order_share, "mean_payment")
