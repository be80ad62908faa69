"""Inventory health metrics from month-end snapshots, and revenue lost to stockouts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_format,
    desc,
    lead,
    lit,
    when,
)

from tillwise.functions.dates import month_start
from tillwise.functions.numeric import (
    round_off_noise,
    double,
    holds,
    safe_divide,
    total,
)
from tillwise.functions.windows import meets_threshold, rank_by, share, trailing_mean
from tillwise.operators.joins import union_by_name
from tillwise.operators.regression import covariance, pearson
from tillwise.operators.reshape import explode_dimensions

INVENTORY_FEATURES = (
    "avg_fill_rate",
    "avg_stockout_flag",
    "avg_overstock_flag",
    "total_units_sold",
)
DAYS_PER_SNAPSHOT = 30
_RATE_DECIMALS = 9


def aggregate_monthly_inventory(
    inventory: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute ``INVENTORY_FEATURES`` per snapshot month, company-wide or for each non-null key."""
    filtered = inventory.dropna(subset=list(keys)) if keys else inventory
    return filtered.groupBy(*keys, month_start("snapshot_date")).agg(
        avg("fill_rate").alias("avg_fill_rate"),
        avg("stockout_flag").alias("avg_stockout_flag"),
        avg("overstock_flag").alias("avg_overstock_flag"),
        total("units_sold").alias("total_units_sold"),
    )


def inventory_health(inventory: DataFrame, fill_target: float = 0.95) -> DataFrame:
    """Compute fill, stockout and overstock rates per month and overall (``all``); flag fill rates below target."""
    mean_sources = {
        "mean_fill_rate": "fill_rate",
        "stockout_rate": "stockout_flag",
        "overstock_rate": "overstock_flag",
        "mean_stockout_days": "stockout_days",
    }
    aggs = {"n_snapshots": count("*"), "total_units_sold": total("units_sold")}
    for source in mean_sources.values():
        aggs |= {f"sum_{source}": F.sum(source), f"n_{source}": count(source)}
    monthly = inventory.groupBy(month_start("snapshot_date")).agg(
        *[expr.alias(name) for name, expr in aggs.items()]
    )
    # Add a null-month row, which counts only towards "all", so that "all" exists even for empty input.
    padded = union_by_name(
        [monthly, inventory.sparkSession.range(1, numPartitions=1).select()]
    )
    labels = {"month": date_format("month_start", "yyyy-MM"), "all": lit("all")}
    by_period = explode_dimensions(padded, labels, "month_label").groupBy("month_label")
    health = by_period.agg(*[total(name).alias(name) for name in aggs]).select(
        "month_label",
        "n_snapshots",
        *[
            safe_divide(f"sum_{source}", f"n_{source}").alias(name)
            for name, source in mean_sources.items()
        ],
        "total_units_sold",
    )
    return health.withColumn(
        "below_target",
        holds(round_off_noise("mean_fill_rate", _RATE_DECIMALS) < fill_target),
    )


def compute_stock_imbalance(
    inventory: DataFrame,
    by: str = "category",
    slow_mover_threshold: float = 0.3,
    clearance_rate: float = 0.25,
) -> DataFrame:
    """Compute stockout and overstock rates, slow-mover counts and clearance units per group."""
    overstock_units = total(when(col("overstock_flag") == 1, col("stock_on_hand")))
    return (
        inventory.filter(col(by).isNotNull())
        .groupBy(by)
        .agg(
            count("*").alias("n_snapshots"),
            avg("stockout_flag").alias("stockout_rate"),
            avg("overstock_flag").alias("overstock_rate"),
            count_if(col("sell_through_rate") < slow_mover_threshold).alias("n_slow"),
            overstock_units.alias("overstock_units"),
            (clearance_rate * overstock_units).alias("clearance_units"),
        )
    )


def stockout_months(
    inventory: DataFrame, keys: Sequence[str] = ("category",)
) -> DataFrame:
    """Return monthly fill and stockout rates with the stockout rate of the next available month."""
    monthly = aggregate_monthly_inventory(inventory, keys).select(
        *keys, "month_start", "avg_fill_rate", "avg_stockout_flag"
    )
    next_stockout = lead("avg_stockout_flag").over(
        Window.partitionBy(*keys).orderBy("month_start")
    )
    return monthly.withColumn("next_stockout", next_stockout)


def evaluate_stockout_indicator(
    monthly: DataFrame, keys: Sequence[str] = ("category",)
) -> DataFrame:
    """Measure how well the fill rate in ``stockout_months`` predicts the next month's stockout rate."""
    fill = "avg_fill_rate"
    stockout = "avg_stockout_flag"
    next_stockout = "next_stockout"
    monthly = monthly.dropna(subset=[fill, stockout, next_stockout])
    slope = safe_divide(covariance(fill, next_stockout), covariance(fill, fill))
    return monthly.groupBy(*keys).agg(
        count("*").alias("n_months"),
        pearson(fill, stockout).alias("r_fill_stockout"),
        pearson(fill, next_stockout).alias("r_fill_next"),
        pearson(stockout, next_stockout).alias("r_stockout_next"),
        slope.alias("slope"),
        (avg(next_stockout) - slope * avg(fill)).alias("intercept"),
    )


def build_stock_alerts(
    inventory: DataFrame,
    keys: Sequence[str] = ("category",),
    max_stockout: float = 0.3,
    min_fill: float = 0.9,
    n_months: int = 3,
) -> DataFrame:
    """Flag months with a high stockout rate or a low rolling mean fill rate over ``n_months``."""
    rolling_col = f"fill_{n_months}m"
    rates = aggregate_monthly_inventory(inventory, keys).select(
        *keys,
        "month_start",
        col("avg_stockout_flag").alias("stockout_rate"),
        col("avg_fill_rate").alias("mean_fill_rate"),
        trailing_mean(
            "avg_fill_rate", Window.partitionBy(*keys).orderBy("month_start"), n_months
        ).alias(rolling_col),
    )
    return rates.withColumns(
        {
            "stockout_alert": holds(col("stockout_rate") > max_stockout),
            "fill_alert": holds(
                round_off_noise(rolling_col, _RATE_DECIMALS) < min_fill
            ),
        }
    )


def estimate_stockout_loss(
    inventory: DataFrame,
    products: DataFrame,
    years: float = 10,
    recovery_rate: float = 0.1,
    holding_rate: float = 0.05,
) -> DataFrame:
    """Estimate lost revenue per category, assuming demand stays at the usual daily sales rate during stockouts.

    ``years`` is the period covered by the snapshots. ``recovery_rate`` is the share of the annual loss
    recovered by extra safety stock, and ``holding_rate`` is its holding cost as a share of that loss.
    """
    stockout_days = col("stockout_days")
    per_product = (
        inventory.filter("category is not null")
        .groupBy("product_id", "category")
        .agg(
            F.sum(when(stockout_days > 0, col("units_sold") * stockout_days)).alias(
                "unit_days"
            ),
            F.sum("stockout_flag").alias("flags"),
            count("stockout_flag").alias("n_flags"),
            F.sum(stockout_days).alias("days"),
            count(stockout_days).alias("n_days"),
        )
    )
    losses = (
        per_product.join(products.select("product_id", "price"), "product_id", "left")
        .groupBy("category")
        .agg(
            (double(total(col("unit_days") * col("price"))) / DAYS_PER_SNAPSHOT).alias(
                "revenue_lost"
            ),
            total("flags").alias("stockout_months"),
            safe_divide(F.sum("flags"), F.sum("n_flags")).alias("stockout_rate"),
            safe_divide(F.sum("days"), F.sum("n_days")).alias("mean_stockout_days"),
        )
    )
    annual_loss = col("revenue_lost") / years
    return losses.withColumns(
        {
            "loss_share": share("revenue_lost"),
            "loss_rank": rank_by(desc("revenue_lost"), "category"),
            "annual_loss": annual_loss,
            "annual_recovery": recovery_rate * annual_loss,
            "annual_holding_cost": holding_rate * annual_loss,
            "is_priority": holds(
                meets_threshold("revenue_lost") & meets_threshold("stockout_rate")
            ),
        }
    )


def summarize_stockout_losses(losses: DataFrame, top_n: int = 3) -> DataFrame:
    """Sum ``estimate_stockout_loss`` output into one row, with the loss share of the ``top_n`` categories."""
    total_loss = total("revenue_lost")
    return losses.agg(
        total_loss.alias("revenue_lost"),
        safe_divide(
            total(when(col("loss_rank") <= top_n, col("revenue_lost"))), total_loss
        ).alias("leading_share"),
        *[
            total(name).alias(name)
            for name in ("annual_loss", "annual_recovery", "annual_holding_cost")
        ],
    )
