"""Retention analysis for cohorts defined by first order month.

Only ``active_months`` scans orders. Steps downstream of ``cohort_retention`` use its (cohort, period) cells,
whose count depends on the date range rather than the number of customers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    asc,
    avg,
    col,
    collect_set,
    count,
    count_if,
    dense_rank,
    desc,
    explode,
    format_string,
    lag,
    max_by,
    min_by,
    stddev_samp,
    struct,
    trunc,
    when,
    year,
)

from tillwise.functions.dates import month_index
from tillwise.functions.numeric import (
    clamp,
    round_off_noise,
    double,
    holds,
    money_mean,
    safe_divide,
)
from tillwise.functions.windows import over_partition, rank_by
from tillwise.operators.joins import with_scalars

CURVE_PERIODS = 25
RECENT_COHORTS = 36


def active_months(orders: DataFrame, *keys: str) -> DataFrame:
    """Collect the distinct ``months`` in which each customer ordered. Duplicate orders have no effect."""
    months = collect_set(trunc("order_date", "month")).alias("months")
    return (
        orders.filter("customer_id is not null")
        .groupBy(*keys, "customer_id")
        .agg(months)
    )


def cell_memberships(customers: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode to one row per customer and active month, with ``cohort_month`` and ``period_no``."""
    months = customers.withColumn("cohort_month", array_min("months")).withColumn(
        "month", explode("months")
    )
    period = month_index("month") - month_index("cohort_month")
    return months.select(*passthrough_cols, "cohort_month", period.alias("period_no"))


def with_retention(counts: DataFrame) -> DataFrame:
    """Add ``cohort_size`` and ``retention``, derived from the ``n_active`` counts."""
    size = over_partition(
        F.max(when(col("period_no") == 0, col("n_active"))), "cohort_month"
    )
    return counts.withColumn("cohort_size", size).withColumn(
        "retention", safe_divide("n_active", "cohort_size")
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute active customers and retention by cohort and months since first order. Empty cells are omitted."""
    cells = cell_memberships(active_months(orders)).groupBy("cohort_month", "period_no")
    return with_retention(cells.agg(count("*").alias("n_active")))


def retention_matrix(cells: DataFrame) -> DataFrame:
    """Pivot retention to one row per cohort, with columns ``month_0``, ``month_1``, ... up to the last period."""
    last_period = cells.agg(F.max("period_no")).first()[0] or 0
    labelled = cells.withColumn("period", format_string("month_%d", "period_no"))
    columns = [f"month_{period}" for period in range(last_period + 1)]
    return (
        labelled.groupBy("cohort_month", "cohort_size")
        .pivot("period", columns)
        .agg(F.max("retention"))
    )


def _is_in_first_n(n: int, order_by: Column) -> Column:
    return dense_rank().over(Window.orderBy(order_by)) <= n


def retention_curve(cells: DataFrame, n_periods: int = CURVE_PERIODS) -> DataFrame:
    """Compute mean retention over the cohorts present in each period, with a band of one standard deviation.

    ``is_cliff`` flags the churn cliff: the period with the largest absolute change in mean retention.
    """
    period_stats = cells.groupBy("period_no").agg(
        count("*").alias("n_cohorts"),
        avg("retention").alias("mean_retention"),
        stddev_samp("retention").alias("std_retention"),
    )
    mean = col("mean_retention")
    stddev = col("std_retention")
    change = col("abs_change")
    curve = (
        period_stats.orderBy("period_no")
        .limit(n_periods)
        .withColumns(
            {
                "band_low": clamp(mean - stddev, low=0.0),
                "band_high": mean + stddev,
                "abs_change": F.abs(mean - lag(mean).over(Window.orderBy("period_no"))),
            }
        )
    )
    return curve.withColumn(
        "is_cliff",
        change.isNotNull()
        & (rank_by(round_off_noise(change).desc(), "period_no") == 1),
    )


def _retention_at_period(period: int, value_col: str) -> Column:
    return F.max(when(col("period_no") == period, col(value_col))).alias(
        f"retention_{period}"
    )


def retention_milestones(
    curve: DataFrame, periods: Sequence[int] = (1, 3, 6, 12)
) -> DataFrame:
    """Return one row with mean retention at the periods used for management reporting."""
    return curve.agg(
        *[_retention_at_period(period, "mean_retention") for period in periods]
    )


def _recent_cells(cells: DataFrame, n_cohorts: int, n_periods: int) -> DataFrame:
    """Filter to the latest cohorts; ``leads`` flags the one with the highest retention in each curve period."""
    recent = cells.withColumns(
        {
            "on_curve": _is_in_first_n(n_periods, asc("period_no")),
            "recent": _is_in_first_n(n_cohorts, desc("cohort_month")),
        }
    ).filter("recent")
    is_best = rank_by(desc("retention"), "cohort_month", within=["period_no"]) == 1
    return recent.withColumn("leads", col("on_curve") & is_best)


def period_leaders(
    cells: DataFrame, n_cohorts: int = RECENT_COHORTS, n_periods: int = CURVE_PERIODS
) -> DataFrame:
    """Return the recent cohort with the highest retention in each period. Ties go to the earlier cohort."""
    return (
        _recent_cells(cells, n_cohorts, n_periods)
        .filter("leads")
        .select("period_no", "cohort_month", "retention")
    )


def cohort_scorecard(
    cells: DataFrame,
    early: int = 1,
    late: int = 12,
    n_cohorts: int = RECENT_COHORTS,
    n_periods: int = CURVE_PERIODS,
) -> DataFrame:
    """Rank the latest cohorts by early retention and compute their drop-off. Ties go to the earlier cohort.

    ``improving`` is true if the latest year's mean early retention exceeds the earliest year's.
    """
    metrics = (
        _recent_cells(cells, n_cohorts, n_periods)
        .groupBy("cohort_month", "cohort_size")
        .agg(
            _retention_at_period(early, "retention"),
            _retention_at_period(late, "retention"),
            count_if("leads").cast("int").alias("n_best_periods"),
        )
    )
    early_rate = col(f"retention_{early}")
    late_rate = col(f"retention_{late}")
    yearly_col = f"year_retention_{early}"
    enriched = metrics.withColumn("year", year("cohort_month")).withColumn(
        yearly_col, over_partition(avg(early_rate), "year")
    )
    valid_year = when(col(yearly_col).isNotNull(), col("year"))
    rate_change = over_partition(max_by(yearly_col, valid_year)) - over_partition(
        min_by(yearly_col, valid_year)
    )
    return enriched.select(
        "cohort_month",
        "cohort_size",
        early_rate,
        late_rate,
        (early_rate - late_rate).alias("dropoff"),
        when(
            early_rate.isNotNull(),
            rank_by(early_rate.desc_nulls_last(), "cohort_month"),
        ).alias("best_rank"),
        when(
            early_rate.isNotNull(), rank_by(early_rate.asc_nulls_last(), "cohort_month")
        ).alias("worst_rank"),
        "n_best_periods",
        yearly_col,
        holds(round_off_noise(rate_change) > 0).alias("improving"),
    )


def dropoff_summary(scorecard: DataFrame) -> DataFrame:
    """Summarise a ``cohort_scorecard`` in one row: mean drop-off and the cohorts with the lowest and highest."""
    return scorecard.filter("dropoff is not null").agg(
        count("*").alias("n_cohorts"),
        avg("dropoff").alias("mean_dropoff"),
        min_by(
            "cohort_month", struct(round_off_noise("dropoff"), "cohort_month")
        ).alias("steadiest_cohort"),
        F.min("dropoff").alias("min_dropoff"),
        min_by(
            "cohort_month", struct(-round_off_noise("dropoff"), "cohort_month")
        ).alias("steepest_cohort"),
        F.max("dropoff").alias("max_dropoff"),
    )


def revenue_at_risk(
    cells: DataFrame, order_values: DataFrame, n_cohorts: int = RECENT_COHORTS
) -> DataFrame:
    """Estimate revenue at risk from customers lost at the churn cliff, returning each factor as a column.

    The retention drop is applied to the customers remaining after the cliff, so the estimate is conservative.
    """
    cliff = retention_curve(cells).filter("is_cliff")
    flagged = cells.withColumn(
        "recent", _is_in_first_n(n_cohorts, desc("cohort_month"))
    )
    recent_counts = flagged.groupBy("period_no").agg(
        count_if("recent").alias("n_recent")
    )
    factors = with_scalars(
        cliff.join(recent_counts, "period_no"),
        cells.agg(
            avg(when(col("period_no") == 0, col("n_active"))).alias("mean_cohort_size")
        ),
        order_values.agg(double(money_mean("order_value")).alias("mean_order_value")),
    )
    churners = col("mean_cohort_size") * col("mean_retention") * col("abs_change")
    monthly_risk = churners * col("mean_order_value")
    return factors.select(
        col("period_no").alias("cliff_period"),
        col("abs_change").alias("cliff_change"),
        col("mean_retention").alias("cliff_retention"),
        "mean_cohort_size",
        "mean_order_value",
        churners.alias("churners"),
        monthly_risk.alias("monthly_risk"),
        col("n_recent").alias("n_cohorts"),
        (12 * monthly_risk * col("n_recent")).alias("annual_risk"),
    )
