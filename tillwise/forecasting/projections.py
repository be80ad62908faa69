"""Project promotions, web traffic and inventory over a forecast horizon from historical data."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_union,
    col,
    count_if,
    datediff,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    when,
    year,
)

from tillwise.forecasting.horizon import Horizon
from tillwise.operators.grouped import apply_per_series
from tillwise.operators.promotions import build_promo_calendar
from tillwise.operators.reshape import get_top_n_per_group
from tillwise.operators.traffic import RATE_COLUMNS, VOLUME_COLUMNS
from tillwise.series import STORE_REVENUE, SeriesSpec

TRAFFIC_MEASURES = (*VOLUME_COLUMNS, *RATE_COLUMNS)
TRAFFIC_LOOKBACKS = (365, 364)


def project_promotions(
    promotions_df: DataFrame, horizon: Horizon, cycle_years: int = 2
) -> DataFrame:
    """Append repeats (``is_projected``) of promotions that started in the ``cycle_years`` years before the horizon."""
    cycle_months = 12 * cycle_years
    horizon_start = lit(horizon.start)
    is_recurring = (col("start_date") >= add_months(horizon_start, -cycle_months)) & (
        col("start_date") < horizon_start
    )
    n_repeats = when(
        is_recurring, math.ceil(horizon.n_days / (365 * cycle_years))
    ).otherwise(0)
    cycles_df = promotions_df.withColumn("_cycle", explode(sequence(lit(0), n_repeats)))
    shifted_dates = {
        name: add_months(name, col("_cycle") * cycle_months)
        for name in ("start_date", "end_date")
    }
    return cycles_df.withColumns(
        {**shifted_dates, "is_projected": col("_cycle") > 0}
    ).drop("_cycle")


def days_in_horizon(horizon: Horizon) -> Column:
    """Return the number of days a promotion overlaps the horizon."""
    overlap = (
        datediff(
            least("end_date", lit(horizon.end)),
            greatest("start_date", lit(horizon.start)),
        )
        + 1
    )
    return greatest(overlap, lit(0))


def promo_coverage(promotions_df: DataFrame, horizon: Horizon) -> DataFrame:
    """Return a single row with the count and fraction of horizon days that have an active promotion."""
    calendar_df = build_promo_calendar(
        promotions_df, lit(horizon.start), lit(horizon.end)
    )
    n_promo_days = count_if(col("n_active_promos") > 0)
    return calendar_df.agg(
        n_promo_days.alias("n_promo_days"),
        (n_promo_days / horizon.n_days).alias("coverage"),
    )


def project_inventory(
    inventory_df: DataFrame, horizon: Horizon, base_year: int | None = None
) -> DataFrame:
    """Fill missing horizon months with inventory features from the same month of a base year (``is_projected``).

    The base year defaults to the year before the horizon starts. Months missing from it are not filled.
    """
    month = col("month_start")
    horizon_months = sequence(
        lit(horizon.start.replace(day=1)), lit(horizon.end), expr("interval 1 month")
    )
    is_base_year = year(month) == (base_year or horizon.start.year - 1)
    target_months = F.filter(
        horizon_months,
        lambda target: is_base_year & (F.month(target) == F.month(month)),
    )
    exploded_df = inventory_df.withColumn(
        "_for", explode(array_union(array(month), target_months))
    )
    candidates_df = exploded_df.withColumns(
        {"is_projected": col("_for") != month, "month_start": col("_for")}
    ).drop("_for")
    return get_top_n_per_group(candidates_df, 1, "is_projected", within=["month_start"])


def _project_series(history_pdf: pd.DataFrame, horizon: Horizon) -> pd.DataFrame:
    """Project one series day by day. ``step`` is the offset from the horizon start, so history steps are negative.

    Each day stores a (value, 1) pair per measure, or (0, 0) if the value is missing. Summing the pairs
    gives (sum, count) per calendar month, and dividing by the count gives the mean in the same format.
    """

    def get_month_index(steps: np.ndarray) -> np.ndarray:
        return (np.datetime64(horizon.start) + steps).astype("datetime64[M]").astype(
            int
        ) % 12

    history_values = history_pdf[list(TRAFFIC_MEASURES)].to_numpy(float)
    history_steps = history_pdf["step"].to_numpy()
    history_pairs = np.stack(
        [np.nan_to_num(history_values), ~np.isnan(history_values)], axis=1
    )
    monthly_totals = np.tensordot(
        get_month_index(history_steps) == np.arange(12)[:, None], history_pairs, 1
    )

    # The last year of history is stored at the end of these arrays, so negative steps index it directly.
    steps = np.arange(horizon.n_days)
    max_lag = max(TRAFFIC_LOOKBACKS)
    buffer = np.zeros((len(steps) + max_lag, *monthly_totals.shape[1:]))
    exists = np.arange(len(steps) + max_lag) < len(steps)
    in_lookback = history_steps >= -max_lag
    buffer[history_steps[in_lookback]], exists[history_steps[in_lookback]] = (
        history_pairs[in_lookback],
        True,
    )
    lags = np.select(
        [exists[steps - lag] for lag in TRAFFIC_LOOKBACKS], TRAFFIC_LOOKBACKS
    ).tolist()
    for step, (lag, month) in enumerate(zip(lags, get_month_index(steps).tolist())):
        buffer[step] = (
            buffer[step - lag]
            if lag
            else monthly_totals[month] / np.maximum(monthly_totals[month, 1], 1)
        )
        monthly_totals[month] += buffer[step]

    projected_pdf = pd.DataFrame(
        np.where(buffer[steps, 1], buffer[steps, 0], np.nan), columns=TRAFFIC_MEASURES
    )
    return projected_pdf.assign(
        step=steps, basis=[f"lag_{lag}" if lag else "month_mean" for lag in lags]
    )


def project_traffic(
    traffic_df: DataFrame, horizon: Horizon, keys: Sequence[str] = STORE_REVENUE.keys
) -> DataFrame:
    """Project daily traffic over the horizon for every key with traffic history.

    Each day uses the 365-day lag, falling back to the 364-day lag and then to the running mean of its calendar
    month; ``basis`` records which. Later days depend on earlier projections, so each key is processed sequentially.
    """
    history_df = horizon.history(traffic_df, "traffic_date").select(
        *keys, horizon.step_of("traffic_date"), *TRAFFIC_MEASURES
    )
    projected_df = apply_per_series(
        history_df,
        SeriesSpec(tuple(keys), "step", "sessions"),
        lambda pdf: _project_series(pdf, horizon),
        ", ".join(
            [
                "step int",
                "basis string",
                *(f"{name} double" for name in TRAFFIC_MEASURES),
            ]
        ),
    )
    source = lit("projected").alias("traffic_source")
    return projected_df.select(
        *keys,
        horizon.date_of("step").alias("traffic_date"),
        source,
        "basis",
        *TRAFFIC_MEASURES,
    )
