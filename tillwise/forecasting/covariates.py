"""Exogenous features from web traffic, promotions and inventory."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    broadcast,
    coalesce,
    col,
    lag,
    trunc,
)

from tillwise.forecasting import features, projections
from tillwise.forecasting.horizon import Horizon
from tillwise.functions.numeric import double
from tillwise.functions.windows import trailing_mean
from tillwise.operators.inventory import INVENTORY_FEATURES, aggregate_monthly_inventory
from tillwise.operators.joins import union_by_name
from tillwise.operators.promotions import PROMO_FEATURES, with_promo_calendar
from tillwise.operators.reshape import get_latest_rows
from tillwise.operators.traffic import aggregate_daily_traffic
from tillwise.series import STORE_REVENUE, SeriesSpec
from tillwise.session import repartition_by_keys
from tillwise.sources.catalog import Catalog

TRAFFIC_VOLUME_FEATURES = ("session_lag_1", "visitors_lag_1")
TRAFFIC_FEATURES = (*TRAFFIC_VOLUME_FEATURES, "bounce_rate_7d")
COVARIATE_FEATURES = (*TRAFFIC_FEATURES, *PROMO_FEATURES, *INVENTORY_FEATURES)
BASE_FEATURES = (
    *features.CALENDAR_FEATURES,
    *features.HISTORY_FEATURES,
    *features.LEVEL_FEATURES,
)
MATRIX_FEATURES = (*BASE_FEATURES, *COVARIATE_FEATURES)
RECENT_ROWS = 30


def with_traffic_features(
    df: DataFrame, traffic_df: DataFrame, series: SeriesSpec = STORE_REVENUE
) -> DataFrame:
    """Add traffic volumes lagged by one row and a trailing seven-day bounce rate; null on days without traffic."""
    window = series.in_order
    features_df = repartition_by_keys(
        traffic_df.withColumnRenamed("traffic_date", series.date), *series.keys
    ).select(
        *series.keys,
        series.date,
        lag(double("sessions")).over(window).alias("session_lag_1"),
        lag(double("unique_visitors")).over(window).alias("visitors_lag_1"),
        trailing_mean("bounce_rate", window, 7).alias("bounce_rate_7d"),
    )
    return df.join(features_df, [*series.keys, series.date], "left")


def with_inventory_features(
    df: DataFrame, inventory_df: DataFrame, date_col: str, lag_months: int = 0
) -> DataFrame:
    """Join monthly inventory features on each row's month, optionally lagged by ``lag_months``."""
    feature_cols = [double(name).alias(name) for name in INVENTORY_FEATURES]
    # Safe to broadcast: one row per calendar month, regardless of the number of products.
    lookup_df = broadcast(
        inventory_df.select(
            add_months("month_start", lag_months).alias("_month"), *feature_cols
        )
    )
    return df.join(lookup_df, trunc(date_col, "month") == col("_month"), "left").drop(
        "_month"
    )


@dataclass(frozen=True)
class Covariates:
    """Optional exogenous inputs to a forecast.

    ``traffic`` has one row per series key and day, and ``inventory`` one per month. Inventory
    snapshots are taken at month end; set ``inventory_lag_months`` to 1 to use only completed months.
    """

    traffic: DataFrame | None = None
    promotions: DataFrame | None = None
    inventory: DataFrame | None = None
    inventory_lag_months: int = 0

    @classmethod
    def from_catalog(cls, catalog: Catalog) -> Covariates:
        return cls(
            aggregate_daily_traffic(catalog.traffic),
            catalog.promotions,
            aggregate_monthly_inventory(catalog.inventory),
        )

    def attach(self, df: DataFrame, series: SeriesSpec = STORE_REVENUE) -> DataFrame:
        """Add the features of every available covariate to ``df``."""
        if self.traffic is not None:
            df = with_traffic_features(df, self.traffic, series)
        if self.promotions is not None:
            df = with_promo_calendar(df, self.promotions, series.date)
        if self.inventory is not None:
            df = with_inventory_features(
                df, self.inventory, series.date, self.inventory_lag_months
            )
        return df

    def known_before(self, horizon: Horizon) -> Covariates:
        """Filter traffic and inventory to dates before the horizon. Promotions are planned ahead, so all are kept."""
        date_cols = {"traffic": "traffic_date", "inventory": "month_start"}
        observed_dfs = {
            name: getattr(self, name)
            for name in date_cols
            if getattr(self, name) is not None
        }
        return replace(
            self,
            **{
                name: horizon.history(df, date_cols[name])
                for name, df in observed_dfs.items()
            },
        )

    def of_series(
        self, keys_df: DataFrame, series: SeriesSpec = STORE_REVENUE
    ) -> Covariates:
        """Filter traffic to the series in ``keys_df``. Promotions and inventory are shared by all series."""
        if self.traffic is None:
            return self
        return replace(
            self, traffic=self.traffic.join(keys_df, list(series.keys), "left_semi")
        )

    def projected(
        self,
        horizon: Horizon,
        series: SeriesSpec = STORE_REVENUE,
        repeat_campaigns: bool = True,
    ) -> Covariates:
        """Project the covariates over the horizon. Disable ``repeat_campaigns`` if promotions are already planned."""
        updates = {}
        if self.traffic is not None:
            future_df = projections.project_traffic(self.traffic, horizon, series.keys)
            updates["traffic"] = union_by_name(
                [horizon.history(self.traffic, "traffic_date"), future_df]
            )
        if self.promotions is not None and repeat_campaigns:
            updates["promotions"] = projections.project_promotions(
                self.promotions, horizon
            )
        if self.inventory is not None:
            updates["inventory"] = projections.project_inventory(
                self.inventory, horizon
            )
        return replace(self, **updates)


def feature_matrix(
    df: DataFrame, covariates: Covariates, series: SeriesSpec = STORE_REVENUE
) -> DataFrame:
    """Add calendar, history, level and covariate features to every row (61 features with all covariates).

    Covariates are joined first, while rows are narrow, to avoid shuffling the wide rows.
    """
    joined_df = repartition_by_keys(covariates.attach(df, series), *series.keys)
    features_df = features.history_features(
        features.level_features(joined_df, series), series
    )
    covariate_cols = [name for name in COVARIATE_FEATURES if name in joined_df.columns]
    return features.calendar_features(features_df, series.date).select(
        *df.columns, *BASE_FEATURES, *covariate_cols
    )


def future_covariates(
    history_df: DataFrame,
    projected: Covariates,
    horizon: Horizon,
    series: SeriesSpec = STORE_REVENUE,
    recent_rows: int = RECENT_ROWS,
) -> DataFrame:
    """Build covariate features for every series in ``history_df`` on every horizon day.

    ``history_df`` must contain the same features. Missing projected values are imputed with the
    feature's mean over the series' last ``recent_rows`` history rows.
    """
    impute_cols = [
        name
        for name in (*TRAFFIC_FEATURES, *INVENTORY_FEATURES)
        if name in history_df.columns
    ]
    recent_df = get_latest_rows(
        history_df.select(*series.keys, series.date, *impute_cols), series, recent_rows
    )
    means_df = recent_df.groupBy(*series.keys).agg(
        array(*[avg(name) for name in impute_cols]).alias("_recent")
    )
    # Repartition before exploding, to shuffle one small row per series instead of one per horizon day.
    future_df = projected.attach(
        horizon.expand(repartition_by_keys(means_df, *series.keys), series.date), series
    )
    imputed = {
        name: coalesce(name, col("_recent")[i])
        for i, name in enumerate(impute_cols)
        if name in future_df.columns
    }
    return future_df.withColumns(imputed).drop("_recent")
