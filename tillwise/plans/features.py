"""Queries for the forecast inputs: features, splits and projected covariates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwise.forecasting import covariates, drift, features, projections, splits
from tillwise.forecasting.covariates import Covariates
from tillwise.forecasting.horizon import PLANNING_HORIZON
from tillwise.functions.numeric import as_doubles, round_significant_bits
from tillwise.jobs.forecasting import DRIFT_CUTOFF, drift_report
from tillwise.operators.inventory import INVENTORY_FEATURES, aggregate_monthly_inventory
from tillwise.operators.joins import with_scalars
from tillwise.operators.reshape import get_latest_rows
from tillwise.operators.traffic import aggregate_daily_traffic
from tillwise.series import STORE_REVENUE
from tillwise.session import repartition_by_keys
from tillwise.sources.catalog import Catalog
from tillwise.sources.storage import create_scratch_folder


def _load_revenue_series(spark: SparkSession, tables: str) -> DataFrame:
    return repartition_by_keys(
        Catalog(spark, tables).revenue_series.select(*STORE_REVENUE.columns), "store_id"
    )


def calendar_features(spark: SparkSession, tables: str) -> DataFrame:
    """Build calendar, cyclical and retail-season features per store and day."""
    return features.calendar_features(
        Catalog(spark, tables).ledger.select("store_id", "sales_date")
    )


def lag_rolling_features(spark: SparkSession, tables: str) -> DataFrame:
    """Build lag, rolling and log revenue features per store and day."""
    lagged_df = features.lag_features(_load_revenue_series(spark, tables))
    return as_doubles(features.log_features(features.rolling_features(lagged_df)))


def smoothed_level_features(spark: SparkSession, tables: str) -> DataFrame:
    """Build exponentially smoothed, year-over-year and level features per store and day."""
    smoothed_df = features.ewm_features(
        features.level_features(_load_revenue_series(spark, tables))
    )
    yoy_df = features.yoy_features(
        features.rolling_features(smoothed_df, windows=features.YOY_WINDOWS)
    )
    feature_cols = [
        *features.EWM_FEATURES,
        *features.YOY_FEATURES,
        *features.LEVEL_FEATURES,
    ]
    return as_doubles(yoy_df.select(*STORE_REVENUE.columns, *feature_cols))


def covariate_features(spark: SparkSession, tables: str) -> DataFrame:
    """Build traffic, promotion and inventory features per store and day."""
    catalog = Catalog(spark, tables)
    return Covariates.from_catalog(catalog).attach(
        catalog.ledger.select("store_id", "sales_date")
    )


def training_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Build one row per store and day with revenue, cost and all 61 features that need no fitted model."""
    catalog = Catalog(spark, tables)
    return as_doubles(
        covariates.feature_matrix(
            catalog.revenue_series, Covariates.from_catalog(catalog)
        )
    )


def time_series_splits(spark: SparkSession, tables: str) -> DataFrame:
    """Assign a validation fold, early-stopping flag and recency weight to each store's training days."""
    return splits.time_series_splits(Catalog(spark, tables).revenue_series)


def training_sample(spark: SparkSession, tables: str) -> DataFrame:
    """Return a deterministic uniform sample of at most 500 training days per store."""
    daily_df = splits.with_positions(Catalog(spark, tables).revenue_series)
    candidates_df = daily_df.select(
        "store_id",
        "sales_date",
        splits.position_after_warm_up().alias("position_no"),
        "revenue",
    )
    return as_doubles(splits.sample_rows(candidates_df.filter("position_no > 0")))


def feature_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Detect distribution drift in each store's lag and rolling features from 2022 onward."""
    features_df = features.rolling_features(
        features.lag_features(_load_revenue_series(spark, tables))
    )
    # Input order affects the low-order bits of a standard deviation; round so windows with the same values tie.
    rounded_df = features_df.withColumns(
        {
            f"roll_std_{size}": round_significant_bits(f"roll_std_{size}")
            for size in features.WINDOWS
        }
    )
    return drift.feature_drift(
        rounded_df, [*features.LAG_FEATURES, *features.ROLLING_FEATURES], DRIFT_CUTOFF
    )


def model_drift_report(spark: SparkSession, tables: str) -> DataFrame:
    """Count the stores with distribution drift from 2022 onward for each of the 61 model features."""
    return drift_report(Catalog(spark, tables), create_scratch_folder(spark, "drift"))[
        "features"
    ]


def project_promotions(spark: SparkSession, tables: str) -> DataFrame:
    """List the actual and projected campaigns that overlap the planning horizon, with their overall coverage."""
    campaigns_df = projections.project_promotions(
        Catalog(spark, tables).promotions, PLANNING_HORIZON
    )
    overlap_df = campaigns_df.select(
        "promo_id",
        "is_projected",
        "start_date",
        "end_date",
        "discount_value",
        "stackable_flag",
        projections.days_in_horizon(PLANNING_HORIZON).alias("n_horizon_days"),
    )
    coverage_df = projections.promo_coverage(campaigns_df, PLANNING_HORIZON).select(
        "coverage"
    )
    return with_scalars(overlap_df.filter(col("n_horizon_days") > 0), coverage_df)


def project_traffic(spark: SparkSession, tables: str) -> DataFrame:
    """Project each store's daily web traffic over the planning horizon from prior-year values."""
    return projections.project_traffic(
        aggregate_daily_traffic(Catalog(spark, tables).traffic), PLANNING_HORIZON
    )


def project_inventory(spark: SparkSession, tables: str) -> DataFrame:
    """Extend the monthly inventory features over the planning horizon by repeating the last year."""
    monthly_df = projections.project_inventory(
        aggregate_monthly_inventory(Catalog(spark, tables).inventory), PLANNING_HORIZON
    )
    return monthly_df.select("month_start", "is_projected", *INVENTORY_FEATURES)


def future_covariates(spark: SparkSession, tables: str) -> DataFrame:
    """Build traffic, promotion and inventory features per store and day of the planning horizon."""
    catalog = Catalog(spark, tables)
    observed_covariates = Covariates.from_catalog(catalog)
    daily_df = PLANNING_HORIZON.history(catalog.revenue_series, "sales_date")
    history_df = observed_covariates.attach(
        get_latest_rows(daily_df, STORE_REVENUE, covariates.RECENT_ROWS)
    )
    future_df = covariates.future_covariates(
        history_df, observed_covariates.projected(PLANNING_HORIZON), PLANNING_HORIZON
    )
    return future_df.withColumnRenamed("sales_date", "forecast_date")
