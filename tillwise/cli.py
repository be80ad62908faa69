"""The command line: ``python -m tillwise <command>``, or this file under spark-submit."""

from __future__ import annotations

import argparse
import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace

from pyspark.sql import SparkSession

from tillwise.forecasting.boosting import FINE_TREES, TreeSettings
from tillwise.forecasting.covariates import MATRIX_FEATURES
from tillwise.forecasting.horizon import PLANNING_HORIZON, Horizon
from tillwise.forecasting.model import ModelSettings, TargetMode
from tillwise.jobs import forecasting
from tillwise.jobs.reports import REPORTS
from tillwise.plans import all_queries
from tillwise.session import build_session
from tillwise.sources import schemas, single_shop, staging
from tillwise.sources.catalog import Catalog
from tillwise.sources.csv_files import read_csv
from tillwise.sources.storage import Report, new_version, write_report
from tillwise.streaming import live
from tillwise.streaming.cohort_merge import CohortStore

Command = Callable[[SparkSession, argparse.Namespace], Report]

_FEED_JOBS = {
    job.__name__: job
    for job in (live.customer_activity, live.product_rating_watch, live.delivery_state)
}


def load(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Stage a CSV delivery as Parquet tables, continuing a stopped load."""
    staged = Catalog(spark, args.tables)
    if args.single_shop:
        outcomes = single_shop.import_export(
            args.raw, staged, args.refresh, args.decode
        )
    else:
        outcomes = staging.load_catalog(
            args.raw, staged, args.only, args.refresh, args.decode
        )
    return {"staged": spark.createDataFrame(outcomes)}


def report(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Write all tables of a standing report."""
    return REPORTS[args.name](Catalog(spark, args.tables), args.out)


def query(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Write the result of one ready-made query."""
    with new_version(spark, args.out) as folder:
        return write_report(
            folder, {args.name: all_queries()[args.name](spark, args.tables)}
        )


def _holiday(text: str) -> tuple[str, list[str]]:
    name, _, dates = text.partition("=")
    for date in dates.split(","):
        dt.date.fromisoformat(f"2000-{date}" if date.count("-") == 1 else date)
    return name, dates.split(",")


def _model_settings(args: argparse.Namespace, base: ModelSettings) -> ModelSettings:
    mode = TargetMode(args.mode)
    return replace(
        base,
        mode=mode,
        use_seasonal_features=mode == TargetMode.LEVEL,
        recency_decay=args.recency_decay,
        trees=TreeSettings(
            **{name: getattr(args, name) for name in asdict(base.trees)}
        ),
        seasonal=replace(
            base.seasonal, holidays=dict(args.holiday or base.seasonal.holidays)
        ),
    )


def train(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Train, validate and save the revenue and cost models."""
    settings = _model_settings(args, forecasting.REVENUE_AND_COST_MODEL)
    return forecasting.train(
        Catalog(spark, args.tables), args.bundle, settings, not args.no_walk_forward
    )


def stopping_curve(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Train the revenue model in small steps, show its error after every tree and save the best."""
    settings = _model_settings(args, forecasting.CURVE_MODEL)
    return forecasting.stopping_curve(
        Catalog(spark, args.tables), args.bundle, settings
    )


def drift(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Test the model's inputs for drift after a cut-off."""
    shop = Catalog(spark, args.tables)
    return forecasting.drift_report(
        shop, args.out, args.features, args.cutoff, args.rows, args.alpha
    )


def validate(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Score the revenue model on expanding time folds without saving it."""
    return forecasting.validate(
        Catalog(spark, args.tables), args.out, _model_settings(args, ModelSettings())
    )


def backtest(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Forecast a past period from the data before it and score the result."""
    period = Horizon(args.start, args.end)
    settings = _model_settings(args, ModelSettings())
    return forecasting.backtest(Catalog(spark, args.tables), args.out, period, settings)


def forecast(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Forecast revenue and cost from a saved model and write the forecast file."""
    horizon = Horizon(args.start, args.end)
    if args.template:
        horizon = Horizon.spanning(
            read_csv(spark, args.template, {"Date": "date"}), "Date"
        )
    plan = replace(
        forecasting.BUSINESS_PLAN if args.business_plan else forecasting.ForecastPlan(),
        horizon=horizon,
        tree_weight=args.tree_weight,
        repeat_campaigns=not args.planned_campaigns,
    )
    return forecasting.forecast(
        Catalog(spark, args.tables), args.bundle, args.out, plan
    )


def explain(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Attribute a saved model's predictions to its features."""
    return forecasting.explain(
        Catalog(spark, args.tables), args.bundle, args.out, args.sample
    )


def stream(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Bring a live table up to date with the files in a feed folder."""
    feed = live.Feed(args.feed, args.files_per_batch, args.interval)
    if args.name in _FEED_JOBS:
        return {args.name: _FEED_JOBS[args.name](spark, feed, args.state).result()}
    if args.tables is None:
        raise SystemExit(f"{args.name} needs --tables for its orders and products")
    return {
        args.name: live.daily_revenue(
            Catalog(spark, args.tables), feed, args.state
        ).result()
    }


def merge_cohorts(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Merge one numbered load of orders into stored cohort retention."""
    store = CohortStore(spark, args.state)
    store.merge(
        args.load_no,
        spark.read.schema(schemas.TABLES[schemas.ORDERS].ddl).parquet(args.orders),
    )
    return {"cells": store.cells([args.load_no])}


_PATHS = {
    "raw": "folder of the CSV delivery",
    "tables": "folder of the Parquet catalog",
    "bundle": "folder of the saved model",
    "out": "folder in which each run writes a new version of its results",
    "feed": "folder into which Parquet files arrive",
    "state": "folder of the job's state; reuse it to continue",
    "orders": "Parquet file or folder with the load's orders",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillwise", description="Retail analytics and forecasting on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master URL; leave it out under spark-submit"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=10,
        metavar="ROWS",
        help="rows to print of each result",
    )
    parser.add_argument("--log-level", help="Spark's log level, such as ERROR")
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command, *paths: str) -> argparse.ArgumentParser:
        options = commands.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        options.set_defaults(command=command)
        for path in paths:
            options.add_argument(f"--{path}", required=True, help=_PATHS[path])
        return options

    options = add(load, "raw", "tables")
    options.add_argument(
        "--only",
        nargs="+",
        choices=schemas.ALL_TABLES,
        default=schemas.TABLES,
        metavar="TABLE",
    )
    options.add_argument(
        "--refresh", action="store_true", help="stage even the tables that are readable"
    )
    options.add_argument(
        "--decode",
        action="store_true",
        help="read every byte of a table before reusing it",
    )
    options.add_argument(
        "--single-shop",
        action="store_true",
        help="the delivery is a single web shop's export",
    )

    add(report, "tables", "out").add_argument("name", choices=REPORTS)
    add(query, "tables", "out").add_argument("name", choices=sorted(all_queries()))

    training = add(train, "tables", "bundle")
    backtesting = add(backtest, "tables", "out")
    training.add_argument(
        "--no-walk-forward", action="store_true", help="skip the five validation fits"
    )
    for bound in ("--start", "--end"):
        backtesting.add_argument(bound, type=dt.date.fromisoformat, required=True)
    fitting = dict.fromkeys(
        [training, backtesting, add(validate, "tables", "out")], TreeSettings()
    )
    for options, trees in (
        fitting | {add(stopping_curve, "tables", "bundle"): FINE_TREES}
    ).items():
        options.add_argument(
            "--mode",
            choices=[mode.value for mode in TargetMode],
            default=TargetMode.LEVEL,
        )
        for name, default in asdict(trees).items():
            options.add_argument(
                f"--{name.replace('_', '-')}",
                type=type(default),
                default=default,
                help="%(default)s",
            )
        options.add_argument(
            "--holiday",
            type=_holiday,
            action="append",
            metavar="NAME=DATE,...",
            help="in place of the four fixed holidays: MM-DD, or YYYY-MM-DD for a movable feast; may be repeated",
        )
        options.add_argument(
            "--recency-decay",
            type=float,
            default=0.0,
            help="log growth of a row's weight per year",
        )

    options = add(drift, "tables", "out")
    options.add_argument(
        "--features",
        nargs="+",
        choices=MATRIX_FEATURES,
        default=MATRIX_FEATURES,
        metavar="NAME",
    )
    options.add_argument(
        "--cutoff", type=dt.date.fromisoformat, default=forecasting.DRIFT_CUTOFF
    )
    options.add_argument(
        "--rows", type=int, default=365, help="days compared on either side"
    )
    options.add_argument("--alpha", type=float, default=0.05, help="significance level")

    options = add(forecast, "tables", "bundle", "out")
    options.add_argument(
        "--start", type=dt.date.fromisoformat, default=PLANNING_HORIZON.start
    )
    options.add_argument(
        "--end", type=dt.date.fromisoformat, default=PLANNING_HORIZON.end
    )
    options.add_argument(
        "--template", help="CSV file whose Date column gives the horizon instead"
    )
    options.add_argument(
        "--business-plan",
        action="store_true",
        help="apply the planned ramp and cost ratios",
    )
    options.add_argument(
        "--planned-campaigns", action="store_true", help="do not repeat past campaigns"
    )
    options.add_argument(
        "--tree-weight",
        type=float,
        default=1.0,
        help="under 1, blend the seasonal model in",
    )

    add(explain, "tables", "bundle", "out").add_argument(
        "--sample", type=int, help="days per store; all by default"
    )

    options = add(stream, "feed", "state")
    options.add_argument("name", choices=[live.daily_revenue.__name__, *_FEED_JOBS])
    options.add_argument("--tables", help=_PATHS["tables"])
    options.add_argument(
        "--files-per-batch", type=int, default=live.Feed.files_per_batch
    )
    options.add_argument(
        "--interval", help="keep running and look this often, such as '1 minute'"
    )

    add(merge_cohorts, "orders", "state").add_argument(
        "--load-no", type=int, required=True
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    if args.log_level:
        spark.sparkContext.setLogLevel(args.log_level)
    results = args.command(spark, args)
    if args.show:
        for name, result in results.items():
            print(name)
            result.show(args.show)


if __name__ == "__main__":
    main()
