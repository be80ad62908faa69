"""SparkSession setup and helpers for concurrency, caching and partitioning."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# The JVM does not JIT-compile methods over 8,000 bytes, which makes a 66-feature projection four times slower.
WIDE_ROW_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}
DEFAULT_SETTINGS = {
    **WIDE_ROW_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Recording a Python call site for every Column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
MAX_CONCURRENT_ACTIONS = 8
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_settings_lock = threading.Lock()
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's defaults. Leave ``master`` unset under spark-submit."""
    builder = SparkSession.builder.appName("tillwise").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run one Spark action per item concurrently, so that small stages share the cluster.

    The actions inherit the caller's job group, tags and scratch scope; the first failure is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            item: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, or a default based on the core count."""
    for config_key in (
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
        SHUFFLE_PARTITIONS,
    ):
        if config_value := spark.conf.get(config_key, None):
            return int(config_value)
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local(spark)
        else max(cores, int(spark.conf.get(SHUFFLE_PARTITIONS)))
    )


@contextmanager
def fallback_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Apply settings not already set on the session, and unset them when the last thread using them exits."""
    with _settings_lock:
        applied_keys = [
            key
            for key in settings
            if _setting_ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in applied_keys:
            spark.conf.set(key, str(settings[key]))
            _setting_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _settings_lock:
            for key in applied_keys:
                _setting_ref_counts[spark, key] -= 1
                if not _setting_ref_counts[spark, key]:
                    del _setting_ref_counts[spark, key]
                    spark.conf.unset(key)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``df`` by ``keys`` into the session's full number of shuffle partitions.

    Adaptive query execution sizes partitions by bytes. Large windows and model fits cost far more CPU
    than their input size suggests, so the partition count is set explicitly to prevent coalescing.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
