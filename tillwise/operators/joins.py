"""Join helpers that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
)

HOT_KEY_SHARE = 0.002
HOT_KEY_SAMPLE = 0.05
MIN_SALTS = 64
MAX_BROADCAST_KEYS = 1_000_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_scalars(df: DataFrame, *summaries: DataFrame) -> DataFrame:
    """Append the columns of single-row summaries to every row, using scalar subqueries instead of a join.

    An empty summary yields nulls.
    """
    subqueries = {
        f"_summary_{i}": summary.select(struct("*")).scalar()
        for i, summary in enumerate(summaries)
    }
    return df.withColumns(subqueries).select(
        *df.columns, *[f"{name}.*" for name in subqueries]
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the optimizer's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return estimated_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def filter_by_keys(df: DataFrame, keys: DataFrame, n_keys: int) -> DataFrame:
    """Semi-join ``df`` to ``keys``, broadcasting them if their count ``n_keys`` is at most ``MAX_BROADCAST_KEYS``."""
    return df.join(
        broadcast(keys) if n_keys <= MAX_BROADCAST_KEYS else keys,
        keys.columns,
        "left_semi",
    )


def join_dimensions(
    facts: DataFrame, how: str = "inner", **dimensions: DataFrame
) -> DataFrame:
    """Inner- or left-join facts to dimensions, each passed as a keyword naming its unique join key.

    A dimension is broadcast only if its estimated size fits the threshold. Otherwise the join
    shuffles, and hot keys are salted across many tasks. Adaptive query execution cannot handle this
    skew: it does not split a skewed partition whose other side comes directly from a deduplication.
    """
    shuffle_keys = [
        key for key, dimension in dimensions.items() if not fits_broadcast(dimension)
    ]
    hot_keys = _find_hot_keys(facts, shuffle_keys) if shuffle_keys else {}
    for key, dimension in dimensions.items():
        if key in hot_keys:
            facts = _salted_join(facts, dimension, key, hot_keys[key], how)
        else:
            facts = facts.join(broadcast(dimension), key, how)
    return facts


def _find_hot_keys(facts: DataFrame, keys: list[str]) -> dict[str, list]:
    """Find up to ``1 / HOT_KEY_SHARE`` frequent values per column. They affect partitioning, not results."""
    freq_items = (
        facts.select(*keys)
        .sample(HOT_KEY_SAMPLE, seed=0)
        .stat.freqItems(keys, HOT_KEY_SHARE)
        .first()
    )
    return {
        key: [value for value in values if value is not None]
        for key, values in zip(keys, freq_items)
    }


def _salted_join(
    facts: DataFrame, dimension: DataFrame, key: str, hot_values: list, how: str
) -> DataFrame:
    n_salts = max(MIN_SALTS, facts.sparkSession.sparkContext.defaultParallelism)
    is_hot = col(key).isNull() | col(key).isin(hot_values)
    # Hashing the input partition ID also spreads duplicate rows, and is stable across task retries.
    salt = pmod(F.hash(spark_partition_id(), struct("*")), n_salts)
    salted_facts = facts.withColumn("_salt", when(is_hot, salt).otherwise(0))
    max_salt = when(is_hot, n_salts - 1).otherwise(0)
    salted_dimension = dimension.withColumn(
        "_salt", explode(sequence(lit(0), max_salt))
    )
    return salted_facts.join(salted_dimension, [key, "_salt"], how).drop("_salt")
