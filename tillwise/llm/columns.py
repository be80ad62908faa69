"""Helpers for adding computed columns to a corpus and broadcasting the models that compute them."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode_outer,
    lit,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

Shared = TypeVar("Shared")

SLICE_BYTES = 1 << 21
# Per-row overhead added to the text size, so that a slice of empty texts is also bounded.
ROW_BYTES = 512


def text_or_empty(col_name: str = "text") -> Column:
    return coalesce(col(col_name), lit(""))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it for each element of an array."""
    return transform(array(value), lambda x: func(x))[0]


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing columns of the same name.

    The struct passes through a generator expression, so later field references cannot make Spark re-evaluate it.
    """
    temp_col = f"fields_{uuid.uuid4().hex}"
    struct_df = df.select("*", explode_outer(array(struct)).alias(temp_col))
    return struct_df.withColumns(
        {
            field: col(temp_col)[field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def row_slices(values: pa.Array) -> Iterator[slice]:
    """Split texts or lists into row slices of about ``SLICE_BYTES`` bytes or elements to bound temporary arrays."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    sizes = lengths.fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE_BYTES)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(values)])
    )


def annotate(
    df: DataFrame,
    compute: Callable[[pa.Array], Sequence],
    schema: str,
    source: str = "text",
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to slices of texts. Nulls are passed as empty strings."""
    struct_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(struct_type))

    def annotate_slice(texts: pa.Array) -> pa.Array:
        columns = [
            pa.array(values, field.type)
            for values, field in zip(compute(texts), fields, strict=True)
        ]
        return pa.StructArray.from_arrays(columns, fields=fields)

    @arrow_udf(struct_type)
    def annotate_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [annotate_slice(texts[rows]) for rows in row_slices(texts)]
        )

    return with_fields(df, annotate_batch(text_or_empty(source)))


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Shared], *args
) -> Callable[[], Shared]:
    """Broadcast arguments of bounded size, and return a getter that tasks call to obtain ``factory(*args)``.

    Each Python worker builds the object once and reuses it across tasks, including any internal cache.
    """
    broadcast = spark.sparkContext.broadcast(
        {"recipe": cloudpickle.dumps(partial(factory, *args))}
    )

    def get_or_create() -> Shared:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = cloudpickle.loads(cache["recipe"])()
        return cache["built"]

    return get_or_create


def share(spark: SparkSession, model: Shared) -> Callable[[], Shared]:
    """Broadcast a model of bounded size together with its class, so executors do not need it installed."""
    return cache_per_worker(spark, lambda: model)
