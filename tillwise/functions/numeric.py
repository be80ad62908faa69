"""Numeric column helpers. By library convention, empty sums are 0 and undefined values are null."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    create_map,
    floor,
    lit,
    log2,
    rint,
    try_divide,
    try_element_at,
    when,
)
from pyspark.sql.types import DecimalType

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def double(value: ColumnOrName) -> Column:
    return column(value).cast("double")


def or_zero(value: ColumnOrName) -> Column:
    return coalesce(value, lit(0))


def holds(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return coalesce(condition, lit(False))


def total(value: ColumnOrName) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return or_zero(F.sum(value))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null if the denominator is zero."""
    return try_divide(double(numerator), double(denominator))


def money_mean(amount: ColumnOrName) -> Column:
    """Return the mean amount to 14 decimal places, so equal means compare equal regardless of group size."""
    return try_divide(F.sum(amount).cast("decimal(28,4)"), count(amount))


def fraction(condition: Column) -> Column:
    """Return the fraction of rows in a group that satisfy the condition."""
    return safe_divide(count_if(condition), count("*"))


def clamp(
    value: ColumnOrName, low: float | None = None, high: float | None = None
) -> Column:
    """Clamp a value to ``[low, high]``. Unlike ``greatest`` and ``least``, this preserves nulls."""
    value = column(value)
    return (
        when(value < lit(low), lit(low))
        .when(value > lit(high), lit(high))
        .otherwise(value)
    )


def round_off_noise(value: ColumnOrName, decimals: int = 12) -> Column:
    """Round a rate to remove floating-point error before ranking it or comparing it with a threshold."""
    return F.round(value, decimals)


def zero_if_tiny(value: ColumnOrName, tolerance: Column | float = 1e-12) -> Column:
    """Replace values within ``tolerance`` of zero with exactly 0 to remove floating-point error."""
    return when(F.abs(value) <= tolerance, 0.0).otherwise(column(value))


def round_significant_bits(value: ColumnOrName, bits: int = 40) -> Column:
    """Round the mantissa to ``bits`` fractional bits, so mathematically equal results compare equal at any magnitude."""
    resolution = F.pow(2.0, floor(log2(F.abs(value))) - bits)
    return coalesce(rint(column(value) / resolution) * resolution, value)


def bin_label(
    value: ColumnOrName, edges: Sequence[float], labels: Sequence | None = None
) -> Column:
    """Return the label of the right-closed bin ``(edges[i], edges[i + 1]]`` containing the value; null if out of range.

    The labels default to the bins' upper edges.
    """
    value = column(value)
    label_expr = when(value <= edges[0], lit(None))
    for edge, label in zip(
        edges[1:], edges[1:] if labels is None else labels, strict=True
    ):
        label_expr = label_expr.when(value <= edge, lit(label))
    return label_expr


def look_up(key: ColumnOrName, mapping: Mapping, default: object = None) -> Column:
    """Look up ``key`` in a small literal map, falling back to ``default``."""
    map_col = create_map(*[lit(item) for entry in mapping.items() for item in entry])
    return coalesce(try_element_at(map_col, column(key)), lit(default))


def decimal_scale_factor(df: DataFrame, col_name: str) -> int:
    """Return the factor that scales a decimal column to integers, which sum exactly as doubles; 1 for other types."""
    data_type = df.schema[col_name].dataType
    return 10 ** data_type.scale if isinstance(data_type, DecimalType) else 1


def as_doubles(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double for final output."""
    casts = {
        field.name: double(field.name)
        for field in df.schema
        if isinstance(field.dataType, DecimalType)
    }
    return df.withColumns(casts) if casts else df
