"""Window expressions over aggregated rows.

A window without partition keys runs in a single task. Use that form only after aggregating the fact
table to a small summary, such as one row per label, bin, month or cohort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, percentile, row_number, when

from tillwise.functions.numeric import ColumnOrName, double, safe_divide


def over_partition(aggregate: Column, *keys: str) -> Column:
    """Evaluate an aggregate over a window partitioned by ``keys``."""
    return aggregate.over(Window.partitionBy(*keys))


def share(value: ColumnOrName, *keys: str) -> Column:
    return safe_divide(value, over_partition(F.sum(value), *keys))


def gap(value: ColumnOrName, *keys: str) -> Column:
    """Return the range (max minus min) of ``value`` within each partition."""
    return over_partition(F.max(value), *keys) - over_partition(F.min(value), *keys)


def value_where(condition: Column, value: ColumnOrName, *keys: str) -> Column:
    """Propagate ``value`` from the single row matching ``condition`` to every row in its partition."""
    return over_partition(F.max(when(condition, double(value))), *keys)


def rank_by(*order_by: ColumnOrName, within: Sequence[str] = ()) -> Column:
    """Return the 1-based row number. ``order_by`` should end with a tie-breaker."""
    return row_number().over(Window.partitionBy(*within).orderBy(*order_by))


def meets_threshold(value: ColumnOrName, threshold: str | float = "median") -> Column:
    """Return whether ``value`` is at least the ``"median"`` or ``"mean"`` of all rows, or a fixed threshold."""
    value = double(value)
    if isinstance(threshold, str):
        return value >= over_partition(
            {"median": percentile(value, 0.5), "mean": avg(value)}[threshold]
        )
    return value >= threshold


def trailing_mean(
    value: ColumnOrName,
    window: WindowSpec,
    window_size: int,
    minimum: int | None = None,
) -> Column:
    """Return the moving average of the current row and the preceding ``window_size - 1`` rows of an ordered window.

    The result is null with fewer than ``minimum`` non-null values. By default the frame must be full.
    """
    frame = window.rowsBetween(1 - window_size, 0)
    return when(
        count(value).over(frame) >= (minimum or window_size), avg(value).over(frame)
    )
