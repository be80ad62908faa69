"""Calendar arithmetic at day and month grain."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, month, sequence, trunc, when, year

from tillwise.functions.numeric import ColumnOrName, column

DAYS_PER_YEAR = 365.25


def month_start(date_col: ColumnOrName) -> Column:
    return trunc(date_col, "month").alias("month_start")


def month_index(date_col: ColumnOrName) -> Column:
    """Return a sequential month index. Subtracting two gives the calendar months between them, ignoring the day."""
    return year(date_col) * 12 + month(date_col)


def date_range(start: ColumnOrName, end: ColumnOrName, unit: str = "day") -> Column:
    """Return an array of days or months from ``start`` to ``end`` inclusive, or null if ``end`` precedes ``start``."""
    return when(
        column(start) <= column(end), sequence(start, end, expr(f"interval 1 {unit}"))
    )
