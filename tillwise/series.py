"""Key, date and value column specifications for time series DataFrames."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Window, WindowSpec


@dataclass(frozen=True)
class SeriesSpec:
    """Defines one time series per distinct value of ``keys``, with at most one row per ``date``.

    Series length is therefore bounded by the date range regardless of the fact table's size, which
    makes it safe to apply a window to one series or to fit it within a single task.
    """

    keys: tuple[str, ...]
    date: str
    value: str

    @property
    def columns(self) -> list[str]:
        return [*self.keys, self.date, self.value]

    @property
    def whole(self) -> WindowSpec:
        """Unordered window partitioned by the series keys."""
        return Window.partitionBy(*self.keys)

    @property
    def in_order(self) -> WindowSpec:
        """Window partitioned by the series keys and ordered by date."""
        return self.whole.orderBy(self.date)

    def keyed_by(self, *keys: str) -> SeriesSpec:
        return replace(self, keys=keys)


STORE_REVENUE = SeriesSpec(("store_id",), "sales_date", "revenue")
CATEGORY_RETURN_RATE = SeriesSpec(("category",), "month_start", "return_rate")
