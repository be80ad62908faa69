"""The forecast horizon and its date helpers."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, datediff, explode, lit, sequence


@dataclass(frozen=True)
class Horizon:
    """Forecast date range from ``start`` to ``end`` inclusive. Dates before ``start`` are treated as history."""

    start: dt.date
    end: dt.date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"The horizon ends on {self.end}, before its start on {self.start}."
            )

    @classmethod
    def spanning(cls, template_df: DataFrame, date_col: str) -> Horizon:
        """Create a horizon from the earliest to the latest date in ``template_df``."""
        return cls(*template_df.agg(F.min(date_col), F.max(date_col)).first())

    @property
    def n_days(self) -> int:
        return (self.end - self.start).days + 1

    def step_of(self, date_col: str) -> Column:
        """Return the offset in days from ``start``: 0 on the first horizon day and negative before it."""
        return datediff(date_col, lit(self.start)).alias("step")

    def date_of(self, step_col: str) -> Column:
        return date_add(lit(self.start), step_col)

    def history(self, df: DataFrame, date_col: str) -> DataFrame:
        return df.filter(col(date_col) < self.start)

    def expand(self, df: DataFrame, date_col: str) -> DataFrame:
        """Explode each row into one row per horizon day."""
        return df.withColumn(
            date_col, explode(sequence(lit(self.start), lit(self.end)))
        )


PLANNING_HORIZON = Horizon(dt.date(2023, 1, 1), dt.date(2024, 7, 1))
