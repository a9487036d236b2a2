"""Date windows anchored on the data itself.

The anchors are scalar subqueries (``DataFrame.scalar()``), so they stay in
the logical plan: nothing is collected to the driver. Both ends of a window
are plain scalar subqueries, which Spark hands to the Parquet reader as
pushed filters, so row groups and date partitions outside the window are
skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class DateAnchor:
    """The latest value of a date column of a table, as scalar subqueries.

    ``day()`` is that date; ``minus(n)`` is the date ``n`` days before it.
    """

    def __init__(self, table: DataFrame, date_col: str):
        self._dates = table.select(F.col(date_col).alias("_d"))

    def day(self) -> Column:
        return self._dates.agg(F.max("_d")).scalar()

    def minus(self, days: int) -> Column:
        # The not-null filter (which max ignores anyway) keeps the optimizer
        # from merging this subquery with ``day()`` into one struct-valued
        # subquery, whose fields cannot be pushed to the Parquet reader.
        return self._dates.where(F.col("_d").isNotNull()).agg(F.date_sub(F.max("_d"), days)).scalar()


def latest(df: DataFrame, date_col: str) -> Column:
    """The latest non-null value of ``date_col`` over the whole table."""
    return DateAnchor(df, date_col).day()


def trailing_window(df: DataFrame, date_col: str, days: int,
                    anchor: DateAnchor | None = None) -> DataFrame:
    """Rows dated ``anchor - days`` .. ``anchor``, both ends included.

    That is ``days + 1`` dates. Without ``anchor`` the table's own latest
    date is used; rows with a null date are left out.
    """
    anchor = DateAnchor(df, date_col) if anchor is None else anchor
    d = F.col(date_col)
    return df.where((d >= anchor.minus(days)) & (d <= anchor.day()))


def latest_snapshot(df: DataFrame, date_col: str, anchor: DateAnchor | None = None) -> DataFrame:
    """All rows of the single latest date in the table (not per key)."""
    anchor = DateAnchor(df, date_col) if anchor is None else anchor
    return df.where(F.col(date_col) == anchor.day())
