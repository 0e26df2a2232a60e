"""Monthly tables without gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def month_of(column: str) -> Column:
    """The first day of a date's or timestamp's month."""
    return F.trunc(F.to_date(column), "month")


def every_month(monthly: DataFrame) -> DataFrame:
    """``monthly``, one row per ``month``, with all months from its first to its last; new rows hold zeros."""
    span = monthly.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first IS NOT NULL")
    months = span.select(F.explode(F.expr("sequence(first, last, INTERVAL 1 MONTH)")).alias("month"))
    return months.join(monthly, "month", "left").fillna(0)
