"""Time filters on the sale facts.

Both filters bound ``sale_time`` with literal UTC timestamps, which Parquet
row-group statistics use for skipping; when the frame carries the stored
``sale_date`` partition column they bound it too, so whole days are pruned.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def utc_midnight(day: dt.date) -> Column:
    """Timestamp literal for 00:00:00 UTC of ``day``, independent of time zones."""
    return F.lit(f"{day.isoformat()}T00:00:00Z").cast("timestamp")


def _day_bounds(df: DataFrame, lo: dt.date, hi: dt.date) -> Column:
    if "sale_date" in df.columns:
        return F.col("sale_date").between(F.lit(lo), F.lit(hi))
    return F.lit(True)


def previous_day_filter(sales: DataFrame, as_of) -> DataFrame:
    """Sales on the UTC day before ``as_of``: [as_of - 1 day, as_of)."""
    day = as_date(as_of)
    start = day - dt.timedelta(days=1)
    return sales.where(
        _day_bounds(sales, start, start)
        & (F.col("sale_time") >= utc_midnight(start))
        & (F.col("sale_time") < utc_midnight(day)))


def days_filter(sales: DataFrame, first_day, last_day) -> DataFrame:
    """Sales of the UTC days ``first_day`` .. ``last_day`` (inclusive)."""
    first, last = as_date(first_day), as_date(last_day)
    return sales.where(
        _day_bounds(sales, first, last)
        & (F.col("sale_time") >= utc_midnight(first))
        & (F.col("sale_time") < utc_midnight(last + dt.timedelta(days=1))))


def date_range_filter(sales: DataFrame, start, end) -> DataFrame:
    """Sales from ``start`` 00:00 to ``end`` + 1 day 00:00 UTC, both bounds included."""
    lo, hi = as_date(start), as_date(end) + dt.timedelta(days=1)
    return sales.where(
        _day_bounds(sales, lo, hi)
        & (F.col("sale_time") >= utc_midnight(lo))
        & (F.col("sale_time") <= utc_midnight(hi)))


def present_values(df: DataFrame, col: str) -> Column:
    """A literal predicate on ``col`` keeping only the values present in ``df``.

    Meant for a date or hour column that partitions a stored table which ``df`` (a
    batch) is about to be compared with.  The values are a short list, and a literal
    filter on them lets the scan list and read only those partitions.
    """
    values = [r[0] for r in df.select(col).distinct().collect()]
    return F.col(col).isin(values) if values else F.lit(False)
