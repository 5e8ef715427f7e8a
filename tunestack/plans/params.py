"""Default parameters of the jobs, derived from the data rather than the clock.

* ``as_of`` defaults to the day after the latest stored sale, so the
  previous-day jobs report on the latest complete day of the warehouse.
* A date range defaults to the whole span of stored sales (or, when only
  ``as_of`` is given, to the day before ``as_of`` and ``as_of``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestack.operators.filters import as_date

ONE_DAY = dt.timedelta(days=1)


def sale_day_span(sales: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    """(earliest, latest) UTC sale day: one small aggregate returning one row."""
    row = sales.agg(F.to_date(F.min("sale_time")).alias("lo"),
                    F.to_date(F.max("sale_time")).alias("hi")).collect()[0]
    return row.lo, row.hi


def resolve_as_of(sales: DataFrame, as_of=None) -> dt.date:
    if as_of is not None:
        return as_date(as_of)
    _, hi = sale_day_span(sales)
    return (hi or dt.date(1970, 1, 1)) + ONE_DAY


def resolve_range(sales: DataFrame, start=None, end=None, as_of=None) -> tuple[dt.date, dt.date]:
    if start is not None and end is not None:
        return as_date(start), as_date(end)
    if as_of is not None:
        day = as_date(as_of)
        return (as_date(start) if start is not None else day - ONE_DAY,
                as_date(end) if end is not None else day)
    lo, hi = sale_day_span(sales)
    lo = lo or dt.date(1970, 1, 1)
    return (as_date(start) if start is not None else lo,
            as_date(end) if end is not None else (hi or lo))
