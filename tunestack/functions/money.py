"""Money and number formatting expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_cents(c, round: bool = False) -> Column:
    """Dollars (double) to whole cents.

    By default the double product ``x * 100`` is truncated toward zero, so
    19.99 gives 1998; with ``round`` it is rounded half away from zero.
    """
    product = _col(c) * F.lit(100.0)
    if round:
        product = F.round(product, 0)
    return product.try_cast("long")


def dollars(cents) -> Column:
    """Cents (integer) to dollars (double)."""
    return _col(cents).cast("double") / F.lit(100.0)


def format_count(c) -> Column:
    """Integer with comma thousands separators: 1234 -> '1,234'."""
    return F.format_number(_col(c).cast("double"), 0)


def format_dollars(c) -> Column:
    """Shortest decimal that reads back as the same double, at least one
    fractional digit, comma thousands separators: '12,345.6', '100.0'."""
    return F.call_function("format_number", _col(c).cast("double"),
                           F.lit("#,##0.0################"))


def percent_half_up(part, whole) -> Column:
    """100 * part / whole rounded to two places, halves away from zero.

    Computed exactly in integers: round(10000 * p / t) = (20000 * p + t) div (2 t).
    """
    p = _col(part).cast("long")
    t = _col(whole).cast("long")
    num = F.lit(20000) * p + t
    den = F.lit(2) * t
    return ((num - F.pmod(num, den)) / den) / F.lit(100.0)
