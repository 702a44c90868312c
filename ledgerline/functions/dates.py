"""Date expressions written so that filters reach the Parquet scan."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value) -> dt.date:
    """A date from a date, a datetime or ISO text (yyyy-mm-dd)."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def in_year(col: Column | str, year: int) -> Column:
    """``col`` falls in calendar ``year``, as a half-open range.

    ``year(col) = y`` hides the column inside a function and cannot be pushed
    to the scan; a range on the raw column can.
    """
    c = F.col(col) if isinstance(col, str) else col
    return (c >= F.lit(dt.date(year, 1, 1))) & (c < F.lit(dt.date(year + 1, 1, 1)))


def month_start(col: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(F.to_date(c), "month")


def days_from(start: Column | str, end: Column | str) -> Column:
    """Calendar days from the date of ``start`` to the date of ``end``.

    Counts midnights crossed: 23:59 to 00:01 the next day is one day.
    """
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.datediff(F.to_date(e), F.to_date(s))


def round_half_away(col: Column, scale: int = 2) -> Column:
    """Round half away from zero (``round``, not banker's ``bround``)."""
    return F.round(col, scale)
