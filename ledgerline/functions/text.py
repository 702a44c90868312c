"""Text expressions: trailing-space length, bracket quoting, case-blind matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def length_without_trailing_spaces(col) -> Column:
    """Characters of ``col`` after dropping trailing U+0020 spaces."""
    return F.char_length(F.rtrim(_c(col)))


def quote_name(col) -> Column:
    """Wrap in square brackets, doubling any ``]`` inside."""
    return F.concat(F.lit("["), F.replace(_c(col), F.lit("]"), F.lit("]]")), F.lit("]"))


def equals_ignore_case(col, value: str) -> Column:
    """Case-blind equality with a parameter value."""
    return F.lower(_c(col)) == F.lit(value.lower())


def equals_ignore_case_rtrim(col, value) -> Column:
    """Case-blind equality that also ignores trailing spaces on both sides."""
    v = F.lit(value) if isinstance(value, str) else value
    return F.lower(F.rtrim(_c(col))) == F.lower(F.rtrim(v))


def contains_ignore_case(col, part: str) -> Column:
    """``col`` contains ``part`` regardless of case (a ``LIKE '%part%'``)."""
    escaped = part.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_")
    return _c(col).ilike(f"%{escaped}%")


def strict_int(col) -> Column:
    """Trimmed text of an optional sign and digits as bigint, else null."""
    t = F.trim(_c(col))
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))


def iso_date(col) -> Column:
    """Text of the exact form yyyy-mm-dd as a date, else null."""
    c = _c(col)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), c.try_cast("date"))
