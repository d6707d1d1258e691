"""Calendar arithmetic that counts boundaries, as the sales reports define it.

A difference in years or months counts the calendar boundaries crossed, not
completed units: 31 January to 1 February is one month, and an age ignores
whether the birthday has passed. Spark's ``months_between`` (fractional) and
``timestampdiff`` (completed units) answer a different question, so the
arithmetic is written out on ``year`` and ``month``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

def as_of_date(as_of: str | dt.date | Column | None = None) -> Column:
    """A date Column for a reference date; ``None`` or "today" is the current date."""
    if isinstance(as_of, Column):
        return as_of.cast("date")
    if as_of is None or (isinstance(as_of, str) and as_of.lower() == "today"):
        return F.current_date()
    if isinstance(as_of, dt.datetime):
        as_of = as_of.date()
    if isinstance(as_of, dt.date):
        return F.lit(as_of)
    return F.lit(dt.date.fromisoformat(as_of))


def calendar_years(start: Column, end: Column) -> Column:
    """Number of calendar-year boundaries from ``start`` to ``end`` (bigint)."""
    return (F.year(end) - F.year(start)).cast("bigint")


def calendar_months(start: Column, end: Column) -> Column:
    """Number of month boundaries from ``start`` to ``end`` (bigint)."""
    return (
        F.lit(12) * (F.year(end) - F.year(start)) + F.month(end) - F.month(start)
    ).cast("bigint")


def month_start(d: Column) -> Column:
    """First day of the month of ``d``, still a date (``date_trunc`` would give a timestamp)."""
    return F.trunc(d, "month")


def month_label(d: Column) -> Column:
    """Text label such as ``2024-Sep``: year, hyphen, English month abbreviation."""
    return F.date_format(d, "yyyy-MMM")


def order_year(d: Column) -> Column:
    """Calendar year of ``d`` as bigint."""
    return F.year(d).cast("bigint")
