"""Exploring dimensions and dates: distinct members and date extents."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.functions.calendar import as_of_date, calendar_months, calendar_years


def dimension_members(
    df: DataFrame, cols: Sequence[str], ordered: bool = False
) -> DataFrame:
    """Distinct values (or value tuples) of ``cols``; NULL is a value of its own.

    Text is compared exactly. With ``ordered`` the rows are sorted by the
    columns ascending, NULLs first.
    """
    out = df.select(*cols).distinct()
    if ordered:
        out = out.orderBy(*[F.col(c).asc_nulls_first() for c in cols])
    return out


def date_extent(
    df: DataFrame,
    col: str,
    first_name: str = "first_date",
    last_name: str = "last_date",
    span: bool = False,
    as_of: str | dt.date | Column | None = None,
    age: bool = False,
) -> DataFrame:
    """Earliest and latest non-NULL value of date column ``col`` (one row).

    With ``span`` it adds ``span_years`` and ``span_months``, the calendar-year
    and month boundaries between them. With ``age`` it adds the calendar-year
    age of both ends on ``as_of`` as ``<first_name>_age`` and ``<last_name>_age``.
    """
    out = df.agg(F.min(col).alias(first_name), F.max(col).alias(last_name))
    if span:
        out = out.select(
            "*",
            calendar_years(F.col(first_name), F.col(last_name)).alias("span_years"),
            calendar_months(F.col(first_name), F.col(last_name)).alias("span_months"),
        )
    if age:
        ref = as_of_date(as_of)
        out = out.select(
            "*",
            calendar_years(F.col(first_name), ref).alias(f"{first_name}_age"),
            calendar_years(F.col(last_name), ref).alias(f"{last_name}_age"),
        )
    return out
