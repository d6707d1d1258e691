"""Measures over calendar periods: trends, running totals and period comparisons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.functions.arithmetic import truncating_div
from starlens.functions.calendar import month_label, month_start, order_year
from starlens.operators.measures import Measure, breakdown

YEAR = "year"
YEAR_MONTH = "year_month"
MONTH = "month"
MONTH_LABEL = "month_label"


def period_columns(date: Column, grain: str, name: str = "order_date") -> dict[str, Column]:
    """Grouping columns for a calendar ``grain`` of ``date``.

    year gives ``order_year``; year_month gives ``order_year`` and
    ``order_month``; month gives ``name`` as the first day of the month (a
    date); month_label gives ``name`` as text such as ``2024-Sep``.
    """
    if grain == YEAR:
        return {"order_year": order_year(date)}
    if grain == YEAR_MONTH:
        return {"order_year": order_year(date), "order_month": F.month(date).cast("bigint")}
    if grain == MONTH:
        return {name: month_start(date)}
    if grain == MONTH_LABEL:
        return {name: month_start(date)}
    raise ValueError(f"unknown grain {grain!r}")


def trend(
    df: DataFrame,
    date: str,
    grain: str,
    measures: Sequence[Measure],
    name: str = "order_date",
) -> DataFrame:
    """Measures per calendar period of ``date``; rows without a date are dropped.

    The NULL filter is on the bare column, so it reaches the Parquet scan. A
    text label (month_label) is formatted after grouping on the month start,
    once per month rather than once per row. Periods with no row get no row.
    """
    dated = df.where(F.col(date).isNotNull())
    out = breakdown(dated, period_columns(F.col(date), grain, name), measures)
    if grain == MONTH_LABEL:
        out = out.withColumn(name, month_label(F.col(name)))
    return out


def running(
    df: DataFrame,
    order: str,
    value: str,
    name: str,
    how: str = "sum",
    reset_by: Column | None = None,
) -> DataFrame:
    """Adds a running sum, or running integer mean, of ``value`` ordered by ``order``.

    The frame runs from the first row to the current one. ``reset_by`` (for
    example the year of ``order``) restarts it. A running mean skips NULL values
    and truncates toward zero. Meant for already aggregated periods: without
    ``reset_by`` the window is a single partition holding one row per period.
    """
    w = Window.orderBy(F.col(order))
    if reset_by is not None:
        w = Window.partitionBy(reset_by).orderBy(F.col(order))
    w = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    v = F.col(value)
    if how == "sum":
        expr = F.sum(v).over(w)
    elif how == "int_mean":
        expr = truncating_div(F.sum(v).over(w), F.count(v).over(w))
    else:
        raise ValueError(f"unknown running aggregate {how!r}")
    return df.withColumn(name, expr)


def against_own_history(
    df: DataFrame,
    entity: Sequence[str],
    period: str,
    value: str,
    mean_name: str = "avg_sales",
    previous_name: str = "previous_year_sales",
) -> DataFrame:
    """Adds each entity's mean ``value`` over all its periods and its previous value.

    The mean is an integer mean over every period of the entity (later ones
    included), truncated toward zero. The previous value is that of the latest
    earlier period having a row, so gaps are skipped; NULL for the first. Both
    windows share the partitioning on ``entity``, so Spark shuffles once.
    """
    whole = Window.partitionBy(*entity)
    ordered = Window.partitionBy(*entity).orderBy(F.col(period))
    v = F.col(value)
    return df.withColumns(
        {
            mean_name: truncating_div(F.sum(v).over(whole), F.count(v).over(whole)),
            previous_name: F.lag(v).over(ordered),
        }
    )
