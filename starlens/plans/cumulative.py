"""Cumulative analysis: running totals and expanding means over periods.

Each analysis aggregates lines to one row per period first; the running window
then covers one row per month or year, a set bounded by the calendar span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.operators.measures import int_mean, total
from starlens.operators.time import MONTH, YEAR, running, trend
from starlens.plans.common import Source, star_of


def cumulative_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Monthly revenue, its year-to-date total and the expanding mean of monthly mean prices.

    The running total restarts each January. The moving average never restarts:
    it is the integer mean of the monthly integer mean prices so far.
    """
    fact = star_of(spark, source).fact
    monthly = trend(
        fact, "order_date", MONTH,
        [total("total_sales", "sales_amount"), int_mean("average_price", "price")],
    )
    out = running(
        monthly, "order_date", "total_sales", "running_total_sales",
        reset_by=F.year("order_date"),
    )
    out = running(out, "order_date", "average_price", "moving_average_price", how="int_mean")
    return out.select(
        "order_date", "total_sales", "running_total_sales", "moving_average_price"
    ).orderBy("order_date")


def monthly_sales_moving_average(spark: SparkSession, source: Source) -> DataFrame:
    """Monthly revenue with the integer mean of monthly revenue so far."""
    fact = star_of(spark, source).fact
    monthly = trend(fact, "order_date", MONTH, [total("total_sales", "sales_amount")])
    out = running(monthly, "order_date", "total_sales", "moving_average_sales", how="int_mean")
    return out.orderBy("order_date")


def running_total_sales_by_year(spark: SparkSession, source: Source) -> DataFrame:
    """Yearly revenue with its running total across years."""
    fact = star_of(spark, source).fact
    yearly = trend(fact, "order_date", YEAR, [total("total_sales", "sales_amount")])
    return running(yearly, "order_year", "total_sales", "running_total_sales").orderBy(
        "order_year"
    )
