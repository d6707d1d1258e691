"""Shared plumbing for the named analyses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.operators.measures import Measure, distinct_count, total
from starlens.sources.star import Star, load_star

Source = str | Star


def star_of(spark: SparkSession, source: Source) -> Star:
    """The star for ``source``: a folder of Parquet tables, or a Star as is."""
    return source if isinstance(source, Star) else load_star(spark, source)


def dated(fact: DataFrame) -> DataFrame:
    """Order lines that have an order date; the test reaches the Parquet scan."""
    return fact.where(F.col("order_date").isNotNull())


def period_measures() -> list[Measure]:
    """Revenue, distinct buyers and units, the measures of every sales trend."""
    return [
        total("total_sales", "sales_amount"),
        distinct_count("total_customers", "customer_key"),
        total("total_quantity", "quantity"),
    ]


def desc_then(measure: str, *keys: str) -> list[Column]:
    """Order by ``measure`` descending (NULL last), then ``keys`` ascending."""
    return [F.col(measure).desc_nulls_last()] + [F.col(k).asc_nulls_first() for k in keys]
