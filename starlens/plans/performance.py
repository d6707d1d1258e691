"""Performance: each entity's yearly revenue against its own history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlens.functions.calendar import order_year
from starlens.functions.rules import avg_change, previous_year_change
from starlens.operators.measures import measure_by_dimension, total
from starlens.operators.time import against_own_history
from starlens.plans.common import Source, dated, star_of
from starlens.sources.star import Star


def _yearly(star: Star, dim: str, entity: str) -> DataFrame:
    table, key = {
        "product": (star.products, "product_key"),
        "customer": (star.customers, "customer_key"),
    }[dim]
    return measure_by_dimension(
        dated(star.fact), table, key, ["order_year", entity],
        [total("current_sales", "sales_amount")],
        fact_by={"order_year": order_year(F.col("order_date"))},
    )


def product_yearly_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Yearly revenue per product name against its mean year and its previous year."""
    yearly = _yearly(star_of(spark, source), "product", "product_name")
    out = against_own_history(yearly, ["product_name"], "order_year", "current_sales")
    diff_avg = F.col("current_sales") - F.col("avg_sales")
    diff_prev = F.col("current_sales") - F.col("previous_year_sales")
    return out.select(
        "order_year",
        "product_name",
        "current_sales",
        "avg_sales",
        diff_avg.alias("diff_avg"),
        avg_change(diff_avg).alias("avg_change"),
        "previous_year_sales",
        diff_prev.alias("diff_previous_year"),
        previous_year_change(diff_prev).alias("previous_year_change"),
    ).orderBy(F.col("product_name").asc_nulls_first(), "order_year")


def customer_yearly_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Yearly revenue per customer against their mean year and previous year."""
    yearly = _yearly(star_of(spark, source), "customer", "customer_key")
    out = against_own_history(yearly, ["customer_key"], "order_year", "current_sales")
    diff_avg = F.col("current_sales") - F.col("avg_sales")
    diff_prev = F.col("current_sales") - F.col("previous_year_sales")
    return out.select(
        "order_year",
        "customer_key",
        "current_sales",
        "avg_sales",
        diff_avg.alias("diff_avg"),
        "previous_year_sales",
        diff_prev.alias("diff_previous_year"),
        previous_year_change(diff_prev).alias("previous_year_change"),
    ).orderBy(F.col("customer_key").asc_nulls_first(), "order_year")


def product_sales_vs_lowest(spark: SparkSession, source: Source) -> DataFrame:
    """Yearly revenue per product name against the name's lowest year."""
    yearly = _yearly(star_of(spark, source), "product", "product_name")
    lowest = F.min("current_sales").over(Window.partitionBy("product_name"))
    out = yearly.withColumn("lowest_sales", lowest)
    return out.select(
        "order_year",
        "product_name",
        "current_sales",
        "lowest_sales",
        (F.col("current_sales") - F.col("lowest_sales")).alias("diff_lowest"),
    ).orderBy(F.col("product_name").asc_nulls_first(), "order_year")
