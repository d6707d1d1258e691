"""Change over time: sales per calendar period, overall and per dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlens.functions.calendar import month_start, order_year
from starlens.operators.measures import (
    distinct_count,
    measure_by_dimension,
    total,
)
from starlens.operators.time import MONTH, MONTH_LABEL, YEAR, YEAR_MONTH, trend
from starlens.plans.common import Source, dated, period_measures, star_of


def sales_by_year(spark: SparkSession, source: Source) -> DataFrame:
    """Yearly revenue, distinct buyers and units over dated lines."""
    fact = star_of(spark, source).fact
    return trend(fact, "order_date", YEAR, period_measures()).orderBy("order_year")


def sales_by_year_month(spark: SparkSession, source: Source) -> DataFrame:
    """Monthly revenue, distinct buyers and units keyed by year and month numbers."""
    fact = star_of(spark, source).fact
    return trend(fact, "order_date", YEAR_MONTH, period_measures()).orderBy(
        "order_year", "order_month"
    )


def sales_by_month_start(spark: SparkSession, source: Source) -> DataFrame:
    """Monthly revenue, distinct buyers and units keyed by the month's first day."""
    fact = star_of(spark, source).fact
    return trend(fact, "order_date", MONTH, period_measures()).orderBy("order_date")


def sales_by_month_label(spark: SparkSession, source: Source) -> DataFrame:
    """Monthly measures keyed by a label such as ``2024-Sep``, sorted as text."""
    fact = star_of(spark, source).fact
    return trend(fact, "order_date", MONTH_LABEL, period_measures()).orderBy("order_date")


def monthly_sales_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Monthly revenue, distinct buyers and units per product category."""
    star = star_of(spark, source)
    out = measure_by_dimension(
        dated(star.fact), star.products, "product_key",
        ["order_month", "category"], period_measures(),
        fact_by={"order_month": month_start(F.col("order_date"))},
    )
    return out.orderBy("order_month", F.col("category").asc_nulls_first())


def yearly_sales_by_country(spark: SparkSession, source: Source) -> DataFrame:
    """Yearly revenue, distinct orders and units per customer country."""
    star = star_of(spark, source)
    out = measure_by_dimension(
        dated(star.fact), star.customers, "customer_key",
        ["order_year", "country"],
        [
            total("total_sales", "sales_amount"),
            distinct_count("total_orders", "order_number"),
            total("total_quantity", "quantity"),
        ],
        fact_by={"order_year": order_year(F.col("order_date"))},
    )
    return out.orderBy("order_year", F.col("country").asc_nulls_first())


def new_customers_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Customers acquired per month, and what they spent in that first month.

    A customer key's first month is that of its earliest dated line. Lines are
    first aggregated per (key, month); a window per key then picks the first
    month, holding at most one row per month of history for each key.
    """
    fact = star_of(spark, source).fact
    per_month = (
        dated(fact)
        .where(F.col("customer_key").isNotNull())
        .groupBy("customer_key", month_start(F.col("order_date")).alias("month"))
        .agg(F.sum("sales_amount").alias("sales"))
    )
    first = F.min("month").over(Window.partitionBy("customer_key"))
    return (
        per_month.withColumn("_first", first)
        .where(F.col("month") == F.col("_first"))
        .groupBy(F.col("month").alias("first_order_month"))
        .agg(
            F.count(F.lit(1)).alias("new_customers"),
            F.sum("sales").alias("first_month_sales"),
        )
        .orderBy("first_order_month")
    )


def yearly_profit_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Revenue, cost and gross margin per year and product category.

    Cost and profit cover the lines whose amount and unit cost are both known;
    ``total_sales`` covers all. Lines are summed per product and year before the
    products are joined, which a unit cost per product allows.
    """
    star = star_of(spark, source)
    known = F.col("sales_amount").isNotNull()
    per_product = (
        dated(star.fact)
        .groupBy("product_key", order_year(F.col("order_date")).alias("order_year"))
        .agg(
            F.sum("sales_amount").alias("sales"),
            F.sum(F.when(known, F.col("quantity"))).alias("units"),
        )
    )
    costed = F.col("cost").isNotNull()
    sales, cost = F.col("costed_sales"), F.col("total_cost")
    return (
        per_product.join(star.products.select("product_key", "category", "cost"), "product_key", "left")
        .groupBy("order_year", "category")
        .agg(
            F.sum("sales").alias("total_sales"),
            F.sum(F.when(costed, F.col("sales"))).alias("costed_sales"),
            F.sum(F.col("units") * F.col("cost")).alias("total_cost"),
        )
        .select(
            "*",
            (sales - cost).alias("gross_profit"),
            F.try_divide(100 * (sales - cost).cast("double"), sales.cast("double")).alias("margin_pct"),
        )
        .orderBy("order_year", F.col("category").asc_nulls_first())
    )
