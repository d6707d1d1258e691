"""Magnitude: measures broken down by a dimension attribute, largest first.

Breakdowns of the fact by a dimension attribute aggregate the fact by its own
key first and join the dimension to those per-key rows (see
:func:`starlens.operators.measures.measure_by_dimension`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.operators.measures import (
    breakdown,
    count_of,
    int_mean,
    measure_by_dimension,
    total,
)
from starlens.plans.common import Source, desc_then, star_of


def customers_by_country(spark: SparkSession, source: Source) -> DataFrame:
    """Customer rows with an id, per country."""
    customers = star_of(spark, source).customers
    out = breakdown(customers, ["country"], [count_of("total_customers", "customer_id")])
    return out.orderBy(*desc_then("total_customers", "country"))


def customers_by_gender(spark: SparkSession, source: Source) -> DataFrame:
    """Customer rows with an id, per gender value."""
    customers = star_of(spark, source).customers
    out = breakdown(customers, ["gender"], [count_of("total_customers", "customer_id")])
    return out.orderBy(*desc_then("total_customers", "gender"))


def products_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Product rows per category; versions of one product each count."""
    products = star_of(spark, source).products
    out = breakdown(products, ["category"], [count_of("total_products", "product_id")])
    return out.orderBy(*desc_then("total_products", "category"))


def average_cost_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Integer mean of the known product costs per category."""
    products = star_of(spark, source).products
    out = breakdown(products, ["category"], [int_mean("average_cost", "cost")])
    return out.orderBy(*desc_then("average_cost", "category"))


def revenue_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Revenue per product category; unmatched lines join the NULL category."""
    star = star_of(spark, source)
    out = measure_by_dimension(
        star.fact, star.products, "product_key", ["category"],
        [total("total_revenue", "sales_amount")],
    )
    return out.orderBy(*desc_then("total_revenue", "category"))


def revenue_by_customer(spark: SparkSession, source: Source) -> DataFrame:
    """Revenue per customer; unmatched lines form one row with NULL customer."""
    star = star_of(spark, source)
    out = measure_by_dimension(
        star.fact, star.customers, "customer_key",
        ["customer_key", "first_name", "last_name"],
        [total("total_revenue", "sales_amount")],
    )
    return out.orderBy(*desc_then("total_revenue", "customer_key"))


def items_sold_by_country(spark: SparkSession, source: Source) -> DataFrame:
    """Units sold per customer country."""
    star = star_of(spark, source)
    out = measure_by_dimension(
        star.fact, star.customers, "customer_key", ["country"],
        [total("total_sold_items", "quantity")],
    )
    return out.orderBy(*desc_then("total_sold_items", "country"))


def sales_by_country(spark: SparkSession, source: Source) -> DataFrame:
    """Revenue per customer country."""
    star = star_of(spark, source)
    out = measure_by_dimension(
        star.fact, star.customers, "customer_key", ["country"],
        [total("total_sales", "sales_amount")],
    )
    return out.orderBy(*desc_then("total_sales", "country"))


def average_price_by_product(spark: SparkSession, source: Source) -> DataFrame:
    """Integer mean of the line price per product key."""
    star = star_of(spark, source)
    out = measure_by_dimension(
        star.fact, star.products, "product_key", ["product_key", "product_name"],
        [int_mean("average_price", "price")],
    )
    return out.orderBy(*desc_then("average_price", "product_key"))


def average_cost_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Mean unit cost of the products sold per month of sale.

    Each dated order line counts its product's cost once (lines of products
    with unknown cost, or unknown products, are skipped); the mean is truncated
    toward zero. ``total_cost`` is the cost of goods sold, quantity times unit
    cost, and ``costed_lines`` the number of lines with a known cost. Lines are
    aggregated per (product, month) before the product join.
    """
    star = star_of(spark, source)
    month = F.trunc(F.col("order_date"), "month")
    per_key = (
        star.fact.where(F.col("order_date").isNotNull())
        .groupBy(F.col("product_key").alias("_fk"), month.alias("order_date"))
        .agg(F.count(F.lit(1)).alias("_lines"), F.sum("quantity").alias("_qty"))
    )
    cost = star.products.select(F.col("product_key").alias("_pk"), "cost")
    joined = per_key.join(cost, per_key["_fk"] == cost["_pk"], "left")
    known = F.col("cost").isNotNull()
    return (
        joined.groupBy("order_date")
        .agg(
            F.call_function(
                "div",
                F.sum(F.col("cost") * F.col("_lines")),
                F.nullif(F.sum(F.when(known, F.col("_lines"))), F.lit(0)),
            ).alias("average_cost"),
            F.sum(F.col("cost") * F.col("_qty")).alias("total_cost"),
            F.coalesce(F.sum(F.when(known, F.col("_lines"))), F.lit(0))
            .cast("bigint")
            .alias("costed_lines"),
        )
        .orderBy("order_date")
    )
