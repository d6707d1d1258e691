"""Headline measures of the business, one number each, and their summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.operators.measures import (
    breakdown,
    one_row_branches,
    count_of,
    distinct_count,
    int_mean,
    total,
)
from starlens.plans.common import Source, star_of


def total_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Revenue over all order lines."""
    fact = star_of(spark, source).fact
    return breakdown(fact, None, [total("total_sales", "sales_amount")])


def total_quantity(spark: SparkSession, source: Source) -> DataFrame:
    """Units over all order lines, returns included."""
    fact = star_of(spark, source).fact
    return breakdown(fact, None, [total("total_quantity", "quantity")])


def average_price(spark: SparkSession, source: Source) -> DataFrame:
    """Integer mean of the line price, not weighted by quantity."""
    fact = star_of(spark, source).fact
    return breakdown(fact, None, [int_mean("average_price", "price")])


def total_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Distinct sales orders."""
    fact = star_of(spark, source).fact
    return breakdown(fact, None, [distinct_count("total_orders", "order_number")])


def total_products(spark: SparkSession, source: Source) -> DataFrame:
    """Distinct product names in the product dimension (names, not keys)."""
    products = star_of(spark, source).products
    return breakdown(products, None, [distinct_count("total_products", "product_name")])


def total_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Customer rows with a customer id, duplicates not removed."""
    customers = star_of(spark, source).customers
    return breakdown(customers, None, [count_of("total_customers", "customer_id")])


def ordering_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Distinct customer keys found on order lines."""
    fact = star_of(spark, source).fact
    return breakdown(fact, None, [distinct_count("ordering_customers", "customer_key")])


# Labels of the headline measures, in report order.
KPI_LABELS = [
    ("total_sales", "Total Sales"),
    ("total_quantity", "Total Quantity"),
    ("average_price", "Average Price"),
    ("total_orders", "Total Nr. Orders"),
    ("total_products", "Total Nr. Products"),
    ("total_customers", "Total Nr. Customers"),
    ("ordering_customers", "Customers That Ordered"),
]


def kpi_summary(spark: SparkSession, source: Source) -> DataFrame:
    """The seven headline measures as (measure_name, measure_value) rows.

    The fact sums and mean share one aggregate and each distinct count has its
    own, every branch reading only the columns it needs; the one-row results
    are turned into rows with ``inline``, so all seven rows are present even on
    empty tables.
    """
    star = star_of(spark, source)
    frames = one_row_branches(
        star.fact,
        [
            total("total_sales", "sales_amount"),
            total("total_quantity", "quantity"),
            int_mean("average_price", "price"),
            distinct_count("total_orders", "order_number"),
            distinct_count("ordering_customers", "customer_key"),
        ],
    )
    frames.append(
        breakdown(star.products, None, [distinct_count("total_products", "product_name")])
    )
    frames.append(breakdown(star.customers, None, [count_of("total_customers", "customer_id")]))
    position = {col: i for i, (col, _) in enumerate(KPI_LABELS)}
    label = dict(KPI_LABELS)
    parts = []
    for frame in frames:
        structs = [
            F.struct(
                F.lit(position[c]).alias("position"),
                F.lit(label[c]).alias("measure_name"),
                F.col(c).cast("bigint").alias("measure_value"),
            )
            for c in frame.columns
        ]
        parts.append(frame.select(F.inline(F.array(*structs))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("position").drop("position")
