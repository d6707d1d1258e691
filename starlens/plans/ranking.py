"""Ranking: best and worst products, customers and countries.

Top-N lists break ties at the cut by the group key ascending (NULL first) so
their output is deterministic; rank filters keep every tied row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlens.operators.measures import distinct_count, measure_by_dimension, total
from starlens.operators.ranking import rank_at_most, top_n, with_rank
from starlens.plans.common import Source, star_of
from starlens.sources.star import Star


def _revenue_by_name(star: Star) -> DataFrame:
    return measure_by_dimension(
        star.fact, star.products, "product_key", ["product_name"],
        [total("total_revenue", "sales_amount")],
    )


def _by_customer(star: Star, measure) -> DataFrame:
    return measure_by_dimension(
        star.fact, star.customers, "customer_key",
        ["customer_key", "first_name", "last_name"], [measure],
    )


def top_products(spark: SparkSession, source: Source, n: int = 5) -> DataFrame:
    """The ``n`` product names with the most revenue."""
    grouped = _revenue_by_name(star_of(spark, source))
    return top_n(grouped, "total_revenue", n, tie_keys=["product_name"])


def top_products_ranked(spark: SparkSession, source: Source, n: int = 5) -> DataFrame:
    """Product names whose revenue rank is ``n`` or better; ties may add rows."""
    grouped = _revenue_by_name(star_of(spark, source))
    out = rank_at_most(grouped, "total_revenue", n, "rank_products")
    return out.orderBy("rank_products", "product_name")


def bottom_products(spark: SparkSession, source: Source, n: int = 5) -> DataFrame:
    """The ``n`` sold product names with the least revenue."""
    grouped = _revenue_by_name(star_of(spark, source))
    return top_n(grouped, "total_revenue", n, ascending=True, tie_keys=["product_name"])


def top_customers(spark: SparkSession, source: Source, n: int = 10) -> DataFrame:
    """The ``n`` customers with the most revenue; unmatched lines compete as one."""
    grouped = _by_customer(star_of(spark, source), total("total_revenue", "sales_amount"))
    return top_n(grouped, "total_revenue", n, tie_keys=["customer_key"])


def least_active_customers(spark: SparkSession, source: Source, n: int = 3) -> DataFrame:
    """The ``n`` ordering customers with the fewest distinct orders."""
    grouped = _by_customer(
        star_of(spark, source), distinct_count("total_orders", "order_number")
    )
    return top_n(grouped, "total_orders", n, ascending=True, tie_keys=["customer_key"])


def country_sales_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Customer countries with their revenue and competition rank.

    The rank is a window over one row per country, a set bounded by the
    country dimension.
    """
    star = star_of(spark, source)
    grouped = measure_by_dimension(
        star.fact, star.customers, "customer_key", ["country"],
        [total("total_sales", "sales_amount")],
    )
    return with_rank(grouped, "total_sales", "rank_countries").orderBy(
        "rank_countries", "country"
    )


def top_products_by_quantity(spark: SparkSession, source: Source, n: int = 5) -> DataFrame:
    """The ``n`` product names with the most units sold."""
    star = star_of(spark, source)
    grouped = measure_by_dimension(
        star.fact, star.products, "product_key", ["product_name"],
        [total("total_quantity", "quantity")],
    )
    return top_n(grouped, "total_quantity", n, tie_keys=["product_name"])


def top_products_per_category(
    spark: SparkSession, source: Source, n: int = 3
) -> DataFrame:
    """Within each category, the product names ranked ``n`` or better by revenue."""
    star = star_of(spark, source)
    grouped = measure_by_dimension(
        star.fact, star.products, "product_key", ["category", "product_name"],
        [total("total_revenue", "sales_amount")],
    )
    out = rank_at_most(
        grouped, "total_revenue", n, "rank_in_category", partition_by=["category"]
    )
    return out.orderBy("category", "rank_in_category", "product_name")

