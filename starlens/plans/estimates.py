"""Estimated distinct counts and heavy hitters.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``): each task keeps
a fixed-size sketch per group instead of shuffling every distinct value, and
sketches merge exactly. A sketch holds individual hashes while a group is small,
so small counts come out exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.functions.calendar import month_start
from starlens.operators.measures import breakdown, total
from starlens.plans.common import Source, dated, star_of

# Sketch sizes (log2 of the register count). 16 gives a relative standard
# error near 0.4% for one global count; 14 gives about 0.8% per group.
GLOBAL_LG_K = 16
GROUP_LG_K = 14


def estimated_distinct(col: str, lg_k: int = GROUP_LG_K) -> Column:
    """Aggregate: estimated number of distinct non-NULL values of ``col``."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k))


def approx_total_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Estimated number of distinct order numbers."""
    fact = star_of(spark, source).fact
    return fact.agg(estimated_distinct("order_number", GLOBAL_LG_K).alias("est_orders"))


def approx_monthly_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Monthly exact revenue and units with an estimated count of distinct buyers."""
    fact = dated(star_of(spark, source).fact)
    return (
        fact.groupBy(month_start(F.col("order_date")).alias("order_date"))
        .agg(
            F.sum("sales_amount").alias("total_sales"),
            estimated_distinct("customer_key").alias("est_customers"),
            F.sum("quantity").alias("total_quantity"),
        )
        .orderBy("order_date")
    )


def approx_product_distincts(spark: SparkSession, source: Source) -> DataFrame:
    """Per joined product key: exact revenue, estimated distinct orders and buyers.

    Each dated line is mapped to its product key by a join with
    the product keys (NULL when unknown), then aggregated once;
    the sketches replace the two distinct-count shuffles.
    """
    star = star_of(spark, source)
    keys = star.products.select(F.col("product_key").alias("_dk"))
    lines = dated(star.fact).join(keys, F.col("product_key") == keys["_dk"], "left")
    return (
        lines.groupBy(F.col("_dk").alias("product_key"))
        .agg(
            F.sum("sales_amount").alias("total_sales"),
            estimated_distinct("order_number").alias("est_orders"),
            estimated_distinct("customer_key").alias("est_customers"),
        )
        .orderBy(F.col("product_key").asc_nulls_first())
    )


def approx_top_products(
    spark: SparkSession, source: Source, min_share: float = 0.01
) -> DataFrame:
    """Product keys carrying at least ``min_share`` of all order lines, with line counts.

    Counting lines per key is a partially aggregated group-by: each task emits at
    most one row per product key, so a key holding a large share of the lines
    costs no more than a rare one, and the counts are exact. The total line
    count is a scalar subquery inlined into the filter.
    """
    fact = star_of(spark, source).fact
    n_lines = fact.agg(F.count(F.lit(1))).scalar()
    per_key = breakdown(fact, ["product_key"], [total("est_lines", F.lit(1))])
    return (
        per_key.where(F.col("est_lines") >= F.lit(min_share) * n_lines)
        .select("product_key", F.col("est_lines").cast("bigint").alias("est_lines"))
        .orderBy(F.col("est_lines").desc(), "product_key")
    )
