"""Products that customers buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlens.operators.measures import dealt, tasks_for
from starlens.plans.common import Source, star_of
from starlens.storage import checkpointed

#: Products of one order that a task pairs with the whole order. Larger orders
#: are cut into slices of about this size, so that their pairs spread over tasks.
SLICE = 500


def _pairs(baskets: DataFrame, slice_size: int) -> DataFrame:
    """Counts, for each two names, the orders that hold both (``a`` below ``b``)."""
    sizes = (
        baskets.groupBy("order_number")
        .agg(F.count(F.lit(1)).alias("size"))
        .where("size > 1")
        .withColumn("slices", F.ceil(F.col("size") / slice_size).cast("int"))
    )
    sized = baskets.join(sizes, "order_number")
    left = sized.select(
        "order_number", F.pmod(F.hash("name"), "slices").alias("slice"), F.col("name").alias("a")
    )
    right = sized.select(
        "order_number",
        F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"),
        F.col("name").alias("b"),
    )
    return (
        left.join(right, ["order_number", "slice"])
        .where("a < b")
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("together"))
    )


def products_bought_together(
    spark: SparkSession, source: Source, partners: int = 5, slice_size: int = SLICE
) -> DataFrame:
    """For each product name, the ``partners`` others found most often in the same order.

    Names compare exactly, and products sharing one are the same. An order is
    all lines with its number, dated or not; copies of a line change nothing.
    Equal counts go by name. ``lift`` is how many times more orders hold both
    than if the two were bought independently.

    Names travel as numbers (the smallest product key bearing them), and every
    pair is counted once and then read from both sides.
    """
    star = star_of(spark, source)
    products = star.products.where("product_name IS NOT NULL").select("product_key", "product_name")
    names = products.groupBy("product_name").agg(F.min("product_key").alias("name"))
    keys = products.join(names, "product_name").select("product_key", "name")
    named = (
        star.fact.where("order_number IS NOT NULL")
        .select("order_number", "product_key")
        .join(keys, "product_key")
        .select("order_number", "name")
    )
    # An order holds few repeats, so dropping them before lines are dealt out would only take memory.
    baskets = checkpointed(dealt(named, "order_number", "name", tasks=tasks_for(star.fact)).distinct())
    orders = baskets.groupBy("name").agg(F.count(F.lit(1)).alias("orders"))
    all_orders = baskets.agg(F.count_distinct("order_number")).scalar()
    counted = _pairs(baskets, slice_size)
    both_ways = counted.select(
        F.explode(
            F.array(
                F.struct(F.col("a").alias("name"), F.col("b").alias("partner")),
                F.struct(F.col("b").alias("name"), F.col("a").alias("partner")),
            )
        ).alias("pair"),
        "together",
    ).select("pair.*", "together")
    known = names.join(orders, "name")
    partner = known.select(
        F.col("name").alias("partner"),
        F.col("product_name").alias("partner_name"),
        F.col("orders").alias("partner_orders"),
    )
    best = Window.partitionBy("name").orderBy(F.desc("together"), "partner_name")
    return (
        both_ways.join(partner, "partner")
        .withColumn("partner_rank", F.row_number().over(best))
        .where(F.col("partner_rank") <= partners)
        .join(known, "name")
        .select(
            "product_name",
            "partner_name",
            F.col("partner_rank").cast("bigint").alias("partner_rank"),
            F.col("together").alias("orders_together"),
            (
                F.col("together").cast("double") * all_orders
                / (F.col("orders").cast("double") * F.col("partner_orders"))
            ).alias("lift"),
        )
    )
