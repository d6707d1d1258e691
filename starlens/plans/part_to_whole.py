"""Part-to-whole: category shares of revenue and a category roll-up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.functions.calendar import order_year
from starlens.functions.rules import first_match
from starlens.operators.measures import measure_by_dimension, total
from starlens.operators.share import share_of_total
from starlens.plans.common import Source, dated, star_of


def category_share(spark: SparkSession, source: Source) -> DataFrame:
    """Each category's revenue, the overall revenue and its share as text (``9.04%``).

    Rows are ordered by the share text descending, as text.
    """
    star = star_of(spark, source)
    grouped = measure_by_dimension(
        star.fact, star.products, "product_key", ["category"],
        [total("total_sales", "sales_amount")],
    )
    out = share_of_total(
        grouped, "total_sales", "overall_sales", "percentage_of_total", as_text=True
    )
    return out.orderBy(
        F.col("percentage_of_total").desc_nulls_last(), F.col("category").asc_nulls_first()
    )


def category_yearly_share(spark: SparkSession, source: Source) -> DataFrame:
    """Each category's share (percent, 2 decimals) of its year's revenue."""
    star = star_of(spark, source)
    grouped = measure_by_dimension(
        dated(star.fact), star.products, "product_key", ["order_year", "category"],
        [total("total_sales", "sales_amount")],
        fact_by={"order_year": order_year(F.col("order_date"))},
    )
    out = share_of_total(
        grouped, "total_sales", "year_sales", "share_pct", within=["order_year"]
    )
    return out.orderBy("order_year", F.col("category").asc_nulls_first())


def category_sales_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Revenue and units per (category, subcategory), per category and in total.

    ``level`` is 'subcategory', 'category' or 'total', telling subtotal NULLs
    apart from data NULLs. The roll-up runs over the already aggregated pairs.
    """
    star = star_of(spark, source)
    pairs = measure_by_dimension(
        star.fact, star.products, "product_key", ["category", "subcategory"],
        [total("total_sales", "sales_amount"), total("total_quantity", "quantity")],
    )
    rolled = pairs.rollup("category", "subcategory").agg(
        F.sum("total_sales").alias("total_sales"),
        F.sum("total_quantity").alias("total_quantity"),
        F.grouping_id().alias("_gid"),
    )
    gid = F.col("_gid")
    level = first_match([(gid == 0, "subcategory"), (gid == 1, "category")], "total")
    return rolled.select(
        level.alias("level"), "category", "subcategory", "total_sales", "total_quantity"
    ).orderBy(
        F.col("_gid").desc(),
        F.col("category").asc_nulls_first(),
        F.col("subcategory").asc_nulls_first(),
    )
