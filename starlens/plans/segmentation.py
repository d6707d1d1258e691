"""Segmentation: cost bands of products, spending segments of customers and
revenue bands of products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlens.functions.calendar import calendar_months, order_year
from starlens.functions.rules import cost_range, customer_segment, first_match, product_segment
from starlens.operators.measures import maximum, measure_by_dimension, minimum, total
from starlens.operators.running import with_running_totals
from starlens.operators.segment import segment, segment_counts
from starlens.plans.common import Source, dated, star_of
from starlens.plans.reports import AsOf
from starlens.sources.star import Star


def product_cost_ranges(spark: SparkSession, source: Source) -> DataFrame:
    """Products per cost band, largest band first."""
    products = star_of(spark, source).products
    banded = segment(products, "cost_range", cost_range(F.col("cost")))
    return segment_counts(banded, "cost_range", "product_key", "total_products")


def _spending(star: Star, fact: DataFrame, by: list[str]) -> DataFrame:
    """Per joined customer: spending and lifespan in months between first and last date."""
    out = measure_by_dimension(
        fact, star.customers, "customer_key", by,
        [
            total("spending", "sales_amount"),
            minimum("first_order", "order_date"),
            maximum("last_order", "order_date"),
        ],
    )
    return out.withColumn(
        "lifespan", calendar_months(F.col("first_order"), F.col("last_order"))
    )


def customer_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Spending segment of each ordering customer, over all lines dated or not."""
    star = star_of(spark, source)
    spend = _spending(star, star.fact, ["customer_key"])
    return spend.select(
        "customer_key",
        "lifespan",
        customer_segment(F.col("lifespan"), F.col("spending"), "New Customer").alias(
            "customer_segment"
        ),
    ).orderBy(F.col("customer_key").asc_nulls_first())


def customer_segment_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Ordering customers per spending segment; the unmatched row adds no count."""
    segments = customer_segments(spark, source)
    return segment_counts(segments, "customer_segment", "customer_key", "total_customers")


def products_by_sales_range(
    spark: SparkSession, source: Source, as_of: AsOf = None
) -> DataFrame:
    """Product-report rows per revenue band; the unmatched row adds no count.

    The band depends only on a product's dated revenue, so this sums revenue
    per product key instead of building the whole report (``as_of`` does not
    change the result and is accepted for symmetry with the report).
    """
    star = star_of(spark, source)
    per_product = measure_by_dimension(
        dated(star.fact), star.products, "product_key", ["product_key"],
        [total("total_sales", "sales_amount")],
    )
    banded = segment(per_product, "product_segment", product_segment(F.col("total_sales")))
    return segment_counts(banded, "product_segment", "product_key", "total_products")


def customer_segment_by_country(
    spark: SparkSession, source: Source, as_of: AsOf = None
) -> DataFrame:
    """Customers and revenue per (country, customer-report segment).

    Segments follow the customer report (dated lines, fallback label 'New').
    Only spending and lifespan decide them, so the report's other columns are
    not computed; ``as_of`` does not change the result.
    """
    star = star_of(spark, source)
    spend = _spending(star, dated(star.fact), ["customer_key", "country"])
    labelled = spend.withColumn(
        "customer_segment", customer_segment(F.col("lifespan"), F.col("spending"), "New")
    )
    return (
        labelled.groupBy("country", "customer_segment")
        .agg(
            F.count("customer_key").alias("total_customers"),
            F.sum("spending").alias("total_sales"),
        )
        .orderBy(F.col("country").asc_nulls_first(), "customer_segment")
    )


#: Upper bounds, in percent of all revenue, of the classes A and B.
CLASS_A_BELOW = 80
CLASS_B_BELOW = 95


def product_abc_classes(spark: SparkSession, source: Source) -> DataFrame:
    """Every sold product ranked by revenue and classed by what sold better.

    A product is 'A' if those before it bring less than 80% of all revenue, 'B'
    below 95%, else 'C'. Counts all lines, dated or not, of known and unknown
    products; equal revenue ranks by key. Without revenue in all, every product
    is 'C' and no share is given.
    """
    sales = (
        star_of(spark, source)
        .fact.groupBy("product_key")
        .agg(F.coalesce(F.sum("sales_amount"), F.lit(0)).alias("total_sales"))
    )
    ranked = with_running_totals(
        sales, [F.desc("total_sales"), F.asc("product_key")], "sales_rank", {"total_sales": "cumulative_sales"}
    )
    everything = ranked.agg(F.coalesce(F.sum("total_sales"), F.lit(0))).first()[0]
    if everything > 0:
        before = (F.col("cumulative_sales") - F.col("total_sales")).cast("decimal(20,0)") * 100
        total = F.lit(everything).cast("decimal(20,0)")
        share = 100 * F.col("cumulative_sales").cast("double") / everything
        abc = first_match(
            [(before < total * CLASS_A_BELOW, "A"), (before < total * CLASS_B_BELOW, "B")], "C"
        )
    else:
        share, abc = F.lit(None).cast("double"), F.lit("C")
    return ranked.select(
        "product_key",
        "total_sales",
        F.col("sales_rank").cast("bigint").alias("sales_rank"),
        "cumulative_sales",
        share.alias("cumulative_pct"),
        abc.alias("abc_class"),
    )


def customer_segment_migration(spark: SparkSession, source: Source) -> DataFrame:
    """Customers per segment at each year-end and the year-end before.

    A customer's segment follows from all dated lines up to the end of the year,
    by the rules of the customer report. It only changes in years with an order,
    so customers are listed in those years alone. For the years between, each
    segment's customers are carried forward as one number: those who reached it
    before, less those who ordered again since.
    """
    star = star_of(spark, source)
    lines = dated(star.fact)
    per_year = lines.groupBy("customer_key", order_year(F.col("order_date")).alias("order_year")).agg(
        F.sum("sales_amount").alias("sales"),
        F.min("order_date").alias("first"),
        F.max("order_date").alias("last"),
    )
    life = Window.partitionBy("customer_key").orderBy("order_year")
    label = customer_segment(
        calendar_months(F.min("first").over(life), F.max("last").over(life)), F.sum("sales").over(life), "New"
    )
    moves = (
        per_year.join(star.customers.select("customer_key"), "customer_key")
        .withColumn("customer_segment", label)
        .withColumn("previous_segment", F.lag("customer_segment").over(life))
        .groupBy("order_year", "previous_segment", "customer_segment")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    # From here on there are at most twelve rows a year.
    flows = moves.select(
        "order_year",
        F.inline(
            F.array(
                F.struct(F.col("customer_segment").alias("segment"), F.col("customers").alias("came"), F.lit(0).alias("went")),
                F.struct(F.col("previous_segment").alias("segment"), F.lit(0).alias("came"), F.col("customers").alias("went")),
            )
        ),
    )
    years = lines.select(order_year(F.col("order_date")).alias("order_year")).distinct()
    every = years.select(
        "order_year",
        F.explode(F.array(*map(F.lit, ("VIP", "Regular", "New")))).alias("segment"),
        F.lit(0).alias("came"),
        F.lit(0).alias("went"),
    )
    so_far = Window.partitionBy("segment").orderBy("order_year")
    staying = (
        flows.where("segment IS NOT NULL")
        .unionByName(every)
        .groupBy("order_year", "segment")
        .agg(F.sum("came").alias("came"), F.sum("went").alias("went"))
        .select(
            "order_year",
            F.col("segment").alias("previous_segment"),
            F.col("segment").alias("customer_segment"),
            (F.sum(F.col("came") - F.col("went")).over(so_far) - F.col("came")).alias("customers"),
        )
    )
    return (
        moves.unionByName(staying)
        .groupBy("order_year", "previous_segment", "customer_segment")
        .agg(F.sum("customers").alias("total_customers"))
        .where("total_customers > 0")
    )
