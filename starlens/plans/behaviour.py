"""Buying behaviour: basket sizes and mix, returns, repeat purchases and lifetime value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlens.functions.calendar import as_of_date, calendar_months, month_start, order_year
from starlens.operators.measures import dealt, measure_by_dimension, tasks_for, total
from starlens.operators.ranking import quantile_bands
from starlens.plans.common import Source, dated, star_of
from starlens.plans.reports import AsOf

# Horizons, in months after a customer's first order day, of the repeat rates.
REPEAT_HORIZONS = (3, 6, 12)

# Number of lifetime-value bands: deciles.
VALUE_BANDS = 10


def _pct(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` rounded to 2 decimals; NULL when ``whole`` is 0 or NULL."""
    return F.round(
        F.try_divide(part.cast("double"), F.nullif(whole, F.lit(0)).cast("double")) * F.lit(100.0),
        2,
    )


def order_size_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Orders per number of lines, with their revenue and share of all orders.

    An order is an order number; lines without one belong to no order and are
    left out. Lines are counted as stored, repeats included. Lines are dealt by order
    before they are counted: an order has few lines, so counting per task first
    would hold nearly every order of a task in memory. Then orders are counted per
    line count. The second result
    has one row per distinct order size, so the share of all orders is a window
    over a handful of rows.
    """
    fact = star_of(spark, source).fact
    lines = fact.where(F.col("order_number").isNotNull()).select("order_number", "sales_amount")
    per_order = (
        dealt(lines, "order_number", tasks=tasks_for(fact))
        .groupBy("order_number")
        .agg(
            F.count(F.lit(1)).alias("lines_per_order"),
            F.sum("sales_amount").alias("_sales"),
        )
    )
    sizes = per_order.groupBy("lines_per_order").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("_sales").alias("total_sales"),
    )
    all_orders = F.sum("orders").over(Window.partitionBy())
    return sizes.select(
        "lines_per_order",
        "orders",
        _pct(F.col("orders"), all_orders).alias("pct_of_orders"),
        "total_sales",
        F.try_divide(F.col("total_sales").cast("double"), F.col("orders").cast("double")).alias(
            "avg_order_sales"
        ),
    ).orderBy("lines_per_order")


def category_mix_per_order(spark: SparkSession, source: Source) -> DataFrame:
    """Orders per number of distinct product categories on them, with revenue.

    Shows how often baskets cross categories without listing product pairs.
    An order is an order number (lines without one are left out); its
    categories are the distinct known categories of its lines, so an order of
    unknown or uncategorised products counts 0. Each line picks up its category
    from the product keys and categories; the distinct count per order is then Spark's single-distinct
    aggregate, which first spreads each order's (order, category) pairs over
    tasks, so a very large order is no hot spot.
    """
    star = star_of(spark, source)
    categories = star.products.select(F.col("product_key").alias("_pk"), "category")
    lines = star.fact.where(F.col("order_number").isNotNull())
    per_order = (
        lines.join(categories, lines["product_key"] == categories["_pk"], "left")
        .groupBy("order_number")
        .agg(
            F.count_distinct("category").alias("categories_per_order"),
            F.sum("sales_amount").alias("_sales"),
        )
    )
    mix = per_order.groupBy("categories_per_order").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("_sales").alias("total_sales"),
    )
    # One row per distinct category count: the share is a window over a few rows.
    all_orders = F.sum("orders").over(Window.partitionBy())
    return mix.select(
        "categories_per_order",
        "orders",
        _pct(F.col("orders"), all_orders).alias("pct_of_orders"),
        "total_sales",
    ).orderBy("categories_per_order")


def return_rate_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Units and revenue returned per product category and order year.

    A returned line has a negative quantity (and normally a negative amount);
    a sold line a positive one; lines with quantity 0 count in neither. The
    rates put what was returned against what was sold in the same category and
    year, in percent (NULL when nothing was sold). Amounts are the known line
    amounts. Dated lines only; lines whose product is unknown form the NULL
    category. The fact is aggregated per (product, year) before the join
    to the product dimension, so the join sees one row per pair.
    """
    star = star_of(spark, source)
    q, amount = F.col("quantity"), F.col("sales_amount")
    sold, returned = q > 0, q < 0
    out = measure_by_dimension(
        dated(star.fact), star.products, "product_key",
        ["order_year", "category"],
        [
            total("sold_units", F.when(sold, q)),
            total("returned_units", F.when(returned, -q)),
            total("sold_sales", F.when(sold, amount)),
            total("returned_sales", F.when(returned, -amount)),
        ],
        fact_by={"order_year": order_year(F.col("order_date"))},
    )
    # A group with no sold or no returned line reports 0 for it, not NULL.
    sums = ["sold_units", "returned_units", "sold_sales", "returned_sales"]
    out = out.withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in sums})
    return out.select(
        "order_year",
        "category",
        "sold_units",
        "returned_units",
        _pct(F.col("returned_units"), F.col("sold_units")).alias("unit_return_pct"),
        "sold_sales",
        "returned_sales",
        _pct(F.col("returned_sales"), F.col("sold_sales")).alias("sales_return_pct"),
    ).orderBy("order_year", F.col("category").asc_nulls_first())


def repeat_purchase_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Per month of first order, the share of new customers who ordered again.

    A customer is a non-NULL customer key on dated lines; their first order day
    is their earliest order date and they ordered again within N months when
    they have an order on a later day no later than N months after the first.
    Customers first seen less than N months before the last order in the data
    have not been observed for the full N months, so their recent cohorts
    read low.

    Lines are reduced to distinct (customer, day) pairs first; a window per
    customer then marks the first day, holding at most one row per day of the
    customer's history however many lines a busy customer has. The aggregation
    per customer that follows reuses the window's partitioning, so the plan
    shuffles the pairs once more only for the final per-month merge.
    """
    fact = star_of(spark, source).fact
    days = (
        dated(fact)
        .where(F.col("customer_key").isNotNull())
        .select("customer_key", "order_date")
        .distinct()
    )
    first_day = F.min("order_date").over(Window.partitionBy("customer_key"))
    per_customer = (
        days.withColumn("_first", first_day)
        .groupBy("customer_key")
        .agg(
            F.min("_first").alias("first_order_date"),
            F.min(F.when(F.col("order_date") > F.col("_first"), F.col("order_date"))).alias(
                "next_order_date"
            ),
        )
    )
    within = {
        n: (
            F.col("next_order_date").isNotNull()
            & (F.col("next_order_date") <= F.add_months(F.col("first_order_date"), n))
        )
        for n in REPEAT_HORIZONS
    }
    cohorts = per_customer.groupBy(
        month_start(F.col("first_order_date")).alias("first_order_month")
    ).agg(
        F.count(F.lit(1)).alias("new_customers"),
        *[F.count_if(cond).alias(f"repeat_{n}m") for n, cond in within.items()],
    )
    return cohorts.select(
        "first_order_month",
        "new_customers",
        *[f"repeat_{n}m" for n in REPEAT_HORIZONS],
        *[
            _pct(F.col(f"repeat_{n}m"), F.col("new_customers")).alias(f"repeat_{n}m_pct")
            for n in REPEAT_HORIZONS
        ],
    ).orderBy("first_order_month")


def customer_lifetime_value_bands(
    spark: SparkSession, source: Source, bands: int = VALUE_BANDS
) -> DataFrame:
    """Buyers split into equal-sized bands of lifetime revenue, with band bounds.

    A buyer is a non-NULL customer key on the order lines; their lifetime
    revenue is the sum of their known line amounts (0 when none is known).
    Buyers are ordered by revenue and then key, and cut into ``bands`` bands as
    SQL ``NTILE`` does: band 1 holds the lowest spenders, sizes differ by at
    most one buyer. Each band reports its buyers, lowest and highest revenue,
    revenue in total and its percent of all revenue.

    Revenue per buyer is a partially aggregated group-by (a buyer with a third
    of the lines costs one row per task); the banding is an exact distributed
    ``NTILE`` (:func:`quantile_bands`), so no task holds all buyers.
    """
    fact = star_of(spark, source).fact
    per_buyer = (
        fact.where(F.col("customer_key").isNotNull())
        .groupBy("customer_key")
        .agg(F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("bigint").alias("revenue"))
    )
    banded = quantile_bands(per_buyer, "revenue", bands, "value_band", ["customer_key"])
    per_band = banded.groupBy("value_band").agg(
        F.count(F.lit(1)).alias("customers"),
        F.min("revenue").alias("min_revenue"),
        F.max("revenue").alias("max_revenue"),
        F.sum("revenue").alias("total_revenue"),
    )
    # One row per band: the share of all revenue is a window over ``bands`` rows.
    all_revenue = F.sum("total_revenue").over(Window.partitionBy())
    return per_band.select(
        "value_band",
        "customers",
        "min_revenue",
        "max_revenue",
        "total_revenue",
        _pct(F.col("total_revenue"), all_revenue).alias("pct_of_revenue"),
    ).orderBy("value_band")


def lapsed_customers_by_month(
    spark: SparkSession, source: Source, as_of: AsOf = None
) -> DataFrame:
    """Customers per month of their last order, once that lies over 6 months back.

    ``lapsed_12_months`` counts those who have been away over 12 months; as all
    customers of a row ordered last in the same month, that is all or none.
    Months are counted as in the customer report, over dated lines of every
    customer key, known or not.
    """
    last = (
        dated(star_of(spark, source).fact)
        .where(F.col("customer_key").isNotNull())
        .groupBy("customer_key")
        .agg(F.max("order_date").alias("last_order"), F.sum("sales_amount").alias("sales"))
    )
    recency = calendar_months(F.col("last_order_month"), as_of_date(as_of))
    return (
        last.groupBy(month_start(F.col("last_order")).alias("last_order_month"))
        .agg(F.count(F.lit(1)).alias("lapsed_6_months"), F.sum("sales").alias("lifetime_sales"))
        .where(recency > 6)
        .select(
            "last_order_month",
            "lapsed_6_months",
            F.when(recency > 12, F.col("lapsed_6_months")).otherwise(0).alias("lapsed_12_months"),
            "lifetime_sales",
        )
        .orderBy("last_order_month")
    )
