"""Customer and product reports: one KPI row per customer or product.

Both reports cover dated order lines only. Unmatched lines (an unknown or NULL
key) form one row whose dimension columns are all NULL. The builders are pure
DataFrame plans; the ``*_report`` analyses publish them as the tables
``report_customers`` and ``report_products``.

Each line is first mapped to its dimension key; sums, dates and distinct counts
are then taken per key. The jobs that publish look up only the keys that the
dimension lacks, so that the order lines need not be shuffled for it.

Ages and recencies count to a reporting date, which each published report
records. :func:`redate_reports` moves published reports to another date without
reading an order line.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.functions.arithmetic import ratio_or
from starlens.functions.calendar import (
    as_of_date,
    calendar_months,
    calendar_years,
)
from starlens.functions.rules import age_group, customer_segment, product_segment
from starlens.functions.text import concat_blank_nulls
from starlens.operators.keys import with_known_keys
from starlens.operators.measures import (
    distinct_count,
    lines_by_dimension,
    maximum,
    mean,
    measure_lines,
    minimum,
    total,
)
from starlens.operators.publish import (
    publish_table,
    read_published,
    switch_table,
    table_properties,
    write_version,
)
from starlens.plans.common import Source, dated, star_of
from starlens.sources.star import Star
from starlens.storage import checkpointed, new_folder

CUSTOMER_REPORT_TABLE = "report_customers"
PRODUCT_REPORT_TABLE = "report_products"
REPORT_TABLES = (CUSTOMER_REPORT_TABLE, PRODUCT_REPORT_TABLE)

AsOf = str | dt.date | Column | None

#: Table property with the date to which a report counts ages and recencies.
DATE_PROPERTY = "starlens.as_of"


def reporting_day(as_of: str | dt.date | None) -> str:
    """The reporting date as text, today if none is given."""
    return str(dt.date.today() if as_of is None or as_of == "today" else as_of)


def customer_totals(lines: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Per customer key of ``lines``: distinct orders, sales, units, first and last date.

    ``source`` is what the lines were joined from, if it is faster to count.
    """
    return measure_lines(
        lines, ["customer_key"],
        [
            distinct_count("total_orders", "order_number"),
            total("total_sales", "sales_amount"),
            total("total_quantity", "quantity"),
            minimum("first_order_date", "order_date"),
            maximum("last_order_date", "order_date"),
        ],
        source,
    )


def customer_report_rows(
    totals: DataFrame, customers: DataFrame, as_of: AsOf = None
) -> DataFrame:
    """The fourteen report columns from per-customer totals and the dimension."""
    attrs = customers.select(
        F.col("customer_key").alias("_ck"),
        "customer_number", "first_name", "last_name", "birthdate",
    )
    j = totals.join(attrs, totals["customer_key"] == attrs["_ck"], "left")
    ref = as_of_date(as_of)
    age = calendar_years(F.col("birthdate"), ref)
    lifespan = calendar_months(F.col("first_order_date"), F.col("last_order_date"))
    return j.select(
        F.col("customer_key"),
        F.col("customer_number"),
        concat_blank_nulls(F.col("first_name"), F.lit(" "), F.col("last_name")).alias(
            "customer_name"
        ),
        age.alias("age"),
        age_group(age).alias("age_group"),
        customer_segment(lifespan, F.col("total_sales"), "New").alias("customer_segment"),
        F.col("last_order_date"),
        calendar_months(F.col("last_order_date"), ref).alias("recency"),
        F.col("total_orders").cast("bigint").alias("total_orders"),
        F.col("total_sales"),
        F.col("total_quantity"),
        lifespan.alias("lifespan"),
        ratio_or("total_sales", "total_orders", F.lit(0)).cast("bigint").alias("avg_order_value"),
        ratio_or("total_sales", lifespan, F.col("total_sales"))
        .cast("bigint")
        .alias("avg_monthly_spend"),
    )


def build_customer_report(star: Star, as_of: AsOf = None) -> DataFrame:
    """Per-customer KPI report over dated lines (not published)."""
    lines = lines_by_dimension(dated(star.fact), star.customers, "customer_key", [])
    return customer_report_rows(customer_totals(lines, star.fact), star.customers, as_of)


def product_totals(lines: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Per product key of ``lines``: dates, distinct orders and buyers, sums, mean line price.

    ``source`` is what the lines were joined from, if it is faster to count.
    """
    line_price = F.col("sales_amount").cast("double") / F.nullif(
        F.col("quantity"), F.lit(0)
    ).cast("double")
    return measure_lines(
        lines, ["product_key"],
        [
            minimum("first_sale_date", "order_date"),
            maximum("last_sale_date", "order_date"),
            distinct_count("total_orders", "order_number"),
            distinct_count("total_customers", "customer_key"),
            total("total_sales", "sales_amount"),
            total("total_quantity", "quantity"),
            mean("avg_line_price", line_price),
        ],
        source,
    )


def product_report_rows(
    totals: DataFrame, products: DataFrame, as_of: AsOf = None
) -> DataFrame:
    """The sixteen report columns from per-product totals and the dimension."""
    attrs = products.select(
        F.col("product_key").alias("_pk"),
        "product_name", "category", "subcategory", "cost",
    )
    j = totals.join(attrs, totals["product_key"] == attrs["_pk"], "left")
    ref = as_of_date(as_of)
    lifespan = calendar_months(F.col("first_sale_date"), F.col("last_sale_date"))
    return j.select(
        "product_key",
        "product_name",
        "category",
        "subcategory",
        "cost",
        "last_sale_date",
        calendar_months(F.col("last_sale_date"), ref).alias("recency_months"),
        product_segment(F.col("total_sales")).alias("product_segment"),
        lifespan.alias("lifespan"),
        F.col("total_orders").cast("bigint").alias("total_orders"),
        "total_sales",
        "total_quantity",
        F.col("total_customers").cast("bigint").alias("total_customers"),
        F.round(F.col("avg_line_price"), 1).alias("avg_selling_price"),
        ratio_or("total_sales", "total_orders", F.lit(0)).cast("bigint").alias("avg_order_revenue"),
        ratio_or("total_sales", lifespan, F.col("total_sales"))
        .cast("bigint")
        .alias("avg_monthly_revenue"),
    )


def build_product_report(star: Star, as_of: AsOf = None) -> DataFrame:
    """Per-product KPI report over dated lines (not published)."""
    lines = lines_by_dimension(dated(star.fact), star.products, "product_key", [])
    return product_report_rows(product_totals(lines, star.fact), star.products, as_of)


def customer_report(
    spark: SparkSession, source: Source, as_of: AsOf = None
) -> DataFrame:
    """Build the customer report, publish it as ``report_customers`` and read it back."""
    publish_table(build_customer_report(star_of(spark, source), as_of), CUSTOMER_REPORT_TABLE)
    return read_published(spark, CUSTOMER_REPORT_TABLE)


def customer_report_view(spark: SparkSession, source: Source | None = None) -> DataFrame:
    """The published customer report; fails if it has not been published."""
    return read_published(spark, CUSTOMER_REPORT_TABLE)


def product_report(
    spark: SparkSession, source: Source, as_of: AsOf = None
) -> DataFrame:
    """Build the product report, publish it as ``report_products`` and read it back."""
    publish_table(build_product_report(star_of(spark, source), as_of), PRODUCT_REPORT_TABLE)
    return read_published(spark, PRODUCT_REPORT_TABLE)


def product_report_view(spark: SparkSession, source: Source | None = None) -> DataFrame:
    """The published product report; fails if it has not been published."""
    return read_published(spark, PRODUCT_REPORT_TABLE)


def sales_by_age_group(
    spark: SparkSession, source: Source, as_of: AsOf = None
) -> DataFrame:
    """Customer count and revenue per age group of the customer report.

    Counts report rows with a customer number; the revenue includes the
    unmatched row, which falls in '50 and above'.
    """
    report = build_customer_report(star_of(spark, source), as_of)
    return (
        report.groupBy("age_group")
        .agg(
            F.count("customer_number").alias("total_customer"),
            F.sum("total_sales").alias("total_sales"),
        )
        .orderBy(F.col("total_sales").desc_nulls_last(), "age_group")
    )


def publish_star_reports(
    spark: SparkSession, source: Source, as_of: AsOf = None
) -> DataFrame:
    """Load the star, build both reports and publish them; one row per table written.

    Both tables are written in full to new folders before either replaces its
    previous version, so a failed run leaves the old tables in place and a
    rerun produces the same tables.
    """
    star = star_of(spark, source)
    frames = [
        read_published(spark, name)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in _publish_both(star, as_of)
    ]
    return frames[0].unionByName(frames[1])


def _publish_both(star: Star, as_of: AsOf) -> list[str]:
    lines = dated(star.fact)
    by_customer = customer_totals(with_known_keys(lines, star.customers, "customer_key"), star.fact)
    by_product = product_totals(with_known_keys(lines, star.products, "product_key"), star.fact)
    reports = {
        CUSTOMER_REPORT_TABLE: customer_report_rows(by_customer, star.customers, as_of),
        PRODUCT_REPORT_TABLE: product_report_rows(by_product, star.products, as_of),
    }
    written = {name: write_version(report, name) for name, report in reports.items()}
    for name, location in written.items():
        switch_table(reports[name].sparkSession, name, location)
    return list(written)


def _customers_at(report: DataFrame, customers: DataFrame, day: Column) -> DataFrame:
    births = customers.select(F.col("customer_key").alias("_ck"), "birthdate")
    age = calendar_years(F.col("birthdate"), day)
    return report.join(births, F.col("customer_key") == F.col("_ck"), "left").select(
        *report.columns, age.alias("_age")
    ).withColumns(
        {
            "age": F.col("_age"),
            "age_group": age_group(F.col("_age")),
            "recency": calendar_months(F.col("last_order_date"), day),
        }
    ).drop("_age")


def redate_reports(
    spark: SparkSession, customers: DataFrame, as_of: AsOf = None, tables: Sequence[str] = REPORT_TABLES
) -> None:
    """Brings the published reports ``tables`` to the reporting date ``as_of``.

    Only ages and recencies depend on the date. They follow from the published
    rows and the customers' birth dates, so no order line is read. All tables
    are written before the first one switches.
    """
    day = as_of_date(as_of)
    written = {}
    for name in tables:
        report = read_published(spark, name)
        if name == CUSTOMER_REPORT_TABLE:
            dated_rows = _customers_at(report, customers, day)
        else:
            dated_rows = report.withColumn("recency_months", calendar_months(F.col("last_sale_date"), day))
        kept = {k: v for k, v in table_properties(spark, name).items() if k.startswith("starlens.")}
        written[name] = write_version(dated_rows, name), kept | {DATE_PROPERTY: reporting_day(as_of)}
    for name, (location, properties) in written.items():
        switch_table(spark, name, location, properties)


def redate_published_reports(
    spark: SparkSession, source: Source, as_of: AsOf = None, published_for: AsOf = None
) -> DataFrame:
    """Publishes both reports for one date, then brings them to ``as_of``.

    Returns the dated columns of every row of both tables as they now stand.
    """
    star = star_of(spark, source)
    _publish_both(star, published_for)
    redate_reports(spark, star.customers, as_of)
    by_customer = read_published(spark, CUSTOMER_REPORT_TABLE).select(
        F.lit(CUSTOMER_REPORT_TABLE).alias("table_name"),
        F.col("customer_key").alias("row_key"), "recency", "age", "age_group",
    )
    by_product = read_published(spark, PRODUCT_REPORT_TABLE).select(
        F.lit(PRODUCT_REPORT_TABLE).alias("table_name"),
        F.col("product_key").alias("row_key"),
        F.col("recency_months").alias("recency"),
        F.lit(None).cast("bigint").alias("age"),
        F.lit(None).cast("string").alias("age_group"),
    )
    return by_customer.unionByName(by_product)


def withdraw_orders(spark: SparkSession, star: Star, withdrawn: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Takes the orders in ``withdrawn`` (column ``order_number``) out of both published reports.

    Only the rows of customers and products with a dated line in such an order are
    replaced, by what their other lines add up to; those left without any lose
    their row. ``withdrawn`` must list every order taken out since the reports were
    last published in full, so that repeating it changes nothing.

    Returns one row per report row touched: ``table_name``, ``row_key``,
    ``change`` ('updated' or 'removed') and its totals as they now stand.
    """
    orders = withdrawn.select(F.col("order_number").alias("_order")).where("_order IS NOT NULL").distinct()
    lines = dated(star.fact).drop("price")
    marked = lines.join(orders, F.col("order_number") == F.col("_order"), "left").select(
        *lines.columns, F.col("_order").isNotNull().alias("_gone")
    )
    # Marked once: the lines of each report are read from here.
    folder = new_folder(spark, "marked-lines")
    marked.write.parquet(folder)
    marked = spark.read.schema(marked.schema).parquet(folder)
    reports = {
        CUSTOMER_REPORT_TABLE: ("customer_key", star.customers, customer_totals, customer_report_rows, "last_order_date"),
        PRODUCT_REPORT_TABLE: ("product_key", star.products, product_totals, product_report_rows, "last_sale_date"),
    }
    written, changes = {}, []
    for name, (key, dim, totals, rows, last) in reports.items():
        keyed = with_known_keys(marked, dim, key)
        # Lines of unknown keys share the NULL row.
        report_keys = checkpointed(keyed.where("_gone").select(key).distinct())
        now_there = totals(keyed.where("NOT _gone"), marked)
        now_there = now_there.join(report_keys, now_there[key].eqNullSafe(report_keys[key]), "left_semi")
        fresh = checkpointed(rows(now_there, dim, as_of))
        published = read_published(spark, name)
        kept = published.join(report_keys, published[key].eqNullSafe(report_keys[key]), "left_anti")
        written[name] = write_version(kept.unionByName(fresh.select(*published.columns)), name)
        now = fresh.select(F.col(key).alias("_key"), F.lit(True).alias("_there"), last, "total_orders", "total_sales", "total_quantity")
        changes.append(
            report_keys.join(now, report_keys[key].eqNullSafe(now["_key"]), "left").select(
                F.lit(name).alias("table_name"),
                F.col(key).alias("row_key"),
                F.when(F.col("_there"), "updated").otherwise("removed").alias("change"),
                F.col(last).alias("last_date"),
                "total_orders", "total_sales", "total_quantity",
            )
        )
    for name, location in written.items():
        switch_table(spark, name, location, {DATE_PROPERTY: reporting_day(as_of)})
    return changes[0].unionByName(changes[1])
