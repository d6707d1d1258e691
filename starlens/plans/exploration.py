"""Exploring the star: table and column profiles, dimension members, date ranges
and customer ages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.functions.calendar import as_of_date, calendar_years
from starlens.functions.rules import age_group
from starlens.operators.explore import date_extent, dimension_members
from starlens.operators.profile import profile_columns, profile_tables
from starlens.plans.common import Source, star_of


def table_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Each star table with its column count and row count."""
    return profile_tables(star_of(spark, source).tables())


def column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Each customer column with its position, type, NULL count and distinct count."""
    return profile_columns(star_of(spark, source).customers)


def customer_countries(spark: SparkSession, source: Source) -> DataFrame:
    """Every distinct country value of the customer dimension, NULL included."""
    return dimension_members(star_of(spark, source).customers, ["country"])


def product_hierarchy(spark: SparkSession, source: Source) -> DataFrame:
    """Distinct (category, subcategory, product_name) triples, sorted."""
    return dimension_members(
        star_of(spark, source).products,
        ["category", "subcategory", "product_name"],
        ordered=True,
    )


def order_date_bounds(spark: SparkSession, source: Source) -> DataFrame:
    """First and last order date."""
    return date_extent(
        star_of(spark, source).fact, "order_date", "first_order_date", "last_order_date"
    )


def order_date_span(spark: SparkSession, source: Source) -> DataFrame:
    """First and last order date and the calendar years and months between them."""
    out = date_extent(
        star_of(spark, source).fact,
        "order_date",
        "first_order_date",
        "last_order_date",
        span=True,
    )
    return out.select(
        "first_order_date",
        "last_order_date",
        F.col("span_years").alias("order_range_years"),
        F.col("span_months").alias("order_range_months"),
    )


def customer_age_extremes(
    spark: SparkSession, source: Source, as_of: str | dt.date | None = None
) -> DataFrame:
    """Oldest and youngest birthdates and their calendar-year ages on ``as_of``."""
    out = date_extent(
        star_of(spark, source).customers,
        "birthdate",
        "oldest_birthdate",
        "youngest_birthdate",
        age=True,
        as_of=as_of,
    )
    return out.select(
        "oldest_birthdate",
        F.col("oldest_birthdate_age").alias("oldest_age"),
        "youngest_birthdate",
        F.col("youngest_birthdate_age").alias("youngest_age"),
    )


def customers_by_age(
    spark: SparkSession, source: Source, as_of: str | dt.date | None = None
) -> DataFrame:
    """Customer rows per age group on ``as_of`` (every row, ordered or not)."""
    customers = star_of(spark, source).customers
    age = calendar_years(F.col("birthdate"), as_of_date(as_of))
    return (
        customers.groupBy(age_group(age).alias("age_group"))
        .agg(F.count("customer_key").alias("total_customers"))
        .orderBy(F.col("total_customers").desc(), "age_group")
    )
