"""People behind the customer records: the same person registered more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.operators.components import connected_components
from starlens.plans.common import Source, star_of


def _links(customers: DataFrame, shared: Column) -> DataFrame:
    """Links each record to the first one with the same ``shared`` value.

    One link per record is enough to join the group, however common the value.
    """
    records = customers.select("customer_key", shared.alias("shared")).where("shared IS NOT NULL")
    first = (
        records.groupBy("shared")
        .agg(F.min("customer_key").alias("first_key"), F.count(F.lit(1)).alias("records"))
        .where("records > 1")
    )
    return records.join(first, "shared").select(
        F.col("customer_key").alias("a"), F.col("first_key").alias("b")
    )


def merge_customer_registrations(spark: SparkSession, source: Source) -> DataFrame:
    """The person behind every customer record, so that people can be counted once.

    Records that share a ``customer_id`` or a ``customer_number`` (compared
    exactly; blank ones are unknown) are one person, also through a chain of
    other records. ``person_key`` is the person's smallest ``customer_key``,
    ``registrations`` the number of its records.
    """
    customers = star_of(spark, source).customers
    number = F.when(F.trim("customer_number") != "", F.col("customer_number"))
    links = _links(customers, F.col("customer_id")).union(_links(customers, number))
    people = connected_components(links).withColumnRenamed("node", "customer_key")
    sizes = people.groupBy("root").agg(F.count(F.lit(1)).alias("records"))
    merged = people.join(sizes, "root")
    return customers.select("customer_key").join(merged, "customer_key", "left").select(
        "customer_key",
        F.coalesce("root", "customer_key").alias("person_key"),
        F.coalesce("records", F.lit(1)).cast("bigint").alias("registrations"),
    )
