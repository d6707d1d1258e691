"""Splitting the order lines into those that analyses can place and the others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.functions.rules import first_match
from starlens.operators.keys import with_known_keys
from starlens.operators.publish import read_published, switch_table, write_version
from starlens.plans.common import Source, star_of
from starlens.sources.star import FACT_SCHEMA, Star

CLEAN_TABLE = "clean_sales"
QUARANTINE_TABLE = "quarantined_sales"

#: What can become of an order line; the first that applies counts.
OUTCOMES = ["undated", "unknown_customer", "unknown_product", "clean"]


def with_outcome(star: Star) -> DataFrame:
    """Every order line with its ``outcome``, one of :data:`OUTCOMES`.

    Returns, zero quantities and unknown amounts are no faults.
    """
    lines = star.fact
    for key, dim in (("customer_key", star.customers), ("product_key", star.products)):
        lines = with_known_keys(lines.withColumn(f"_{key}", F.col(key)), dim, f"_{key}", key)
    undated, unknown_customer, unknown_product, clean = OUTCOMES
    outcome = first_match(
        [
            (F.col("order_date").isNull(), undated),
            (F.col("_customer_key").isNull(), unknown_customer),
            (F.col("_product_key").isNull(), unknown_product),
        ],
        clean,
    )
    return lines.select(*FACT_SCHEMA.fieldNames(), outcome.alias("outcome"))


def publish_clean_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Publishes ``clean_sales`` and ``quarantined_sales`` and counts each outcome.

    Lines are judged once and written to one folder per outcome. The folder of
    clean lines becomes the new version of its table as it is; the few others
    are written once more, with their outcomes. Then both tables switch. The
    returned totals are read from the published tables, one row per outcome
    even where no line has it.
    """
    judged = with_outcome(star_of(spark, source))
    folder = write_version(judged, CLEAN_TABLE, partition_by=["outcome"])
    staged = spark.read.schema(judged.schema).parquet(folder)
    clean = staged.where(F.col("outcome") == OUTCOMES[-1]).drop("outcome")
    quarantined = write_version(staged.where(F.col("outcome") != OUTCOMES[-1]), QUARANTINE_TABLE)
    if clean.isEmpty():
        kept_in = write_version(clean, CLEAN_TABLE)
    else:
        kept_in = f"{folder}/outcome={OUTCOMES[-1]}"
    switch_table(spark, CLEAN_TABLE, kept_in)
    switch_table(spark, QUARANTINE_TABLE, quarantined)
    kept = read_published(spark, CLEAN_TABLE).withColumn("outcome", F.lit(OUTCOMES[-1]))
    every = spark.createDataFrame([(o,) for o in OUTCOMES], "outcome string")
    totals = (
        kept.unionByName(read_published(spark, QUARANTINE_TABLE))
        .groupBy("outcome")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("sales_amount").alias("total_sales"),
            F.sum("quantity").alias("total_quantity"),
        )
    )
    return every.join(totals, "outcome", "left").select(
        "outcome",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("lines", "total_sales", "total_quantity")],
    )
