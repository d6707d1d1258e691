"""Data quality of the star: the problems the analyses absorb without error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.plans.common import Source, star_of
from starlens.sources.star import FACT_SCHEMA, Star

FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]


def _unknown_key_lines(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Per fact key absent from ``dim`` (NULL excluded): line count and revenue.

    Lines are counted per key first, so the anti-join sees one row per key.
    """
    per_key = (
        fact.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("sales_amount").alias("total_sales"),
        )
    )
    keys = dim.select(F.col(key).alias("_dk"))
    return per_key.join(keys, per_key[key] == keys["_dk"], "left_anti")


def _fingerprints(fact: DataFrame) -> DataFrame:
    """128 bits for each line, by which to tell lines apart with less to shuffle.

    Hashing skips NULLs, so their places are hashed too.
    """
    values = [*FACT_COLUMNS, *[F.col(c).isNull() for c in FACT_COLUMNS]]
    return fact.select(F.xxhash64(*values).alias("a"), F.xxhash64(F.lit(1), *values).alias("b"))


def _check(name: str, frame: DataFrame, value) -> DataFrame:
    return frame.select(
        F.lit(name).alias("check_name"),
        F.coalesce(value, F.lit(0)).cast("bigint").alias("problem_rows"),
    )


def integrity_checks(star: Star) -> DataFrame:
    """Eleven (check_name, problem_rows) rows; 0 means clean."""
    fact = star.fact
    per_line = fact.agg(
        F.count_if(F.col("customer_key").isNull()).alias("null_customer"),
        F.count_if(F.col("order_date").isNull()).alias("null_date"),
        F.count_if(F.col("order_number").isNull()).alias("null_order"),
        F.count_if(F.col("quantity") == 0).alias("zero_qty"),
        F.count_if(F.col("quantity") < 0).alias("negative_qty"),
        F.count_if(
            F.col("sales_amount") != F.col("quantity") * F.col("price")
        ).alias("mismatch"),
        F.count(F.lit(1)).alias("rows"),
    )
    distinct_rows = _fingerprints(fact).distinct().agg(F.count(F.lit(1))).scalar()
    unknown_customer = _unknown_key_lines(fact, star.customers, "customer_key").agg(
        F.sum("lines").alias("n")
    )
    unknown_product = _unknown_key_lines(fact, star.products, "product_key").agg(
        F.sum("lines").alias("n")
    )
    dup_customer = star.customers.agg(
        (F.count("customer_key") - F.count_distinct("customer_key")).alias("n")
    )
    dup_product = star.products.agg(
        (F.count("product_key") - F.count_distinct("product_key")).alias("n")
    )
    line_checks = per_line.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("check_name"),
                        F.col(col).cast("bigint").alias("problem_rows"),
                    )
                    for name, col in [
                        ("fact_null_customer", "null_customer"),
                        ("fact_null_date", "null_date"),
                        ("fact_null_order_number", "null_order"),
                        ("fact_zero_quantity", "zero_qty"),
                        ("fact_negative_quantity", "negative_qty"),
                        ("fact_amount_mismatch", "mismatch"),
                    ]
                ],
                F.struct(
                    F.lit("fact_repeated_lines").alias("check_name"),
                    (F.col("rows") - distinct_rows).cast("bigint").alias("problem_rows"),
                ),
            )
        )
    )
    parts = [
        _check("fact_unknown_customer", unknown_customer, F.col("n")),
        line_checks,
        _check("fact_unknown_product", unknown_product, F.col("n")),
        _check("customer_duplicate_key", dup_customer, F.col("n")),
        _check("product_duplicate_key", dup_product, F.col("n")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def star_integrity_check(spark: SparkSession, source: Source) -> DataFrame:
    """Counts of unknown and NULL keys, missing dates and order numbers, odd
    quantities, amounts that differ from quantity times price, repeated lines
    and repeated dimension keys."""
    return integrity_checks(star_of(spark, source))


def repeated_order_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Fact rows occurring more than once (all columns equal, NULLs equal), with copies.

    Grouping on all seven columns is partially aggregated on the map side, so a
    row copied many times costs one row per task before the shuffle.
    """
    fact = star_of(spark, source).fact
    return (
        fact.groupBy(*FACT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .orderBy(F.col("copies").desc(), *[F.col(c).asc_nulls_first() for c in FACT_COLUMNS])
    )


def unmatched_fact_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Fact keys with no dimension row, with their line counts and revenue."""
    star = star_of(spark, source)
    parts = [
        _unknown_key_lines(star.fact, dim, key).select(
            F.lit(kind).alias("key_kind"),
            F.col(key).alias("key_value"),
            "lines",
            "total_sales",
        )
        for kind, dim, key in [
            ("customer", star.customers, "customer_key"),
            ("product", star.products, "product_key"),
        ]
    ]
    return parts[0].unionByName(parts[1]).orderBy("key_kind", F.col("lines").desc(), "key_value")
