"""Reading the corpus tables and the two totals every ordered operator needs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# monotonically_increasing_id keeps the row's number within its partition in
# the lower 33 bits.
_ROW_BITS = 33


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a corpus folder, one Parquet file or a folder of them."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, prefixed until no column of ``df`` has the name (any case)."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted


def running_totals(df: DataFrame, order: Sequence[Column], totals: dict[str, str]) -> DataFrame:
    """Adds, for each ``{column: name}``, the sum of ``column`` over all earlier rows.

    Rows are earlier by ``order``, which must make the order total; nulls count
    as zero. A global window would put all rows into one task. Here a sort
    spreads them over range partitions, so that a key with a third of all rows
    is split too; each partition sums its own rows, and one row per partition
    carries the sum of the partitions before it. The sorted rows are
    checkpointed: partition numbers must not change between the two reads.
    """
    part, row, before = (free_name(df, n) for n in ("part", "row", "before"))
    placed = (
        df.orderBy(*order)
        .withColumn(part, F.spark_partition_id())
        .withColumn(row, F.monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1))
        .checkpoint()
    )
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    sums = placed.groupBy(part).agg(*(F.sum(c).alias(name) for c, name in totals.items()))
    starts = sums.select(
        part,
        F.struct(
            *(F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(n) for n in totals.values())
        ).alias(before),
    )
    within = Window.partitionBy(part).orderBy(row).rowsBetween(Window.unboundedPreceding, -1)
    # One row per sort partition: its size follows the partition count alone.
    return (
        placed.join(F.broadcast(starts), part)
        .withColumns(
            {
                name: F.col(before)[name] + F.coalesce(F.sum(c).over(within), F.lit(0))
                for c, name in totals.items()
            }
        )
        .drop(part, row, before)
    )
