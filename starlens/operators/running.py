"""Exact ranks and running totals over any number of rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.storage import checkpointed


def with_running_totals(
    df: DataFrame, order: Sequence[Column], rank_name: str, totals: Mapping[str, str]
) -> DataFrame:
    """Numbers the rows of ``df`` from 1 in ``order`` and sums columns along it.

    ``totals`` maps a column to the name of its running total, which includes
    the row itself; NULL counts as 0. ``order`` must decide every tie.

    A window over the whole table would put every row into one task. Here a
    sort deals the rows to range partitions, each partition numbers and sums
    its own rows, and one row per partition carries what came before it. The
    sorted rows are checkpointed, so that both readings see the same partitions.
    """
    placed = checkpointed(
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_place", F.monotonically_increasing_id())
    )
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = {"_rows": F.lit(1), **{f"_sum_{name}": F.col(c) for c, name in totals.items()}}
    starts = (
        placed.groupBy("_part")
        .agg(*[F.sum(c).alias(name) for name, c in sums.items()])
        .select("_part", *[F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(n) for n in sums])
    )
    within = Window.partitionBy("_part").orderBy("_place").rowsBetween(Window.unboundedPreceding, 0)
    # One row per sort partition, whatever the number of rows.
    return placed.join(F.broadcast(starts), "_part").select(
        *df.columns,
        (F.col("_rows") + F.row_number().over(within)).alias(rank_name),
        *[
            (F.col(f"_sum_{name}") + F.coalesce(F.sum(c).over(within), F.lit(0))).alias(name)
            for c, name in totals.items()
        ],
    )
