"""Top-N lists and rank filters.

``top_n`` keeps ``orderBy`` next to ``limit`` so Spark plans a
TakeOrderedAndProject: each task keeps its best ``n`` rows and only those reach
the final merge. ``rank_at_most`` filters on a rank directly, which Spark turns
into a per-partition group limit before the shuffle, so even a global rank only
moves the leading rows (and their ties) to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(measure: str, ascending: bool) -> Column:
    # A NULL measure counts as lowest in both directions.
    c = F.col(measure)
    return c.asc_nulls_first() if ascending else c.desc_nulls_last()


def top_n(
    df: DataFrame,
    measure: str,
    n: int,
    ascending: bool = False,
    tie_keys: Sequence[str] = (),
) -> DataFrame:
    """The ``n`` rows with the largest (or smallest) ``measure``.

    Ties at the cut are broken by ``tie_keys`` ascending with NULLs first, so
    the result is deterministic.
    """
    order = [_order(measure, ascending)]
    order += [F.col(k).asc_nulls_first() for k in tie_keys]
    return df.orderBy(*order).limit(n)


def with_rank(
    df: DataFrame,
    measure: str,
    rank_name: str,
    partition_by: Sequence[str] = (),
    ascending: bool = False,
) -> DataFrame:
    """Adds the competition rank of ``measure`` (equal values share a rank)."""
    w = Window.partitionBy(*partition_by).orderBy(_order(measure, ascending))
    return df.withColumn(rank_name, F.rank().over(w).cast("bigint"))


def rank_at_most(
    df: DataFrame,
    measure: str,
    n: int,
    rank_name: str,
    partition_by: Sequence[str] = (),
    ascending: bool = False,
) -> DataFrame:
    """Rows whose competition rank is ``n`` or better; ties may add rows."""
    ranked = with_rank(df, measure, rank_name, partition_by, ascending)
    return ranked.where(F.col(rank_name) <= n)


# monotonically_increasing_id keeps the record number within a partition in
# its lower 33 bits and the partition id above them.
_RECORD_BITS = 33


def quantile_bands(
    df: DataFrame,
    value: str,
    n: int,
    band_name: str,
    tie_keys: Sequence[str],
) -> DataFrame:
    """Adds the band (1 to ``n``) of each row's ``value``, as SQL ``NTILE(n)``.

    Rows are ordered by ``value`` ascending (NULL first) and then ``tie_keys``,
    which must make the order total; band 1 holds the smallest values. Bands
    differ in size by at most one row, the larger ones first.

    A global window would put every row into one task. Instead a sort spreads
    the rows over range partitions in order, each row takes its position
    within its partition from ``monotonically_increasing_id``, and the sorted,
    numbered rows are checkpointed so every later read sees the same numbers.
    Per-partition row counts (one row per partition) then give each partition
    its offset, and the global position fixes the band.
    """
    order = [F.col(value).asc_nulls_first()] + [F.col(k).asc_nulls_first() for k in tie_keys]
    numbered = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn(
            "_pos",
            F.monotonically_increasing_id()
            - F.shiftleft(F.col("_part").cast("bigint"), _RECORD_BITS),
        )
        .checkpoint(eager=True)
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        numbered.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select(
            "_part",
            F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"),
            F.sum("_rows").over(Window.partitionBy()).alias("_total"),
        )
    )
    # One row per partition of the sort: bounded by the partition count.
    ranked = numbered.join(F.broadcast(offsets), "_part")
    rank0 = F.col("_offset") + F.col("_pos")
    size = F.floor(F.col("_total") / n)
    extra = F.col("_total") - size * n
    in_large = rank0 < extra * (size + 1)
    band = F.when(in_large, F.floor(rank0 / (size + 1))).otherwise(
        extra + F.floor(F.try_divide(rank0 - extra * (size + 1), size))
    ) + 1
    return ranked.withColumn(band_name, band.cast("int")).drop(
        "_part", "_pos", "_offset", "_total"
    )
