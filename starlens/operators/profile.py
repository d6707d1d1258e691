"""Table and column profiles: how big each table is and what its columns hold."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: table_name, column_count, row_count.

    Each count is a ``count(*)`` that reads no column data; the rows are
    combined with ``unionByName``.
    """
    rows = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name.lower()).alias("table_name"),
            F.lit(len(df.columns)).cast("bigint").alias("column_count"),
            F.col("row_count").cast("bigint").alias("row_count"),
        )
        for name, df in tables.items()
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column in schema order.

    Columns: column_name, ordinal_position (from 1), data_type (Spark simple
    type name), null_count and distinct_count (exact, non-NULL values).

    Each column is profiled by its own branch that reads only that column, so
    the table is read once in total (columnar storage) and every distinct count
    is a single-distinct aggregate: no row expansion multiplies the table by
    its column count. The one-row branches are combined with a union.
    """
    branches = []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f.name)
        branches.append(
            df.select(c)
            .agg(
                F.count_if(c.isNull()).cast("bigint").alias("null_count"),
                F.count_distinct(c).cast("bigint").alias("distinct_count"),
            )
            .select(
                F.lit(f.name).alias("column_name"),
                F.lit(i + 1).cast("bigint").alias("ordinal_position"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                "null_count",
                "distinct_count",
            )
        )
    out = branches[0]
    for b in branches[1:]:
        out = out.unionByName(b)
    return out.orderBy("ordinal_position")
