"""Segmentation: label rows by the first matching rule and count the segments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.functions.rules import Rule, first_match


def segment(df: DataFrame, name: str, rules: Sequence[Rule] | Column, default: str | None = None) -> DataFrame:
    """Adds column ``name`` labelling each row by the first matching rule.

    ``rules`` is a list of ``(condition, label)`` pairs with ``default`` as the
    fallback, or a ready label Column such as :func:`starlens.functions.cost_range`.
    """
    label = rules if isinstance(rules, Column) else first_match(rules, default or "")
    return df.withColumn(name, label)


def segment_counts(
    df: DataFrame, segment_col: str, counted: str, count_name: str
) -> DataFrame:
    """Rows per segment, counting non-NULL ``counted`` values, largest first."""
    return (
        df.groupBy(segment_col)
        .agg(F.count(counted).alias(count_name))
        .orderBy(F.col(count_name).desc(), F.col(segment_col).asc_nulls_first())
    )
