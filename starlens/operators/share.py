"""Part-to-whole: each group's share of a total."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlens.functions.text import percent_text


def share_of_total(
    grouped: DataFrame,
    measure: str,
    total_name: str,
    share_name: str,
    within: Sequence[str] = (),
    as_text: bool = False,
    scale: int = 2,
) -> DataFrame:
    """Adds the total of ``measure`` and each row's percentage of it.

    ``grouped`` already holds one row per group. Without ``within`` the total is
    the grand total, computed once as a scalar subquery and inlined as a
    literal, so no window pulls all groups into one task and no join is needed.
    With ``within`` (for example the year) the total is per partition of those
    columns. The percentage is ``100 * measure / total`` in floating point,
    rounded to ``scale`` decimals, NULL when the total is 0 or NULL; with
    ``as_text`` it is written as text such as ``9.04%``.
    """
    if within:
        total = F.sum(measure).over(Window.partitionBy(*within))
    else:
        total = grouped.agg(F.sum(measure)).scalar()
    out = grouped.withColumn(total_name, total)
    pct = F.try_divide(
        F.lit(100.0) * F.col(measure), F.nullif(F.col(total_name), F.lit(0)).cast("double")
    )
    share = percent_text(pct, scale) if as_text else F.round(pct, scale)
    return out.withColumn(share_name, share)
