"""Reusable DataFrame operators, independent of the sales schema.

Profiles, dimension members and date extents, measures and breakdowns (with
aggregation pushed below dimension joins), top-N and rank filters, exact
equal-sized bands (a distributed NTILE), calendar trends, running totals and
period comparisons, shares of a total, segmentation, and publishing results as
named tables.
"""

from starlens.operators.explore import date_extent, dimension_members
from starlens.operators.measures import (
    Measure,
    breakdown,
    count_of,
    distinct_count,
    int_mean,
    lines_by_dimension,
    maximum,
    mean,
    measure_by_dimension,
    measure_by_key,
    minimum,
    row_count,
    total,
)
from starlens.operators.profile import profile_columns, profile_tables
from starlens.operators.ranking import quantile_bands, rank_at_most, top_n, with_rank
from starlens.operators.segment import segment, segment_counts
from starlens.operators.share import share_of_total
from starlens.operators.time import against_own_history, period_columns, running, trend

__all__ = [
    "Measure",
    "against_own_history",
    "breakdown",
    "count_of",
    "date_extent",
    "dimension_members",
    "distinct_count",
    "int_mean",
    "lines_by_dimension",
    "maximum",
    "mean",
    "measure_by_dimension",
    "measure_by_key",
    "minimum",
    "period_columns",
    "profile_columns",
    "profile_tables",
    "quantile_bands",
    "rank_at_most",
    "row_count",
    "running",
    "segment",
    "segment_counts",
    "share_of_total",
    "top_n",
    "total",
    "trend",
    "with_rank",
]
