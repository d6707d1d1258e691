"""Measures and breakdowns, with aggregation pushed below dimension joins.

A :class:`Measure` knows how to aggregate order lines directly and how to split
into a partial aggregate and a merge step. The split lets
:func:`measure_by_dimension` aggregate the fact table by its own foreign key
*before* joining a dimension (eager aggregation): the join then sees one row
per key instead of one per order line, which removes the big fact-side join
shuffle and the skew of hot keys (map-side partial aggregation collapses a key
that holds a tenth of all lines into one row per task).

Sums, minima, maxima and counts merge exactly. A distinct count cannot be
summed across keys, because all unmatched fact keys merge into one NULL group;
its column is therefore kept as a grouping key of the partial aggregate and
counted distinct after the join.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.functions.arithmetic import truncating_div

SUM = "sum"
MIN = "min"
MAX = "max"
COUNT = "count"
ROWS = "rows"
DISTINCT = "distinct"
INT_MEAN = "int_mean"
MEAN = "mean"

#: Order lines that a task groups at a time where nearly every line is a group of
#: its own: some 200 MB in memory.
LINES_PER_TASK = 1_000_000


@dataclass(frozen=True)
class Measure:
    """An output column computed from the rows of a group.

    ``kind`` is one of sum, min, max, count (non-NULL values), rows (all rows),
    distinct (distinct non-NULL values), int_mean (sum div count, truncated
    toward zero) and mean (floating mean). ``column`` is a column name or a
    Column expression over the input rows.
    """

    name: str
    kind: str
    column: str | Column | None = None

    def expr(self) -> Column:
        if self.column is None:
            return F.lit(1)
        return F.col(self.column) if isinstance(self.column, str) else self.column

    # Direct aggregation over rows.
    def direct(self) -> Column:
        c = self.expr()
        if self.kind == SUM:
            out = F.sum(c)
        elif self.kind == MIN:
            out = F.min(c)
        elif self.kind == MAX:
            out = F.max(c)
        elif self.kind == COUNT:
            out = F.count(c)
        elif self.kind == ROWS:
            out = F.count(F.lit(1))
        elif self.kind == DISTINCT:
            out = F.count_distinct(c)
        elif self.kind == INT_MEAN:
            out = truncating_div(F.sum(c), F.count(c))
        elif self.kind == MEAN:
            out = F.sum(c) / F.nullif(F.count(c), F.lit(0))
        else:
            raise ValueError(f"unknown measure kind {self.kind!r}")
        return out.alias(self.name)

    # Partial aggregates over rows, keyed by output name.
    def partials(self) -> list[Column]:
        c = self.expr()
        p = f"_p_{self.name}"
        if self.kind in (SUM, MIN, MAX):
            return [getattr(F, self.kind)(c).alias(p)]
        if self.kind == COUNT:
            return [F.count(c).alias(p)]
        if self.kind == ROWS:
            return [F.count(F.lit(1)).alias(p)]
        if self.kind in (INT_MEAN, MEAN):
            return [F.sum(c).alias(p + "_s"), F.count(c).alias(p + "_n")]
        if self.kind == DISTINCT:
            return []
        raise ValueError(f"unknown measure kind {self.kind!r}")

    def distinct_key(self) -> Column | None:
        """For a distinct count, the value column kept as a partial grouping key."""
        if self.kind != DISTINCT:
            return None
        return self.expr().alias(f"_d_{self.name}")

    # Merge of partial aggregates into the final value.
    def merge(self) -> Column:
        p = f"_p_{self.name}"
        if self.kind == SUM:
            out = F.sum(p)
        elif self.kind == MIN:
            out = F.min(p)
        elif self.kind == MAX:
            out = F.max(p)
        elif self.kind in (COUNT, ROWS):
            out = F.sum(p).cast("bigint")
        elif self.kind == INT_MEAN:
            out = truncating_div(F.sum(p + "_s"), F.sum(p + "_n"))
        elif self.kind == MEAN:
            out = F.sum(p + "_s") / F.nullif(F.sum(p + "_n"), F.lit(0))
        elif self.kind == DISTINCT:
            out = F.count_distinct(f"_d_{self.name}")
        else:
            raise ValueError(f"unknown measure kind {self.kind!r}")
        return out.alias(self.name)


def total(name: str, column: str | Column) -> Measure:
    return Measure(name, SUM, column)


def minimum(name: str, column: str | Column) -> Measure:
    return Measure(name, MIN, column)


def maximum(name: str, column: str | Column) -> Measure:
    return Measure(name, MAX, column)


def count_of(name: str, column: str | Column) -> Measure:
    return Measure(name, COUNT, column)


def row_count(name: str) -> Measure:
    return Measure(name, ROWS)


def distinct_count(name: str, column: str | Column) -> Measure:
    return Measure(name, DISTINCT, column)


def int_mean(name: str, column: str | Column) -> Measure:
    return Measure(name, INT_MEAN, column)


def mean(name: str, column: str | Column) -> Measure:
    return Measure(name, MEAN, column)


def _named(by: Mapping[str, Column] | Sequence[str] | None) -> dict[str, Column]:
    if by is None:
        return {}
    if isinstance(by, Mapping):
        return dict(by)
    return {c: F.col(c) for c in by}


def breakdown(
    df: DataFrame,
    by: Mapping[str, Column] | Sequence[str] | None,
    measures: Sequence[Measure],
) -> DataFrame:
    """Measures per group of ``by``; an empty ``by`` gives one grand-total row.

    ``by`` is a list of column names or a mapping of output name to expression.
    Spark plans a partial (map-side) aggregate before the shuffle, so a hot
    group costs one row per task, not one per input row.
    """
    keys = [e.alias(n) for n, e in _named(by).items()]
    aggs = [m.direct() for m in measures]
    if not keys:
        return df.agg(*aggs)
    return df.groupBy(*keys).agg(*aggs)


def one_row_branches(df: DataFrame, measures: Sequence[Measure]) -> list[DataFrame]:
    """Whole-table measures as one-row DataFrames that each read only their columns.

    Plain measures share one aggregate; each distinct count gets its own
    single-distinct aggregate. Spark would otherwise compute several distinct
    counts in one aggregate by expanding every row once per distinct column.
    """
    plain = [m for m in measures if m.kind != DISTINCT]
    out = [df.agg(*[m.direct() for m in plain])] if plain else []
    out += [df.agg(m.direct()) for m in measures if m.kind == DISTINCT]
    return out


def measure_by_dimension(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    by: Sequence[str],
    measures: Sequence[Measure],
    fact_by: Mapping[str, Column] | None = None,
    dim_key: str | None = None,
) -> DataFrame:
    """Measures of fact lines grouped by dimension attributes (and fact periods).

    Semantics are those of ``fact LEFT JOIN dim ON fact.key = dim.dim_key``
    followed by ``GROUP BY by``: a line with no dimension row keeps NULL
    attributes, and when ``by`` holds the dimension's key, all unmatched lines
    form a single NULL-key group. ``by`` lists output columns, each either a
    dimension column or a name in ``fact_by`` (expressions over fact rows, such
    as the order year).

    The fact is first aggregated by (key, fact_by, distinct-count columns), then
    joined to the projected dimension, then merged by ``by``. Catalyst picks a
    broadcast of the dimension from its estimated size, and adaptive execution
    re-plans from runtime sizes; beyond that the join is a sort-merge join whose
    fact side is already aggregated.
    """
    fact_by = dict(fact_by or {})
    dim_key = dim_key or key
    dim_cols = [c for c in by if c not in fact_by]
    distinct_keys = [d for m in measures if (d := m.distinct_key()) is not None]
    if distinct_keys and dim_key in dim_cols:
        return _measure_per_key_then_attributes(fact, dim, key, by, measures, fact_by, dim_key)

    pre_keys = [F.col(key).alias("_fk")]
    pre_keys += [e.alias(n) for n, e in fact_by.items()]
    pre_keys += distinct_keys
    partials = [p for m in measures for p in m.partials()]
    if not partials:
        partials = [F.count(F.lit(1)).alias("_p_rows")]
    pre = fact.groupBy(*pre_keys).agg(*partials)

    d = dim.select(F.col(dim_key).alias("_dk"), *dim_cols)
    joined = pre.join(d, pre["_fk"] == d["_dk"], "left")
    merges = [m.merge() for m in measures]
    if not by:
        return joined.agg(*merges)
    return joined.groupBy(*by).agg(*merges)


def _measure_per_key_then_attributes(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    by: Sequence[str],
    measures: Sequence[Measure],
    fact_by: Mapping[str, Column],
    dim_key: str,
) -> DataFrame:
    """:func:`measure_by_dimension` when the groups include the dimension's key.

    Every other dimension attribute then has one value per group, so the
    measures, distinct counts included, are computed per key on the fact lines
    (:func:`measure_by_key`) and the attributes are joined to the one-row-per-key
    result afterwards. That spares the distinct-count plan a shuffle of the
    joined rows: the lines are shuffled once on (key, value), spreading a busy
    key over many tasks, and once more as partial counts per key.
    """
    per_key = measure_by_key(fact, dim, key, measures, fact_by, dim_key)
    attrs = [c for c in by if c not in fact_by and c != dim_key]
    if attrs:
        d = dim.select(F.col(dim_key).alias("_ak"), *attrs)
        per_key = per_key.join(d, per_key[dim_key] == d["_ak"], "left")
    return per_key.select(*by, *[m.name for m in measures])


def lines_by_dimension(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    attrs: Sequence[str],
    dim_key: str | None = None,
) -> DataFrame:
    """Order lines with dimension attributes attached (left join, no row lost).

    The fact's own key column is dropped and the dimension's kept, so unmatched
    lines carry a NULL key and group together.
    """
    dim_key = dim_key or key
    f = fact.withColumnRenamed(key, "_fk")
    d = dim.select(*dict.fromkeys([dim_key, *attrs]))
    return f.join(d, f["_fk"] == d[dim_key], "left").drop("_fk")


def measure_by_key(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    measures: Sequence[Measure],
    fact_by: Mapping[str, Column] | None = None,
    dim_key: str | None = None,
) -> DataFrame:
    """Measures per dimension key (and fact periods), aggregated at line level.

    For distinct counts, where pre-aggregation cannot shrink the fact. Each line
    is first mapped to its dimension key (NULL when unmatched) by a join with the
    dimension's key column alone. Spark broadcasts that column if its size allows;
    otherwise adaptive execution splits keys that many lines share. The output
    key column is named ``dim_key``; attributes are joined by the caller on the
    (one row per key) result.
    """
    fact_by = dict(fact_by or {})
    dim_key = dim_key or key
    keys = dim.select(F.col(dim_key).alias("_dk"))
    lines = (
        fact.join(keys, fact[key] == keys["_dk"], "left")
        .drop(key)
        .withColumnRenamed("_dk", dim_key)
    )
    if fact_by:
        lines = lines.withColumns(fact_by)
    return measure_lines(lines, [dim_key, *fact_by], measures, fact)


def tasks_for(lines: DataFrame) -> int:
    """Tasks to deal ``lines`` to: the set number of shuffle partitions, or more for many lines."""
    least = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, math.ceil(lines.count() / LINES_PER_TASK))


def dealt(df: DataFrame, *columns: str, tasks: int | None = None) -> DataFrame:
    """``df`` dealt to ``tasks`` by ``columns``, for a grouping by them with many groups.

    The number of tasks is stated, by default as the set number of shuffle
    partitions, since adaptive execution would merge partitions by their
    compressed size, and hash tables of so many groups take many times that in
    memory. Where groups grow with the order lines, it comes from :func:`tasks_for`.
    """
    return df.repartition(tasks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def dealt_in_order(df: DataFrame, *columns: str, tasks: int) -> DataFrame:
    """``df`` dealt to ``tasks`` by ranges of ``columns``, a key and its values.

    A key's rows meet in one task, or in as many as a busy key needs. Each task then
    counts whole keys, so that the counts sent on don't grow with the number of tasks,
    and rows that travel together are alike and compress well.
    """
    return df.repartitionByRange(tasks, *columns)


def measure_lines(
    lines: DataFrame, group: Sequence[str], measures: Sequence[Measure], source: DataFrame | None = None
) -> DataFrame:
    """Measures of ``lines`` per ``group``, several distinct counts among them.

    ``source`` has about as many rows as ``lines`` and is counted in their place,
    which spares the joins that ``lines`` come from.

    Plain measures are aggregated by themselves, so that a task sends one row per
    group. Every distinct count is a pass over (group, value) pairs, which carry
    nothing else and are dealt to tasks before repeats are dropped: few repeat
    within one task, and a hash table of them all would only take memory.
    """
    distincts = [m for m in measures if m.kind == DISTINCT]
    plain = [m for m in measures if m.kind != DISTINCT]
    parts = [lines.groupBy(*group).agg(*[m.direct() for m in plain])] if plain else []
    tasks = tasks_for(lines if source is None else source) if distincts else None
    for m in distincts:
        pairs = dealt(lines.select(*group, m.expr().alias("_v")), *group, "_v", tasks=tasks).distinct()
        parts.append(pairs.groupBy(*group).agg(F.count("_v").alias(m.name)))
    if len(parts) == 1:
        return parts[0].select(*group, *[m.name for m in measures])
    # Every part has one row per group and knows its own measures alone.
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return rows.groupBy(*group).agg(*[F.max(m.name).alias(m.name) for m in measures])
