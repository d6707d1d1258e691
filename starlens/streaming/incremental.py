"""Merging delivered batches of order lines into published tables of totals.

Each call merges one batch, identified by a caller-chosen ``batch_id``, into a
table such as a report. Its keys are dealt to ``BUCKETS`` buckets by hash, and all
state is kept by bucket under a store folder, so that a merge reads and writes
only the buckets that its batch touches:

* ``ledger/batch_id=N`` lists the buckets that batch N touched. It is written
  last: a batch counts as merged only once everything else for it is written.
* ``sums/batch_id=N`` holds what batch N adds to the sums, minima and maxima.
* ``totals/batch_id=N`` holds the totals of the touched buckets after batch N.
  A bucket's current totals are those of the last merged batch that touched it.
* ``pairs_<count>/batch_id=N`` holds the (key, value) pairs that batch N saw
  first, for each distinct count; together the merged batches hold every pair
  once, which keeps distinct counts exact. ``compacted_<count>/batch_id=N``
  holds those of all batches up to N in one place, written once
  ``compact_every`` batches have piled up, and ``compactions_<count>`` marks
  the complete ones.

A batch already in the ledger changes nothing. A run that fails part-way leaves
folders for a batch that is not in the ledger; they are ignored and overwritten
when the batch is run again, so a rerun never counts a batch twice.

The table records the store, the last batch and the reporting date it
shows. If these are what the ledger says, a merge replaces only the rows of
changed keys; otherwise (another job wrote the table, a run stopped half-way,
another date is asked for) it is made anew from the totals, without order lines.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from starlens.operators.keys import with_known_keys
from starlens.operators.measures import dealt, dealt_in_order, tasks_for
from starlens.operators.publish import publish_table, read_published, table_properties
from starlens.plans.reports import (
    CUSTOMER_REPORT_TABLE,
    DATE_PROPERTY,
    PRODUCT_REPORT_TABLE,
    customer_report_rows,
    product_report_rows,
    reporting_day,
)
from starlens.plans.common import dated
from starlens.streaming.tables import STATE_PROPERTY, same_keys, upsert_table

AsOf = str | dt.date | None

#: Merged batches whose new pairs are rewritten into one folder.
COMPACT_EVERY = 16

#: Buckets of a store, to be set with the number of keys: a batch rewrites the
#: totals of those that it touches.
BUCKETS = 64

#: Lines of a batch that is small enough to look its values up in the history
#: where that lies, instead of shuffling both.
FEW_LINES = 20_000

#: Table property with the last batch that a report shows.
BATCH_PROPERTY = "starlens.last_batch"


@dataclass(frozen=True)
class TotalsSpec:
    """What to keep per ``keys``: sums, minima, maxima and exact distinct counts.

    With ``many_keys``, few lines share their keys: lines are then dealt out before
    they are added up, as adding up first would hold nearly every line in memory.
    """

    keys: tuple[str, ...]
    sums: dict[str, Column] = field(default_factory=dict)
    mins: dict[str, Column] = field(default_factory=dict)
    maxs: dict[str, Column] = field(default_factory=dict)
    distincts: dict[str, str] = field(default_factory=dict)
    many_keys: bool = False

    def merged(self, *counts: str) -> list[Column]:
        """Aggregates that merge partial totals, and the distinct ``counts`` among them."""
        return [
            *[F.sum(n).alias(n) for n in self.sums],
            *[F.min(n).alias(n) for n in self.mins],
            *[F.max(n).alias(n) for n in self.maxs],
            *[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(n) for n in counts],
        ]


def _ledger(spark: SparkSession, folder: str) -> DataFrame | None:
    """Marker rows (``bucket``, ``written_at``, ``batch_id``) under ``folder``, if there are any."""
    try:
        return spark.read.parquet(folder)
    except AnalysisException:
        return None


def _batch_ids(spark: SparkSession, folder: str) -> list[int]:
    marks = _ledger(spark, folder)
    if marks is None:
        return []
    written = marks.groupBy("batch_id").agg(F.max("written_at").alias("at")).orderBy("at", "batch_id")
    return [r["batch_id"] for r in written.collect()]


def merged_batches(spark: SparkSession, store: str) -> list[int]:
    """Ids of the batches already merged into ``store``, in the order of merging."""
    return _batch_ids(spark, f"{store}/ledger")


def _mark(spark: SparkSession, folder: str, batch_id: int, buckets: Iterable[int] = ()) -> None:
    """Writes the marker of ``batch_id``: one row, and one per bucket."""
    rows = F.array(F.lit(None).cast("int"), *[F.lit(b) for b in buckets])
    marks = spark.range(1, numPartitions=1).select(F.explode(rows).alias("bucket"), F.current_timestamp().alias("written_at"))
    marks.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def _write(df: DataFrame, folder: str, batch_id: int) -> None:
    """Writes ``df`` as batch ``batch_id`` of ``folder``, sorted so that reads can skip buckets."""
    df.sortWithinPartitions("bucket").write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def _read(spark: SparkSession, folder: str, schema: T.StructType, batches: Iterable[int]) -> DataFrame:
    """Rows that ``batches`` wrote under ``folder``, with their ``batch_id``."""
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.IntegerType())])
    paths = [f"{folder}/batch_id={n}" for n in batches]
    if not paths:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", folder).parquet(*paths)


def _current_totals(
    spark: SparkSession, store: str, schema: T.StructType, buckets: list[int] | None = None
) -> DataFrame:
    """The latest totals of ``buckets``, or of all."""
    marks = _ledger(spark, f"{store}/ledger")
    latest: dict[int, list[int]] = {}
    if marks is not None:
        newest = marks.where("bucket IS NOT NULL").groupBy("bucket").agg(F.max_by("batch_id", "written_at").alias("n"))
        # One row per bucket.
        for r in newest.collect():
            if buckets is None or r["bucket"] in buckets:
                latest.setdefault(r["n"], []).append(r["bucket"])
    wanted = F.lit(False)
    for n, held in latest.items():
        wanted = wanted | ((F.col("batch_id") == n) & F.col("bucket").isin(held))
    return _read(spark, f"{store}/totals", schema, latest).where(wanted).drop("batch_id")


def _pair_history(
    spark: SparkSession, store: str, name: str, schema: T.StructType, done: list[int], compact_every: int
) -> DataFrame:
    """The first-seen pairs of the merged batches ``done`` for the distinct count ``name``."""
    marks = f"{store}/compactions_{name}"
    compacted = f"{store}/compacted_{name}"
    through = max((b for b in _batch_ids(spark, marks) if b in done), key=done.index, default=None)
    later = done if through is None else done[done.index(through) + 1 :]
    history = _read(spark, f"{store}/pairs_{name}", schema, later)
    if through is not None:
        history = _read(spark, compacted, schema, [through]).unionByName(history)
    if done and len(later) >= compact_every:
        _write(history.drop("batch_id"), compacted, done[-1])
        _mark(spark, marks, done[-1])
        history = _read(spark, compacted, schema, done[-1:])
    return history.drop("batch_id")


def _bucket(spec: TotalsSpec, buckets: int) -> Column:
    return F.pmod(F.hash(*spec.keys), F.lit(buckets)) if spec.keys else F.lit(0)


def _sums(lines: DataFrame, spec: TotalsSpec, buckets: int) -> DataFrame:
    """Sums, minima and maxima of ``lines`` per key."""
    return (
        lines.groupBy(*spec.keys)
        .agg(
            *[F.sum(e).alias(n) for n, e in spec.sums.items()],
            *[F.min(e).alias(n) for n, e in spec.mins.items()],
            *[F.max(e).alias(n) for n, e in spec.maxs.items()],
        )
        .withColumn("bucket", _bucket(spec, buckets))
    )


def _totals_schema(sums: DataFrame, spec: TotalsSpec) -> T.StructType:
    return T.StructType([*sums.schema.fields, *[T.StructField(n, T.LongType()) for n in spec.distincts]])


def _spread(pairs: DataFrame, columns: Sequence[str], tasks: int | None) -> DataFrame:
    return dealt_in_order(pairs, *columns, tasks=tasks) if tasks else pairs.repartition(*columns)


def _first_seen(pairs: DataFrame, earlier: DataFrame, tasks: int | None) -> DataFrame:
    """The distinct rows of ``pairs`` that are not in ``earlier``.

    Without a number of ``tasks``, the pairs are few and are sent to where the
    earlier ones lie. Otherwise both are dealt by ranges of key and value, so that
    a busy key spreads over several tasks and the others stay whole.
    """
    columns = pairs.columns
    if not tasks:
        earlier = earlier.join(F.broadcast(pairs), same_keys(earlier, pairs, columns), "left_semi")
    both = pairs.withColumn("_seen", F.lit(False)).unionByName(earlier.withColumn("_seen", F.lit(True)))
    return _spread(both, columns, tasks).groupBy(*columns).agg(F.max("_seen").alias("_seen")).where("NOT _seen").drop("_seen")


def merge_batch(
    spark: SparkSession,
    lines: DataFrame,
    batch_id: int,
    spec: TotalsSpec,
    store: str,
    done: list[int],
    compact_every: int = COMPACT_EVERY,
    buckets: int = BUCKETS,
) -> tuple[DataFrame, list[int]]:
    """Merges the ``lines`` of a batch not in ``done`` into the totals kept in ``store``.

    Returns the new totals of the touched buckets, and these buckets; the caller
    marks the batch as merged.
    """
    keys = spec.keys
    sums = _sums(dealt(lines, *keys, tasks=tasks_for(lines)) if spec.many_keys else lines, spec, buckets)
    schema = _totals_schema(sums, spec)
    _write(sums, f"{store}/sums", batch_id)
    sums = spark.read.schema(sums.schema).parquet(f"{store}/sums/batch_id={batch_id}")
    touched = [r["bucket"] for r in sums.select("bucket").distinct().collect()]

    added = [sums]
    few = bool(spec.distincts) and lines.limit(FEW_LINES + 1).count() <= FEW_LINES
    tasks = tasks_for(lines) if spec.distincts and not few else None
    for name, column in spec.distincts.items():
        pairs = lines.where(F.col(column).isNotNull()).select(*keys, F.col(column).alias("value"))
        kept = T.StructType([*pairs.schema.fields, T.StructField("bucket", T.IntegerType())])
        if done:
            earlier = _pair_history(spark, store, name, kept, done, compact_every)
            earlier = earlier.where(F.col("bucket").isin(touched)).drop("bucket")
            # A file of pairs holds their number, so counting them reads nothing else.
            new = _first_seen(pairs, earlier, tasks and tasks + tasks_for(earlier))
        else:
            new = _spread(pairs, pairs.columns, tasks).distinct()
        _write(new.withColumn("bucket", _bucket(spec, buckets)), f"{store}/pairs_{name}", batch_id)
        counted = _read(spark, f"{store}/pairs_{name}", kept, [batch_id]).groupBy(*keys, "bucket")
        added.append(counted.agg(F.count(F.lit(1)).alias(name)))

    if done:
        added.append(_current_totals(spark, store, schema, touched))
    if len(added) > 1:
        rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), added)
        if spec.many_keys:
            rows = dealt(rows, *keys, tasks=tasks_for(rows))
        totals = rows.groupBy(*keys, "bucket").agg(*spec.merged(*spec.distincts))
        _write(totals, f"{store}/totals", batch_id)
    else:
        # The sums are sorted already.
        sums.write.mode("overwrite").parquet(f"{store}/totals/batch_id={batch_id}")
    return _read(spark, f"{store}/totals", schema, [batch_id]).drop("batch_id"), touched


def merge_into_table(
    spark: SparkSession,
    lines: DataFrame,
    batch_id: int,
    spec: TotalsSpec,
    store: str,
    table: str,
    shape: Callable[[DataFrame], DataFrame],
    dim: DataFrame | None = None,
    day: str | None = None,
    compact_every: int = COMPACT_EVERY,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Merges a batch into the totals and shows them in ``table``, shaped by ``shape``.

    With ``dim``, lines whose key it lacks count for the NULL key. ``day`` is the
    reporting date of the table, if it has one. ``buckets`` must stay the same
    for all batches of a store.
    """
    done = merged_batches(spark, store)
    shown = table_properties(spark, table)
    schema = _totals_schema(_sums(lines, spec, buckets), spec)
    fresh = batch_id not in done
    if fresh:
        if dim is not None:
            lines = with_known_keys(lines, dim, *spec.keys)
        totals, touched = merge_batch(spark, lines, batch_id, spec, store, done, compact_every, buckets)
    expected = {STATE_PROPERTY: store, BATCH_PROPERTY: str(done[-1]) if done else ""}
    expected |= {DATE_PROPERTY: day} if day else {}
    current = all(shown.get(name) == value for name, value in expected.items())
    properties = expected | ({BATCH_PROPERTY: str(batch_id)} if fresh else {})
    if fresh and len(touched) == buckets:
        publish_table(shape(totals), table, properties=properties)
    elif fresh and current:
        keys = spark.read.parquet(f"{store}/sums/batch_id={batch_id}").select(*spec.keys)
        changed = totals.join(keys, same_keys(totals, keys, spec.keys), "left_semi")
        upsert_table(shape(changed), table, spec.keys, properties=properties)
    elif not current:
        rest = _current_totals(spark, store, schema)
        if fresh:
            rest = rest.where(~F.col("bucket").isin(touched)).unionByName(totals)
        publish_table(shape(rest), table, properties=properties)
    if fresh:
        _mark(spark, f"{store}/ledger", batch_id, touched)
    return read_published(spark, table)


def customer_totals_spec() -> TotalsSpec:
    """Per customer key: sales, units, first and last date, distinct orders."""
    return TotalsSpec(
        keys=("customer_key",),
        sums={"total_sales": F.col("sales_amount"), "total_quantity": F.col("quantity")},
        mins={"first_order_date": F.col("order_date")},
        maxs={"last_order_date": F.col("order_date")},
        distincts={"total_orders": "order_number"},
    )


def _line_price() -> Column:
    return F.col("sales_amount").cast("double") / F.nullif(F.col("quantity"), F.lit(0)).cast("double")


def product_totals_spec() -> TotalsSpec:
    """Per product key: sales, units, line-price sum and count, dates, distinct orders and buyers."""
    return TotalsSpec(
        keys=("product_key",),
        sums={
            "total_sales": F.col("sales_amount"),
            "total_quantity": F.col("quantity"),
            "_price_sum": _line_price(),
            "_price_n": F.when(_line_price().isNotNull(), F.lit(1).cast("bigint")),
        },
        mins={"first_sale_date": F.col("order_date")},
        maxs={"last_sale_date": F.col("order_date")},
        distincts={"total_orders": "order_number", "total_customers": "customer_key"},
    )


def customer_rows(customers: DataFrame, as_of: AsOf) -> Callable[[DataFrame], DataFrame]:
    """Turns customer totals into rows of the customer report."""
    return lambda totals: customer_report_rows(totals, customers, as_of)


def product_rows(products: DataFrame, as_of: AsOf) -> Callable[[DataFrame], DataFrame]:
    """Turns product totals into rows of the product report."""
    price = F.col("_price_sum") / F.nullif(F.col("_price_n"), F.lit(0))
    return lambda totals: product_report_rows(totals.withColumn("avg_line_price", price), products, as_of)


def merge_into_customer_report(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    customers: DataFrame,
    store: str,
    as_of: AsOf = None,
    compact_every: int = COMPACT_EVERY,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Merge a batch of order lines into ``report_customers``; returns the report."""
    return merge_into_table(
        spark, dated(batch), batch_id, customer_totals_spec(), store, CUSTOMER_REPORT_TABLE,
        customer_rows(customers, as_of), customers, reporting_day(as_of), compact_every, buckets,
    )


def merge_into_product_report(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    products: DataFrame,
    store: str,
    as_of: AsOf = None,
    compact_every: int = COMPACT_EVERY,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Merge a batch of order lines into ``report_products``; returns the report."""
    return merge_into_table(
        spark, dated(batch), batch_id, product_totals_spec(), store, PRODUCT_REPORT_TABLE,
        product_rows(products, as_of), products, reporting_day(as_of), compact_every, buckets,
    )
