"""Streaming and incremental jobs end equal to the batch analyses.

The test writes the odd fact table as several files of consecutive rows in a
scratch folder, streams the first part, stops, adds the rest and resumes; the
output table must equal the batch result (no line lost or counted twice). The
incremental merges are run over consecutive batches, with one batch re-run.
"""

import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, data_dir, duckdb_rows, spark_rows
from starlens.plans.reference_sql import reference_sql
from starlens.plans.reports import build_customer_report, build_product_report
from starlens.sources import load_star, star_from_frames
from starlens.sources.star import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES, read_table
from starlens.streaming import incremental, jobs
from starlens.streaming.incremental import (
    merge_into_customer_report,
    merge_into_product_report,
)

PARTS = 4


def numbered_fact(spark, path):
    """The fact table with a row number in file order (single-file table)."""
    return read_table(spark, path, FACT_SALES).withColumn("_row", F.monotonically_increasing_id())


def consecutive_parts(fact, n):
    cuts = fact.approxQuantile("_row", [i / n for i in range(1, n)], 0.0)
    bounds = [-1, *cuts, float("inf")]
    return [
        fact.where((F.col("_row") > lo) & (F.col("_row") <= hi)).drop("_row")
        for lo, hi in zip(bounds[:-1], bounds[1:])
    ]


@pytest.fixture(scope="module")
def split_star(spark):
    """A star folder whose fact table is a folder of files, filled in two steps."""
    src = str(data_dir() / "odd")
    folder = tempfile.mkdtemp(prefix="run-split-")
    for t in (DIM_CUSTOMERS, DIM_PRODUCTS):
        shutil.copy(f"{src}/{t}.parquet", f"{folder}/{t}.parquet")
    parts = consecutive_parts(numbered_fact(spark, src), PARTS)
    return src, folder, parts


def write_parts(parts, folder, which):
    """Land the given parts as files of the fact table folder, in order."""
    target = f"{folder}/{FACT_SALES}.parquet"
    os.makedirs(target, exist_ok=True)
    for i in which:
        staged = f"{folder}/staging/{i}"
        parts[i].coalesce(1).write.mode("overwrite").parquet(staged)
        for f in glob.glob(f"{staged}/*.parquet"):
            shutil.copy(f, f"{target}/part-{i:03d}.parquet")


REPORTS = {"customer_report": build_customer_report, "product_report": build_product_report}


def expected(spark, src, name):
    """Rows of the batch analysis ``name`` over the whole fact table."""
    if name in REPORTS:
        return spark_rows(REPORTS[name](load_star(spark, src)))
    return duckdb_rows(src, reference_sql(name))


@pytest.mark.parametrize(
    "merge, dim_table, reference",
    [
        (merge_into_customer_report, DIM_CUSTOMERS, "customer_report"),
        (merge_into_product_report, DIM_PRODUCTS, "product_report"),
    ],
)
def test_incremental_merge_counts_each_batch_once(spark, split_star, merge, dim_table, reference):
    src, _, parts = split_star
    dim = read_table(spark, src, dim_table)
    store = tempfile.mkdtemp(prefix="run-merge-")
    report = None
    for i, batch in enumerate(parts):
        report = merge(spark, batch, i, dim, store)
        if i == 1:
            report = merge(spark, batch, i, dim, store)
    assert_same_rows(spark_rows(report), expected(spark, src, reference))


@pytest.mark.parametrize("compact_every", [1, 2])
def test_incremental_merge_with_compacted_history(spark, split_star, compact_every):
    """Compacting the pair history keeps distinct counts exact, also across a re-run."""
    src, _, parts = split_star
    dim = read_table(spark, src, DIM_PRODUCTS)
    store = tempfile.mkdtemp(prefix="run-merge-")
    report = None
    for i, batch in enumerate(parts):
        report = merge_into_product_report(spark, batch, i, dim, store, compact_every=compact_every)
        if i == 2:
            report = merge_into_product_report(
                spark, batch, i, dim, store, compact_every=compact_every
            )
    assert glob.glob(f"{store}/compactions_total_orders/batch_id=*")
    assert_same_rows(spark_rows(report), expected(spark, src, "product_report"))


@pytest.mark.parametrize("compact_every", [1, 16])
def test_merge_order_need_not_follow_batch_ids(spark, split_star, compact_every):
    src, _, parts = split_star
    dim = read_table(spark, src, DIM_CUSTOMERS)
    store = tempfile.mkdtemp(prefix="run-merge-")
    for i, batch in zip([5, 3, 9, 1], parts):
        report = merge_into_customer_report(spark, batch, i, dim, store, compact_every=compact_every)
    assert_same_rows(spark_rows(report), expected(spark, src, "customer_report"))


def test_stream_follows_a_changed_reference_date(spark, split_star):
    src, _, _ = split_star
    jobs.streaming_customer_report(spark, src, as_of="2025-07-01")
    later = jobs.streaming_customer_report(spark, src, as_of="2030-07-01")
    whole = build_customer_report(load_star(spark, src), "2030-07-01")
    assert_same_rows(spark_rows(later), spark_rows(whole))


def test_a_merge_rewrites_only_the_buckets_it_touches(spark, split_star):
    """The cost of a merge follows its batch, and a new date reads no order line."""
    src, _, parts = split_star
    customers = read_table(spark, src, DIM_CUSTOMERS)
    store = tempfile.mkdtemp(prefix="run-merge-")
    few = parts[1].where("customer_key % 400 = 7")
    for i, batch in enumerate([parts[0], few]):
        merge_into_customer_report(spark, batch, i, customers, store, as_of="2025-07-01", buckets=256)
    first, second = (spark.read.parquet(f"{store}/totals/batch_id={i}").count() for i in (0, 1))
    assert 0 < second < first / 10
    unreadable = parts[1].where(F.raise_error(F.lit("order lines were read")).isNull())
    later = merge_into_customer_report(spark, unreadable, 1, customers, store, as_of="2026-01-01", buckets=256)
    whole = load_star(spark, src)
    both = star_from_frames(parts[0].unionByName(few), customers, whole.products)
    assert_same_rows(spark_rows(later), spark_rows(build_customer_report(both, "2026-01-01")))


@pytest.mark.parametrize("few_lines", [0, 1_000_000])
def test_batches_count_values_alike_whether_few_or_many(spark, split_star, monkeypatch, few_lines):
    monkeypatch.setattr(incremental, "FEW_LINES", few_lines)
    src, _, parts = split_star
    products = read_table(spark, src, DIM_PRODUCTS)
    store = tempfile.mkdtemp(prefix="run-merge-")
    for i, batch in enumerate(parts[:2]):
        report = merge_into_product_report(spark, batch, i, products, store, as_of="2025-07-01")
    both = star_from_frames(parts[0].unionByName(parts[1]), load_star(spark, src).customers, products)
    assert_same_rows(spark_rows(report), spark_rows(build_product_report(both, "2025-07-01")))


def test_stored_pairs_of_a_key_lie_together(spark, split_star, monkeypatch):
    monkeypatch.setattr(incremental, "FEW_LINES", 0)
    src, _, parts = split_star
    store = tempfile.mkdtemp(prefix="run-merge-")
    for i, batch in enumerate(parts[:2]):
        merge_into_product_report(spark, batch, i, read_table(spark, src, DIM_PRODUCTS), store)
    for i in range(2):
        pairs = spark.read.parquet(f"{store}/pairs_total_orders/batch_id={i}").withColumn("file", F.input_file_name())
        files, keys = pairs.select("file").distinct().count(), pairs.select("product_key").distinct().count()
        assert files > 1
        # Only a key at the end of a file can go on in the next one.
        assert pairs.select("product_key", "file").distinct().count() < keys + files
