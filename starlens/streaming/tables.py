"""Keyed upserts into published tables and locations for streaming state.

Without a table format that supports ``MERGE`` on the classpath, an upsert
writes a new version of the table (the rows whose keys did not change, plus the
changed rows) and switches the table to it with :func:`publish_table`. The
switch is atomic and re-applying the same changed rows gives the same table,
so a micro-batch that is replayed after a failure is harmless.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.operators.publish import publish_table, table_properties
from starlens.storage import shared_root

# Table property naming the state folder of the job that keeps the table.
STATE_PROPERTY = "starlens.state"


def same_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    """Join condition equating ``keys`` with NULL equal to NULL."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def upsert_table(
    changed: DataFrame,
    name: str,
    keys: Sequence[str],
    replace: bool = False,
    root: str | None = None,
    properties: dict[str, str] | None = None,
) -> None:
    """Insert or replace the rows of ``changed`` in table ``name`` by ``keys``.

    ``keys`` match NULL to NULL, so a NULL-key row is replaced like any other.
    With ``replace`` (or when the table does not exist yet) the table becomes
    exactly ``changed``; so does a table without keys, whose one row is
    always replaced.
    """
    spark = changed.sparkSession
    if replace or not keys or not spark.catalog.tableExists(name):
        publish_table(changed, name, root, properties)
        return
    spark.catalog.refreshTable(name)
    current = spark.table(name)
    kept = current.join(changed.select(*keys), same_keys(current, changed, keys), "left_anti")
    publish_table(kept.unionByName(changed.select(*current.columns)), name, root, properties)


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """State folder of ``job`` reading ``source``: one per (job, source) pair."""
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/{job}/{tag}"


def table_state(spark: SparkSession, job: str, source: str, table: str) -> str:
    """State folder of ``job`` that keeps ``table`` from ``source``.

    The folder is recorded on the table (:data:`STATE_PROPERTY`) whenever the
    job publishes it. A table that records a folder of this job and source
    resumes from that state. Otherwise (no table yet, a table dropped and
    recreated, a catalog that forgot it, or a table last written by something
    else) the job starts a fresh state folder and rebuilds the table from the
    whole source, so the table never misses what old state had counted.
    """
    base = job_folder(spark, job, source)
    recorded = table_properties(spark, table).get(STATE_PROPERTY)
    if recorded and recorded.startswith(f"{base}/"):
        return recorded
    return f"{base}/{uuid.uuid4().hex}"
