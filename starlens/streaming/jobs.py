"""Keeping analyses current as order lines stream in.

Each job reads ``fact_sales`` with Structured Streaming in arrival order and
merges every micro-batch into the totals that :mod:`starlens.streaming.incremental`
keeps for its table. Nothing is dropped as late: a line updates its own period or
entity whenever it arrives. Totals and the values behind exact distinct counts
lie in Parquet files beside the stream's checkpoint, which are read and written in
bulk; a state store would look up every line's values one by one.

A stopped job resumes from the last committed batch without losing or double
counting lines: a batch that is replayed after it was merged changes nothing.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.functions.calendar import month_start
from starlens.operators.publish import read_published, table_properties
from starlens.plans.common import dated
from starlens.plans.reports import (
    CUSTOMER_REPORT_TABLE,
    DATE_PROPERTY,
    PRODUCT_REPORT_TABLE,
    redate_reports,
    reporting_day,
)
from starlens.sources.star import (
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    FACT_SALES,
    FACT_SCHEMA,
    read_table,
    table_path,
)
from starlens.streaming.incremental import (
    BUCKETS,
    TotalsSpec,
    customer_rows,
    customer_totals_spec,
    merge_into_table,
    product_rows,
    product_totals_spec,
)
from starlens.streaming.tables import STATE_PROPERTY, table_state

AsOf = str | dt.date | None

#: Files in one micro-batch, so that a first run over a long history proceeds in
#: steps and a failure repeats only the last of them.
MAX_FILES = 1_000


def fact_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = MAX_FILES) -> DataFrame:
    """``fact_sales`` under ``path`` as a stream of order lines in file order.

    A table stored as a folder of files is streamed file by file; a table stored
    as a single file is picked out of its folder by name.
    """
    location = table_path(path, FACT_SALES)
    reader = spark.readStream.schema(FACT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if "://" not in location and os.path.isfile(location):
        return reader.option("pathGlobFilter", os.path.basename(location)).parquet(
            os.path.dirname(location)
        )
    return reader.parquet(location)


def run_to_table(
    lines: DataFrame,
    spec: TotalsSpec,
    table: str,
    state: str,
    shape: Callable[[DataFrame], DataFrame],
    dim: DataFrame | None = None,
    day: str | None = None,
    buckets: int = BUCKETS,
    available_now: bool = True,
):
    """Start the stream of ``lines``, keeping their totals in ``table``.

    With ``available_now`` the query processes what is there and stops (a
    scheduled incremental run); otherwise it keeps running and the caller owns
    the returned query.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_into_table(
            batch.sparkSession, batch, batch_id, spec, state, table, shape, dim, day, buckets=buckets
        )

    writer = lines.writeStream.option("checkpointLocation", state).foreachBatch(merge)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def streaming_sales_by_month(
    spark: SparkSession, path: str, table: str = "live_sales_by_month", max_files_per_trigger: int | None = MAX_FILES
) -> DataFrame:
    """Monthly revenue, exact distinct buyers and units, kept current in ``table``."""
    lines = dated(fact_stream(spark, path, max_files_per_trigger)).withColumn(
        "order_date", month_start(F.col("order_date"))
    )
    spec = TotalsSpec(
        keys=("order_date",),
        sums={"total_sales": F.col("sales_amount"), "total_quantity": F.col("quantity")},
        distincts={"total_customers": "customer_key"},
    )
    run_to_table(
        lines, spec, table, table_state(spark, "streaming_sales_by_month", path, table),
        lambda df: df.select("order_date", "total_sales", "total_customers", "total_quantity"),
    )
    return read_published(spark, table)


def streaming_kpi_totals(
    spark: SparkSession, path: str, table: str = "live_kpi_totals", max_files_per_trigger: int | None = MAX_FILES
) -> DataFrame:
    """Line count, revenue, units, distinct orders and buyers, kept current in ``table``."""
    spec = TotalsSpec(
        keys=(),
        sums={
            "lines": F.lit(1).cast("bigint"),
            "total_sales": F.col("sales_amount"),
            "total_quantity": F.col("quantity"),
        },
        distincts={"total_orders": "order_number", "ordering_customers": "customer_key"},
    )
    run_to_table(
        fact_stream(spark, path, max_files_per_trigger), spec, table,
        table_state(spark, "streaming_kpi_totals", path, table),
        lambda df: df.select(
            F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
            "total_sales", "total_quantity", "total_orders", "ordering_customers",
        ),
        buckets=1,
    )
    return read_published(spark, table)


def streaming_daily_product_sales(
    spark: SparkSession, path: str, table: str = "live_daily_product_sales", max_files_per_trigger: int | None = MAX_FILES
) -> DataFrame:
    """Per (day, product key): line count, units and revenue, kept current in ``table``."""
    spec = TotalsSpec(
        keys=("order_date", "product_key"),
        sums={
            "lines": F.lit(1).cast("bigint"),
            "total_quantity": F.col("quantity"),
            "total_sales": F.col("sales_amount"),
        },
        many_keys=True,
    )
    run_to_table(
        dated(fact_stream(spark, path, max_files_per_trigger)), spec, table,
        table_state(spark, "streaming_daily_product_sales", path, table),
        lambda df: df.select("order_date", "product_key", "lines", "total_quantity", "total_sales"),
    )
    return read_published(spark, table)


def _report_state(
    spark: SparkSession, job: str, path: str, table: str, customers: DataFrame | None, as_of: AsOf
) -> str:
    """State folder of a report job, with the report brought to ``as_of`` first.

    The stream's state holds no date. A report kept for another day is redated
    from its own rows, so a new day reads no order line again.
    """
    state = table_state(spark, job, path, table)
    recorded = table_properties(spark, table)
    if recorded.get(STATE_PROPERTY) == state and recorded.get(DATE_PROPERTY) != reporting_day(as_of):
        redate_reports(spark, customers, as_of, [table])
    return state


def streaming_customer_report(
    spark: SparkSession, path: str, as_of: AsOf = None, max_files_per_trigger: int | None = MAX_FILES
) -> DataFrame:
    """The customer report, kept current in ``report_customers`` as lines stream in."""
    customers = read_table(spark, path, DIM_CUSTOMERS)
    run_to_table(
        dated(fact_stream(spark, path, max_files_per_trigger)), customer_totals_spec(), CUSTOMER_REPORT_TABLE,
        _report_state(spark, "streaming_customer_report", path, CUSTOMER_REPORT_TABLE, customers, as_of),
        customer_rows(customers, as_of), customers, reporting_day(as_of),
    )
    return read_published(spark, CUSTOMER_REPORT_TABLE)


def streaming_product_report(
    spark: SparkSession, path: str, as_of: AsOf = None, max_files_per_trigger: int | None = MAX_FILES
) -> DataFrame:
    """The product report, kept current in ``report_products`` as lines stream in."""
    products = read_table(spark, path, DIM_PRODUCTS)
    run_to_table(
        dated(fact_stream(spark, path, max_files_per_trigger)), product_totals_spec(), PRODUCT_REPORT_TABLE,
        _report_state(spark, "streaming_product_report", path, PRODUCT_REPORT_TABLE, None, as_of),
        product_rows(products, as_of), products, reporting_day(as_of),
    )
    return read_published(spark, PRODUCT_REPORT_TABLE)
