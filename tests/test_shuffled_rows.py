"""Large tables are dealt out in narrow rows, or not at all."""

import datetime as dt

import pytest

from starlens.operators import measures
from starlens.plans import baskets
from starlens.plans.behaviour import order_size_distribution
from starlens.plans.ranking import least_active_customers
from starlens.plans.reports import product_totals
from starlens.sources import star_from_frames
from starlens.sources.star import CUSTOMER_SCHEMA, FACT_SCHEMA, PRODUCT_SCHEMA


@pytest.fixture
def star(spark):
    day = dt.date(2024, 5, 1)
    lines = [("SO1", 1, 1, day, 10, 1, 10), ("SO1", 2, 1, day, 20, 2, 10), ("SO2", 1, 9, day, 10, 1, 10)]
    customers = [(1, 1, "C1", "Ann", "Lee", "France", "Female", dt.date(1980, 1, 1))]
    products = [(k, k, f"Bell {k}", "Parts", "Bells", 5) for k in (1, 2)]
    return star_from_frames(
        spark.createDataFrame(lines, FACT_SCHEMA),
        spark.createDataFrame(customers, CUSTOMER_SCHEMA),
        spark.createDataFrame(products, PRODUCT_SCHEMA),
    )


def plan(df):
    return df._jdf.queryExecution().toString().split("== Physical Plan ==")[1]


def test_distinct_counts_of_reports_deal_out_pairs_alone(star):
    totals = product_totals(star.fact)
    dealt = [x for x in plan(totals).splitlines() if "REPARTITION_BY_NUM" in x]
    assert len(dealt) == 2
    assert all("hashpartitioning(product_key" in x and "_v" in x for x in dealt)


def test_orders_are_dealt_out_before_their_lines_are_counted(spark, star):
    sizes = order_size_distribution(spark, star)
    assert "REPARTITION_BY_NUM" in plan(sizes)


def test_more_lines_are_dealt_to_more_tasks(spark, star, monkeypatch):
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert f", {tasks}), REPARTITION_BY_NUM" in plan(least_active_customers(spark, star))
    monkeypatch.setattr(measures, "LINES_PER_TASK", 0.1)
    for build in (least_active_customers, order_size_distribution):
        assert ", 30), REPARTITION_BY_NUM" in plan(build(spark, star))


def test_baskets_are_dealt_out_before_their_repeats_are_dropped(spark, star, monkeypatch):
    plans = []
    monkeypatch.setattr(baskets, "checkpointed", lambda df: plans.append(plan(df)) or df)
    baskets.products_bought_together(spark, star)
    assert "REPARTITION_BY_NUM" in plans[0]
