"""Registrations, baskets, revenue classes and orders taken back, against brute force."""

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from compare import assert_same_rows, data_dir, duckdb_rows, spark_rows
from starlens.operators.components import connected_components
from starlens.operators.running import with_running_totals
from starlens.plans.baskets import products_bought_together
from starlens.plans.identity import merge_customer_registrations
from starlens.plans.reference_sql import reference_sql
from starlens.plans.reports import (
    build_customer_report,
    build_product_report,
    publish_star_reports,
    redate_published_reports,
)
from starlens.plans.segmentation import product_abc_classes
from starlens.sources import CUSTOMER_SCHEMA, FACT_SCHEMA, PRODUCT_SCHEMA, star_from_frames


def least_roots(nodes, links):
    """Brute force: the least node that each node is linked to."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {n: find(n) for n in nodes}


def test_long_chains_and_hubs_become_one_component(spark):
    rng = random.Random(4)
    chain = list(range(100, 400))
    rng.shuffle(chain)
    links = list(zip(chain, chain[1:])) + [(1000, n) for n in range(500, 900)] + [(7, 7)]
    frame = spark.createDataFrame([*links, (None, 3)], "a bigint, b bigint")
    found = {r["node"]: r["root"] for r in connected_components(frame).collect()}
    assert found == least_roots({n for pair in links for n in pair}, links)


def star(spark, sales=(), customers=(), products=()):
    return star_from_frames(
        spark.createDataFrame(list(sales), FACT_SCHEMA),
        spark.createDataFrame(list(customers), CUSTOMER_SCHEMA),
        spark.createDataFrame(list(products), PRODUCT_SCHEMA),
    )


def people(rows):
    first, links = {}, []
    for key, *shared in rows:
        for place, value in enumerate(shared):
            if value is not None and str(value).strip():
                links.append((key, first.setdefault((place, value), key)))
    root = least_roots([r[0] for r in rows], links)
    sizes = Counter(root.values())
    return {(key, r, sizes[r]) for key, r in root.items()}


def test_registrations_of_one_person_are_linked_through_chains(spark):
    rng = random.Random(1)
    rows = [(i, i // 2 * 2, f"N{(i + 1) // 2}") for i in range(1, 60)]
    rows += [(i, None, " " if i % 2 else "") for i in range(100, 110)]
    rows += [(i, 10_000 + i, "the same number") for i in range(200, 300)]
    rng.shuffle(rows)
    customers = [(k, i, n, None, None, None, None, None) for k, i, n in rows]
    found = merge_customer_registrations(spark, star(spark, customers=customers))
    assert {tuple(r) for r in found.collect()} == people(rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_registrations_of_the_stored_customers(spark, folder):
    path = str(data_dir() / folder)
    _, rows = duckdb_rows(path, "SELECT customer_key, customer_id, customer_number FROM dim_customers")
    assert {tuple(r) for r in merge_customer_registrations(spark, path).collect()} == people(rows)


@pytest.mark.parametrize("slice_size", [1, 3])
def test_large_orders_are_paired_in_slices(spark, slice_size):
    path = str(data_dir() / "odd")
    found = products_bought_together(spark, path, slice_size=slice_size)
    assert_same_rows(spark_rows(found), duckdb_rows(path, reference_sql("products_bought_together")))


def test_partners_of_a_large_order(spark):
    products = [(k, k, f"p{k // 2:02}", None, None, None) for k in range(40)]
    baskets = {"A": range(40), "B": [0, 1, 6], "C": [6, 0], "D": [8]}
    sales = [(o, k, 1, None, 1, 1, 1) for o, keys in baskets.items() for k in keys for _ in (0, 1)]
    names = {o: {f"p{k // 2:02}" for k in keys} for o, keys in baskets.items()}
    together, orders = defaultdict(Counter), Counter()
    for held in names.values():
        orders.update(held)
        for a, b in combinations(held, 2):
            together[a][b] += 1
            together[b][a] += 1
    wanted = set()
    for a, others in together.items():
        best = sorted(others.items(), key=lambda o: (-o[1], o[0]))[:5]
        wanted |= {(a, b, i, n, n * 4 / (orders[a] * orders[b])) for i, (b, n) in enumerate(best, 1)}
    found = products_bought_together(spark, star(spark, sales, products=products), slice_size=7)
    assert {tuple(r) for r in found.collect()} == wanted


def test_running_totals_follow_the_order_across_partitions(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice([None, *range(-5, 6)])) for i in range(500)]
    frame = spark.createDataFrame(rows, "id bigint, v bigint").repartition(7)
    found = with_running_totals(frame, [frame["id"].desc()], "rank", {"v": "run"}).collect()
    total, wanted = 0, set()
    for rank, (i, v) in enumerate(sorted(rows, reverse=True), 1):
        total += v or 0
        wanted.add((i, v, rank, total))
    assert {tuple(r) for r in found} == wanted


def test_products_without_revenue_have_no_share(spark):
    sales = [("A", 1, 1, None, None, 1, 1), ("A", 2, 1, None, -5, 1, 1)]
    found = product_abc_classes(spark, star(spark, sales)).collect()
    assert {tuple(r) for r in found} == {(1, 0, 1, 0, None, "C"), (2, -5, 2, -5, None, "C")}
    assert product_abc_classes(spark, star(spark)).collect() == []


def fresh_reports(sales_star, day):
    return [spark_rows(build_customer_report(sales_star, day)), spark_rows(build_product_report(sales_star, day))]
