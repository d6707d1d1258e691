"""Forecasts keep their error limits on months held back, and ignore those months."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import data_dir, duckdb_rows
from starlens.plans.forecasts import customer_reorder_forecast, product_demand_forecast
from starlens.sources import load_star, star_from_frames

FIRST = dt.date(2025, 1, 1)


def units(path):
    _, rows = duckdb_rows(
        path,
        """SELECT product_key, DATE_TRUNC('month', order_date)::DATE, SUM(quantity)::BIGINT
           FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1, 2""",
    )
    return {(p, m): q for p, m, q in rows}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_demand_is_forecast_better_than_by_last_year(spark, folder):
    path = str(data_dir() / folder)
    sold = units(path)
    found = {(r[0], r[1]): r[2] for r in product_demand_forecast(spark, path, FIRST).collect()}
    assert {p for p, _ in found} == {p for p, m in sold if m < FIRST}
    assert len(found) == 6 * len({p for p, _ in found})
    assert all(f is not None and f >= 0 for f in found.values())
    actual = {k: sold.get(k, 0) for k in found}
    error = sum(abs(f - actual[k]) for k, f in found.items())
    naive = sum(abs(sold.get((p, m.replace(year=m.year - 1)), 0) - actual[p, m]) for p, m in found)
    assert error <= 0.9 * naive
    assert abs(sum(found.values()) / sum(actual.values()) - 1) <= 0.2


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_reorders_are_forecast_better_than_by_one_share(spark, folder):
    path = str(data_dir() / folder)
    _, rows = duckdb_rows(
        path,
        """SELECT customer_key, COUNT(*) FILTER (order_date >= '2025-01-01' AND order_date < '2025-07-01') > 0
           FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
           GROUP BY 1 HAVING MIN(order_date) < '2025-01-01'""",
    )
    again = dict(rows)
    found = dict(map(tuple, customer_reorder_forecast(spark, path, FIRST).collect()))
    assert found.keys() == again.keys()
    share = sum(again.values()) / len(again)
    error = sum((p - again[k]) ** 2 for k, p in found.items()) / len(found)
    assert error <= 0.8 * share * (1 - share)
    assert abs(sum(found.values()) / sum(again.values()) - 1) <= 0.25


@pytest.mark.parametrize("forecast", [product_demand_forecast, customer_reorder_forecast])
def test_later_lines_change_nothing(spark, forecast):
    whole = load_star(spark, str(data_dir() / "odd"))
    past = star_from_frames(whole.fact.where(F.col("order_date") < FIRST), whole.customers, whole.products)
    short = star_from_frames(whole.fact.where("order_date < '2019-02-10'"), whole.customers, whole.products)
    assert sorted(forecast(spark, whole, FIRST).collect()) == sorted(forecast(spark, past, FIRST).collect())
    assert all(r[-1] is not None for r in forecast(spark, short, "2019-03-01").collect())
    assert forecast(spark, short, "2019-01-01").collect() == []
