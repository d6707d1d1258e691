"""Estimated counts stay within their stated error of the exact counts."""

import pytest

from compare import data_dir, duckdb_rows
from starlens.plans import estimates


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_total_orders_within_two_percent(spark, folder):
    path = str(data_dir() / folder)
    est = estimates.approx_total_orders(spark, path).collect()[0][0]
    exact = duckdb_rows(path, "SELECT count(DISTINCT order_number) FROM fact_sales")[1][0][0]
    assert abs(est - exact) <= 0.02 * exact


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_monthly_customers_within_five_percent(spark, folder):
    path = str(data_dir() / folder)
    got = {r[0]: tuple(r[1:]) for r in estimates.approx_monthly_customers(spark, path).collect()}
    _, exact = duckdb_rows(
        path,
        "SELECT date_trunc('month', order_date)::DATE, sum(sales_amount)::BIGINT, "
        "count(DISTINCT customer_key), sum(quantity)::BIGINT FROM fact_sales "
        "WHERE order_date IS NOT NULL GROUP BY 1",
    )
    assert len(got) == len(exact)
    for month, sales, customers, qty in exact:
        g_sales, g_cust, g_qty = got[month]
        assert (g_sales, g_qty) == (sales, qty)
        assert abs(g_cust - customers) <= 0.05 * customers


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_product_distincts_within_five_percent_and_exact_when_small(spark, folder):
    path = str(data_dir() / folder)
    got = {r[0]: tuple(r[1:]) for r in estimates.approx_product_distincts(spark, path).collect()}
    _, exact = duckdb_rows(
        path,
        "SELECT p.product_key, sum(f.sales_amount)::BIGINT, count(DISTINCT f.order_number), "
        "count(DISTINCT f.customer_key) FROM fact_sales f LEFT JOIN dim_products p "
        "ON f.product_key = p.product_key WHERE f.order_date IS NOT NULL GROUP BY 1",
    )
    assert len(got) == len(exact)
    for key, sales, orders, customers in exact:
        g_sales, g_orders, g_customers = got[key]
        assert g_sales == sales
        for est, true in ((g_orders, orders), (g_customers, customers)):
            if true < 100:
                assert est == true
            else:
                assert abs(est - true) <= 0.05 * true


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_products_threshold(spark, folder):
    path = str(data_dir() / folder)
    got = {r[0]: r[1] for r in estimates.approx_top_products(spark, path).collect()}
    _, counts = duckdb_rows(path, "SELECT product_key, count(*) FROM fact_sales GROUP BY 1")
    n = sum(c for _, c in counts)
    for key, c in counts:
        if c >= 0.01 * n:
            assert key in got and abs(got[key] - c) <= 0.001 * n
        if c < 0.005 * n:
            assert key not in got
