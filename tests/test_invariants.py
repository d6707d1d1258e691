"""Analyses that answer the same question in different ways agree.

Checked on the generated tables and on random small stars: the headline
summary equals the single measures; yearly, monthly and month-start trends
add up to the same years; year-to-date totals end at the yearly totals;
breakdowns by a dimension and the reports add up to the revenue they cover;
basket sizes, return rates, value bands and cohorts account for every order,
unit, buyer and new customer.
"""

import datetime as dt
from collections import defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from compare import data_dir
from starlens.plans import (
    behaviour,
    cumulative,
    magnitude,
    measures,
    reports,
    trends,
)
from starlens.sources import (
    CUSTOMER_SCHEMA,
    FACT_SCHEMA,
    PRODUCT_SCHEMA,
    load_star,
    star_from_frames,
)


def one(df):
    return df.collect()[0][0]


def by_key(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def check_invariants(spark, star):
    fact = star.fact
    total_sales = one(measures.total_sales(spark, star))
    dated = fact.where("order_date IS NOT NULL")
    dated_sales = one(dated.selectExpr("sum(sales_amount)"))
    dated_units = one(dated.selectExpr("sum(quantity)"))

    # The headline summary repeats the single measures.
    kpi = {r[0]: r[1] for r in measures.kpi_summary(spark, star).collect()}
    singles = {
        "Total Sales": total_sales,
        "Total Quantity": one(measures.total_quantity(spark, star)),
        "Average Price": one(measures.average_price(spark, star)),
        "Total Nr. Orders": one(measures.total_orders(spark, star)),
        "Total Nr. Products": one(measures.total_products(spark, star)),
        "Total Nr. Customers": one(measures.total_customers(spark, star)),
        "Customers That Ordered": one(measures.ordering_customers(spark, star)),
    }
    assert kpi == singles

    # Trends at three grains give the same years.
    yearly = by_key(trends.sales_by_year(spark, star), "order_year", "total_sales")
    from_months = defaultdict(int)
    for r in trends.sales_by_year_month(spark, star).collect():
        from_months[r["order_year"]] += r["total_sales"] or 0
    from_starts = defaultdict(int)
    for r in trends.sales_by_month_start(spark, star).collect():
        from_starts[r["order_date"].year] += r["total_sales"] or 0
    assert {y: v or 0 for y, v in yearly.items()} == dict(from_months) == dict(from_starts)

    # Year-to-date totals end at each year's total; the running total across
    # years ends at the dated revenue.
    last_ytd = {}
    for r in cumulative.cumulative_sales(spark, star).collect():
        last_ytd[r["order_date"].year] = r["running_total_sales"]
    assert last_ytd == yearly
    running = cumulative.running_total_sales_by_year(spark, star).collect()
    assert (running[-1]["running_total_sales"] if running else None) == dated_sales

    # With unique dimension keys, breakdowns add up to all revenue.
    for df, col in [
        (magnitude.sales_by_country(spark, star), "total_sales"),
        (magnitude.revenue_by_category(spark, star), "total_revenue"),
        (magnitude.revenue_by_customer(spark, star), "total_revenue"),
    ]:
        assert sum(r[col] or 0 for r in df.collect()) == (total_sales or 0)

    # The reports cover the dated revenue.
    for df in (
        reports.build_customer_report(star),
        reports.build_product_report(star),
    ):
        assert sum(r["total_sales"] or 0 for r in df.collect()) == (dated_sales or 0)

    # Basket sizes account for every numbered order and its revenue.
    sizes = behaviour.order_size_distribution(spark, star).collect()
    numbered = fact.where("order_number IS NOT NULL")
    assert sum(r["orders"] for r in sizes) == singles["Total Nr. Orders"]
    assert sum(r["total_sales"] or 0 for r in sizes) == (
        one(numbered.selectExpr("sum(sales_amount)")) or 0
    )

    # The category mix accounts for the same orders and revenue.
    mix = behaviour.category_mix_per_order(spark, star).collect()
    assert sum(r["orders"] for r in mix) == singles["Total Nr. Orders"]
    assert sum(r["total_sales"] or 0 for r in mix) == sum(r["total_sales"] or 0 for r in sizes)

    # Sold minus returned units are all dated units.
    returns = behaviour.return_rate_by_category(spark, star).collect()
    assert sum(r["sold_units"] - r["returned_units"] for r in returns) == (dated_units or 0)

    # Value bands hold every buyer once and all of their revenue.
    bands = behaviour.customer_lifetime_value_bands(spark, star).collect()
    assert sum(r["customers"] for r in bands) == singles["Customers That Ordered"]
    buyers_sales = one(fact.where("customer_key IS NOT NULL").selectExpr("sum(sales_amount)"))
    assert sum(r["total_revenue"] for r in bands) == (buyers_sales or 0)
    assert [r["value_band"] for r in bands] == list(range(1, len(bands) + 1))

    # Repeat-purchase cohorts are the new customers of each month.
    cohorts = by_key(behaviour.repeat_purchase_rate(spark, star), "first_order_month", "new_customers")
    firsts = by_key(trends.new_customers_by_month(spark, star), "first_order_month", "new_customers")
    assert cohorts == firsts


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_invariants_on_generated_tables(spark, folder):
    check_invariants(spark, load_star(spark, str(data_dir() / folder)))


DAYS = [dt.date(2021, 12, 31), dt.date(2022, 1, 1), dt.date(2022, 2, 28), dt.date(2023, 7, 15)]

# Small random stars, made up for the test: a few keys so that groups,
# unknown keys, NULLs, repeats, returns and ties all occur.
fact_rows = st.lists(
    st.tuples(
        st.sampled_from(["SO1", "SO2", "SO3", None]),
        st.sampled_from([1, 2, 3, 9]),
        st.sampled_from([1, 2, 3, 8, None]),
        st.sampled_from(DAYS + [None]),
        st.one_of(st.none(), st.integers(-500, 5000)),
        st.integers(-2, 6),
        st.one_of(st.none(), st.integers(1, 900)),
    ),
    min_size=0,
    max_size=14,
)


@settings(
    max_examples=5,
    deadline=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow],
)
@given(rows=fact_rows)
def test_invariants_on_random_stars(spark, rows):
    customers = [
        (1, 11, "C1", "Ann", "Lee", "US", "Female", dt.date(1990, 5, 1)),
        (2, 12, "C2", None, "Roy", None, "Male", None),
        (3, None, "C3", "Cy", None, "DE", None, dt.date(2001, 1, 1)),
    ]
    products = [
        (1, 101, "Tent", "Camp", "Shelter", 100),
        (2, 102, "Cap", "Wear", "Hats", None),
        (3, 103, "Map", None, None, 7),
    ]
    star = star_from_frames(
        spark.createDataFrame(rows, FACT_SCHEMA),
        spark.createDataFrame(customers, CUSTOMER_SCHEMA),
        spark.createDataFrame(products, PRODUCT_SCHEMA),
    )
    check_invariants(spark, star)
