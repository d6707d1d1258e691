"""A small star built in the test, with hand-worked expected values.

Every row targets a rule: calendar-boundary date differences, truncating
integer means, unmatched keys merging into one NULL group, NULL parts of a
name, NULLs falling to the last label, band edges, ties and text ordering.
The reporting date is 2024-01-01. Names and numbers are made up for the test.
"""

import datetime as dt

import pytest

from starlens.plans import (
    behaviour,
    cumulative,
    exploration,
    magnitude,
    measures,
    part_to_whole,
    performance,
    ranking,
    reports,
    segmentation,
    trends,
)
from starlens.sources import CUSTOMER_SCHEMA, FACT_SCHEMA, PRODUCT_SCHEMA, star_from_frames

AS_OF = "2024-01-01"
D = dt.date.fromisoformat

CUSTOMERS = [
    (1, 101, "C1", "Ann", "Lee", "US", "Female", D("2004-12-31")),
    (2, 102, "C2", "Bo", None, "US", "Male", D("1994-06-15")),
    (3, 103, "C3", "Cy", "Fox", "DE", "Male", None),
    (4, 104, "C4", "Di", "Roy", None, "Female", D("2005-01-01")),
    (5, None, "C5", "Ed", "Kim", "DE", None, D("1974-01-02")),
    (6, 106, "C6", "Flo", "Ng", "FR", "Female", D("1975-07-01")),
]
PRODUCTS = [
    (10, 210, "Tent", "Camp", "Shelter", 1000),
    (11, 211, "Stove", "Camp", "Cook", 500),
    (12, 212, "Stove", "Camp", "Cook", 100),
    (13, 213, "Cap", "Wear", "Hats", 99),
    (14, 214, "Map", None, None, None),
    (15, 215, "Kayak", "Water", "Boats", 1001),
]
SALES = [
    ("SO1", 10, 1, D("2022-01-31"), 25000, 10, 2500),
    ("SO2", 10, 1, D("2023-01-01"), 25000, 10, 2500),
    ("SO2", 13, 1, D("2023-01-01"), 7, 2, 3),
    ("SO3", 11, 2, D("2021-03-10"), 2500, 5, 500),
    ("SO4", 11, 2, D("2023-03-10"), 2500, 5, 500),
    ("SO5", 11, 3, D("2023-04-05"), 5000, 0, 500),
    ("SO6", 12, 4, D("2023-02-28"), 301, 2, 150),
    ("SO7", 13, 4, D("2023-03-01"), 6000, 3, 2000),
    ("SO8", 14, 98, D("2022-12-31"), 2600, 1, 2600),
    ("SO9", 99, 97, D("2023-12-01"), 2600, 1, 2600),
    ("SO10", 13, 6, None, 500, 1, None),
]


@pytest.fixture(scope="module")
def star(spark):
    return star_from_frames(
        spark.createDataFrame(SALES, FACT_SCHEMA),
        spark.createDataFrame(CUSTOMERS, CUSTOMER_SCHEMA),
        spark.createDataFrame(PRODUCTS, PRODUCT_SCHEMA),
    )


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_date_span_and_ages(spark, star):
    assert rows(exploration.order_date_span(spark, star)) == [
        (D("2021-03-10"), D("2023-12-01"), 2, 33)
    ]
    assert rows(exploration.customer_age_extremes(spark, star, as_of=AS_OF)) == [
        (D("1974-01-02"), 50, D("2005-01-01"), 19)
    ]


def test_headline_measures(spark, star):
    assert rows(measures.kpi_summary(spark, star)) == [
        ("Total Sales", 72008),
        ("Total Quantity", 40),
        ("Average Price", 1385),
        ("Total Nr. Orders", 10),
        ("Total Nr. Products", 5),
        ("Total Nr. Customers", 5),
        ("Customers That Ordered", 7),
    ]


def test_breakdowns(spark, star):
    assert rows(magnitude.average_cost_by_category(spark, star)) == [
        ("Water", 1001), ("Camp", 533), ("Wear", 99), (None, None)
    ]
    assert rows(magnitude.revenue_by_category(spark, star)) == [
        ("Camp", 60301), ("Wear", 6507), (None, 5200)
    ]
    assert rows(magnitude.items_sold_by_country(spark, star)) == [
        ("US", 32), (None, 7), ("FR", 1), ("DE", 0)
    ]


def test_rankings(spark, star):
    top = [("Tent", 50000), ("Stove", 10301), ("Cap", 6507), (None, 2600), ("Map", 2600)]
    assert rows(ranking.top_products(spark, star)) == top
    ranked = rows(ranking.top_products_ranked(spark, star, n=4))
    assert ranked == [r + (k,) for r, k in zip(top, [1, 2, 3, 4, 4])]
    least = rows(ranking.least_active_customers(spark, star))
    assert [(r[0], r[3]) for r in least] == [(3, 1), (6, 1), (None, 2)]


def test_trends_and_cumulative(spark, star):
    assert rows(trends.sales_by_year(spark, star)) == [
        (2021, 2500, 1, 5), (2022, 27600, 2, 11), (2023, 41408, 5, 23)
    ]
    assert rows(cumulative.cumulative_sales(spark, star)) == [
        (D("2021-03-01"), 2500, 2500, 500),
        (D("2022-01-01"), 25000, 25000, 1500),
        (D("2022-12-01"), 2600, 27600, 1866),
        (D("2023-01-01"), 25007, 25007, 1712),
        (D("2023-02-01"), 301, 25308, 1400),
        (D("2023-03-01"), 8500, 33808, 1375),
        (D("2023-04-01"), 5000, 38808, 1250),
        (D("2023-12-01"), 2600, 41408, 1418),
    ]


def test_yearly_performance(spark, star):
    got = {(r[0], r[1]): tuple(r[2:]) for r in rows(performance.product_yearly_performance(spark, star))}
    assert got[(2021, "Stove")] == (2500, 5150, -2650, "Below Avg", None, None, "No Change")
    assert got[(2023, "Stove")] == (7801, 5150, 2651, "Above Avg", 2500, 5301, "Increase")
    assert got[(2023, "Tent")] == (25000, 25000, 0, "Avg", 25000, 0, "No Change")


def test_category_share_sorts_as_text(spark, star):
    got = [(r[0], r[3]) for r in rows(part_to_whole.category_share(spark, star))]
    assert got == [("Wear", "9.04%"), ("Camp", "83.74%"), (None, "7.22%")]


def test_segments(spark, star):
    assert sorted(rows(segmentation.product_cost_ranges(spark, star)), key=str) == sorted(
        [("100-500", 2), ("Above 1000", 2), ("500-1000", 1), ("Below 100", 1)], key=str
    )
    assert rows(segmentation.customer_segments(spark, star)) == [
        (None, 12, "VIP"), (1, 12, "VIP"), (2, 24, "Regular"), (3, 0, "New Customer"),
        (4, 1, "New Customer"), (6, None, "New Customer"),
    ]
    assert rows(segmentation.customer_segment_counts(spark, star)) == [
        ("New Customer", 3), ("Regular", 1), ("VIP", 1)
    ]


def test_sales_by_age_group(spark, star):
    assert sorted(rows(reports.sales_by_age_group(spark, star, as_of=AS_OF))) == sorted(
        [("Under 20", 1, 6301), ("20-29", 1, 50007), ("30-39", 1, 5000), ("50 and above", 1, 10200)]
    )


def test_customer_report(spark, star):
    got = sorted(rows(reports.build_customer_report(star, as_of=AS_OF)), key=lambda r: (r[0] is not None, r[0]))
    assert got == [
        (None, None, " ", None, "50 and above", "VIP", D("2023-12-01"), 1, 2, 5200, 2, 12, 2600, 433),
        (1, "C1", "Ann Lee", 20, "20-29", "VIP", D("2023-01-01"), 12, 2, 50007, 22, 12, 25003, 4167),
        (2, "C2", "Bo ", 30, "30-39", "Regular", D("2023-03-10"), 10, 2, 5000, 10, 24, 2500, 208),
        (3, "C3", "Cy Fox", None, "50 and above", "New", D("2023-04-05"), 9, 1, 5000, 0, 0, 5000, 5000),
        (4, "C4", "Di Roy", 19, "Under 20", "New", D("2023-03-01"), 10, 2, 6301, 5, 1, 3150, 6301),
    ]


def test_product_report(spark, star):
    got = {
        r[0]: tuple(r[5:])
        for r in rows(reports.build_product_report(star, as_of=AS_OF))
    }
    assert got == {
        10: (D("2023-01-01"), 12, "High-Performer", 12, 2, 50000, 20, 1, 2500.0, 25000, 4166),
        11: (D("2023-04-05"), 9, "Mid-Range", 25, 3, 10000, 10, 2, 500.0, 3333, 400),
        12: (D("2023-02-28"), 11, "Low-Performer", 0, 1, 301, 2, 1, 150.5, 301, 301),
        13: (D("2023-03-01"), 10, "Low-Performer", 2, 2, 6007, 5, 2, 1001.8, 3003, 3003),
        14: (D("2022-12-31"), 13, "Low-Performer", 0, 1, 2600, 1, 1, 2600.0, 2600, 2600),
        None: (D("2023-12-01"), 1, "Low-Performer", 0, 1, 2600, 1, 1, 2600.0, 2600, 2600),
    }


def test_empty_fact(spark, star):
    empty = star_from_frames(
        spark.createDataFrame([], FACT_SCHEMA), star.customers, star.products
    )
    kpis = dict(rows(measures.kpi_summary(spark, empty)))
    assert len(kpis) == 7
    assert kpis["Total Sales"] is None and kpis["Average Price"] is None
    assert kpis["Total Nr. Orders"] == 0 and kpis["Total Nr. Products"] == 5
    assert rows(magnitude.revenue_by_category(spark, empty)) == []
    assert rows(trends.sales_by_year(spark, empty)) == []


def test_negative_means_truncate_toward_zero(spark, star):
    # Two returns: mean price (-7 + 0) / 2 truncates to -3, not -4.
    fact = spark.createDataFrame(
        [("R1", 10, 1, D("2023-01-01"), -7, -1, -7), ("R2", 10, 1, D("2023-01-02"), 0, 1, 0)],
        FACT_SCHEMA,
    )
    s = star_from_frames(fact, star.customers, star.products)
    assert rows(measures.average_price(spark, s)) == [(-3,)]


def test_order_sizes(spark, star):
    assert rows(behaviour.order_size_distribution(spark, star)) == [
        (1, 9, 90.0, 47001, 47001 / 9),
        (2, 1, 10.0, 25007, 25007.0),
    ]


def test_category_mix(spark, star):
    # SO2 spans Camp and Wear; SO8 (no category) and SO9 (unknown product) none.
    assert rows(behaviour.category_mix_per_order(spark, star)) == [
        (0, 2, 20.0, 5200),
        (1, 7, 70.0, 41801),
        (2, 1, 10.0, 25007),
    ]


def test_returns_by_category(spark, star):
    returns = [  # two returned lines, made up for the test
        ("SO11", 10, 1, D("2023-02-01"), -2500, -1, 2500),
        ("SO12", 13, 4, D("2023-05-05"), -4000, -2, 2000),
    ]
    with_returns = star_from_frames(
        star.fact.unionByName(spark.createDataFrame(returns, FACT_SCHEMA)),
        star.customers,
        star.products,
    )
    assert rows(behaviour.return_rate_by_category(spark, with_returns)) == [
        (2021, "Camp", 5, 0, 0.0, 2500, 0, 0.0),
        (2022, None, 1, 0, 0.0, 2600, 0, 0.0),
        (2022, "Camp", 10, 0, 0.0, 25000, 0, 0.0),
        (2023, None, 1, 0, 0.0, 2600, 0, 0.0),
        (2023, "Camp", 17, 1, 5.88, 27801, 2500, 8.99),
        (2023, "Wear", 5, 2, 40.0, 6007, 4000, 66.59),
    ]


def test_repeat_purchases(spark, star):
    # Customer 1 comes back after 11 months (2022-01-31 to 2023-01-01), customer
    # 4 the next day; customer 2 only after two years; the others never.
    assert rows(behaviour.repeat_purchase_rate(spark, star)) == [
        (D("2021-03-01"), 1, 0, 0, 0, 0.0, 0.0, 0.0),
        (D("2022-01-01"), 1, 0, 0, 1, 0.0, 0.0, 100.0),
        (D("2022-12-01"), 1, 0, 0, 0, 0.0, 0.0, 0.0),
        (D("2023-02-01"), 1, 1, 1, 1, 100.0, 100.0, 100.0),
        (D("2023-04-01"), 1, 0, 0, 0, 0.0, 0.0, 0.0),
        (D("2023-12-01"), 1, 0, 0, 0, 0.0, 0.0, 0.0),
    ]


def test_lifetime_value_bands(spark, star):
    # Buyers by lifetime revenue: 6 (500), 97 and 98 (2600), 2 and 3 (5000),
    # 4 (6301), 1 (50007); all revenue is 72008.
    assert rows(behaviour.customer_lifetime_value_bands(spark, star, bands=3)) == [
        (1, 3, 500, 2600, 5700, 7.92),
        (2, 2, 5000, 5000, 10000, 13.89),
        (3, 2, 6301, 50007, 56308, 78.2),
    ]
    ten = rows(behaviour.customer_lifetime_value_bands(spark, star))
    assert [r[:2] for r in ten] == [(b, 1) for b in range(1, 8)]
