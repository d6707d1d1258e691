"""Labelling rules: the first matching rule wins, otherwise a default label.

A rule set is a list of ``(condition, label)`` pairs. A condition that is NULL
(for instance a comparison on a NULL value) does not match, so NULL inputs fall
through to the default label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Rule = tuple[Column, str]


def first_match(rules: Sequence[Rule], default: str) -> Column:
    """``CASE WHEN`` chain over ``rules`` with ``default`` as the ELSE label."""
    if not rules:
        return F.lit(default)
    cond, label = rules[0]
    expr = F.when(cond, F.lit(label))
    for cond, label in rules[1:]:
        expr = expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def cost_range(cost: Column) -> Column:
    """Cost band of a product: below 100, 100-500, 500-1000, else above 1000.

    Bounds are inclusive from the top, so 500 is '100-500' and 1000 is
    '500-1000'; a NULL cost falls to 'Above 1000'.
    """
    return first_match(
        [
            (cost < 100, "Below 100"),
            (cost <= 500, "100-500"),
            (cost <= 1000, "500-1000"),
        ],
        "Above 1000",
    )


def age_group(age: Column) -> Column:
    """Age band: 'Under 20', '20-29', '30-39', '40-49', else '50 and above' (NULL too)."""
    return first_match(
        [
            (age < 20, "Under 20"),
            (age.between(20, 29), "20-29"),
            (age.between(30, 39), "30-39"),
            (age.between(40, 49), "40-49"),
        ],
        "50 and above",
    )


# Spending rule for customers: a lifespan of at least 12 months and spending
# above 5000 is VIP, at least 12 months otherwise Regular, anything else new.
VIP_MIN_LIFESPAN = 12
VIP_MIN_SPENDING = 5000


def customer_segment(lifespan: Column, spending: Column, default: str) -> Column:
    """'VIP', 'Regular' or ``default`` ('New Customer' or 'New' by report)."""
    return first_match(
        [
            (
                (lifespan >= VIP_MIN_LIFESPAN) & (spending > VIP_MIN_SPENDING),
                "VIP",
            ),
            (
                (lifespan >= VIP_MIN_LIFESPAN) & (spending <= VIP_MIN_SPENDING),
                "Regular",
            ),
        ],
        default,
    )


def product_segment(sales: Column) -> Column:
    """'High-Performer' from 50000, 'Mid-Range' from 10000, else 'Low-Performer'."""
    return first_match(
        [(sales >= 50000, "High-Performer"), (sales >= 10000, "Mid-Range")],
        "Low-Performer",
    )


def sign_label(diff: Column, positive: str, negative: str, zero: str) -> Column:
    """Label the sign of ``diff``; zero and NULL take ``zero``."""
    return first_match([(diff > 0, positive), (diff < 0, negative)], zero)


def avg_change(diff: Column) -> Column:
    """'Above Avg', 'Below Avg' or 'Avg' for a difference from the mean."""
    return sign_label(diff, "Above Avg", "Below Avg", "Avg")


def previous_year_change(diff: Column) -> Column:
    """'Increase', 'Decrease' or 'No Change' for a difference from last year."""
    return sign_label(diff, "Increase", "Decrease", "No Change")

