"""Column expressions shared by the operators: calendar math, integer means,
text formatting and labelling rules."""

from starlens.functions.arithmetic import (
    integer_mean,
    mean_for,
    ratio_or,
    truncating_div,
)
from starlens.functions.calendar import (
    as_of_date,
    calendar_months,
    calendar_years,
    month_label,
    month_start,
    order_year,
)
from starlens.functions.rules import (
    age_group,
    avg_change,
    cost_range,
    customer_segment,
    first_match,
    previous_year_change,
    product_segment,
    sign_label,
)

__all__ = [
    "age_group",
    "as_of_date",
    "avg_change",
    "calendar_months",
    "calendar_years",
    "cost_range",
    "customer_segment",
    "first_match",
    "integer_mean",
    "mean_for",
    "month_label",
    "month_start",
    "order_year",
    "previous_year_change",
    "product_segment",
    "ratio_or",
    "sign_label",
    "truncating_div",
]
