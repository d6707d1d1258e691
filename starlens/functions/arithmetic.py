"""Integer means and divisions that truncate toward zero.

The sales measures are whole numbers and their means and ratios are reported
as whole numbers truncated toward zero (-7 / 2 is -3). Spark's ``/`` and
``avg`` return doubles, so these helpers use the integral ``div`` operator and
guard zero divisors, which raise under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def truncating_div(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator div denominator`` as bigint; NULL when the divisor is 0 or NULL."""
    return F.call_function(
        "div", _col(numerator), F.nullif(_col(denominator), F.lit(0))
    )


def integer_mean(c: Column | str) -> Column:
    """Aggregate: sum of non-NULL values divided by their count, truncated.

    NULL when no value is known. Use only on integral columns.
    """
    c = _col(c)
    return truncating_div(F.sum(c), F.count(c))


def mean_for(c: str, dtype: T.DataType) -> Column:
    """Aggregate mean that follows the column type.

    Integral columns get the truncating integer mean; decimal and floating
    columns get Spark's ordinary ``avg``.
    """
    if isinstance(dtype, T.IntegralType):
        return integer_mean(c)
    return F.avg(c)


def ratio_or(
    numerator: Column | str, denominator: Column | str, fallback: Column | str
) -> Column:
    """``numerator div denominator``, or ``fallback`` when the divisor is 0."""
    d = _col(denominator)
    return F.when(d == 0, _col(fallback)).otherwise(truncating_div(numerator, d))
