"""What the sales so far say about the months to come.

Both forecasts choose their settings by looking back: they predict the last
months of the history from those before, compare with what happened, and use
what did best. Products and customers stay in Spark throughout; only the fitted
settings, a few numbers, reach the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlens.functions.calendar import as_of_date, calendar_months, month_start
from starlens.plans.common import Source, star_of
from starlens.storage import checkpointed

#: Months that the forecasts cover.
HORIZON = 6

#: How much a month counts against the one after it, from forgetful to steady.
DECAYS = (0.7, 0.8, 0.87, 0.92, 0.96, 0.99)


def _monthly_units(fact: DataFrame, start: Column) -> DataFrame:
    return (
        fact.where(F.col("order_date") < start)
        .groupBy("product_key", month_start(F.col("order_date")).alias("order_month"))
        .agg(F.sum("quantity").alias("units"))
    )


def _season(monthly: DataFrame) -> dict[int, float]:
    """How far each calendar month lies above or below the year around it.

    Averages the ratio of a month's units to the mean of the twelve months
    ending five after it. Months without such a year have no ratio; with none at
    all every month counts as average.
    """
    months = monthly.groupBy("order_month").agg(F.sum("units").alias("units"))
    # One row per month of history.
    year = Window.orderBy("order_month").rowsBetween(-6, 5)
    ratios = (
        months.withColumns({"around": F.avg("units").over(year), "known": F.count("units").over(year)})
        .where("known = 12 AND around > 0")
        .groupBy(F.month("order_month").alias("month"))
        .agg(F.avg(F.col("units") / F.col("around")).alias("ratio"))
    )
    found = {r["month"]: max(r["ratio"], 0.01) for r in ratios.collect()}
    return {m: found.get(m, 1.0) for m in range(1, 13)}


def _factor(season: dict[int, float], month: Column) -> Column:
    return F.element_at(F.array(*[F.lit(season[m]) for m in range(1, 13)]), F.month(month))


def _levels(monthly: DataFrame, season: dict[int, float], start: Column, decays: tuple[float, ...]) -> DataFrame:
    """Per product, its usual units a month before ``start``: one column per decay.

    A weighted mean of units without their season over all months since the
    first sale, those without sales included.
    """
    age = calendar_months(F.col("order_month"), start)
    plain = F.col("units") / _factor(season, F.col("order_month"))
    sums = monthly.where(F.col("order_month") < start).groupBy("product_key").agg(
        F.max(age).alias("months"),
        *[F.sum(plain * F.pow(F.lit(d), age - 1)).alias(f"sum_{i}") for i, d in enumerate(decays)],
    )
    weights = [(1 - F.pow(F.lit(d), F.col("months"))) / (1 - d) for d in decays]
    return sums.select(
        "product_key",
        *[
            F.greatest(F.lit(0.0), F.coalesce(F.col(f"sum_{i}"), F.lit(0.0)) / w).alias(f"level_{i}")
            for i, w in enumerate(weights)
        ],
    )


def _months_ahead(start: Column) -> Column:
    return F.explode(F.sequence(start, F.add_months(start, HORIZON - 1), F.expr("INTERVAL 1 MONTH")))


def _fit(monthly: DataFrame, season: dict[int, float], start: Column) -> tuple[float, float]:
    """The decay that forecast the ``HORIZON`` months before ``start`` best, and its growth.

    Growth is what the forecasts have to be multiplied by to meet the units sold
    in all, since levels look back and sales rise or fall. A history too short
    to look back on gives the middle decay and no growth.
    """
    cut = F.add_months(start, -HORIZON)
    forecast = _levels(monthly, season, cut, DECAYS).withColumn("order_month", _months_ahead(cut))
    tried = checkpointed(
        forecast.join(monthly, ["product_key", "order_month"], "left").select(
            F.coalesce("units", F.lit(0)).alias("units"),
            *[
                (F.col(f"level_{i}") * _factor(season, F.col("order_month"))).alias(f"f_{i}")
                for i in range(len(DECAYS))
            ],
        )
    )
    sums = tried.agg(F.sum("units").alias("units"), *[F.sum(f"f_{i}").alias(f"f_{i}") for i in range(len(DECAYS))]).first()
    if not sums["units"] or sums["units"] < 0:
        return DECAYS[len(DECAYS) // 2], 1.0
    growth = [sums["units"] / sums[f"f_{i}"] if sums[f"f_{i}"] else 1.0 for i in range(len(DECAYS))]
    errors = tried.agg(
        *[F.sum(F.abs(F.col(f"f_{i}") * g - F.col("units"))) for i, g in enumerate(growth)]
    ).first()
    best = min(range(len(DECAYS)), key=lambda i: errors[i])
    return DECAYS[best], growth[best]


def product_demand_forecast(
    spark: SparkSession, source: Source, first_month: str | dt.date | None = None
) -> DataFrame:
    """Units that each product sold so far will sell in each of six months.

    Learns from lines dated before ``first_month`` (the first day of a month;
    default: this month) alone. A forecast is the product's recent level, times
    the season of the calendar month, times the growth of all sales. Returns
    count against sales, but no forecast is below 0.
    """
    start = month_start(as_of_date(first_month))
    monthly = checkpointed(_monthly_units(star_of(spark, source).fact, start))
    season = _season(monthly)
    decay, growth = _fit(monthly, season, start)
    return (
        _levels(monthly, season, start, (decay,))
        .withColumn("order_month", _months_ahead(start))
        .select(
            "product_key",
            "order_month",
            (F.col("level_0") * growth * _factor(season, F.col("order_month"))).alias("forecast_quantity"),
        )
    )


def _habits(fact: DataFrame, day: Column) -> DataFrame:
    """Per customer with a line before ``day``: months since the last one, and busy months.

    Both are cut to bands that hold similar customers: recency at powers of two,
    the number of months with an order at those of the square root of two.
    """
    months = (
        fact.where((F.col("order_date") < day) & F.col("customer_key").isNotNull())
        .groupBy("customer_key", month_start(F.col("order_date")).alias("month"))
        .agg(F.lit(1).alias("one"))
    )
    ago = calendar_months(F.max("month"), day)
    return months.groupBy("customer_key").agg(
        F.floor(F.log2(ago)).alias("recency"),
        F.least(F.floor(2 * F.log2(F.count(F.lit(1)))), F.lit(12)).alias("activity"),
    )


#: Customers of the same activity that a band counts on top of its own, so that a
#: band of few customers doesn't claim certainty.
PRIOR_CUSTOMERS = 20


def customer_reorder_forecast(
    spark: SparkSession, source: Source, first_month: str | dt.date | None = None
) -> DataFrame:
    """How likely each customer is to order again in the six months from ``first_month`` on.

    Customers are sorted into bands by how long ago and in how many months they
    have ordered. The probability of a band is the share of its customers that
    ordered again in the same months of the year before, drawn towards the share
    of all customers as active. Bands unseen then take the share of all
    customers, and a history of less than a year gives everyone an even chance.
    Learns from lines dated before ``first_month`` (default: this month) alone.
    """
    fact = star_of(spark, source).fact.select("customer_key", "order_date")
    start = month_start(as_of_date(first_month))
    # The same months a year earlier, for their season.
    cut = F.add_months(start, -12)
    again = (
        fact.where((F.col("order_date") >= cut) & (F.col("order_date") < F.add_months(cut, HORIZON)))
        .select("customer_key")
        .distinct()
        .withColumn("again", F.lit(1.0))
    )
    seen = _habits(fact, cut).join(again, "customer_key", "left").fillna(0.0, ["again"])
    bands = checkpointed(
        seen.groupBy("recency", "activity").agg(F.count(F.lit(1)).alias("n"), F.sum("again").alias("k"))
    )
    # One row per band, a few dozen in all.
    by_activity = bands.groupBy("activity").agg((F.sum("k") / F.sum("n")).alias("active_share"))
    shares = bands.join(by_activity, "activity").select(
        "recency",
        "activity",
        ((F.col("k") + PRIOR_CUSTOMERS * F.col("active_share")) / (F.col("n") + PRIOR_CUSTOMERS)).alias("share"),
    )
    overall = bands.agg(F.coalesce(F.sum("k") / F.sum("n"), F.lit(0.5))).first()[0]
    return (
        _habits(fact, start)
        .join(F.broadcast(shares), ["recency", "activity"], "left")
        .join(F.broadcast(by_activity), "activity", "left")
        .select(
            "customer_key",
            F.coalesce("share", "active_share", F.lit(overall)).alias("reorder_probability"),
        )
    )
