"""Calendar covariates and the observed US federal holiday calendar."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TWO_PI = 2.0 * math.pi


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weekday(ts: Column | str) -> Column:
    """0 for Monday through 6 for Sunday."""
    return F.weekday(_col(ts))


def cyclic(x: Column, period: float, name: str) -> list[Column]:
    """Sine and cosine of ``2*pi*x/period`` named ``{name}_sin`` and ``{name}_cos``."""
    angle = x.cast("double") * F.lit(TWO_PI / period)
    return [F.sin(angle).alias(f"{name}_sin"), F.cos(angle).alias(f"{name}_cos")]


def daily_calendar_columns(ts: Column | str) -> list[Column]:
    """weekday, wd_sin/cos, month sin/cos, day and month fractions, weekend."""
    ts = _col(ts)
    wd = weekday(ts)
    month = F.month(ts)
    return [
        wd.alias("weekday"),
        *cyclic(wd, 7, "wd"),
        *cyclic(month, 12, "m"),
        (F.dayofmonth(ts) / F.lit(31.0)).alias("day_frac"),
        (month / F.lit(12.0)).alias("month_frac"),
        (wd >= 5).alias("weekend"),
    ]


def intraday_calendar_columns(ts: Column | str) -> list[Column]:
    """minute-of-day, hour and weekday cycles, weekday and weekend."""
    ts = _col(ts)
    wd = weekday(ts)
    minute_of_day = F.hour(ts) * 60 + F.minute(ts)
    return [
        *cyclic(minute_of_day, 1440, "mod"),
        *cyclic(F.hour(ts), 24, "hour"),
        wd.alias("weekday"),
        *cyclic(wd, 7, "wd"),
        (wd >= 5).alias("weekend"),
    ]


# The eleven observed US federal holidays as (name, month, day of month,
# weekday, nth weekday of the month, first year).  A fixed date has a day of
# month; a floating one a weekday and its rank (-1 for the last in the month).
FEDERAL_HOLIDAYS = [
    ("New Year's Day", 1, 1, None, None, None),
    ("Martin Luther King Jr. Day", 1, None, "MON", 3, None),
    ("Presidents Day", 2, None, "MON", 3, None),
    ("Memorial Day", 5, None, "MON", -1, None),
    ("Juneteenth", 6, 19, None, None, 2021),
    ("Independence Day", 7, 4, None, None, None),
    ("Labor Day", 9, None, "MON", 1, None),
    ("Columbus Day", 10, None, "MON", 2, None),
    ("Veterans Day", 11, 11, None, None, None),
    ("Thanksgiving", 11, None, "THU", 4, None),
    ("Christmas", 12, 25, None, None, None),
]


def holiday_calendar(spark: SparkSession, years: DataFrame) -> DataFrame:
    """Observed federal holidays for every year in ``years`` (column ``year``).

    A fixed date falling on Saturday is observed the Friday before, on Sunday
    the Monday after; an observed date may fall in the prior year.  Returns
    ``(date, holiday)``.  The eleven rules are a literal array exploded for
    each year, so no join is planned.
    """
    rules = F.array(*[
        F.struct(
            F.lit(name).alias("holiday"), F.lit(month).cast("int").alias("month"), F.lit(dom).cast("int").alias("dom"),
            F.lit(dow).cast("string").alias("dow"), F.lit(nth).cast("int").alias("nth"), F.lit(since).cast("int").alias("since"),
        )
        for name, month, dom, dow, nth, since in FEDERAL_HOLIDAYS
    ])
    y = F.col("year")
    first = F.make_date(y, F.col("month"), F.lit(1))
    fixed = F.make_date(y, F.col("month"), F.col("dom"))
    wd = F.weekday(fixed)
    observed_fixed = (
        F.when(wd == 5, F.date_sub(fixed, 1)).when(wd == 6, F.date_add(fixed, 1)).otherwise(fixed)
    )
    nth_from_start = F.date_add(
        F.call_function("next_day", F.date_sub(first, 1), F.col("dow")), (F.col("nth") - 1) * 7
    )
    last_in_month = F.call_function("next_day", F.date_sub(F.last_day(first), 7), F.col("dow"))
    floating = F.when(F.col("nth") == -1, last_in_month).otherwise(nth_from_start)
    return (
        years.select(y.cast("int").alias("year"))
        .distinct()
        .select("year", F.explode(rules).alias("__rule"))
        .select("year", "__rule.*")
        .where(F.col("since").isNull() | (y >= F.col("since")))
        .select(
            F.when(F.col("dom").isNotNull(), observed_fixed).otherwise(floating).alias("date"),
            F.col("holiday"),
        )
    )


def year_span(df: DataFrame, date_col: str, extra_years: int = 1) -> DataFrame:
    """One row per year from the earliest year of ``date_col`` to the latest plus ``extra_years``."""
    return df.agg(
        F.min(F.year(date_col)).alias("lo"), F.max(F.year(date_col)).alias("hi")
    ).select(F.explode(F.sequence(F.col("lo"), F.col("hi") + extra_years)).alias("year"))


def holidays_for(spark: SparkSession, df: DataFrame, date_col: str) -> DataFrame:
    """The holiday calendar over the years of ``df`` plus the next year."""
    return holiday_calendar(spark, year_span(df, date_col))


