"""Monthly passengers per line: complete monthly series and rolling yearly backtests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plancast.functions.timegrid import MONTHLY
from plancast.operators.evaluation import WMAPE_EPS
from plancast.operators.grid import fill_carry, regular_grid
from plancast.operators.rolling import forecast_windows, numbered, offset_windows
from plancast.session import materialize
from plancast.sources.tables import read_table

KEYS = ["line_id"]
CONTEXT, YEAR = 36, 12
#: The last year, and five more origins at half-year steps before it.
OFFSETS = tuple(YEAR + 6 * i for i in range(6))


def monthly_series(raw: DataFrame) -> DataFrame:
    """Passengers ``y`` of every line and month ``ts`` from its first to its last row.

    Months are texts like ``2012-01``; rows with another text are left out.  Missing months take the latest earlier
    value, leading ones the next; lines without any value have no series.
    """
    named = F.when(F.col("month").rlike(r"^\d{4}-(0[1-9]|1[0-2])$"), F.to_date(F.concat("month", F.lit("-01"))))
    months = raw.withColumn("ts", named).where(F.col("ts").isNotNull())
    months = months.groupBy(*KEYS, "ts").agg(F.max("passengers").cast("double").alias("y"))
    grid = regular_grid(months, KEYS, "ts", MONTHLY, filled_col=None)
    return fill_carry(grid, KEYS, "ts", "y").where(F.col("y").isNotNull())


def rolling_errors(series: DataFrame) -> DataFrame:
    """Mean and spread over anchors of each line's yearly error, as a share of its passengers."""
    settings = {"context": F.lit(CONTEXT), "horizon": F.lit(YEAR), "season": F.lit(YEAR), "offsets": F.array(*map(F.lit, OFFSETS))}
    windows = materialize(offset_windows(numbered(series, KEYS).withColumns(settings)))
    forecasts = forecast_windows(windows, KEYS)
    error = lambda c: F.sum(F.abs(F.col(c) - F.col("actual"))) / (F.sum(F.abs("actual")) + F.lit(WMAPE_EPS))
    by_anchor = forecasts.groupBy(*KEYS, "offset").agg(error("seasonal").alias("seasonal"), error("model").alias("model"))
    spread = [f(m).alias(f"{m}_{name}") for m in ("seasonal", "model") for name, f in (("mean", F.avg), ("std", F.stddev_samp))]
    return by_anchor.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("anchors"), *spread)


def monthly_rolling_backtest(spark: SparkSession, root: str) -> DataFrame:
    return rolling_errors(monthly_series(read_table(spark, root, "monthly_passengers")))
