"""Power load: hourly series per region, and the commitment for the next week with what it would have cost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plancast.functions.cleaning import usable
from plancast.functions.timegrid import HOURLY
from plancast.operators.forecaster import quantile_forecast
from plancast.operators.grid import fill_linear, regular_grid
from plancast.operators.rolling import forecast_windows, numbered, offset_windows
from plancast.operators.windows import latest_context
from plancast.session import materialize, shared_dir
from plancast.sources.files import write_tables
from plancast.sources.tables import read_table
from plancast.studies.audit import run_key

KEYS = ["region"]
CONTEXT, WEEK, DAY = 1024, 168, 24
OFFSETS = (672, 504, 336, 168)
#: Cost of a megawatt hour that was committed and not needed, and of one that was needed and not committed.
SURPLUS_COST, SHORTAGE_COST = 35.0, 180.0
#: Least reserve above the expected load, in megawatts.
LEAST_RESERVE = 250.0


def hourly_series(raw: DataFrame) -> DataFrame:
    """Load ``y`` of every region and hour ``ts`` from its first to its last measured hour.

    An hour that the clock repeats counts with its smaller value; gaps are filled linearly.
    """
    full = raw.where(usable("load_mw") & (HOURLY.floor("ts") == F.col("ts")))
    hours = full.groupBy(*KEYS, "ts").agg(F.min("load_mw").alias("y"))
    grid = regular_grid(hours, KEYS, "ts", HOURLY, filled_col=None)
    first = grid.groupBy(*KEYS).agg(F.min("ts").alias("__first"))
    placed = grid.join(first, KEYS).withColumn("__pos", HOURLY.diff("__first", "ts"))
    return fill_linear(placed, KEYS, "__pos", ["y"]).select(*KEYS, "ts", "y")


def reserve() -> Column:
    return F.greatest(F.col("q90") - F.col("point"), F.lit(LEAST_RESERVE))


def plan_cost(plan: str, actual: str = "actual") -> Column:
    """Summed cost of a plan against what was needed."""
    over = F.greatest(F.col(plan) - F.col(actual), F.lit(0.0))
    under = F.greatest(F.col(actual) - F.col(plan), F.lit(0.0))
    return SURPLUS_COST * F.sum(over) + SHORTAGE_COST * F.sum(under)


def commitment_costs(forecasts: DataFrame) -> DataFrame:
    """Per region and anchor: the load of the week after it, and the cost of each plan for that week."""
    rows = forecasts.withColumn("point", F.col("model")).withColumn("commitment", F.col("point") + reserve())
    plans = {"naive": "naive", "seasonal": "seasonal", "model": "model", "commitment": "commitment"}
    costs = rows.groupBy(*KEYS, "anchor_ts").agg(F.sum("actual").alias("load_mwh"), *[plan_cost(c).alias(f"{name}_cost") for name, c in plans.items()])
    seasonal = F.col("seasonal_cost")
    return costs.withColumn("saving", F.when(seasonal > 0, (seasonal - F.col("model_cost")) / seasonal))


def load_commitment_run(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Plans next week's commitment per region and returns what such plans would have cost in past weeks.

    Writes the hourly ``schedule`` of the week after each region's latest hour, the ``errors`` of all forecasts after
    1, 24 and 168 hours, and the ``costs`` that are returned.
    """
    base = out_root or shared_dir(spark, "runs", run_key(root), "load")
    series = materialize(hourly_series(read_table(spark, root, "hourly_load")))
    settings = {"context": F.lit(CONTEXT), "horizon": F.lit(WEEK), "season": F.lit(DAY), "offsets": F.array(*map(F.lit, OFFSETS))}
    windows = materialize(offset_windows(numbered(series, KEYS).withColumns(settings)))
    forecasts = materialize(forecast_windows(windows, KEYS))
    latest = quantile_forecast(latest_context(series, KEYS, "ts", CONTEXT), KEYS, WEEK, DAY)
    schedule = latest.select(*KEYS, HOURLY.add(F.col("anchor"), F.col("step")).alias("ts"), "point", reserve().alias("reserve"))
    models = F.array(*[F.struct(F.lit(m).alias("model"), F.abs(F.col(m) - F.col("actual")).alias("error")) for m in ("naive", "seasonal", "model")])
    errors = forecasts.select(*KEYS, "anchor_ts", "step", F.explode(F.array(*map(F.lit, (1, DAY, WEEK)))).alias("hours"), models.alias("__m"))
    errors = errors.where("step <= hours").select(*KEYS, "anchor_ts", "hours", F.inline("__m")).groupBy(*KEYS, "anchor_ts", "hours", "model")
    written = write_tables(spark, {
        "schedule": schedule.withColumn("commitment", F.col("point") + F.col("reserve")),
        "errors": errors.agg(F.avg("error").alias("mae")),
        "costs": commitment_costs(forecasts),
    }, base)
    paths = {r.table_name: r.path for r in written.collect()}
    return spark.read.parquet(paths["costs"])
