"""What runs around the nightly retail forecast: the packed panel, the audit of its outputs, and the error monitor."""

from __future__ import annotations

import posixpath
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plancast.operators import evaluation
from plancast.operators.allocation import allocate
from plancast.operators.forecaster import quantile_forecast
from plancast.operators.stats import pack_series, trailing_stats
from plancast.session import materialize, shared_dir
from plancast.sources.exports import load_exports
from plancast.sources.files import is_committed, write_tables
from plancast.sources.publish import current, publish, write_version
from plancast.sources.tables import RAW_SCHEMAS, read_table
from plancast.studies import retail
from plancast.studies.audit import run_key

KEYS = retail.KEYS
#: Days of the published forecasts.
HORIZONS = (7, 14, 16, 30)
#: Rows that a complete run over the whole chain writes at least; every other table needs one.
ROW_FLOORS = {"forecast_h30": 100_000}
#: Weeks whose errors set the expected level, and the deviations above it that raise an alert.
BASELINE_WEEKS, ALERT_DEVIATIONS = 8, 3.0


# ---------------------------------------------------------------- packed panel
def refresh_panel(spark: SparkSession, stage_path: str, panel_root: str) -> DataFrame:
    """The packed panel of the staged daily sales at ``stage_path``, rebuilt only if it is missing, partial or outdated.

    It is kept if it has rows, one for each pair in the stage, and the stage was not rebuilt since.  A new panel takes
    the old one's place at once, when it is complete.
    """
    stage, version = spark.read.parquet(stage_path), write_version(spark, stage_path)
    found = current(spark, panel_root)
    if found and found["source"] == version and is_committed(spark, found["path"]):
        rows = spark.read.parquet(found["path"]).count()
        if rows and rows == stage.select(*KEYS).distinct().count():
            return spark.read.parquet(found["path"])
    packed = pack_series(stage, KEYS, "date", ["unit_sales", "onpromotion"])
    return spark.read.parquet(publish(packed.select(*KEYS, "n", "dates", "unit_sales", "onpromotion"), panel_root, version))


def retail_panel_refresh(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    base = base or shared_dir(spark, "stage", run_key(root), "retail_panel")
    stage_path = posixpath.join(base, "daily")
    retail.retail_stage_refresh(spark, root, stage_path=stage_path)
    return refresh_panel(spark, stage_path, posixpath.join(base, "packed"))


# ---------------------------------------------------------------- nightly outputs and their audit
def write_nightly_outputs(spark: SparkSession, root: str, base: str, context: int = 256) -> int:
    """Forecasts, policy, submission, validation and allocations for the requested pairs that have a history.

    Writes each table under ``base`` and returns the number of pairs.
    """
    stage = retail.retail_stage_refresh(spark, root, stage_path=posixpath.join(base, "stage"))
    requests = read_table(spark, root, "sales_requests")
    items, stores = read_table(spark, root, "item_master"), read_table(spark, root, "store_master")
    pairs = materialize(stage.select(*KEYS).distinct().join(requests.select(*KEYS).distinct(), KEYS, "left_semi"))
    wanted = stage.join(pairs, KEYS, "left_semi")
    # Contexts end on the chain's last day, also where a requested pair sold nothing then.
    contexts = retail.extended_context(stage, context, pairs)
    forecast = materialize(quantile_forecast(contexts, KEYS, max(HORIZONS), retail.SEASON))
    stats = trailing_stats(retail.daily_grid(wanted), KEYS, "date", "y")
    policy = materialize(retail.inventory_policy_from(forecast, stats, items, stores))
    demand = materialize(retail.store_demand(policy))
    capacity = materialize(retail.capacity_of(demand).select("warehouse", "capacity"))
    weight = F.when(F.col("perishable") == 1, 1.25).otherwise(1.0)
    holdout = retail.holdout_baselines(wanted).join(items.select("item_nbr", "perishable"), "item_nbr", "left").withColumn("weight", weight)
    dated = forecast.withColumn("date", F.date_add("anchor", F.col("step")))
    write_tables(spark, {f"forecast_h{h}": dated.where(F.col("step") <= h) for h in HORIZONS} | {
        "inventory_policy": policy,
        "submission": retail.answer_requests(requests, forecast),
        "validation_metrics": evaluation.weighted_log_scores(holdout, (7, 14, 30)),
        "allocation_priority": allocate(demand, capacity, "priority"),
        "allocation_min_cost": allocate(demand, capacity, "min_cost"),
    }, base)
    return pairs.count()


def audit_nightly_outputs(spark: SparkSession, base: str, pairs: int, requests: int, floors: Mapping[str, int] = ROW_FLOORS) -> DataFrame:
    """Rows of every published table under ``base`` against what the inputs call for; reads the tables only.

    A table passes with at least its floor of rows (1 where ``floors`` names none) and exactly as many as expected,
    where that is known.
    """
    expected = {f"forecast_h{h}": pairs * h for h in HORIZONS} | {"inventory_policy": pairs, "submission": requests}
    expected |= dict.fromkeys(("validation_metrics", "allocation_priority", "allocation_min_cost"))
    rows = []
    for name, want in expected.items():
        path = posixpath.join(base, name)
        rows.append((name, want, floors.get(name, 1), spark.read.parquet(path).count() if is_committed(spark, path) else 0))
    found = spark.createDataFrame(rows, "table_name string, expected_rows long, min_rows long, rows long")
    passed = (F.col("rows") >= F.col("min_rows")) & F.coalesce(F.col("rows") == F.col("expected_rows"), F.lit(True))
    return found.withColumn("status", F.when(passed, "PASS").otherwise("FAIL"))


def retail_output_audit(spark: SparkSession, root: str, floors: Mapping[str, int] = ROW_FLOORS, base: str | None = None) -> DataFrame:
    """Runs the nightly job, then checks every table that it published; the report is written beside them."""
    base = base or shared_dir(spark, "runs", run_key(root), "retail_nightly")
    pairs = write_nightly_outputs(spark, root, base)
    report = audit_nightly_outputs(spark, base, pairs, read_table(spark, root, "sales_requests").count(), floors)
    report.write.mode("overwrite").option("header", True).csv(posixpath.join(base, "audit"))
    return report


# ---------------------------------------------------------------- error monitor
def monitor_errors(grid: DataFrame, items: DataFrame, forecasts: DataFrame | None = None) -> DataFrame:
    """Weekly forecast error per item family, and an alert where it drifts above its recent level.

    ``grid`` is the daily grid of sales ``y``; ``forecasts`` has ``point`` per pair and date, by default the sales of a
    week before.  The level is the mean of the family's eight latest earlier weeks that have an error; weeks without
    any sales have none, and do not count towards the eight.
    """
    if forecasts is None:
        scored = grid.withColumn("point", F.lag("y", 7).over(Window.partitionBy(*KEYS).orderBy("date")))
    else:
        scored = grid.join(forecasts.select(*KEYS, "date", "point"), [*KEYS, "date"], "left")
    week = F.date_trunc("week", "date").cast("date").alias("week_start")
    # Items and weeks are summed before their families are looked up.
    by_item = scored.where(F.col("point").isNotNull()).groupBy("item_nbr", week).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.abs(F.col("point") - F.col("y"))).alias("missed"), F.sum("y").alias("sold")
    )
    family = F.coalesce("family", F.lit("unknown")).alias("family")
    weeks = by_item.join(items.select("item_nbr", "family"), "item_nbr", "left").groupBy(family, "week_start")
    weeks = weeks.agg(F.sum("rows").alias("rows"), F.when(F.sum("sold") != 0, F.sum("missed") / F.sum("sold")).alias("wmape"))
    earlier = Window.partitionBy("family").orderBy("week_start").rowsBetween(Window.unboundedPreceding, -1)
    known = F.collect_list("wmape").over(earlier)  # a family has one row a week, and lists skip nulls
    recent = weeks.withColumn("__w", F.when(F.size(known) >= BASELINE_WEEKS, F.slice(known, -BASELINE_WEEKS, BASELINE_WEEKS)))
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v)
    levels = recent.withColumn("baseline", total(F.col("__w")) / BASELINE_WEEKS)
    squares = F.transform("__w", lambda v: (v - F.col("baseline")) * (v - F.col("baseline")))
    levels = levels.withColumn("spread", F.sqrt(total(squares) / (BASELINE_WEEKS - 1)))
    alert = F.coalesce(F.col("wmape") > F.col("baseline") + ALERT_DEVIATIONS * F.col("spread"), F.lit(False))
    return levels.select("family", "week_start", "rows", "wmape", "baseline", "spread", alert.alias("alert"))


def retail_forecast_monitor(spark: SparkSession, root: str, forecasts: DataFrame | None = None) -> DataFrame:
    return monitor_errors(retail.retail_daily_grid(spark, root), read_table(spark, root, "item_master"), forecasts)


# ---------------------------------------------------------------- arriving exports
def load_sales_exports(spark: SparkSession, folder: str, base: str) -> DataFrame:
    """Loads new CSV exports of the sales table from ``folder``; all lines so far, broken ones with their text in ``raw``."""
    lines, broken = load_exports(spark, folder, RAW_SCHEMAS["sales_history"], ["id", "date", *KEYS], base)
    return lines.unionByName(broken, allowMissingColumns=True)
