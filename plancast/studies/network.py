"""Demand forecasts of routes, departure airports and the whole network that add up."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plancast.operators.joins import with_constants
from plancast.operators.reconcile import add_up
from plancast.session import materialize
from plancast.studies.airline import CONTEXT, HORIZON, route_daily_demand

NODE = ["level", "node"]
NETWORK = "ALL"
#: Legs a day below which a forecast counts as none.
LEAST_LEGS = 1e-6


def weekday_medians(context: DataFrame, horizon: int) -> DataFrame:
    """Each future step's forecast ``base``: the median of the context's values on the same weekday."""
    weekdays = context.groupBy(*NODE, F.pmod("step", F.lit(7)).alias("__wd")).agg(F.median("y").alias("base"))
    steps = F.filter(F.sequence(F.lit(1), F.lit(horizon)), lambda h: F.pmod(h, F.lit(7)) == F.col("__wd"))
    return weekdays.select(*NODE, F.explode(steps).alias("step"), "base")


def reconciled_forecasts(
    demand: DataFrame, forecaster: Callable[[DataFrame, int], DataFrame] = weekday_medians, context: int = CONTEXT, horizon: int = HORIZON
) -> DataFrame:
    """Forecasts of every node for the days after the last of ``demand`` (``booking_day, route, legs``).

    ``forecaster`` gets each node's context (``level, node, step, y``, steps up to 0) and the horizon, and returns
    ``level, node, step, base``.  Routes without legs in the context are left out.
    """
    anchor = demand.agg(F.max("booking_day").alias("anchor"))
    recent = with_constants(demand, anchor).withColumn("step", F.datediff("booking_day", "anchor")).where(F.col("step") > -context)
    airport = F.substring_index("route", "-", 1)
    levels = {"route": F.col("route"), "airport": airport, "network": F.lit(NETWORK)}
    nodes = F.inline(F.array(*[F.struct(F.lit(level).alias("level"), node.alias("node")) for level, node in levels.items()]))
    legs = materialize(recent.select("anchor", "step", "legs", nodes).groupBy(*NODE, "anchor", "step").agg(F.sum("legs").cast("double").alias("y")))
    sizes = legs.groupBy(*NODE, "anchor").agg((F.sum("y") / context).alias("size"))
    frame = sizes.select(*NODE, F.explode(F.sequence(F.lit(1 - context), F.lit(0))).alias("step"))
    filled = frame.join(legs.drop("anchor"), [*NODE, "step"], "left").fillna(0.0, ["y"])
    base = forecaster(filled, horizon).join(sizes, NODE).withColumn("date", F.date_add("anchor", F.col("step")))
    base = materialize(base.select(*NODE, "date", "base", "size"))
    at = lambda level: base.where(F.col("level") == level).drop("level")
    routes = at("route").withColumn("group", F.substring_index("node", "-", 1))
    points = add_up(routes, at("airport").withColumnRenamed("node", "group"), at("network"))
    points = points.withColumn("point", F.when(F.col("point") >= LEAST_LEGS, F.col("point")).otherwise(0.0))
    rows = F.inline(F.array(*[
        F.struct(F.lit(level).alias("level"), node.alias("node"))
        for level, node in {"route": F.col("node"), "airport": F.col("group"), "network": F.lit(NETWORK)}.items()
    ]))
    sums = points.select("date", "point", rows).groupBy(*NODE, "date").agg(F.sum("point").alias("point"))
    return base.join(sums, [*NODE, "date"]).select(*NODE, "date", "base", "point")


def network_demand_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return reconciled_forecasts(materialize(route_daily_demand(spark, root)))
