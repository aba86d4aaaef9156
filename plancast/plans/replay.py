"""Replay of an order-up-to policy over past demand: would it have kept its service level, and at what stock?"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Days that a day's target looks back on, and units below which a shortage counts as none.
LOOK_BACK, LEAST_LOSS = 28, 1e-6


def stock_targets(grid: DataFrame, keys: Sequence[str], ts: str, z: float) -> DataFrame:
    """Adds ``target``: the last week's demand plus ``z`` times its distance to a week of each weekday's four-week high."""
    days = Window.partitionBy(*keys).orderBy(ts)
    week = days.rowsBetween(-6, Window.currentRow)
    high = F.greatest("y", *[F.lag("y", 7 * weeks).over(days) for weeks in (1, 2, 3)])
    sums = grid.withColumn("__high", high).withColumn("__day", F.row_number().over(days))
    usual = F.sum("y").over(week)
    return sums.withColumn("target", usual + F.lit(z) * (F.sum("__high").over(week) - usual))


def _next_day(state: Column, day: Column) -> Column:
    """Stock and orders after one day: receive what is due, serve, then order up to the target."""
    stock = state["stock"] + state["due"][0]
    left = F.greatest(stock - day["y"], F.lit(0.0))
    missed = day["y"] - stock
    short = missed >= LEAST_LOSS
    available = state["available"] - F.least(stock, day["y"])
    order = F.greatest(day["target"] - available, F.lit(0.0))
    return F.struct(
        left.alias("stock"),
        F.concat(F.slice(state["due"], 2, F.size(state["due"]) - 1), F.array(order)).alias("due"),
        (available + order).alias("available"),
        (state["lost"] + F.when(short, missed).otherwise(0.0)).alias("lost"),
        (state["stockouts"] + F.when(short, 1).otherwise(0).cast("long")).alias("stockouts"),
        (state["held"] + left).alias("held"),
    )


def replay_policy(grid: DataFrame, keys: Sequence[str], ts: str, z: float = 1.64, lead: int = 7, service: float = 0.95) -> DataFrame:
    """One row per series of the daily ``grid`` (demand ``y``, no gaps): demand, losses, stock and service of the policy.

    The replay starts after ``LOOK_BACK`` days with that day's target in stock and no open orders; series without a
    later day are left out.  An order arrives ``lead`` days later.  A series is packed into one row, whose length the
    calendar bounds, and stays in the partitioning of its windows.
    """
    days = stock_targets(grid, keys, ts, z).where(F.col("__day") >= LOOK_BACK)
    packed = days.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(ts, "y", "target"))).alias("__d")).where(F.size("__d") > 1)
    first = F.col("__d")[0]["target"]
    start = F.struct(
        first.alias("stock"), F.array_repeat(F.lit(0.0), lead).alias("due"), first.alias("available"),
        F.lit(0.0).alias("lost"), F.lit(0).cast("long").alias("stockouts"), F.lit(0.0).alias("held"),
    )
    replayed = F.slice("__d", 2, F.size("__d") - 1)
    end = packed.select(
        *keys, F.size(replayed).cast("long").alias("days"),
        F.aggregate(replayed, F.lit(0.0), lambda total, day: total + day["y"]).alias("demand"),
        F.aggregate(replayed, start, _next_day).alias("__end"),
    )
    kept = 1 - F.col("__end.stockouts") / F.col("days")
    return end.select(
        *keys, "days", "demand", F.col("__end.lost").alias("lost"), F.col("__end.stockouts").alias("stockout_days"),
        (F.col("__end.held") / F.col("days")).alias("mean_stock"), kept.alias("service"), (kept >= service).alias("reached"),
    )
