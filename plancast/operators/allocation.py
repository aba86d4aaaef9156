"""Allocation of store demand to warehouse capacity without a solver.

Both methods fill each store from its home warehouse first with a running
sum per warehouse, then lay the remaining demand and the remaining capacity
on two cumulative axes and match overlapping intervals.  With unit costs
home <= other <= short this is a minimum-cost allocation: it ships
``min(total capacity, demand)`` and the most possible from home warehouses.

The running sums are over store totals (one row per store, a dimension-sized
table), not over fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plancast.operators.joins import with_constants

UNFILLED = "UNFILLED"


def _clamp(x, lo, hi):
    return F.least(F.greatest(x, lo), hi)


def interval_overlap(left: DataFrame, right: DataFrame, lkey: str, rkey: str) -> DataFrame:
    """Pairs of ``left`` [a, b) and ``right`` [c, d) intervals that overlap, with the overlap length.

    Intervals are cut into buckets of the mean interval length and joined on
    the bucket, so the join is an equi-join; each pair is kept once, in the
    bucket where its overlap starts.  No pairwise comparison of all rows.
    """
    l = left.where(F.col("b") > F.col("a"))
    r = right.where(F.col("d") > F.col("c"))
    stats = l.select(F.col("b").alias("__e"), F.lit(1).alias("__n")).unionByName(
        r.select(F.col("d").alias("__e"), F.lit(1).alias("__n"))
    ).agg((F.max("__e") / F.sum("__n")).alias("__w"))
    w = F.greatest(F.col("__w"), F.lit(1e-9))

    def bucketed(df: DataFrame, lo: str, hi: str) -> DataFrame:
        x = with_constants(df, stats)
        first = F.floor(F.col(lo) / w)
        last = F.greatest(first, F.ceil(F.col(hi) / w) - 1)
        return x.withColumn("__bucket", F.explode(F.sequence(first, last)))

    lb = bucketed(l, "a", "b")
    rb = bucketed(r, "c", "d").select(rkey, "c", "d", "__bucket")
    j = lb.join(rb, on="__bucket")
    start = F.greatest(F.col("a"), F.col("c"))
    qty = F.least(F.col("b"), F.col("d")) - start
    return j.where((qty > 0) & (F.floor(start / w) == F.col("__bucket"))).select(lkey, rkey, qty.alias("qty"))


def allocate(demand: DataFrame, capacity: DataFrame, method: str = "min_cost", eps: float = 1e-6) -> DataFrame:
    """Allocate ``demand(store_nbr, home, demand)`` to ``capacity(warehouse, capacity)``.

    ``priority``: stores are served in descending demand (ties by store); a
    store's filled total is ``clamp(total capacity - earlier demand, 0,
    demand)``.  ``min_cost``: every store targets its whole demand.  Output
    rows ``(store_nbr, warehouse, qty, is_primary, method)`` with a
    ``UNFILLED`` row for any shortfall.
    """
    if method not in ("priority", "min_cost"):
        raise ValueError(f"unknown method {method!r}")
    d = demand.where(F.col("demand") > 0)
    total = capacity.agg(F.coalesce(F.sum("capacity"), F.lit(0.0)).alias("__total"))
    d = with_constants(d, total).join(
        F.broadcast(capacity.select(F.col("warehouse").alias("home"), F.col("capacity").alias("__home_cap"))), on="home", how="left"
    )
    order = [F.col("demand").desc(), F.col("store_nbr")]
    before = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("__before", F.coalesce(F.sum("demand").over(before), F.lit(0.0)))
    if method == "priority":
        target = _clamp(F.col("__total") - F.col("__before"), F.lit(0.0), F.col("demand"))
    else:
        target = F.col("demand")
    d = d.withColumn("__target", target)
    home_before = Window.partitionBy("home").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("__hb", F.coalesce(F.sum("__target").over(home_before), F.lit(0.0)))
    d = d.withColumn("__home_qty", _clamp(F.coalesce(F.col("__home_cap"), F.lit(0.0)) - F.col("__hb"), F.lit(0.0), F.col("__target")))
    d = d.withColumn("__spill", F.col("__target") - F.col("__home_qty"))

    used = d.groupBy(F.col("home").alias("warehouse")).agg(F.sum("__home_qty").alias("__used"))
    left = capacity.join(used, on="warehouse", how="left").withColumn(
        "__left", F.col("capacity") - F.coalesce(F.col("__used"), F.lit(0.0))
    )
    lw = Window.orderBy(F.col("__left").desc(), F.col("warehouse"))
    cap_axis = left.withColumn("d", F.sum("__left").over(lw.rowsBetween(Window.unboundedPreceding, Window.currentRow))).withColumn(
        "c", F.col("d") - F.col("__left")
    )
    sw = Window.orderBy(*order)
    spill_axis = d.withColumn("b", F.sum("__spill").over(sw.rowsBetween(Window.unboundedPreceding, Window.currentRow))).withColumn(
        "a", F.col("b") - F.col("__spill")
    )
    other = interval_overlap(spill_axis.select("store_nbr", "a", "b"), cap_axis.select("warehouse", "c", "d"), "store_nbr", "warehouse")
    other = other.groupBy("store_nbr", "warehouse").agg(F.sum("qty").alias("qty"))
    shipped_other = other.groupBy("store_nbr").agg(F.sum("qty").alias("__other"))
    home_rows = d.select("store_nbr", F.col("home").alias("warehouse"), F.col("__home_qty").alias("qty"), F.lit(True).alias("is_primary"))
    short = d.join(shipped_other, on="store_nbr", how="left").select(
        "store_nbr",
        F.lit(UNFILLED).alias("warehouse"),
        (F.col("demand") - F.col("__home_qty") - F.coalesce(F.col("__other"), F.lit(0.0))).alias("qty"),
        F.lit(False).alias("is_primary"),
    )
    rows = home_rows.unionByName(other.withColumn("is_primary", F.lit(False))).unionByName(short)
    return rows.where(F.col("qty") > eps).withColumn("method", F.lit(method))
