"""Forecasts of a whole, its groups and their members, changed as little as possible so that they add up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def add_up(members: DataFrame, groups: DataFrame, whole: DataFrame, date: str = "date") -> DataFrame:
    """Adds ``point`` to ``members``: values of at least 0 whose sums lie closest to the forecasts of all three levels.

    ``members`` has ``group, node, base, size`` per date, ``groups`` has ``group, base, size``, ``whole`` ``base, size``.
    Minimised is the sum of (point - base)² / size over all of them; sizes are above 0.

    At the optimum a member's point is ``max(0, base - size * price)`` with one price per group, which rises with the
    price of the whole.  So members leave zero in a fixed order as that price falls, and between two of these steps all
    sums are straight lines of it.  Running sums in that order find the step where the whole balances.  Its window
    holds one date's members; groups and members are few next to the rows that their sizes were counted from.
    """
    g = groups.select(date, "group", F.col("base").alias("__gb"), F.col("size").alias("__gs"))
    w = whole.select(date, F.col("base").alias("__wb"), F.col("size").alias("__ws"))
    in_group = Window.partitionBy(date, "group").orderBy(F.col("__leave").desc(), "node")
    so_far = in_group.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    m = members.withColumn("__leave", F.col("base") / F.col("size")).join(g, [date, "group"]).join(w, date)
    m = m.withColumn("__b", F.sum("base").over(so_far)).withColumn("__s", F.sum("size").over(so_far))
    # The whole's price at which this member leaves zero, and its group's sum (start - slope * price) from there on.
    m = m.withColumn("__price", F.col("__leave") - (F.col("__b") - F.col("__leave") * F.col("__s") - F.col("__gb")) / F.col("__gs"))
    share = 1 + F.col("__s") / F.col("__gs")
    m = m.withColumn("__start", (F.col("__b") + F.col("__s") * F.col("__gb") / F.col("__gs")) / share).withColumn("__slope", F.col("__s") / share)
    for c in ("__start", "__slope"):
        m = m.withColumn(c, F.col(c) - F.lag(c, 1, 0.0).over(in_group))
    order = Window.partitionBy(date).orderBy(F.col("__price").desc(), "group", F.col("__leave").desc(), "node")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    surplus = (F.col("__ws") + F.sum("__slope").over(running)) * F.col("__price") + F.col("__wb") - F.sum("__start").over(running)
    m = m.withColumn("__above", surplus > 0)
    total = lambda c, *by: F.sum(F.when(F.col("__above"), F.col(c)).otherwise(0.0)).over(Window.partitionBy(date, *by))
    m = m.withColumn("__whole", (total("__start") - F.col("__wb")) / (F.col("__ws") + total("__slope")))
    group_sum = total("__start", "group") - total("__slope", "group") * F.col("__whole")
    m = m.withColumn("__group", F.col("__whole") + (group_sum - F.col("__gb")) / F.col("__gs"))
    point = F.greatest(F.col("base") - F.col("size") * F.col("__group"), F.lit(0.0))
    return m.select(*members.columns, point.alias("point"))
