"""Cash-machine refill plans as a running balance over each machine's forecast days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIXED_REFILL_DAYS = (1, 3, 5, 7)
_ROW = "struct<day:int,cash_start:double,refill:double,trip:boolean,cash_end:double,shortage:boolean>"


def refill_plan(
    forecast: DataFrame,
    machines: DataFrame,
    keys: Sequence[str],
    policies: Sequence[str] = ("fixed", "triggered"),
    fixed_days: Sequence[int] = FIXED_REFILL_DAYS,
) -> DataFrame:
    """Day-by-day balance per machine and policy.

    ``forecast`` has ``keys, step, point, q90`` for the planning days;
    ``machines`` has ``keys, capacity, safety, start_cash``.  Each day a due
    machine is topped up to capacity (fixed: on ``fixed_days``; triggered:
    when ``cash - q90 < safety``), then the day's point demand is withdrawn;
    a negative balance is a shortage day and resets to 0.

    The days of one machine are folded with the SQL ``aggregate`` function,
    so the sequential rule runs inside the JVM, one small array per machine.
    """
    days = forecast.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct(F.col("step").cast("int").alias("step"), F.col("point").cast("double").alias("point"), F.col("q90").cast("double").alias("q90")))).alias("__days")
    )
    pol = F.explode(F.array(*[F.lit(p) for p in policies])).alias("policy")
    base = days.join(machines, on=list(keys), how="inner").select(*keys, "capacity", "safety", "start_cash", "__days", pol)
    fixed = F.array(*[F.lit(int(d)) for d in fixed_days])

    def step(acc, d):
        cash = acc["cash"]
        due = F.when(F.col("policy") == "fixed", F.array_contains(fixed, d["step"])).otherwise(
            cash - d["q90"] < F.col("safety")
        )
        refill = F.when(due, F.col("capacity") - cash).otherwise(F.lit(0.0))
        after = cash + refill - d["point"]
        end = F.when(after < 0, F.lit(0.0)).otherwise(after)
        row = F.struct(
            d["step"].alias("day"),
            cash.alias("cash_start"),
            refill.alias("refill"),
            (refill > 0).alias("trip"),
            end.alias("cash_end"),
            (after < 0).alias("shortage"),
        )
        return F.struct(end.alias("cash"), F.concat(acc["rows"], F.array(row)).alias("rows"))

    init = F.struct(F.col("start_cash").cast("double").alias("cash"), F.array().cast(f"array<{_ROW}>").alias("rows"))
    folded = base.select(*keys, "policy", F.aggregate("__days", init, step)["rows"].alias("__rows"))
    return folded.select(*keys, "policy", F.inline("__rows"))


def compare_policies(plan: DataFrame, keys: Sequence[str], all_label: str = "ALL") -> DataFrame:
    """Trips and shortage days of the fixed and triggered policies per machine, plus a total row."""

    def counts(df: DataFrame, group: list) -> DataFrame:
        return df.groupBy(*group).agg(
            F.sum(F.when((F.col("policy") == "fixed") & F.col("trip"), 1).otherwise(0)).cast("long").alias("fixed_trips"),
            F.sum(F.when((F.col("policy") == "triggered") & F.col("trip"), 1).otherwise(0)).cast("long").alias("triggered_trips"),
            F.sum(F.when((F.col("policy") == "fixed") & F.col("shortage"), 1).otherwise(0)).cast("long").alias("fixed_shortages"),
            F.sum(F.when((F.col("policy") == "triggered") & F.col("shortage"), 1).otherwise(0)).cast("long").alias("triggered_shortages"),
        )

    per = counts(plan, list(keys))
    total = counts(plan, []).select(*[F.lit(all_label).alias(k) for k in keys], "*")
    both = per.unionByName(total)
    return both.withColumn(
        "trip_reduction",
        (F.col("fixed_trips") - F.col("triggered_trips")) / F.greatest(F.col("fixed_trips"), F.lit(1)),
    )
