"""Persistent alerts, maintenance windows and thermal risk from a forecast and thresholds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plancast.operators.runs import run_length, true_intervals

PRIORITY_ACTIONS = {
    "High": "Schedule immediate inspection and cooling check before the window",
    "Medium": "Plan inspection within the maintenance window",
    "Low": "No abnormal interval forecast; keep routine monitoring",
}


def persistent_alerts(fc: DataFrame, thresholds: DataFrame, keys: Sequence[str], critical_run: int = 5, warning_run: int = 15) -> DataFrame:
    """Warning when point >= warning level, critical when q90 >= critical level;
    abnormal only from the ``critical_run``-th consecutive critical row or the
    ``warning_run``-th consecutive warning row."""
    j = fc.join(thresholds.select(*keys, "warning_level", "critical_level"), on=list(keys), how="left")
    j = j.withColumn("warning", F.coalesce(F.col("point") >= F.col("warning_level"), F.lit(False))).withColumn(
        "critical", F.coalesce(F.col("q90") >= F.col("critical_level"), F.lit(False))
    )
    j = run_length(j, keys, "step", "warning", "warn_run")
    j = run_length(j, keys, "step", "critical", "crit_run")
    return j.withColumn(
        "abnormal",
        (F.col("critical") & (F.col("crit_run") >= critical_run)) | (F.col("warning") & (F.col("warn_run") >= warning_run)),
    )


def maintenance_windows(alerts: DataFrame, machines: DataFrame, keys: Sequence[str], before_min: int = 20, after_min: int = 10) -> DataFrame:
    """One row per abnormal interval, or one 'Low' row with NULL times for a machine without any."""
    runs = true_intervals(alerts, keys, "step", "abnormal").where(F.col("run_id").isNotNull())
    iv = runs.groupBy(*keys, "run_id").agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        (F.max("step") - F.min("step") + 1).cast("int").alias("duration"),
        F.max("point").alias("peak_point"),
        F.max("q90").alias("peak_q90"),
        F.max("critical_level").alias("__crit"),
    )
    iv = iv.withColumn("priority", F.when(F.col("peak_q90") >= F.col("__crit"), "High").otherwise("Medium"))
    iv = iv.withColumn("window_start", F.timestamp_add("MINUTE", F.lit(-before_min), F.col("start_ts"))).withColumn(
        "window_end", F.timestamp_add("MINUTE", F.lit(after_min), F.col("end_ts"))
    )
    quiet = machines.select(*keys).distinct().join(iv.select(*keys).distinct(), on=list(keys), how="left_anti")
    null_ts = F.lit(None).cast("timestamp_ntz")
    low = quiet.select(
        *keys, null_ts.alias("start_ts"), null_ts.alias("end_ts"), F.lit(None).cast("int").alias("duration"),
        F.lit(None).cast("double").alias("peak_point"), F.lit(None).cast("double").alias("peak_q90"),
        F.lit("Low").alias("priority"), null_ts.alias("window_start"), null_ts.alias("window_end"),
    )
    cols = [*keys, "start_ts", "end_ts", "duration", "peak_point", "peak_q90", "priority", "window_start", "window_end"]
    out = iv.select(*cols).unionByName(low)
    action = F.create_map(*[x for k, v in PRIORITY_ACTIONS.items() for x in (F.lit(k), F.lit(v))])[F.col("priority")]
    return out.withColumn("action", action)


def risk_score(alerts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per machine: Σ max(point - warning, 0) + 2 × max(q90 - critical, 0), critical and abnormal minutes."""
    r = F.greatest(F.col("point") - F.col("warning_level"), F.lit(0.0)) + F.lit(2.0) * F.greatest(
        F.col("q90") - F.col("critical_level"), F.lit(0.0)
    )
    return alerts.groupBy(*keys).agg(
        F.sum(r).alias("risk"),
        F.count(F.when(F.col("critical"), 1)).alias("critical_minutes"),
        F.count(F.when(F.col("abnormal"), 1)).alias("abnormal_minutes"),
    )
