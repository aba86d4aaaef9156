"""Compressor sensors: minute means, interpolated series, thresholds, alerts and maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plancast.functions.cleaning import not_nan
from plancast.functions.timegrid import MINUTELY
from plancast.operators import forecaster
from plancast.operators.grid import fill_linear
from plancast.operators.resample import resample_filled
from plancast.operators.windows import latest_context
from plancast.plans.alerts import maintenance_windows, persistent_alerts, risk_score
from plancast.session import materialize
from plancast.sources.tables import read_table

KEYS = ["machine_id"]
SENSORS = ["oil_temperature", "tp2", "tp3", "dv_pressure", "reservoirs", "motor_current", "comp", "pressure_switch"]
HORIZON = 360
DAY_MINUTES = 1440
THRESHOLD_WINDOW = 10080
LEVELS = (0.990, 0.995)


def minute_means(readings: DataFrame) -> DataFrame:
    """Clock-aligned minute means per machine and sensor, empty minutes included.

    The (machine, minute) aggregate runs partially before the shuffle, so a
    machine with most of the readings only ships minute partials.
    """
    aggs = [F.count(F.lit(1)).alias("n_readings")] + [F.avg(not_nan(c)).alias(c) for c in SENSORS]
    return resample_filled(readings, KEYS, "ts", MINUTELY, aggs, zero_cols=("n_readings",), bucket="minute")


def minute_fill(means: DataFrame) -> DataFrame:
    """Each sensor interpolated linearly by minute position; ends take the nearest value."""
    pos = MINUTELY.diff(F.min("minute").over(Window.partitionBy(*KEYS)), F.col("minute"))
    x = means.withColumn("__pos", pos)
    return fill_linear(x, KEYS, "__pos", SENSORS).select(*KEYS, "minute", *SENSORS)


def sensor_minute_means(spark: SparkSession, root: str) -> DataFrame:
    return minute_means(read_table(spark, root, "sensor_readings")).select(*KEYS, "minute", "n_readings", *SENSORS)


def sensor_minute_fill(spark: SparkSession, root: str) -> DataFrame:
    return minute_fill(minute_means(read_table(spark, root, "sensor_readings")))


def alert_thresholds(fill: DataFrame, n: int = THRESHOLD_WINDOW, levels=LEVELS, approx_accuracy: int | None = None) -> DataFrame:
    """Warning and critical oil-temperature levels from each machine's last ``n`` valued minutes.

    Exact levels interpolate between order statistics at ``q × (count - 1)``;
    with ``approx_accuracy`` a Greenwald-Khanna sketch bounds the rank error
    by ``count / approx_accuracy``.  The group is bounded by ``n``.
    """
    v = fill.where(F.col("oil_temperature").isNotNull())
    rn = F.row_number().over(Window.partitionBy(*KEYS).orderBy(F.col("minute").desc()))
    last = v.withColumn("__rn", rn).where(F.col("__rn") <= n)
    qs = F.array(*[F.lit(q) for q in levels])
    if approx_accuracy is None:
        pct = F.percentile("oil_temperature", qs)
    else:
        pct = F.percentile_approx("oil_temperature", qs, approx_accuracy)
    return last.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("observations"), pct.alias("__p")).select(
        *KEYS, "observations", F.col("__p")[0].cast("double").alias("warning"), F.col("__p")[1].cast("double").alias("critical")
    )


def sensor_alert_thresholds(spark: SparkSession, root: str) -> DataFrame:
    return alert_thresholds(sensor_minute_fill(spark, root))


def approx_alert_thresholds(spark: SparkSession, root: str) -> DataFrame:
    return alert_thresholds(sensor_minute_fill(spark, root), approx_accuracy=10000)


def day_ago_forecast(fill: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Point = the value a day before the target minute; q90 = max of that and its two neighbours.

    Each context minute emits the (up to three) targets it feeds, then one
    grouped max per target; absent neighbours are skipped.
    """
    ctx = latest_context(fill.select(*KEYS, F.col("minute").alias("ts"), F.col("oil_temperature").alias("y")), KEYS, "ts", DAY_MINUTES + 1)
    ctx = ctx.where(F.col("step") >= horizon - DAY_MINUTES - 1 - horizon)
    d = F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))).alias("__d")
    e = ctx.select(*KEYS, "anchor", "step", "y", d).withColumn("__h", F.col("step") + DAY_MINUTES - F.col("__d"))
    e = e.where((F.col("__h") >= 1) & (F.col("__h") <= horizon))
    fc = e.groupBy(*KEYS, "anchor", F.col("__h").alias("step")).agg(
        F.max(F.when(F.col("__d") == 0, F.col("y"))).alias("point"), F.max("y").alias("q90")
    )
    return fc.withColumn("step", F.col("step").cast("int")).withColumn("ts", MINUTELY.add(F.col("anchor"), F.col("step")))


def _thresholds(fill: DataFrame) -> DataFrame:
    return alert_thresholds(fill).withColumnRenamed("warning", "warning_level").withColumnRenamed("critical", "critical_level")


def alerts_for(spark: SparkSession, root: str) -> DataFrame:
    fill = materialize(sensor_minute_fill(spark, root))
    return persistent_alerts(day_ago_forecast(fill), _thresholds(fill), KEYS)


def sensor_persistent_alerts(spark: SparkSession, root: str) -> DataFrame:
    return alerts_for(spark, root).select(
        *KEYS, "step", "ts", "point", "q90", "warning", "critical", "warn_run", "crit_run", "abnormal"
    )


def sensor_maintenance_schedule(spark: SparkSession, root: str) -> DataFrame:
    readings = read_table(spark, root, "sensor_readings")
    return maintenance_windows(alerts_for(spark, root), readings, KEYS)


def sensor_risk_score(spark: SparkSession, root: str) -> DataFrame:
    return risk_score(alerts_for(spark, root), KEYS).select(*KEYS, "risk", "critical_minutes", "abnormal_minutes")


def sensor_maintenance_run(spark: SparkSession, root: str, context: int = 1024) -> DataFrame:
    """Minute series → decile forecast of oil temperature (C = 1024, H = 360, hourly
    season) → persistent alerts → maintenance windows and risk score per machine."""
    readings = read_table(spark, root, "sensor_readings")
    fill = materialize(minute_fill(minute_means(readings)))
    ctx = latest_context(fill.select(*KEYS, F.col("minute").alias("ts"), F.col("oil_temperature").alias("y")), KEYS, "ts", context)
    fc = forecaster.quantile_forecast(ctx, KEYS, HORIZON, 60).withColumn("ts", MINUTELY.add(F.col("anchor"), F.col("step")))
    alerts = materialize(persistent_alerts(fc, _thresholds(fill), KEYS))
    risk = risk_score(alerts, KEYS).select(*KEYS, "risk", "critical_minutes")
    return maintenance_windows(alerts, readings, KEYS).join(risk, on=KEYS, how="left")
