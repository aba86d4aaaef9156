"""Live alert refresh: each micro-batch of compressor readings re-forecasts the machines it touched.

Alerts depend only on each machine's recent minutes: thresholds read its
last ``THRESHOLD_WINDOW`` minutes and the day-ago forecast its last day.  So
the stream keeps a bounded state per machine instead of its whole history:

* the raw readings of its last ``RETAINED_MINUTES`` minutes;
* for every sensor, the raw readings of the last minute before that window
  in which the sensor had a value, so gaps at the window's edge are
  interpolated exactly as over the whole history;
* the first minute ever seen, so the minute grid starts where it would.

Each micro-batch merges its readings into the state of the machines it
touches, recomputes their minute series, thresholds, forecasts, persistent
alerts and maintenance windows, and writes the full state and the full
current schedule as its own partition (replaced on replay).  A batch reads
the previous batch's partitions only, so its cost is bounded by the batch
and the state, never by the length of the stream.
"""

from __future__ import annotations

import posixpath
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plancast.functions.cleaning import usable
from plancast.functions.timegrid import MINUTELY
from plancast.operators.grid import fill_linear, regular_grid
from plancast.operators.resample import resample
from plancast.session import in_parts
from plancast.streaming.common import file_stream, run_available, write_batch_partition

# Minutes kept per machine: the threshold window (seven days of minutes) plus one day, which
# also covers the day-ago forecast's last 1441 minutes.
RETAINED_MINUTES = 10080 + 1440


def _read_batch(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """Rows of partition ``batch=<batch_id>`` under ``path``, or None before it exists."""
    jvm = spark.sparkContext._jvm
    part = jvm.org.apache.hadoop.fs.Path(posixpath.join(path, f"batch={batch_id}"))
    fs = part.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(part):
        return None
    return spark.read.parquet(posixpath.join(path, f"batch={batch_id}"))


def latest_batch_id(spark: SparkSession, path: str) -> int | None:
    """The highest ``batch=<id>`` partition under ``path`` (a directory listing, no scan)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    ids = [int(s.getPath().getName()[len("batch="):]) for s in fs.listStatus(root) if s.getPath().getName().startswith("batch=")]
    return max(ids) if ids else None


def retained(rows: DataFrame, sensors: list[str], keys: list[str], minutes: int = RETAINED_MINUTES) -> DataFrame:
    """Readings kept per machine: its last ``minutes`` minutes plus each sensor's last valued minute before them.

    The bounds are found on per-minute flags (aggregated map-side), so a
    machine with many readings per minute never sends its raw rows through a
    window; the raw rows are then kept by a semi join on (machine, minute).
    """
    x = rows.withColumn("__minute", MINUTELY.floor("ts"))
    has = [f"__has_{i}" for i in range(len(sensors))]
    per_minute = x.groupBy(*keys, "__minute").agg(*[F.max(usable(c).cast("int")).alias(h) for h, c in zip(has, sensors)])
    w = Window.partitionBy(*keys)
    per_minute = per_minute.withColumn("__start", MINUTELY.add(F.max("__minute").over(w), -(minutes - 1)))
    before = F.col("__minute") < F.col("__start")
    anchors = [f"__anchor_{i}" for i in range(len(sensors))]
    for a, h in zip(anchors, has):
        per_minute = per_minute.withColumn(a, F.max(F.when(before & (F.col(h) == 1), F.col("__minute"))).over(w))
    keep = (F.col("__minute") >= F.col("__start")) | reduce(lambda p, q: p | q, [F.col("__minute") == F.col(a) for a in anchors])
    # The minutes of all machines grow with their number; merged, they do not pass through the driver.
    kept_minutes = per_minute.where(F.coalesce(keep, F.lit(False))).select(*keys, "__minute").hint("merge")
    return x.join(kept_minutes, on=[*keys, "__minute"], how="left_semi").drop("__minute")


def _with_first_minute(rows: DataFrame, keys: list[str], column: Column) -> DataFrame:
    """``first_minute`` = the smallest ``column`` per machine, by an aggregate joined back (no window over raw rows)."""
    first = rows.groupBy(*keys).agg(F.min(column).alias("__first_minute"))
    return rows.join(first, on=keys).drop("first_minute").withColumnRenamed("__first_minute", "first_minute")


def window_fill(kept: DataFrame, sensors: list[str], keys: list[str], means, minutes: int = RETAINED_MINUTES) -> DataFrame:
    """Filled minute series of the retained window, equal to the whole history's fill on those minutes.

    The grid covers the window (from its start when the machine has older
    readings); the anchor minutes before it only serve as interpolation ends.
    """
    m = resample(kept, keys, "ts", MINUTELY, means, bucket="minute")
    w = Window.partitionBy(*keys)
    m = m.withColumn("__start", MINUTELY.add(F.max("minute").over(w), -(minutes - 1)))
    m = m.join(kept.groupBy(*keys).agg(F.min("first_minute").alias("__first")), on=keys)
    inside = m.where(F.col("minute") >= F.col("__start"))
    edge = m.where(F.col("__first") < F.col("__start")).select(*keys, F.col("__start").alias("minute")).distinct()
    filler = edge.select(*keys, "minute", *[F.lit(None).cast("double").alias(c) for c in sensors])
    grid_input = inside.select(*keys, "minute", *sensors).unionByName(filler)
    grid_input = grid_input.groupBy(*keys, "minute").agg(*[F.max(c).alias(c) for c in sensors])
    grid = regular_grid(grid_input, keys, "minute", MINUTELY, filled_col=None)
    anchors = m.where(F.col("minute") < F.col("__start")).select(*keys, "minute", *sensors)
    x = grid.withColumn("__inside", F.lit(True)).unionByName(anchors.withColumn("__inside", F.lit(False)))
    x = x.withColumn("__pos", MINUTELY.diff(F.lit("1970-01-01").cast("timestamp_ntz"), F.col("minute")))
    return fill_linear(in_parts(x, keys, kept.count()), keys, "__pos", sensors).where("__inside").select(*keys, "minute", *sensors)


def refresh_batch(spark: SparkSession, batch: DataFrame, root: str, batch_id: int) -> None:
    from plancast.functions.cleaning import not_nan
    from plancast.plans.alerts import maintenance_windows, persistent_alerts
    from plancast.studies import sensor

    keys, sensors = list(sensor.KEYS), list(sensor.SENSORS)
    state_path, schedule_path = posixpath.join(root, "state"), posixpath.join(root, "schedule")
    raw_cols = [*keys, "ts", *sensors]
    incoming = batch.where(F.col("ts").isNotNull()).select(*raw_cols)
    incoming = _with_first_minute(incoming, keys, MINUTELY.floor("ts"))
    touched = incoming.select(*keys).distinct()

    prev_state = _read_batch(spark, state_path, batch_id - 1)
    prev_schedule = _read_batch(spark, schedule_path, batch_id - 1)
    rows = incoming if prev_state is None else incoming.unionByName(prev_state.select(*raw_cols, "first_minute"))
    mine = rows.join(touched, on=keys, how="left_semi")
    mine = _with_first_minute(mine, keys, F.col("first_minute"))
    total = batch.count() + (prev_state.count() if prev_state is not None else 0)
    kept = in_parts(retained(mine, sensors, keys), keys, total).persist()

    state = kept if prev_state is None else kept.unionByName(
        prev_state.select(*raw_cols, "first_minute").join(touched, on=keys, how="left_anti")
    )
    write_batch_partition(state, state_path, batch_id)

    means = [F.avg(not_nan(c)).alias(c) for c in sensors]
    fill = window_fill(kept, sensors, keys, means)
    th = sensor.alert_thresholds(fill).withColumnRenamed("warning", "warning_level").withColumnRenamed("critical", "critical_level")
    alerts = persistent_alerts(sensor.day_ago_forecast(fill), th, keys)
    fresh = maintenance_windows(alerts, touched, keys)
    schedule = fresh if prev_schedule is None else fresh.unionByName(
        prev_schedule.select(*fresh.columns).join(touched, on=keys, how="left_anti")
    )
    write_batch_partition(schedule, schedule_path, batch_id)
    kept.unpersist()


def current_schedule(spark: SparkSession, root: str) -> DataFrame:
    """The schedule written by the latest micro-batch (one partition, not the whole history)."""
    path = posixpath.join(root, "schedule")
    last = latest_batch_id(spark, path)
    if last is None:
        raise FileNotFoundError(f"no schedule has been written under {path}")
    return spark.read.parquet(posixpath.join(path, f"batch={last}"))


def run_sensor_alerts(
    spark: SparkSession, source_folder: str, schema: str, state_root: str, pattern: str = "*.parquet", max_files: int | None = None
) -> DataFrame:
    stream = file_stream(spark, source_folder, schema, pattern, max_files)
    writer = stream.writeStream.foreachBatch(lambda df, bid: refresh_batch(spark, df, state_root, bid))
    run_available(writer, posixpath.join(state_root, "_checkpoint"))
    return current_schedule(spark, state_root)
