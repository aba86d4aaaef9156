"""Capacity, staffing and reserve formulas applied to forecast tables.

Every function adds columns to a forecast (``point``, ``q90`` …) with
built-in expressions only, so plans stay inside whole-stage code generation.
Constants are the documented defaults and are parameters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _ceil_int(x: Column) -> Column:
    return F.ceil(x).cast("int")


def servers_for(load: Column, capacity: float, target_utilisation: float) -> Column:
    """``max(ceil(load / (capacity × target)), 1)``."""
    return F.greatest(_ceil_int(load / F.lit(capacity * target_utilisation)), F.lit(1))


def risk_level(u: Column, high: float = 0.90, medium: float = 0.75) -> Column:
    return F.when(u >= high, "high").when(u >= medium, "medium").otherwise("low")


def web_autoscale(fc: DataFrame, recent_peak: str, capacity: float = 6000.0, target: float = 0.65) -> DataFrame:
    """Servers on q90, a baseline sized on the recent peak, utilisation, latency and risk."""
    servers = servers_for(F.col("q90"), capacity, target)
    base = servers_for(F.col(recent_peak), capacity, target)
    u = F.col("point") / (F.col("servers") * F.lit(capacity) + F.lit(1e-6))
    return (
        fc.withColumn("servers", servers)
        .withColumn("baseline_servers", base)
        .withColumn(
            "action",
            F.when(F.col("servers") > F.col("baseline_servers"), "scale_up")
            .when(F.col("servers") < F.col("baseline_servers"), "scale_down")
            .otherwise("hold"),
        )
        .withColumn("utilization", u)
        .withColumn("latency_ms", F.lit(120.0) + F.lit(260.0) * F.pow(F.col("utilization"), F.lit(2.2)))
        .withColumn("risk", risk_level(F.col("utilization")))
    )


def transaction_capacity(
    fc: DataFrame, recent_mean: str, node_capacity: float = 450.0, target: float = 0.70, analyst_capacity: float = 180.0
) -> DataFrame:
    """Processing nodes and analysts on q90, utilisation, latency, risk and a shift action."""
    nodes = servers_for(F.col("q90"), node_capacity, target)
    analysts = F.greatest(_ceil_int(F.col("q90") / F.lit(analyst_capacity)), F.lit(1))
    load = (F.col("point") - F.col(recent_mean)) / (F.col(recent_mean) + F.lit(1e-6))
    return (
        fc.withColumn("nodes", nodes)
        .withColumn("analysts", analysts)
        .withColumn("utilization", F.col("point") / (F.col("nodes") * F.lit(node_capacity) + F.lit(1e-6)))
        .withColumn("latency_ms", F.lit(90.0) + F.lit(220.0) * F.pow(F.col("utilization"), F.lit(2.1)))
        .withColumn("risk", risk_level(F.col("utilization")))
        .withColumn("load_index", load)
        .withColumn(
            "action",
            F.when(F.col("load_index") >= 0.10, "increase_shift_coverage")
            .when(F.col("load_index") <= -0.10, "decrease_shift_coverage")
            .otherwise("hold_shift_coverage"),
        )
    )


def reserve_schedule(fc: DataFrame, floor: float = 250.0) -> DataFrame:
    """reserve = max(q90 - point, floor); commitment = point + reserve."""
    return fc.withColumn("reserve", F.greatest(F.col("q90") - F.col("point"), F.lit(float(floor)))).withColumn(
        "commitment", F.col("point") + F.col("reserve")
    )


def staffing(fc: DataFrame, patients_per_doctor: float = 35.0, patients_per_nurse: float = 12.0, bed_buffer: float = 1.05) -> DataFrame:
    """Doctors, nurses and beds sized on q90."""
    return (
        fc.withColumn("doctors", _ceil_int(F.col("q90") / F.lit(patients_per_doctor)))
        .withColumn("nurses", _ceil_int(F.col("q90") / F.lit(patients_per_nurse)))
        .withColumn("beds", _ceil_int(F.lit(bed_buffer) * F.col("q90")))
    )


def fulfilment(
    fc: DataFrame,
    hours_per_order: float = 0.045,
    shift_hours: float = 7.5,
    orders_per_picker_hour: float = 14.0,
    orders_per_station: float = 180.0,
    staff_on_shift: int = 8,
) -> DataFrame:
    """Labour hours, staff, picker hours, stations, capacity gap and delay risk on q90."""
    gap = F.lit(staff_on_shift * shift_hours / hours_per_order) - F.col("q90")
    return (
        fc.withColumn("labour_hours", F.lit(hours_per_order) * F.col("q90"))
        .withColumn("staff", _ceil_int(F.col("labour_hours") / F.lit(shift_hours)))
        .withColumn("picker_hours", _ceil_int(F.col("q90") / F.lit(orders_per_picker_hour)))
        .withColumn("stations", _ceil_int(F.col("q90") / F.lit(orders_per_station)))
        .withColumn("capacity_gap", gap)
        .withColumn("delay_risk", F.when(F.col("capacity_gap") < 0, "high").otherwise("normal"))
    )


def fleet_and_crew(fc: DataFrame, load_factor: float = 0.85, seats_per_aircraft: int = 180) -> DataFrame:
    """Aircraft on q90 seats; two crew pairs of two per aircraft."""
    seats = F.ceil(F.col("q90") / F.lit(load_factor))
    return (
        fc.withColumn("aircraft", _ceil_int(seats / F.lit(seats_per_aircraft)))
        .withColumn("crew_pairs", (F.lit(2) * F.col("aircraft")).cast("int"))
        .withColumn("crew_members", (F.lit(2) * F.col("crew_pairs")).cast("int"))
    )


def fare_signal(fc: DataFrame, recent_mean: str, raise_at: float = 0.10, lower_at: float = -0.10, max_band_share: float = 0.35) -> DataFrame:
    """Demand index against the recent week, and a fare action with its multiplier."""
    idx = (F.col("point") - F.col(recent_mean)) / (F.col(recent_mean) + F.lit(1e-6))
    band = F.col("q90") - F.col("q10")
    raise_ = (F.col("demand_index") >= raise_at) & (band <= F.lit(max_band_share) * F.col("point"))
    lower = F.col("demand_index") <= lower_at
    return (
        fc.withColumn("demand_index", idx)
        .withColumn("action", F.when(raise_, "raise_fare").when(lower, "lower_fare").otherwise("hold_fare"))
        .withColumn("fare_multiplier", F.when(raise_, 1.08).when(lower, 0.94).otherwise(1.00))
    )


def growth_class(growth: Column, threshold: float = 0.12) -> Column:
    return F.when(growth >= threshold, "expand_capacity").when(growth <= -threshold, "monitor_decline").otherwise("maintain")


def cluster_instances(n_servers: Column, mean_q90: Column, target: float = 0.60) -> Column:
    """``max(ceil((N × q90 / 100) / target), 1)`` instances."""
    return F.greatest(_ceil_int((n_servers * mean_q90 / F.lit(100.0)) / F.lit(target)), F.lit(1))
