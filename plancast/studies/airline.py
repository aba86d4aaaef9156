"""Airline bookings: daily legs per route, top routes, fares, fleet, crew and growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plancast.functions.timegrid import DAILY
from plancast.operators import baselines, forecaster
from plancast.operators.grid import regular_grid
from plancast.operators.stats import to_wide
from plancast.operators.windows import anchors_by_stride, latest_context, series_extent
from plancast.plans import capacity
from plancast.session import materialize, shared_dir
from plancast.sources.tables import read_table

KEYS = ["route"]
BOOK_DATE_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}$"
CONTEXT = 21
HORIZON = 14


def parse_bookings(bookings: DataFrame) -> DataFrame:
    """Booking time as written (wall clock, offset ignored); ``parsed`` false and
    times NULL for empty, malformed or impossible text."""
    text = F.col("book_date")
    ok_shape = F.coalesce(text.rlike(BOOK_DATE_SHAPE), F.lit(False))
    ts = F.when(ok_shape, F.substring(text, 1, 19).try_cast("timestamp_ntz"))
    return bookings.select("book_ref", "book_date", ts.alias("book_ts"), "total_amount").select(
        "book_ref", "book_date", "book_ts", F.to_date("book_ts").alias("book_day"),
        F.col("book_ts").isNotNull().alias("parsed"), "total_amount",
    )


def booking_date_parse(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    """Parsed bookings; unreadable rows are also written, with their raw text, to a quarantine table."""
    parsed = parse_bookings(read_table(spark, root, "bookings"))
    from plancast.studies.audit import run_key

    path = quarantine_path or shared_dir(spark, "quarantine", run_key(root), "bookings")
    parsed.where(~F.col("parsed")).select("book_ref", "book_date", "total_amount").write.mode("overwrite").parquet(path)
    return parsed.select("book_ref", "book_ts", "book_day", "parsed", "total_amount")


def legs_per_day_and_route(bookings: DataFrame, tickets: DataFrame, legs: DataFrame, flights: DataFrame) -> DataFrame:
    """Legs sold per booking day and route across the four booking tables.

    Legs are counted per (day, flight) before meeting the flights table, so
    a popular flight contributes one partial count per task, not its rows.
    """
    day = F.try_to_date(F.substring("book_date", 1, 10), "yyyy-MM-dd")
    b = bookings.select("book_ref", day.alias("booking_day")).where(F.col("booking_day").isNotNull())
    t = tickets.select("ticket_no", "book_ref").join(b, on="book_ref")
    per_flight = legs.select("ticket_no", "flight_id").join(t, on="ticket_no").groupBy("booking_day", "flight_id").agg(
        F.count(F.lit(1)).alias("legs")
    )
    f = flights.select("flight_id", F.concat_ws("-", "departure_airport", "arrival_airport").alias("route"))
    return per_flight.join(f, on="flight_id").groupBy("booking_day", "route").agg(F.sum("legs").alias("legs"))


def route_daily_demand(spark: SparkSession, root: str) -> DataFrame:
    tables = [read_table(spark, root, n) for n in ("bookings", "tickets", "ticket_legs", "flights")]
    return legs_per_day_and_route(*tables)


def top_routes_of(demand: DataFrame, k: int = 30) -> DataFrame:
    """The k routes with most legs (ties by route); the limit runs as a top-k, not a full sort."""
    tot = demand.groupBy("route").agg(F.sum("legs").alias("total_legs"))
    top = tot.orderBy(F.col("total_legs").desc(), F.col("route")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("total_legs").desc(), F.col("route")))
    return top.withColumn("rank", rank.cast("int"))


def top_routes(spark: SparkSession, root: str, k: int = 30) -> DataFrame:
    return top_routes_of(route_daily_demand(spark, root), k).select("route", "total_legs", "rank")


def top_route_grid(demand: DataFrame, k: int = 30) -> DataFrame:
    """Daily legs of the top k routes on their shared first-to-last day span, zero-filled.

    The top-k table has at most k rows, so it is broadcast.
    """
    top = top_routes_of(demand, k).select("route", "rank")
    kept = demand.join(F.broadcast(top.select("route")), on="route", how="left_semi")
    g = regular_grid(kept, KEYS, "booking_day", DAILY, span="shared", filled_col=None)
    return g.join(F.broadcast(top), on="route").select(
        "route", "rank", "booking_day", F.coalesce("legs", F.lit(0)).cast("long").alias("legs")
    )


def route_daily_grid_top30(spark: SparkSession, root: str, k: int = 30) -> DataFrame:
    """The daily demand (one row per day and route) is checkpointed, since the
    top-k, the semi join and the grid bounds all read it; the four booking
    tables are then joined once."""
    return top_route_grid(materialize(route_daily_demand(spark, root)), k)


def route_demand_wide(spark: SparkSession, root: str, k: int = 30) -> DataFrame:
    """Days × top routes of daily legs, for reports (at most k columns)."""
    g = route_daily_grid_top30(spark, root, k)
    return to_wide(g, "booking_day", "route", "legs")


def _series(spark: SparkSession, root: str) -> DataFrame:
    """The top-route daily series, checkpointed: every route plan reads it more than once."""
    return materialize(route_daily_grid_top30(spark, root)).select("route", F.col("booking_day").alias("ts"), F.col("legs").cast("double").alias("y"))


def backtest_anchors_stride(spark: SparkSession, root: str, count: int = 6, stride: int = 7) -> DataFrame:
    ext = series_extent(_series(spark, root), KEYS, "ts")
    a = anchors_by_stride(ext, KEYS, count, stride, CONTEXT, HORIZON, DAILY, anchor="anchor_date")
    return a.select("route", "i", "context_start", "anchor_pos", "anchor_date")


def weekly_route_forecast(series: DataFrame) -> DataFrame:
    """From the last 21 days: seasonal-naive point, min and max of the three same-weekday values."""
    ctx = latest_context(series, KEYS, "ts", CONTEXT)
    band = baselines.seasonal_band(ctx, KEYS, HORIZON, 7, 3)
    mean7 = ctx.where(F.col("step") > -7).groupBy(*KEYS).agg(F.avg("y").alias("mean7"))
    return band.join(mean7, on=KEYS).select(
        "route", "anchor", "step", F.date_add("anchor", F.col("step")).alias("date"), "point",
        F.col("low").alias("q10"), F.col("high").alias("q90"), "mean7",
    )


def pricing_signals(spark: SparkSession, root: str) -> DataFrame:
    fc = weekly_route_forecast(_series(spark, root))
    return capacity.fare_signal(fc, "mean7").select("route", "date", "point", "q90", "demand_index", "action", "fare_multiplier")


def fleet_crew_plan(spark: SparkSession, root: str) -> DataFrame:
    fc = weekly_route_forecast(_series(spark, root))
    return capacity.fleet_and_crew(fc).select("date", "route", "point", "q90", "aircraft", "crew_pairs", "crew_members")


def growth_priority(series: DataFrame, fc: DataFrame, recent: int = 7, ahead: int = 14) -> DataFrame:
    """Growth of the next ``ahead`` days' mean forecast over the last ``recent`` days' mean."""
    ctx = latest_context(series, KEYS, "ts", recent)
    a = ctx.groupBy(*KEYS).agg((F.sum("y") / F.lit(recent)).alias("recent_avg"))
    f = fc.where(F.col("step") <= ahead).groupBy(*KEYS).agg((F.sum("point") / F.lit(ahead)).alias("forecast_avg"))
    g = a.join(f, on=KEYS).withColumn("growth", (F.col("forecast_avg") - F.col("recent_avg")) / (F.col("recent_avg") + F.lit(1e-6)))
    return g.withColumn("priority", capacity.growth_class(F.col("growth")))


def route_growth_priority(spark: SparkSession, root: str) -> DataFrame:
    """Drift forecast through the first and last of the last 21 days, floored at 0."""
    s = _series(spark, root)
    fc = baselines.drift(latest_context(s, KEYS, "ts", CONTEXT), KEYS, HORIZON, floor_zero=True)
    return growth_priority(s, fc).select("route", "recent_avg", "forecast_avg", "growth", "priority")


def airline_route_run(spark: SparkSession, root: str, context: int = 56) -> DataFrame:
    """Top-route series → decile forecast (weekly season) → fares, fleet and crew per route and day, with the route's growth."""
    s = _series(spark, root)
    ctx = latest_context(s, KEYS, "ts", context)
    fc = forecaster.quantile_forecast(ctx, KEYS, HORIZON, 7).withColumn("date", F.date_add("anchor", F.col("step")))
    mean7 = ctx.where(F.col("step") > -7).groupBy(*KEYS).agg(F.avg("y").alias("mean7"))
    plan = capacity.fleet_and_crew(capacity.fare_signal(fc.join(mean7, on=KEYS), "mean7"))
    plan = plan.join(growth_priority(s, fc).select("route", "growth", "priority"), on=KEYS)
    return plan.select(
        "route", "date", "point", "q10", "q90", "demand_index", "action", "fare_multiplier", "aircraft", "crew_pairs", "crew_members",
        "growth", "priority",
    )
