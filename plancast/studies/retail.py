"""Retail demand: staged daily sales, grids, baselines, inventory policy, allocation and requests.

Raw line rows are de-duplicated by line id (a shuffle on the id spreads any
hot store), then regrouped once by (store, item) so that the daily sums and
all series windows share one partitioning.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plancast.operators.joins import join_on_keys, with_constants

from plancast.functions.calendar import weekday
from plancast.functions.cleaning import clean_quantity, finite, truthy
from plancast.functions.timegrid import DAILY
from plancast.operators import baselines, evaluation
from plancast.operators.allocation import allocate
from plancast.operators.grid import regular_grid
from plancast.operators.stats import pack_series, trailing_stats
from plancast.session import in_parts, materialize, shared_dir, stored
from plancast.sources.files import write_json_summary
from plancast.sources.stage import refresh_if_stale
from plancast.sources.tables import read_table
from plancast.studies.audit import run_key

KEYS = ["store_nbr", "item_nbr"]
SEASON = 7
FORECAST_DAYS = 30
# z of the nearest service level, as (level, z) pairs.
SERVICE_Z = [(0.90, 1.28), (0.95, 1.64), (0.975, 1.96), (0.99, 2.33)]


# ---------------------------------------------------------------- staging
def clean_daily_sales(raw: DataFrame) -> DataFrame:
    """One row per (store, item, date) present: summed cleaned quantity over distinct
    line ids (NULL, NaN and negatives as 0) and OR of the strict promotion flag."""
    # Flags are read before repeated lines go: texts would have all lines sorted for that, twice.
    lines = raw.select("id", *KEYS, "date", clean_quantity("unit_sales").alias("unit_sales"), truthy("onpromotion").alias("onpromotion"))
    return lines.dropDuplicates(["id"]).groupBy(*KEYS, "date").agg(
        F.sum("unit_sales").alias("unit_sales"),
        F.bool_or("onpromotion").alias("onpromotion"),
    )


def daily_grid(daily: DataFrame) -> DataFrame:
    """Each (store, item) from its first to its last sale date; absent days 0 and not promoted."""
    g = regular_grid(daily.select(*KEYS, "date", F.col("unit_sales").alias("y"), F.col("onpromotion").alias("promo")), KEYS, "date", DAILY)
    return g.select(*KEYS, "date", F.coalesce("y", F.lit(0.0)).alias("y"), F.coalesce("promo", F.lit(False)).alias("promo"), "filled")


def daily_series(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned daily table, dealt by series."""
    raw = read_table(spark, root, "sales_history")
    return in_parts(clean_daily_sales(raw), KEYS, raw.count())


def _daily(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned daily table, checkpointed: most jobs read it several times."""
    return materialize(daily_series(spark, root))


def retail_stage_refresh(spark: SparkSession, root: str, stage_path: str | None = None) -> DataFrame:
    """Staged daily table, rebuilt only when older than the source; the packed panel is written beside it."""
    path = stage_path or shared_dir(spark, "stage", run_key(root), "retail_daily")
    raw = read_table(spark, root, "sales_history")
    stage, _ = refresh_if_stale(
        spark, raw, clean_daily_sales, path, "date",
        beside={"panel": lambda s: pack_series(daily_grid(s), KEYS, "date", ["y", "promo"])},
    )
    return stage.select(*KEYS, "date", "unit_sales", "onpromotion")


def retail_daily_grid(spark: SparkSession, root: str) -> DataFrame:
    return daily_grid(daily_series(spark, root))


def retail_series_panel(spark: SparkSession, root: str) -> DataFrame:
    return pack_series(retail_daily_grid(spark, root), KEYS, "date", ["y", "promo"]).select(
        *KEYS, "n", "first_date", "last_date", "dates", "y", "promo"
    )


def retail_trailing_stats(spark: SparkSession, root: str) -> DataFrame:
    return trailing_stats(retail_daily_grid(spark, root), KEYS, "date", "y").select(
        *KEYS, "last_date", "mean14", "sum7", "max7", "last_value", "median_all"
    )


def cap_series(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """Every grid row of the first ``n`` series in key order (a top-n, then a broadcast semi join of n keys)."""
    grid = retail_daily_grid(spark, root)
    keep = grid.select(*KEYS).distinct().orderBy(*KEYS).limit(n)
    return grid.join(keep, on=KEYS, how="left_semi")


def sales_requested_history(spark: SparkSession, root: str) -> DataFrame:
    """Raw history rows of requested (store, item) pairs, multiplicity kept."""
    wanted = read_table(spark, root, "sales_requests").select(*KEYS)
    raw = read_table(spark, root, "sales_history")
    return raw.join(wanted, on=KEYS, how="left_semi").select(*raw.columns)


def quality_profile(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Rows, series, date range, null sales, duplicate keys, negatives and grid gaps in one row.

    In strict mode the profile is computed and the call fails when duplicate
    keys or negative sales are present.
    """
    per_day = raw.groupBy(*KEYS, "date").agg(
        F.count(F.lit(1)).alias("__rows"),
        F.count(F.when(F.col("unit_sales").isNull() | F.isnan("unit_sales"), 1)).alias("__null"),
        F.count(F.when(F.col("unit_sales") < 0, 1)).alias("__neg"),
    )
    per_series = per_day.groupBy(*KEYS).agg(
        F.sum("__rows").alias("__rows"), F.sum("__null").alias("__null"), F.sum("__neg").alias("__neg"),
        F.count(F.lit(1)).alias("__days"), F.min("date").alias("__lo"), F.max("date").alias("__hi"),
    )
    prof = per_series.agg(
        F.sum("__rows").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("series"),
        F.min("__lo").alias("first_date"),
        F.max("__hi").alias("last_date"),
        F.sum("__null").cast("long").alias("null_sales"),
        (F.sum("__rows") - F.sum("__days")).cast("long").alias("duplicate_keys"),
        F.sum("__neg").cast("long").alias("negative_sales"),
        F.sum(F.datediff("__hi", "__lo") + 1 - F.col("__days")).cast("long").alias("grid_gaps"),
    )
    if strict:
        dup, neg = prof.select("duplicate_keys", "negative_sales").first()
        if (dup or 0) > 0 or (neg or 0) > 0:
            raise ValueError(f"sales quality check failed: {dup} duplicate keys, {neg} negative sales")
    return prof


def sales_quality_profile(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    return quality_profile(read_table(spark, root, "sales_history"), strict)


# ---------------------------------------------------------------- requests
def answer_requests(requests: DataFrame, fc: DataFrame) -> DataFrame:
    """Answer ``(id, keys, date)`` from ``fc(keys, anchor, step, point)`` by ``step = date - anchor``.

    Missing or negative forecasts give 0; every request id is answered once.
    """
    days = fc.select(*KEYS, F.date_add("anchor", F.col("step").cast("int")).alias("date"), "point")
    j = requests.select("id", *KEYS, "date").join(days, on=[*KEYS, "date"], how="left")
    return j.select("id", F.greatest(F.coalesce(F.col("point"), F.lit(0.0)), F.lit(0.0)).alias("unit_sales"))


def recent_mean_forecast(raw: DataFrame, days: int = 14, horizon: int = 16) -> DataFrame:
    """Per pair: mean of usable non-negative sales over its last ``days`` history dates,
    for steps 1..H after the overall last history date."""
    lines = raw.dropDuplicates(["id"])
    anchor = lines.agg(F.max("date").alias("anchor"))
    ok = finite("unit_sales")
    good = F.when(ok >= 0, ok)
    # Sums and counts per date first (aggregated map-side), so the ranking
    # window sees one row per series and date, never the raw lines.
    per_day = lines.groupBy(*KEYS, "date").agg(F.sum(good).alias("__s"), F.count(good).alias("__n"))
    rank = F.row_number().over(Window.partitionBy(*KEYS).orderBy(F.col("date").desc()))
    recent = in_parts(per_day, KEYS, raw.count()).withColumn("__r", rank).where(F.col("__r") <= days)
    mean = recent.groupBy(*KEYS).agg(
        F.when(F.sum("__n") > 0, F.sum("__s") / F.sum("__n")).alias("point")
    )
    return with_constants(mean, anchor).select(
        *KEYS, "anchor", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"), "point"
    )


def requests_answer_join(spark: SparkSession, root: str) -> DataFrame:
    fc = recent_mean_forecast(read_table(spark, root, "sales_history"))
    return answer_requests(read_table(spark, root, "sales_requests"), fc)


def seasonal_submission(daily: DataFrame, requests: DataFrame, season: int = SEASON) -> DataFrame:
    """Weekly seasonal-naive answer per request from the zero-filled daily grid.

    Only the requests and the last ``season`` days of history are joined:
    a request h days ahead reads day ``anchor - m + 1 + (h - 1) mod m``.
    """
    anchor = daily.agg(F.max("date").alias("anchor"))
    first = daily.groupBy(*KEYS).agg(F.min("date").alias("__first"))
    r = with_constants(requests.select("id", *KEYS, "date"), anchor)
    src = F.date_add(F.date_sub("anchor", season - 1), F.pmod(F.datediff("date", "anchor") - 1, F.lit(season)))
    r = r.withColumn("__src", src)
    last_week = with_constants(daily, anchor).where(F.col("date") > F.date_sub("anchor", season)).select(
        *KEYS, F.col("date").alias("__src"), F.col("unit_sales").alias("__v")
    )
    j = r.join(first, on=KEYS, how="left").join(last_week, on=[*KEYS, "__src"], how="left")
    long_enough = F.col("__first") <= F.date_sub("anchor", season - 1)
    v = F.when(long_enough, F.coalesce(F.col("__v"), F.lit(0.0))).otherwise(F.lit(0.0))
    return j.select("id", F.greatest(v, F.lit(0.0)).alias("unit_sales"))


def retail_submission_baseline(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Seasonal-naive submission, also written as CSV with a header."""
    sub = seasonal_submission(_daily(spark, root), read_table(spark, root, "sales_requests"))
    sub.write.mode("overwrite").option("header", True).csv(out_path or shared_dir(spark, "reports", run_key(root), "retail", "submission"))
    return sub


def retail_covariate_windows(spark: SparkSession, root: str, context: int = 256, horizon: int = 16) -> DataFrame:
    """Promotion covariate over C + H days: history flags up to the anchor, the request plan after."""
    daily = _daily(spark, root)
    req = read_table(spark, root, "sales_requests")
    anchor = daily.agg(F.max("date").alias("anchor"))
    pairs = daily.select(*KEYS).distinct().join(req.select(*KEYS).distinct(), on=KEYS, how="left_semi")
    frame = with_constants(pairs, anchor).select(
        *KEYS, "anchor", F.explode(F.sequence(F.lit(-context + 1), F.lit(horizon))).alias("step")
    ).withColumn("date", F.date_add("anchor", F.col("step")))
    hist = with_constants(daily.where("onpromotion"), anchor).where(
        (F.col("date") <= F.col("anchor")) & (F.col("date") > F.date_sub("anchor", context))
    ).select(*KEYS, "date")
    plan = with_constants(req.where(F.coalesce("onpromotion", F.lit(False))), anchor).where(
        F.col("date") > F.col("anchor")
    ).select(*KEYS, "date")
    on = hist.unionByName(plan).distinct().withColumn("__on", F.lit(1.0))
    j = frame.join(on, on=[*KEYS, "date"], how="left")
    return j.select(
        *KEYS, F.col("step").cast("int").alias("step"), "date", F.coalesce("__on", F.lit(0.0)).alias("promo"),
        weekday("date").alias("weekday"), (weekday("date") >= 5).alias("weekend"),
    )


# ---------------------------------------------------------------- forecasts and policy
def days_between(daily: DataFrame, lo: Column, hi: Column) -> DataFrame:
    """Every day from ``lo`` to ``hi`` of each pair, from its first sale on; days without a sale have nulls.

    Each row makes the days up to the pair's next sale, so nothing is joined.
    """
    rows = daily.withColumn("__next", F.lead("date").over(Window.partitionBy(*KEYS).orderBy("date")))
    begin, end = F.greatest("date", lo), F.least(F.date_sub("__next", 1), hi)
    rows = rows.where((begin <= end) & (F.col("date").isNotNull() | F.col("__next").isNull()))
    days = rows.withColumn("__day", F.explode(F.sequence(begin, end)))
    values = {c: F.when(F.col("__day") == F.col("date"), F.col(c)) for c in ("unit_sales", "onpromotion") if c in daily.columns}
    return days.withColumns(values).withColumn("date", F.col("__day")).drop("__day", "__next")


def extended_context(daily: DataFrame, days: int, pairs: DataFrame | None = None) -> DataFrame:
    """The last ``days`` days up to the overall last date for each pair (of ``pairs``), zero where absent;
    days before a pair's first sale are not part of its context."""
    rows = daily if pairs is None else daily.join(pairs, KEYS, "left_semi")
    rows = with_constants(rows.select(*KEYS, "date", "unit_sales"), daily.agg(F.max("date").alias("anchor")))
    grid = days_between(rows, F.date_sub("anchor", days - 1), F.col("anchor"))
    named = F.col("store_nbr").isNotNull() & F.col("item_nbr").isNotNull()  # other sales belong to no pair
    y = F.coalesce(F.when(named, F.col("unit_sales")), F.lit(0.0))
    return grid.select(*KEYS, "anchor", F.datediff("date", "anchor").alias("step"), "date", y.alias("y"))


def z_for(service: float) -> float:
    return min(SERVICE_Z, key=lambda lz: abs(lz[0] - service))[1]


def inventory_policy_from(fc: DataFrame, stats: DataFrame, items: DataFrame, stores: DataFrame, service: float = 0.95, lead: int = 7) -> DataFrame:
    """Safety stock, reorder point, estimated stock, order quantity and home warehouse per pair.

    ``fc`` has ``keys, step, point, q50, q90``; ``stats`` has ``mean14``.
    Demand is summed over the first ``min(lead, 7)`` days; the store table
    has one row per store, so it is broadcast.
    """
    z = z_for(service)
    lead_days = min(lead, 7)
    s = fc.groupBy(*KEYS).agg(
        F.sum(F.when(F.col("step") <= lead_days, F.col("q50"))).alias("__s50"),
        F.sum(F.when(F.col("step") <= lead_days, F.col("q90"))).alias("__s90"),
        F.sum(F.when(F.col("step") <= FORECAST_DAYS, F.col("point"))).alias("point_30"),
    )
    s = s.withColumn("safety", F.greatest(F.col("__s90") - F.col("__s50"), F.lit(0.0)))
    s = s.join(stats.select(*KEYS, "mean14"), on=KEYS, how="left").withColumn(
        "on_hand", F.col("mean14") * F.lit(float(lead)) * F.lit(0.6)
    )
    s = s.withColumn("reorder_point", F.col("__s50") + F.lit(z) * F.col("safety")).withColumn(
        "order_qty", F.greatest(F.col("reorder_point") - F.col("on_hand"), F.lit(0.0))
    )
    s = s.join(items.select("item_nbr", "family", "perishable"), on="item_nbr", how="left")
    s = s.join(stores.select("store_nbr", "cluster"), on="store_nbr", how="left")
    cluster = F.coalesce(F.col("cluster"), F.lit(-1))
    return s.select(
        *KEYS,
        F.coalesce("family", F.lit("unknown")).alias("family"),
        F.when(F.col("perishable") == 1, 1.25).otherwise(1.0).alias("weight"),
        F.format_string("WH_%02d", F.pmod(cluster, F.lit(5))).alias("warehouse"),
        "point_30", "safety", "on_hand", "reorder_point", "order_qty",
    )


def policy(spark: SparkSession, root: str) -> DataFrame:
    daily = _daily(spark, root)
    ctx = extended_context(daily, 28)
    band = baselines.seasonal_band(ctx, KEYS, FORECAST_DAYS, SEASON, 4)
    fc = band.select(*KEYS, "step", "point", F.col("point").alias("q50"), F.col("high").alias("q90"))
    stats = trailing_stats(daily_grid(daily), KEYS, "date", "y")
    return inventory_policy_from(fc, stats, read_table(spark, root, "item_master"), read_table(spark, root, "store_master"))


def inventory_policy(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Inventory policy per pair, also written as Parquet."""
    p = policy(spark, root)
    path = out_path or shared_dir(spark, "reports", run_key(root), "retail", "inventory_policy")
    p.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def store_demand(pol: DataFrame) -> DataFrame:
    return pol.groupBy("store_nbr").agg(F.sum("order_qty").alias("demand"), F.first("warehouse").alias("home"))


def capacity_of(pol: DataFrame, factor: float = 1.10) -> DataFrame:
    """Demand assigned to each home warehouse and capacity = assigned × factor."""
    d = store_demand(pol) if "order_qty" in pol.columns else pol
    return d.groupBy(F.col("home").alias("warehouse")).agg(
        F.count(F.lit(1)).alias("stores"), F.sum("demand").alias("assigned")
    ).withColumn("capacity", F.col("assigned") * F.lit(float(factor)))


def warehouse_capacity(spark: SparkSession, root: str, factor: float = 1.10) -> DataFrame:
    return capacity_of(policy(spark, root), factor).select("warehouse", "stores", "assigned", "capacity")


def _allocate(spark: SparkSession, root: str, method: str, factor: float) -> DataFrame:
    pol = policy(spark, root)
    demand = materialize(store_demand(pol))
    cap = capacity_of(demand, factor).select("warehouse", "capacity")
    return allocate(demand, materialize(cap), method).select(
        "store_nbr", "warehouse", "qty", "is_primary", "method"
    )


def allocate_by_priority(spark: SparkSession, root: str, factor: float = 1.10) -> DataFrame:
    return _allocate(spark, root, "priority", factor)


def allocate_min_cost(spark: SparkSession, root: str, factor: float = 1.10) -> DataFrame:
    return _allocate(spark, root, "min_cost", factor)


# ---------------------------------------------------------------- holdout scores
def holdout_baselines(daily: DataFrame, horizon: int = FORECAST_DAYS, season: int = SEASON) -> DataFrame:
    """Naive and seasonal-naive forecasts at ``last date - horizon`` paired with actual sale days.

    The context is the zero-filled days ending at the anchor; series that
    start after the anchor are skipped.  The sales of the last ``season`` days
    are summed up per series first, so only the days to score meet them.
    """
    anchor = daily.agg(F.date_sub(F.max("date"), horizon).alias("anchor"))
    d = with_constants(daily, anchor)
    sold = lambda back: F.coalesce(F.max(F.when(F.col("date") == F.date_sub("anchor", back), F.col("unit_sales"))), F.lit(0.0))
    week = [sold(back).alias(f"__w{back}") for back in reversed(range(season))]
    own = with_constants(d.groupBy(*KEYS).agg(F.min("date").alias("__first"), *week), anchor).where(F.col("__first") <= F.col("anchor"))
    own = own.select(*KEYS, F.col("__w0").alias("__naive"), F.array(*[f"__w{back}" for back in reversed(range(season))]).alias("__week"))
    step = F.datediff("date", "anchor")
    actual = d.where((step >= 1) & (step <= horizon)).select(*KEYS, step.alias("step"), F.col("unit_sales").alias("actual"))
    actual = join_on_keys(actual, own, KEYS)
    seasonal = F.element_at("__week", (F.pmod(F.col("step") - 1, F.lit(season)) + 1).cast("int"))
    rows = actual.select(
        *KEYS, "step", "actual",
        F.explode(F.array(
            F.struct(F.lit("naive").alias("model"), F.col("__naive").alias("point")),
            F.struct(F.lit("seasonal_naive").alias("model"), seasonal.alias("point")),
        )).alias("__m"),
    )
    return rows.select(*KEYS, "step", "actual", "__m.model", "__m.point")


def retail_weighted_scores_of(spark: SparkSession, root: str) -> DataFrame:
    aligned = holdout_baselines(_daily(spark, root))
    items = read_table(spark, root, "item_master").select("item_nbr", "perishable")
    aligned = aligned.join(items, on="item_nbr", how="left").withColumn(
        "weight", F.when(F.col("perishable") == 1, 1.25).otherwise(1.0)
    )
    return evaluation.weighted_log_scores(aligned, (7, 14, 30)).select("model", "horizon", "rows", "nwrmsle", "wmape")


def retail_weighted_scores(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Pooled holdout NWRMSLE and WMAPE per model and horizon, also written as CSV."""
    s = retail_weighted_scores_of(spark, root)
    s.write.mode("overwrite").option("header", True).csv(out_path or shared_dir(spark, "reports", run_key(root), "retail", "weighted_scores"))
    return s


def retail_forecast_summary(spark: SparkSession, summary: dict, path: str) -> None:
    write_json_summary(spark, summary, path)


# ---------------------------------------------------------------- covariates and model scoring
COVARIATES = ["promo", "wd_sin", "wd_cos", "weekend"]


def covariate_windows(
    daily: DataFrame, pairs: DataFrame, anchor: DataFrame, context: int, horizon: int, plan: DataFrame | None, days_before: Sequence[int] = (0,)
) -> DataFrame:
    """Windows with target and covariates for ``pairs``, ``days_before`` the one-row ``anchor``.

    Context days run from ``max(first sale, anchor - C + 1)`` with absent
    days 0; future days carry the actual sale where a row exists.  The
    promotion covariate is the history flag up to the anchor and ``plan``
    (``keys, date, onpromotion``) after it, the history flag when ``plan`` is
    None.
    """
    rows = with_constants(daily.where("date IS NOT NULL").join(pairs, on=KEYS, how="left_semi").select(*KEYS, "date", "unit_sales", "onpromotion"), anchor)
    rows = rows.withColumn("__first", F.first("date").over(Window.partitionBy(*KEYS).orderBy("date")))  # in the order that the days need
    days = days_between(rows, F.date_sub("anchor", max(days_before) + context - 1), F.date_add("anchor", horizon - min(days_before)))
    j = days.withColumn("anchor", F.explode(F.array(*[F.date_sub("anchor", d) for d in days_before])))
    j = j.withColumn("step", F.datediff("date", "anchor")).where((F.col("__first") <= F.col("anchor")) & (F.col("step") > -context) & (F.col("step") <= horizon))
    if plan is not None:
        p = plan.select(*KEYS, "date", F.coalesce("onpromotion", F.lit(False)).alias("__plan")).groupBy(*KEYS, "date").agg(
            F.bool_or("__plan").alias("__plan")
        )
        j = j.join(p, on=[*KEYS, "date"], how="left")
        promo = F.when(F.col("step") <= 0, F.coalesce("onpromotion", F.lit(False))).otherwise(F.coalesce("__plan", F.lit(False)))
    else:
        promo = F.coalesce("onpromotion", F.lit(False))
    y = F.when(F.col("step") <= 0, F.coalesce("unit_sales", F.lit(0.0))).otherwise(F.col("unit_sales"))
    wd = weekday("date").cast("double")
    return j.select(
        *KEYS, "anchor", F.col("step").cast("int").alias("step"), "date", y.alias("y"),
        promo.cast("double").alias("promo"),
        F.sin(wd * F.lit(2 * 3.141592653589793 / 7)).alias("wd_sin"),
        F.cos(wd * F.lit(2 * 3.141592653589793 / 7)).alias("wd_cos"),
        (wd >= 5).cast("double").alias("weekend"),
    )


def _requested_windows(spark: SparkSession, root: str, context: int = 256, horizon: int = 16) -> DataFrame:
    daily = _daily(spark, root)
    req = read_table(spark, root, "sales_requests")
    anchor = daily.agg(F.max("date").alias("anchor"))
    return covariate_windows(daily, req.select(*KEYS).distinct(), anchor, context, horizon, req)


def checkpointed_windows(spark: SparkSession, root: str, w: DataFrame) -> DataFrame:
    """Windows ``w`` with the static covariates item family and store cluster,
    written once, compressed: the covariate forecast reads them in several branches."""
    fam = read_table(spark, root, "item_master").select("item_nbr", F.coalesce("family", F.lit("unknown")).alias("family"))
    stores = read_table(spark, root, "store_master").select("store_nbr", "cluster")
    w = w.join(fam, on="item_nbr", how="left").fillna("unknown", subset=["family"])
    w = w.join(stores, on="store_nbr", how="left")
    return stored(w)


def cluster_levels(spark: SparkSession, root: str) -> list[int]:
    """Store cluster levels in ascending order, read from the fixed-size store table."""
    rows = read_table(spark, root, "store_master").where(F.col("cluster").isNotNull()).select("cluster").distinct()
    return sorted(r.cluster for r in rows.collect())


def _pooled_covariate_forecast(spark: SparkSession, root: str, horizon: int, order: str) -> DataFrame:
    from plancast.operators.covariates import forecast_with_covariates

    w = checkpointed_windows(spark, root, _requested_windows(spark, root, horizon=horizon))
    fc = forecast_with_covariates(
        w, KEYS, horizon, SEASON, COVARIATES, pool_by=["family", "anchor"], order=order,
        categorical={"cluster": cluster_levels(spark, root)},
    )
    return fc.withColumn("date", F.date_add("anchor", F.col("step")))


def covariate_forecast(spark: SparkSession, root: str, horizon: int = 16) -> DataFrame:
    """Decile forecast of requested pairs plus a ridge regression of its in-context
    residuals on the promotion plan, weekday covariates and the store cluster,
    pooled over the series of each item family (residual-first)."""
    return _pooled_covariate_forecast(spark, root, horizon, "residual_first")


def regression_first_forecast(spark: SparkSession, root: str, horizon: int = 16) -> DataFrame:
    """Regress sales on the promotion plan, weekday covariates and the store cluster,
    pooled per item family, forecast the remainder per series, then add the
    covariate effect back."""
    return _pooled_covariate_forecast(spark, root, horizon, "regression_first")


def covariate_lift(spark: SparkSession, root: str, horizon: int = 16, context: int = 256) -> DataFrame:
    """Holdout MAE per series without and with covariates (the realised promotions as the plan)."""
    from plancast.operators.covariates import forecast_with_covariates
    from plancast.operators.forecaster import quantile_forecast

    daily = _daily(spark, root)
    anchor = daily.agg(F.date_sub(F.max("date"), horizon).alias("anchor"))
    pairs = read_table(spark, root, "sales_requests").select(*KEYS).distinct()
    w = materialize(covariate_windows(daily, pairs, anchor, context, horizon, None))
    base = quantile_forecast(w, KEYS, horizon, SEASON).select(*KEYS, "anchor", "step", F.col("point").alias("p_base"))
    cov = forecast_with_covariates(w, KEYS, horizon, SEASON, COVARIATES).select(*KEYS, "anchor", "step", F.col("point").alias("p_cov"))
    act = w.where((F.col("step") >= 1) & F.col("y").isNotNull()).select(*KEYS, "anchor", "step", "y")
    j = act.join(base, on=[*KEYS, "anchor", "step"]).join(cov, on=[*KEYS, "anchor", "step"])
    out = j.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(F.col("p_base") - F.col("y"))).alias("mae_base"),
        F.avg(F.abs(F.col("p_cov") - F.col("y"))).alias("mae_covariates"),
    )
    return out.withColumn("lift", F.col("mae_base") - F.col("mae_covariates"))


def batch_model_scoring(spark: SparkSession, root: str, context: int = 256, horizon: int = 30) -> DataFrame:
    """Score every series' last ``context`` days with a packaged model across the cluster.

    Only contexts are packed (never whole histories); the model is loaded
    once per task.  Returns point and 10-slot quantile arrays per series.
    """
    from plancast.operators.scoring import SeasonalProfileModel, score_with_model
    from plancast.operators.windows import latest_context

    ctx = latest_context(retail_daily_grid(spark, root), KEYS, "date", context)
    packed = pack_series(ctx, KEYS, "date", ["y", "anchor"]).select(*KEYS, F.col("anchor")[0].alias("anchor"), "y")
    return score_with_model(packed, KEYS, "anchor", "y", lambda: SeasonalProfileModel(SEASON, 4), horizon, normalize=True)


def retail_forecast_run(spark: SparkSession, root: str, out_root: str | None = None, context: int = 256) -> DataFrame:
    """Nightly retail job; writes every output table and returns ``(table_name, path, rows)``.

    Stage refresh → daily grid → decile forecasts (30 days) → holdout scores
    against baselines → inventory policy on the deciles → both allocations →
    request answers.  The forecast is checkpointed once because four outputs
    read it.
    """
    from plancast.operators.forecaster import quantile_forecast
    from plancast.operators.windows import latest_context
    from plancast.sources.files import write_tables

    base = out_root or shared_dir(spark, "runs", run_key(root), "retail")
    stage = retail_stage_refresh(spark, root, stage_path=posixpath.join(base, "stage"))
    grid = daily_grid(stage)
    ext = extended_context(stage, context)
    fc = materialize(quantile_forecast(ext, KEYS, FORECAST_DAYS, SEASON))
    stats = trailing_stats(grid, KEYS, "date", "y")
    pol = materialize(inventory_policy_from(fc, stats, read_table(spark, root, "item_master"), read_table(spark, root, "store_master")))
    demand = materialize(store_demand(pol))
    cap = capacity_of(demand).select("warehouse", "capacity")
    answers = answer_requests(read_table(spark, root, "sales_requests"), fc)
    holdout = holdout_baselines(stage)
    items = read_table(spark, root, "item_master").select("item_nbr", "perishable")
    scores = evaluation.weighted_log_scores(
        holdout.join(items, on="item_nbr", how="left").withColumn("weight", F.when(F.col("perishable") == 1, 1.25).otherwise(1.0)),
        (7, 14, 30),
    )
    return write_tables(spark, {
        "forecast": fc.withColumn("date", F.date_add("anchor", F.col("step"))),
        "baseline_scores": scores,
        "inventory_policy": pol,
        "allocation_priority": allocate(demand, cap, "priority"),
        "allocation_min_cost": allocate(demand, cap, "min_cost"),
        "request_answers": answers,
    }, base)
