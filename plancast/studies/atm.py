"""Cash machines: daily withdrawals to filled series, backtests, forecasts and refill plans.

Machine-days are cleaned and gridded once per machine; every later step
(fills, contexts, anchors, windows, forecasts, scores) is keyed by
``atm_id`` and reuses that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plancast.functions.calendar import daily_calendar_columns, holidays_for, weekday
from plancast.functions.cleaning import not_nan, usable
from plancast.functions.timegrid import DAILY
from plancast.operators import baselines, evaluation, forecaster
from plancast.operators.grid import fill_carry, regular_grid
from plancast.operators.windows import anchors_by_offset, latest_context, series_extent, split_windows
from plancast.plans.refill import compare_policies, refill_plan
from plancast.session import materialize
from plancast.sources.tables import read_table

KEYS = ["atm_id"]
CONTEXT = 120
HORIZON = 30
SEASON = 7
OFFSETS = (120, 90, 60, 30)
SCORED_HORIZONS = (1, 7, 30)
MIN_HISTORY = 180


# ---------------------------------------------------------------- preparation
def clean_machine_days(raw: DataFrame) -> DataFrame:
    """One row per (atm_id, date): exact repeats collapse; withdrawals summed over
    usable values (NULL when none); flags maximised; cash level averaged.

    Repeats are dropped before any grouping by machine, so copies collapse
    map-side and a machine's task only ever holds its distinct days.
    """
    x = raw.dropDuplicates()
    return x.groupBy("atm_id", "date").agg(
        F.sum(F.when(usable("total_withdrawals"), F.col("total_withdrawals"))).alias("withdrawals"),
        F.max("holiday_flag").cast("int").alias("holiday_flag"),
        F.max("special_event_flag").cast("int").alias("special_event_flag"),
        F.avg(not_nan("previous_day_cash_level")).alias("cash_level"),
    )


def fill_weekday_median(clean: DataFrame) -> DataFrame:
    """Complete daily series per machine.

    Missing withdrawals take the machine's observed median for that weekday,
    else its overall observed median; the cash level is carried forward, then
    backward, then set to 3 × the overall median; missing flags are 0.
    """
    grid = regular_grid(clean, KEYS, "date", DAILY, span="own", filled_col="__added")
    wd = weekday("date")
    med_wd = F.median("withdrawals").over(Window.partitionBy("atm_id", wd))
    med_all = F.median("withdrawals").over(Window.partitionBy("atm_id"))
    x = grid.withColumn("__med_wd", med_wd).withColumn("__med", med_all)
    x = x.withColumn("filled", F.col("__added") | F.col("withdrawals").isNull()).withColumn(
        "withdrawals", F.coalesce("withdrawals", "__med_wd", "__med")
    )
    x = fill_carry(x, KEYS, "date", "cash_level", F.lit(3.0) * F.col("__med"))
    return x.select(
        "atm_id",
        "date",
        "withdrawals",
        "cash_level",
        F.coalesce("holiday_flag", F.lit(0)).alias("holiday_flag"),
        F.coalesce("special_event_flag", F.lit(0)).alias("special_event_flag"),
        "filled",
    )


def atm_daily_clean(spark: SparkSession, root: str) -> DataFrame:
    return clean_machine_days(read_table(spark, root, "atm_days"))


def atm_weekday_median_fill(spark: SparkSession, root: str) -> DataFrame:
    return fill_weekday_median(atm_daily_clean(spark, root))


def atm_min_history_filter(spark: SparkSession, root: str, min_rows: int = MIN_HISTORY) -> DataFrame:
    """Machines whose filled series has at least ``min_rows`` days, all rows kept."""
    fill = atm_weekday_median_fill(spark, root)
    n = F.count(F.lit(1)).over(Window.partitionBy(*KEYS))
    return fill.withColumn("__n", n).where(F.col("__n") >= min_rows).drop("__n")


def atm_calendar_features(spark: SparkSession, root: str) -> DataFrame:
    days = read_table(spark, root, "atm_days").select("atm_id", "date").distinct()
    return days.select("atm_id", "date", *daily_calendar_columns("date"))


def atm_holiday_calendar(spark: SparkSession, root: str) -> DataFrame:
    return holidays_for(spark, read_table(spark, root, "atm_days"), "date")


def atm_holiday_flags(spark: SparkSession, root: str) -> DataFrame:
    """Holiday = the date is an observed federal holiday or the machine flagged it.

    The calendar has at most eleven rows per year of data, so it is broadcast.
    """
    fill = atm_weekday_median_fill(spark, root)
    cal = holidays_for(spark, read_table(spark, root, "atm_days"), "date").withColumnRenamed("holiday", "calendar_holiday")
    j = fill.join(F.broadcast(cal), on="date", how="left")
    return j.select(
        "atm_id", "date", (F.col("calendar_holiday").isNotNull() | (F.col("holiday_flag") == 1)).alias("is_holiday"), "calendar_holiday"
    )


# ---------------------------------------------------------------- contexts and backtests
def atm_latest_context(spark: SparkSession, root: str, context: int = CONTEXT) -> DataFrame:
    fill = atm_weekday_median_fill(spark, root)
    ctx = latest_context(fill, KEYS, "date", context, anchor="anchor_date")
    return ctx.select("atm_id", "anchor_date", "step", "date", F.col("withdrawals").alias("y"))


def atm_anchors(fill: DataFrame, offsets=OFFSETS, context: int = CONTEXT, horizon: int = HORIZON) -> DataFrame:
    ext = series_extent(fill, KEYS, "date")
    return anchors_by_offset(ext, KEYS, offsets, context, horizon, DAILY, anchor="anchor_date")


def backtest_anchors_offset(spark: SparkSession, root: str) -> DataFrame:
    return atm_anchors(atm_weekday_median_fill(spark, root))


def atm_windows(fill: DataFrame, anchors: DataFrame, extra=()) -> DataFrame:
    series = fill.select("atm_id", "date", F.col("withdrawals").alias("y"), *extra)
    return split_windows(
        series, anchors.where("valid"), KEYS, "date", "y", CONTEXT, HORIZON, DAILY, anchor="anchor_date", extra=extra
    )


def backtest_windows(spark: SparkSession, root: str) -> DataFrame:
    """Windows of every valid anchor, checkpointed: forecasts and actuals both read them."""
    fill = materialize(atm_weekday_median_fill(spark, root))
    return materialize(atm_windows(fill, atm_anchors(fill)))


def baseline_forecasts(windows: DataFrame, horizon: int = HORIZON, season: int = SEASON) -> DataFrame:
    """Naive and seasonal-naive rows for every window, quantiles NULL."""
    nv = baselines.naive(windows, KEYS, horizon, anchor="anchor_date").withColumn("model", F.lit("naive"))
    sn = baselines.seasonal_naive(windows, KEYS, horizon, season, anchor="anchor_date").withColumn(
        "model", F.lit("seasonal_naive")
    )
    both = nv.unionByName(sn)
    null = F.lit(None).cast("double")
    return both.select(
        "atm_id", "model", "anchor_date", F.col("step").cast("int").alias("step"),
        F.date_add("anchor_date", F.col("step")).alias("date"), "point",
        null.alias("q10"), null.alias("q50"), null.alias("q90"),
    )


def naive_baseline_forecasts(spark: SparkSession, root: str) -> DataFrame:
    return baseline_forecasts(backtest_windows(spark, root))


def scores_of(fc: DataFrame, windows: DataFrame, horizons=SCORED_HORIZONS) -> DataFrame:
    scored = evaluation.attach_actuals(fc, windows, KEYS, anchor="anchor_date")
    return evaluation.cumulative_scores(scored, KEYS, horizons, anchor="anchor_date")


def baseline_scores(spark: SparkSession, root: str) -> DataFrame:
    windows = backtest_windows(spark, root)
    s = scores_of(baseline_forecasts(windows), windows)
    return s.select("atm_id", "model", "anchor_date", "horizon", "n", "mae", "rmse", "mape", "wmape")


def baseline_summary(spark: SparkSession, root: str) -> DataFrame:
    s = evaluation.summary_by_horizon(baseline_scores(spark, root))
    return s.select("horizon", "model", "windows", "mae", "rmse", "mape", "wmape", "rank_in_horizon")


def score_stability(spark: SparkSession, root: str, horizon: int = 30) -> DataFrame:
    s = baseline_scores(spark, root).where(F.col("horizon") == horizon)
    return evaluation.score_stability(s, KEYS, "wmape").select(
        "atm_id", "model", "mean_wmape", "std_wmape", "anchors", "best"
    )


def holiday_scores(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal-naive error on observed-holiday dates, per machine and anchor."""
    windows = backtest_windows(spark, root)
    fc = baseline_forecasts(windows).where(F.col("model") == "seasonal_naive")
    scored = evaluation.attach_actuals(fc, windows, KEYS, anchor="anchor_date")
    cal = holidays_for(spark, read_table(spark, root, "atm_days"), "date").select("date")
    hol = scored.join(F.broadcast(cal), on="date", how="left_semi")
    ae = F.abs(F.col("point") - F.col("actual"))
    return hol.groupBy("atm_id", "anchor_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(ae).alias("mae"),
        (F.sum(ae) / (F.sum(F.abs("actual")) + F.lit(evaluation.WMAPE_EPS))).alias("wmape"),
        F.avg("actual").alias("mean_actual"),
        F.avg("point").alias("mean_forecast"),
    )


def slice_horizon(fc: DataFrame, h: int) -> DataFrame:
    """Steps ``1..h`` of a longer forecast; ``h`` outside ``1..H`` is an error.

    The forecast horizon is checked with one aggregate over the step column.
    """
    if h < 1:
        raise ValueError(f"horizon {h} must be at least 1")
    longest = fc.agg(F.max("step")).first()[0]
    if longest is None or h > longest:
        raise ValueError(f"horizon {h} exceeds the forecast horizon {longest}")
    return fc.where(F.col("step") <= h)


def horizon_slice(spark: SparkSession, root: str, h: int = 7) -> DataFrame:
    fc = naive_baseline_forecasts(spark, root).where(F.col("model") == "seasonal_naive")
    return slice_horizon(fc, h).select("atm_id", "model", "anchor_date", "step", "date", "point")


# ---------------------------------------------------------------- forecasts and plans
def weekly_band(ctx: DataFrame, horizon: int) -> DataFrame:
    """Seasonal-naive point and the max of four same-weekday values as q90."""
    b = baselines.seasonal_band(ctx, KEYS, horizon, SEASON, 4, anchor="anchor_date")
    return b.select("atm_id", "anchor_date", "step", "point", F.col("high").alias("q90"))


def horizon_totals(spark: SparkSession, root: str, h: int = 7) -> DataFrame:
    fc = weekly_band(atm_latest_context(spark, root), h)
    return fc.groupBy("atm_id").agg(
        F.sum("point").alias("sum_point"),
        F.sum("q90").alias("sum_q90"),
        F.avg("point").alias("mean_point"),
        F.max("q90").alias("max_q90"),
    )


def machine_cash_terms(fill: DataFrame) -> DataFrame:
    """capacity = max(1.15 × last cash, 6 × median), safety = 1.5 × median, start cash."""
    last = fill.groupBy("atm_id").agg(
        F.max_by("cash_level", "date").alias("last_cash"),
        F.median(F.when(~F.col("filled"), F.col("withdrawals"))).alias("med"),
    )
    cap = F.greatest(F.lit(1.15) * F.col("last_cash"), F.lit(6.0) * F.col("med"))
    return last.select(
        "atm_id",
        cap.alias("capacity"),
        (F.lit(1.5) * F.col("med")).alias("safety"),
        F.least(F.col("last_cash"), cap).alias("start_cash"),
    )


def atm_refill_plan(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    fill = materialize(atm_weekday_median_fill(spark, root))
    ctx = latest_context(fill, KEYS, "date", CONTEXT, anchor="anchor_date").withColumnRenamed("withdrawals", "y")
    fc = weekly_band(ctx, days)
    plan = refill_plan(fc, machine_cash_terms(fill), KEYS)
    return plan.select("atm_id", "policy", "day", "cash_start", "refill", "trip", "cash_end", "shortage")


def refill_policy_comparison(spark: SparkSession, root: str) -> DataFrame:
    return compare_policies(atm_refill_plan(spark, root), KEYS).select(
        "atm_id", "fixed_trips", "triggered_trips", "fixed_shortages", "triggered_shortages", "trip_reduction"
    )


def atm_quantile_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Decile forecasts for every backtest window (C = 120, H = 30, weekly season)."""
    windows = backtest_windows(spark, root)
    fc = forecaster.quantile_forecast(windows, KEYS, HORIZON, SEASON, anchor="anchor_date")
    return fc.select(
        "atm_id", "anchor_date", "step", F.date_add("anchor_date", F.col("step")).alias("date"),
        "point", "mean", *forecaster.DECILES,
    )


def interval_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of actuals inside the four-week same-weekday band, per machine and pooled."""
    windows = backtest_windows(spark, root)
    band = baselines.seasonal_band(windows, KEYS, HORIZON, SEASON, 4, anchor="anchor_date")
    scored = evaluation.attach_actuals(band, windows, KEYS, anchor="anchor_date")
    return evaluation.band_coverage(scored, KEYS, anchor="anchor_date")


def context_length_sweep(
    spark: SparkSession,
    root: str,
    candidates=(24, 30, 36, 48, 60),
    validation_offsets=(60, 90),
    test_offset: int = 30,
    horizon: int = HORIZON,
) -> DataFrame:
    """Choose the context length of a mean forecast on validation anchors; report its test error.

    Every candidate length is one more key through anchors, windows and
    scores, so all candidates run in one pass over the series.
    """
    fill = materialize(atm_weekday_median_fill(spark, root))
    pos = F.datediff("date", F.min("date").over(Window.partitionBy(*KEYS)))
    series = fill.select("atm_id", "date", F.col("withdrawals").alias("y")).withColumn("pos", pos)
    ext = fill.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n"))
    offs = [(int(o), True) for o in validation_offsets] + [(int(test_offset), False)]
    grid = F.array(*[
        F.struct(F.lit(int(c)).alias("context"), F.lit(o).alias("offset"), F.lit(v).alias("is_val"))
        for c in candidates for (o, v) in offs
    ])
    e = F.col("n") - 1 - F.col("offset")
    anchors = (
        ext.select(*KEYS, "n", F.explode(grid).alias("__g"))
        .select(*KEYS, "n", "__g.*")
        .withColumn("e", e)
        .where((F.col("e") - F.col("context") + 1 >= 0) & (F.col("e") + horizon < F.col("n")))
    )
    j = series.join(anchors, on=KEYS).where(
        (F.col("pos") >= F.col("e") - F.col("context") + 1) & (F.col("pos") <= F.col("e") + horizon)
    )
    wk = Window.partitionBy("atm_id", "context", "offset")
    j = j.withColumn("__p", F.avg(F.when(F.col("pos") <= F.col("e"), F.col("y"))).over(wk))
    fut = F.col("pos") > F.col("e")
    per = j.groupBy("atm_id", "context", "offset", "is_val").agg(
        (F.sum(F.when(fut, F.abs(F.col("__p") - F.col("y")))) / (F.sum(F.when(fut, F.abs("y"))) + F.lit(evaluation.WMAPE_EPS))).alias("w")
    )
    out = per.groupBy("context").agg(
        F.count(F.when(F.col("is_val"), 1)).alias("val_windows"),
        F.avg(F.when(F.col("is_val"), F.col("w"))).alias("val_wmape"),
        F.count(F.when(~F.col("is_val"), 1)).alias("test_windows"),
        F.avg(F.when(~F.col("is_val"), F.col("w"))).alias("test_wmape"),
    )
    cands = spark.createDataFrame([(int(c),) for c in candidates], "context INT")
    out = cands.join(out, on="context", how="left").fillna(0, subset=["val_windows", "test_windows"])
    rank = F.row_number().over(Window.orderBy(F.col("val_wmape").asc_nulls_last(), F.col("context")))
    return out.withColumn("chosen", (rank == 1) & F.col("val_wmape").isNotNull()).select(
        "context", "val_windows", "val_wmape", "test_windows", "test_wmape", "chosen"
    )


def fill_leakage_report(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal-naive backtest error with gaps filled from the whole series versus
    from each context alone, scored on observed future days."""
    clean = materialize(atm_daily_clean(spark, root))
    fill = materialize(fill_weekday_median(clean))
    anchors = atm_anchors(fill).where("valid")
    windows = atm_windows(fill, anchors, extra=("filled",))
    observed = clean.where(F.col("withdrawals").isNotNull()).select("atm_id", "date", "withdrawals")
    a = anchors.select("atm_id", "anchor_date")
    seen = observed.join(a, on="atm_id").where(F.col("date") <= F.col("anchor_date"))
    med_wd = seen.groupBy("atm_id", "anchor_date", weekday("date").alias("__wd")).agg(F.median("withdrawals").alias("__mwd"))
    med = seen.groupBy("atm_id", "anchor_date").agg(F.median("withdrawals").alias("__m"))
    ctx = windows.where((F.col("step") <= 0) & (F.col("step") > -SEASON)).withColumn("__wd", weekday("date"))
    ctx = ctx.join(med_wd, on=["atm_id", "anchor_date", "__wd"], how="left").join(med, on=["atm_id", "anchor_date"], how="left")
    ctx = ctx.withColumn("y_context", F.when(F.col("filled"), F.coalesce("__mwd", "__m")).otherwise(F.col("y")))
    whole = baselines.seasonal_naive(ctx, KEYS, HORIZON, SEASON, y="y", anchor="anchor_date").withColumnRenamed("point", "p_whole")
    own = baselines.seasonal_naive(ctx, KEYS, HORIZON, SEASON, y="y_context", anchor="anchor_date").withColumnRenamed("point", "p_context")
    fut = windows.where((F.col("step") >= 1) & ~F.col("filled")).select("atm_id", "anchor_date", "step", F.col("y").alias("actual"))
    j = fut.join(whole, on=["atm_id", "anchor_date", "step"]).join(own, on=["atm_id", "anchor_date", "step"])
    out = j.groupBy("atm_id", "anchor_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(F.col("p_whole") - F.col("actual"))).alias("mae_whole"),
        F.avg(F.abs(F.col("p_context") - F.col("actual"))).alias("mae_context"),
    )
    return out.withColumn("gap", F.col("mae_context") - F.col("mae_whole")).select(
        "atm_id", "anchor_date", "rows", "mae_whole", "mae_context", "gap"
    )


# ---------------------------------------------------------------- reports and the end-to-end run
def report_export(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write the backtest summary, refill plan and policy comparison as CSV folders
    plus a JSON run summary; return one row per table with the latest anchor used."""
    from plancast.sources.files import write_reports
    from plancast.studies.audit import run_key
    from plancast.session import shared_dir

    base = out_root or shared_dir(spark, "reports", run_key(root), "atm")
    anchor = atm_latest_context(spark, root).agg(F.max("anchor_date")).first()[0]
    summary = write_reports(
        spark,
        {
            "baseline_summary": baseline_summary(spark, root),
            "atm_refill_plan": atm_refill_plan(spark, root),
            "refill_policy_comparison": refill_policy_comparison(spark, root),
        },
        base,
        extra={"anchor_date": str(anchor) if anchor else None},
    )
    return summary.withColumn("anchor_date", F.lit(anchor).cast("date"))


def atm_cash_run(spark: SparkSession, root: str, context: int = CONTEXT, plan_days: int = 7) -> DataFrame:
    """Filled series → machines with enough history → 30-day decile forecasts →
    weekly cash need, holiday days in the horizon and refill policies per machine."""
    fill = materialize(atm_min_history_filter(spark, root))
    ctx = latest_context(fill, KEYS, "date", context, anchor="anchor_date").withColumnRenamed("withdrawals", "y")
    fc = forecaster.quantile_forecast(ctx, KEYS, HORIZON, SEASON, anchor="anchor_date").withColumn(
        "date", F.date_add("anchor_date", F.col("step"))
    )
    fc = materialize(fc)
    week = fc.where(F.col("step") <= plan_days)
    totals = week.groupBy("atm_id").agg(F.sum("point").alias("sum_point_7"), F.sum("q90").alias("sum_q90_7"))
    cal = holidays_for(spark, read_table(spark, root, "atm_days"), "date").select("date")
    hol = fc.join(F.broadcast(cal), on="date", how="left_semi").groupBy("atm_id").agg(
        F.count(F.lit(1)).alias("holiday_days"), F.sum("q90").alias("holiday_q90")
    )
    plan = refill_plan(week.select("atm_id", "step", "point", "q90"), machine_cash_terms(fill), KEYS)
    comp = compare_policies(plan, KEYS).where(F.col("atm_id") != "ALL")
    return totals.join(hol, on="atm_id", how="left").join(comp, on="atm_id", how="left").fillna(
        0, subset=["holiday_days"]
    )
