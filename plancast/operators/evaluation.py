"""Backtest scoring: per-window metrics, summaries and model comparisons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plancast.operators.joins import join_on_keys, with_constants

WMAPE_EPS = 1e-8


def attach_actuals(
    fc: DataFrame, windows: DataFrame, keys: Sequence[str], y: str = "y", anchor: str = "anchor"
) -> DataFrame:
    """Inner-join forecasts to the future rows of their windows on (keys, anchor, step)."""
    fut = windows.where(F.col("step") >= 1).select(*keys, anchor, "step", F.col(y).alias("actual"))
    return join_on_keys(fc, fut, [*keys, anchor, "step"])


def cumulative_scores(
    scored: DataFrame,
    keys: Sequence[str],
    horizons: Sequence[int],
    anchor: str = "anchor",
    model: str = "model",
    point: str = "point",
    actual: str = "actual",
) -> DataFrame:
    """MAE, RMSE, MAPE (x100, over non-zero actuals) and WMAPE per cumulative horizon.

    Each row is counted in every horizon h with ``step <= h``; one aggregate
    pass computes all horizons.
    """
    hs = F.array(*[F.lit(int(h)) for h in horizons])
    err = F.col(point) - F.col(actual)
    x = scored.select(*keys, model, anchor, "step", err.alias("__e"), F.col(actual).alias("__y"), F.explode(hs).alias("horizon"))
    x = x.where(F.col("step") <= F.col("horizon"))
    ae = F.abs("__e")
    return x.groupBy(*keys, model, anchor, "horizon").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(ae).alias("mae"),
        F.sqrt(F.avg(F.col("__e") * F.col("__e"))).alias("rmse"),
        (F.lit(100.0) * F.avg(F.when(F.col("__y") != 0, ae / F.abs("__y")))).alias("mape"),
        (F.sum(ae) / (F.sum(F.abs("__y")) + F.lit(WMAPE_EPS))).alias("wmape"),
    ).withColumn("horizon", F.col("horizon").cast("int"))


def summary_by_horizon(scores: DataFrame, model: str = "model") -> DataFrame:
    """Unweighted means of per-window metrics per (horizon, model), ranked by RMSE.

    RMSE here is a mean of RMSEs, not pooled.  The summary is tiny, so the
    ranking window runs on a handful of rows.
    """
    s = scores.groupBy("horizon", model).agg(
        F.count(F.lit(1)).alias("windows"),
        F.avg("mae").alias("mae"),
        F.avg("rmse").alias("rmse"),
        F.avg("mape").alias("mape"),
        F.avg("wmape").alias("wmape"),
    )
    rank = F.row_number().over(Window.partitionBy("horizon").orderBy(F.col("rmse").asc_nulls_last(), F.col(model)))
    return s.withColumn("rank_in_horizon", rank.cast("int"))


def score_stability(scores: DataFrame, keys: Sequence[str], metric: str = "wmape", model: str = "model") -> DataFrame:
    """Mean, sample standard deviation and count of a metric across anchors.

    ``best`` marks the model with the lowest mean per series (ties by name).
    """
    s = scores.groupBy(*keys, model).agg(
        F.avg(metric).alias(f"mean_{metric}"),
        F.stddev_samp(metric).alias(f"std_{metric}"),
        F.count(F.lit(1)).alias("anchors"),
    )
    rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.col(f"mean_{metric}").asc_nulls_last(), F.col(model))
    )
    return s.withColumn("best", rank == 1)


def weighted_log_scores(
    aligned: DataFrame,
    horizons: Sequence[int],
    weight: str = "weight",
    model: str = "model",
) -> DataFrame:
    """Pooled NWRMSLE and WMAPE per (model, horizon) over all series.

    ``aligned`` has ``model, step, point, actual, weight``.  Sums are merged
    across partitions, never ratios, so the result does not depend on batching.
    """
    hs = F.array(*[F.lit(int(h)) for h in horizons])
    x = aligned.select(model, "step", "point", "actual", weight, F.explode(hs).alias("horizon")).where(
        F.col("step") <= F.col("horizon")
    )
    lp = F.log1p(F.greatest(F.col("point"), F.lit(0.0)))
    ly = F.log1p(F.greatest(F.col("actual"), F.lit(0.0)))
    agg = x.groupBy(model, "horizon").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col(weight) * (lp - ly) * (lp - ly)).alias("__swe"),
        F.sum(weight).alias("__sw"),
        F.sum(F.abs(F.col("point") - F.col("actual"))).alias("__sae"),
        F.sum(F.abs("actual")).alias("__sy"),
    )
    return agg.select(
        model,
        F.col("horizon").cast("int").alias("horizon"),
        "rows",
        F.sqrt(F.try_divide(F.col("__swe"), F.col("__sw"))).alias("nwrmsle"),
        F.when(F.col("__sy") != 0, F.col("__sae") / F.col("__sy")).alias("wmape"),
    )


def imbalance_cost(scored: DataFrame, over_price: float = 35.0, under_price: float = 180.0, baseline: str = "seasonal_naive", model: str = "model") -> DataFrame:
    """Cost of over- and under-commitment per model and the saving against ``baseline``."""
    per = scored.groupBy(model).agg(
        F.sum(F.greatest(F.col("point") - F.col("actual"), F.lit(0.0))).alias("over"),
        F.sum(F.greatest(F.col("actual") - F.col("point"), F.lit(0.0))).alias("under"),
    ).withColumn("cost", F.lit(over_price) * F.col("over") + F.lit(under_price) * F.col("under"))
    base = per.where(F.col(model) == baseline).agg(F.max("cost").alias("__base"))
    return with_constants(per, base).select(
        model,
        "over",
        "under",
        "cost",
        F.when(F.col("__base") > 0, (F.col("__base") - F.col("cost")) / F.col("__base")).alias("saving"),
    )


def leaderboard(
    summaries: DataFrame,
    metric: str,
    baselines: Sequence[str] = ("naive", "seasonal_naive"),
    candidate: str = "seasonal_naive",
    domain: str = "domain",
    model: str = "model",
) -> DataFrame:
    """Per domain: best model, best baseline, candidate score and its margin.

    ``summaries`` has ``domain, model, horizon, <metric>``; a model's score is
    its mean over horizons (NULLs skipped).
    """
    per = summaries.groupBy(domain, model).agg(F.avg(metric).alias("score"))
    is_base = F.col(model).isin(list(baselines))
    return per.groupBy(domain).agg(
        F.min_by(F.col(model), F.struct(F.col("score").isNull(), F.col("score"), F.col(model))).alias("best_model"),
        F.min_by(F.col("score"), F.struct(F.col("score").isNull(), F.col("score"), F.col(model))).alias("best_score"),
        F.min_by(F.when(is_base, F.col(model)), F.when(is_base, F.struct(F.col("score").isNull(), F.col("score"), F.col(model)))).alias("best_baseline"),
        F.min_by(F.when(is_base, F.col("score")), F.when(is_base, F.struct(F.col("score").isNull(), F.col("score"), F.col(model)))).alias("best_baseline_score"),
        F.max(F.when(F.col(model) == candidate, F.col("score"))).alias("candidate_score"),
    ).withColumn("delta", F.col("candidate_score") - F.col("best_baseline_score"))


def band_coverage(scored: DataFrame, keys: Sequence[str], low: str = "low", high: str = "high", anchor: str = "anchor", all_label: str = "ALL") -> DataFrame:
    """Share of actuals inside [low, high] per series, plus one pooled row."""
    covered = ((F.col("actual") >= F.col(low)) & (F.col("actual") <= F.col(high))).cast("long")
    x = scored.select(*keys, anchor, covered.alias("__c"))
    per = x.groupBy(*keys).agg(
        F.count_distinct(anchor).alias("windows"), F.count(F.lit(1)).alias("rows"), F.sum("__c").alias("__cov")
    )
    pooled = x.agg(
        F.count_distinct(*keys, anchor).alias("windows"), F.count(F.lit(1)).alias("rows"), F.sum("__c").alias("__cov")
    ).select(*[F.lit(all_label).alias(k) for k in keys], "windows", "rows", "__cov")
    return per.unionByName(pooled).select(
        *keys, "windows", "rows", (F.col("__cov") / F.col("rows")).alias("coverage")
    )
