"""The decile forecaster: ordered deciles, scale equivariance, no leakage, mixed lengths."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from plancast.operators.forecaster import DECILES, quantile_forecast
from plancast.operators.scoring import SeasonalProfileModel, score_with_model

ANCHOR = dt.date(2024, 3, 1)


def _ctx(spark, series: dict[str, list[float]]):
    rows = []
    for k, vals in series.items():
        n = len(vals)
        rows += [(k, ANCHOR, i - (n - 1), float(v)) for i, v in enumerate(vals)]
    return spark.createDataFrame(rows, "k STRING, anchor DATE, step INT, y DOUBLE")


def test_ramp_sine_and_mixed_lengths(spark):
    series = {
        "ramp": [i / 49 for i in range(50)],
        "sine": [math.sin(20 * i / 39) for i in range(40)],
        "short": [float(i) for i in range(20)],
        "long": [float(i % 7) for i in range(100)],
    }
    fc = quantile_forecast(_ctx(spark, series), ["k"], 12, 7).collect()
    assert len(fc) == 4 * 12
    for r in fc:
        qs = [getattr(r, c) for c in DECILES]
        assert all(math.isfinite(q) for q in qs)
        assert all(a <= b + 1e-9 for a, b in zip(qs, qs[1:]))
        assert r.point == r.q50
    ramp = {r.step: r.mean for r in fc if r.k == "ramp"}
    assert ramp[12] == pytest.approx(1 + 12 / 49, rel=1e-9)  # a ramp is extrapolated exactly


def test_scaling_the_context_scales_the_forecast(spark):
    base = [float(10 + (i % 7) * 3 + i * 0.1) for i in range(60)]
    a = {r.step: r for r in quantile_forecast(_ctx(spark, {"x": base}), ["k"], 10, 7).collect()}
    b = {r.step: r for r in quantile_forecast(_ctx(spark, {"x": [5 * v for v in base]}), ["k"], 10, 7).collect()}
    for h in a:
        for c in ["point", "mean", *DECILES]:
            assert getattr(b[h], c) == pytest.approx(5 * getattr(a[h], c), rel=1e-9)


def test_future_rows_never_change_the_forecast(spark):
    ctx = _ctx(spark, {"x": [float(i % 5) for i in range(40)]})
    fut = spark.createDataFrame([("x", ANCHOR, h, 1e6) for h in range(1, 6)], ctx.schema)
    a = quantile_forecast(ctx, ["k"], 5, 7).orderBy("step").collect()
    b = quantile_forecast(ctx.unionByName(fut), ["k"], 5, 7).orderBy("step").collect()
    assert a == b


def test_model_scoring_harness_with_normalisation(spark):
    packed = spark.createDataFrame([("a", ANCHOR, [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0] * 4), ("b", ANCHOR, [2.0] * 3)], "k STRING, anchor DATE, y ARRAY<DOUBLE>")
    out = {r.k: r for r in score_with_model(packed, ["k"], "anchor", "y", lambda: SeasonalProfileModel(7, 4), 9, normalize=True, flip_invariant=True).collect()}
    assert out["a"].point[:7] == pytest.approx([1, 2, 3, 4, 5, 6, 7])
    assert len(out["a"].quantiles) == 9 and len(out["a"].quantiles[0]) == 10
    assert out["b"].point == pytest.approx([2.0] * 9)
