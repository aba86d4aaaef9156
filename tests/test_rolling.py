"""Ridge, rolling windows and the jobs built on them, against numpy versions of their definitions."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from plancast.operators.ridge import fit_ridge
from plancast.studies import load, monthly


def ridge(x: np.ndarray, y: np.ndarray, penalty: float) -> tuple[float, np.ndarray]:
    """Least squares with extra rows for the penalty, none for the intercept."""
    size = x.shape[1]
    rows = np.vstack([np.hstack([np.ones((len(x), 1)), x]), np.hstack([np.zeros((size, 1)), math.sqrt(penalty) * np.eye(size)])])
    found = np.linalg.lstsq(rows, np.append(y, np.zeros(size)), rcond=None)[0]
    return found[0], found[1:]


def test_ridge_equals_least_squares(spark):
    rng = np.random.default_rng(1)
    data = {g: (rng.normal(size=(40, 3)) * [1, 1, g], rng.normal(size=40)) for g in (0, 1, 2)}  # group 0 has an empty column
    rows = [(g, x.tolist(), float(v)) for g, (xs, ys) in data.items() for x, v in zip(xs, ys)]
    found = fit_ridge(spark.createDataFrame(rows, "g int, x array<double>, y double"), ["g"], "x", "y", 3, 0.5).collect()
    assert len(found) == 3
    for r in found:
        a, beta = ridge(*data[r.g], 0.5)
        assert [r.a, *r.beta] == pytest.approx([a, *beta], abs=1e-9)


def covariates(study: str, ts: pd.Timestamp, holiday: bool) -> list[float]:
    wave = lambda v, p: [math.sin(2 * math.pi * v / p), math.cos(2 * math.pi * v / p)]
    own = {
        "airline": [ts.day / 31], "atm": [*wave(ts.month, 12), float(holiday)], "cloud": wave(ts.hour * 60 + ts.minute, 1440),
        "sensor": [*wave(ts.minute, 60), *wave(ts.hour, 24)], "warehouse": [*wave(ts.month, 12), ts.day / 31], "load": wave(ts.hour, 24),
    }
    return [*wave(ts.weekday(), 7), float(ts.weekday() >= 5), *own[study]]


def test_load_series_and_costs(spark):
    # Made up: an hour missing, one repeated, one not on the hour, and unusable values.
    at = lambda h, m=0: dt.datetime(2024, 1, 1, h, m)
    rows = [("a", at(0), 10.0), ("a", at(1), 30.0), ("a", at(1), 20.0), ("a", at(3), 40.0), ("a", at(2, 30), 99.0), ("a", at(4), float("nan")), ("a", at(5), None)]
    made = spark.createDataFrame(rows, "region string, ts timestamp_ntz, load_mw double")
    assert [(r.ts.hour, r.y) for r in load.hourly_series(made).orderBy("ts").collect()] == [(0, 10), (1, 20), (2, 30), (3, 40)]
    plans = [("a", at(0), 100.0, 90.0, 120.0, 110.0, 400.0), ("a", at(0), 50.0, 50.0, 40.0, 50.0, 60.0)]
    r = load.commitment_costs(spark.createDataFrame(plans, "region string, anchor_ts timestamp_ntz, actual double, naive double, seasonal double, model double, q90 double")).first()
    assert (r.load_mwh, r.naive_cost, r.seasonal_cost, r.model_cost) == (150, 1800, 20 * 35 + 10 * 180, 350)
    assert r.commitment_cost == 35 * (300 + 250) and r.saving == pytest.approx((2500 - 350) / 2500)


def test_load_commitment_has_every_valid_anchor(spark, small_root):
    found = load.load_commitment_run(spark, small_root).toPandas()
    assert len(found) and not found.duplicated(["region", "anchor_ts"]).any() and (found.groupby("region").size() <= 4).all()


def test_monthly_errors(spark):
    # Made up: two lines, one with a gap, repeated rows, an impossible month and null values.
    month = lambda i: f"{2015 + i // 12}-{i % 12 + 1:02d}"
    rows = [("a", month(i), 100 + 10 * (i % 12) + i) for i in range(60)] + [("b", month(i), 50 + i % 12) for i in range(48) if i != 20]
    rows += [rows[3], ("a", "2015-13", 9), ("a", "soon", 9), ("c", "2015-01", None), ("b", month(48), None)]
    made = spark.createDataFrame(rows, "line_id string, month string, passengers long")
    series = monthly.monthly_series(made).toPandas()
    assert series.groupby("line_id").size().to_dict() == {"a": 60, "b": 49}
    found = {r.line_id: r for r in monthly.rolling_errors(monthly.monthly_series(made)).collect()}
    assert {k: r.anchors for k, r in found.items()} == {"a": 3, "b": 1} and found["b"].seasonal_std is None
    y = series[series.line_id == "a"].sort_values("ts").y.to_numpy()
    errors = [abs(y[s + 36 : s + 48] - y[s + 24 : s + 36]).sum() / y[s + 36 : s + 48].sum() for s in (12, 6, 0)]
    assert [found["a"].seasonal_mean, found["a"].seasonal_std] == pytest.approx([np.mean(errors), np.std(errors, ddof=1)])
    assert found["a"].model_mean < 0.01  # trend and season are exact here
