"""Monthly backtests of the naive baselines on a public teaching series.

The baselines are plain arithmetic on fixed data, so their errors are exact
and known: holdout MAE / MAPE 94.94 / 19.89 % (last value) and 60.08 /
13.19 % (seasonal naive, m = 12) for C = 108, H = 36; rolling WMAPE of the
seasonal naive over six anchors (C = 36, H = 12, stride 6) with mean 0.0835
and standard deviation 0.0320.
"""

from __future__ import annotations

import datetime as dt
import statistics

import pytest
from pyspark.sql import functions as F

from plancast.functions.timegrid import MONTHLY
from plancast.operators import baselines
from plancast.operators.evaluation import attach_actuals, cumulative_scores
from plancast.operators.windows import anchors_by_offset, anchors_by_stride, series_extent, split_windows

# Box and Jenkins (1976), monthly international airline passengers in
# thousands, January 1949 to December 1960 (R's AirPassengers).
PASSENGERS = [
    112, 118, 132, 129, 121, 135, 148, 148, 136, 119, 104, 118,
    115, 126, 141, 135, 125, 149, 170, 170, 158, 133, 114, 140,
    145, 150, 178, 163, 172, 178, 199, 199, 184, 162, 146, 166,
    171, 180, 193, 181, 183, 218, 230, 242, 209, 191, 172, 194,
    196, 196, 236, 235, 229, 243, 264, 272, 237, 211, 180, 201,
    204, 188, 235, 227, 234, 264, 302, 293, 259, 229, 203, 229,
    242, 233, 267, 269, 270, 315, 364, 347, 312, 274, 237, 278,
    284, 277, 317, 313, 318, 374, 413, 405, 355, 306, 271, 306,
    315, 301, 356, 348, 355, 422, 465, 467, 404, 347, 305, 336,
    340, 318, 362, 348, 363, 435, 491, 505, 404, 359, 310, 337,
    360, 342, 406, 396, 420, 472, 548, 559, 463, 407, 362, 405,
    417, 391, 419, 461, 472, 535, 622, 606, 508, 461, 390, 432,
]


@pytest.fixture(scope="module")
def passengers(spark):
    rows = [("passengers", dt.date(1949 + i // 12, i % 12 + 1, 1), float(v)) for i, v in enumerate(PASSENGERS)]
    return spark.createDataFrame(rows, "k STRING, ts DATE, y DOUBLE")


def _scores(fc, windows, horizon):
    scored = attach_actuals(fc, windows, ["k"])
    return cumulative_scores(scored, ["k"], (horizon,))


def test_monthly_steps_follow_the_calendar(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 31), dt.date(2024, 3, 30))], "a DATE, b DATE")
    r = df.select(MONTHLY.add("a", 1).alias("next"), MONTHLY.diff("a", "b").alias("d"), MONTHLY.floor("b").alias("f")).first()
    assert r.next == dt.date(2024, 2, 29) and r.d == 1 and r.f == dt.date(2024, 3, 1)


def test_holdout_baselines(passengers):
    anchors = anchors_by_offset(series_extent(passengers, ["k"], "ts"), ["k"], (36,), 108, 36, MONTHLY).where("valid")
    assert [r.anchor for r in anchors.collect()] == [dt.date(1957, 12, 1)]
    w = split_windows(passengers, anchors, ["k"], "ts", "y", 108, 36, MONTHLY)
    nv = baselines.naive(w, ["k"], 36).withColumn("model", F.lit("naive_last"))
    sn = baselines.seasonal_naive(w, ["k"], 36, 12).withColumn("model", F.lit("seasonal_naive_12"))
    got = {r.model: r for r in _scores(nv.unionByName(sn), w, 36).collect()}
    assert got["naive_last"].n == 36
    assert round(got["naive_last"].mae, 2) == 94.94 and round(got["naive_last"].mape, 2) == 19.89
    assert round(got["seasonal_naive_12"].mae, 2) == 60.08 and round(got["seasonal_naive_12"].mape, 2) == 13.19


def test_rolling_seasonal_wmape(passengers):
    ext = series_extent(passengers, ["k"], "ts")
    anchors = anchors_by_stride(ext, ["k"], 6, 6, 36, 12, MONTHLY)
    assert sorted(r.anchor_pos for r in anchors.collect()) == [101, 107, 113, 119, 125, 131]
    w = split_windows(passengers, anchors, ["k"], "ts", "y", 36, 12, MONTHLY)
    sn = baselines.seasonal_naive(w, ["k"], 12, 12).withColumn("model", F.lit("seasonal_naive_12"))
    per_anchor = [r.wmape for r in _scores(sn, w, 12).collect()]
    assert len(per_anchor) == 6
    assert round(statistics.mean(per_anchor), 4) == 0.0835
    assert round(statistics.stdev(per_anchor), 4) == 0.0320
