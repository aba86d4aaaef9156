"""Forecasts that add up, against every possible set of zero routes, on networks made up for these tests."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np
import pytest

from plancast.operators.reconcile import add_up
from plancast.studies import network

DAY = dt.date(2024, 1, 1)


def closest(members, groups, whole):
    """Least weighted squares over all choices of members that are zero."""
    names = [m[0] for m in groups]
    levels = [[float(i == j) for j in range(len(members))] for i in range(len(members))]
    levels += [[float(m[0] == g) for m in members] for g in names] + [[1.0] * len(members)]
    base = np.array([m[2] for m in members] + [g[1] for g in groups] + [whole[0]])
    root = 1 / np.sqrt([m[3] for m in members] + [g[2] for g in groups] + [whole[1]])
    rows, best = np.array(levels), (np.inf, None)
    for free in itertools.product([False, True], repeat=len(members)):
        x = np.zeros(len(members))
        if any(free):
            x[list(free)] = np.linalg.lstsq(rows[:, list(free)] * root[:, None], base * root, rcond=None)[0]
        cost = (((rows @ x - base) * root) ** 2).sum()
        if (x >= -1e-12).all() and cost < best[0]:
            best = cost, x
    return best[1]


def test_points_equal_the_best_of_all_zero_sets(spark):
    rng = random.Random(5)
    cases = []
    for day in range(12):
        members = [(rng.choice("ABC"), f"m{i}", rng.choice([0.0, 1.0, 2.0, 5.0, 9.0, -1.0]), rng.choice([0.1, 0.5, 1.0, 3.0])) for i in range(7)]
        groups = [(g, rng.uniform(0, 12), sum(m[3] for m in members if m[0] == g)) for g in sorted({m[0] for m in members})]
        cases.append((DAY + dt.timedelta(days=day), members, groups, (rng.choice([0.0, 4.0, 30.0]), sum(m[3] for m in members))))
    m = spark.createDataFrame([(d, *r) for d, ms, _, _ in cases for r in ms], "date date, group string, node string, base double, size double")
    g = spark.createDataFrame([(d, *r) for d, _, gs, _ in cases for r in gs], "date date, group string, base double, size double")
    w = spark.createDataFrame([(d, *r) for d, _, _, r in cases], "date date, base double, size double")
    got = {(r.date, r.node): r.point for r in add_up(m, g, w).collect()}
    for date, members, groups, whole in cases:
        assert [got[date, r[1]] for r in members] == pytest.approx(list(closest(members, groups, whole)), abs=1e-8)


def test_levels_add_up_and_old_routes_are_left_out(spark):
    legs = [(DAY + dt.timedelta(days=d), route, n) for route, n, days in (("AAA-BBB", 3, range(10, 31)), ("AAA-CCC", 2, (12, 19, 26)), ("BBB-AAA", 4, (30,)), ("CCC-AAA", 9, (0, 9))) for d in days]
    rows = network.reconciled_forecasts(spark.createDataFrame(legs, "booking_day date, route string, legs long")).collect()
    nodes = {(r.level, r.node) for r in rows}
    assert nodes == {("route", "AAA-BBB"), ("route", "AAA-CCC"), ("route", "BBB-AAA"), ("airport", "AAA"), ("airport", "BBB"), ("network", "ALL")}
    assert len(rows) == 6 * 14 and {r.date for r in rows} == {DAY + dt.timedelta(days=d) for d in range(31, 45)}
    at = {(r.node, (r.date - DAY).days): r for r in rows}
    # Three values of 2 on one weekday; one value of 4 among three days of the other.
    assert [at["AAA-CCC", d].base for d in (33, 34, 40)] == [2, 0, 2] and at["BBB-AAA", 37].base == 0 and at["AAA", 33].base == 5
    for d in range(31, 45):
        assert at["AAA", d].point == pytest.approx(at["AAA-BBB", d].point + at["AAA-CCC", d].point)
        assert at["ALL", d].point == pytest.approx(at["AAA", d].point + at["BBB", d].point)
