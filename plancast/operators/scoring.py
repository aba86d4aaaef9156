"""Distributed batch scoring of packed contexts with a caller-supplied model.

A model is any object with ``forecast(horizon, inputs)`` returning a point
array of shape (n, H) and a quantile array of shape (n, H, 10) (slot 0 the
mean, slots 1..9 the deciles), for a list of 1-D context arrays of any
lengths.  ``load_model`` is called once per task, so weights load once per
executor batch stream, not once per series.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

# Ship this module's Python code with the tasks, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class SeasonalProfileModel:
    """A small stand-in model: per-phase mean of the last ``seasons`` seasons, with
    deciles from the spread of those same-phase values."""

    def __init__(self, season: int = 7, seasons: int = 4):
        self.season = season
        self.seasons = seasons

    def forecast(self, horizon: int, inputs: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        points = np.zeros((len(inputs), horizon))
        quants = np.zeros((len(inputs), horizon, 10))
        levels = np.linspace(0.1, 0.9, 9)
        for i, x in enumerate(inputs):
            x = np.asarray(x, dtype=float)
            m = self.season if len(x) >= self.season else 1
            tail = x[-m * self.seasons:] if len(x) >= m else x
            # Step h repeats phase h mod m; each phase is summarised once and tiled.
            phase = np.zeros((m, 10))
            for p in range(m):
                same = tail[(len(tail) - m + p) % m::m] if len(tail) >= m else tail
                same = same if len(same) else x[-1:]
                phase[p, 0] = same.mean()
                phase[p, 1:] = np.quantile(same, levels)
            tiled = phase[np.arange(horizon) % m]
            points[i] = tiled[:, 0]
            quants[i] = tiled
        return points, quants


def _flip_quantiles(q: np.ndarray) -> np.ndarray:
    out = q.copy()
    out[..., 1:] = q[..., :0:-1]
    return out


def score_with_model(
    packed: DataFrame,
    keys: Sequence[str],
    anchor: str,
    values: str,
    load_model: Callable[[], object],
    horizon: int,
    normalize: bool = False,
    flip_invariant: bool = False,
) -> DataFrame:
    """Run the model over every packed context with ``mapInPandas``.

    ``normalize`` scores z-scored contexts and rescales the outputs;
    ``flip_invariant`` averages ``f(x)`` with ``-f(-x)`` (deciles reversed).
    Returns ``keys, anchor, point array<double>, quantiles array<array<double>>``.
    """
    key_fields = [packed.schema[k] for k in keys] + [packed.schema[anchor]]
    schema = StructType(
        key_fields
        + [StructField("point", ArrayType(DoubleType())), StructField("quantiles", ArrayType(ArrayType(DoubleType())))]
    )
    cols = [*keys, anchor]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = load_model()
        for pdf in batches:
            if pdf.empty:
                continue
            inputs = [np.asarray(v, dtype=float) for v in pdf[values]]
            mu = np.array([x.mean() if len(x) else 0.0 for x in inputs])
            sd = np.array([x.std() if len(x) else 1.0 for x in inputs])
            sd = np.where(sd > 0, sd, 1.0)
            if normalize:
                inputs = [(x - m) / s for x, m, s in zip(inputs, mu, sd)]
            point, quant = model.forecast(horizon, inputs)
            point, quant = np.asarray(point, dtype=float), np.asarray(quant, dtype=float)
            if flip_invariant:
                p2, q2 = model.forecast(horizon, [-x for x in inputs])
                point = (point - np.asarray(p2)) / 2.0
                quant = (quant - _flip_quantiles(np.asarray(q2, dtype=float))) / 2.0
            if normalize:
                point = point * sd[:, None] + mu[:, None]
                quant = quant * sd[:, None, None] + mu[:, None, None]
            out = pdf[cols].copy()
            out["point"] = [row.tolist() for row in point]
            out["quantiles"] = [q.tolist() for q in quant]
            yield out

    return packed.select(*cols, values).mapInPandas(run, schema)
