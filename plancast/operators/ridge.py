"""Ridge regression per group, solved from sums without leaving Spark's expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_ridge(rows: DataFrame, keys: Sequence[str], x: str, y: str, size: int, penalty: float) -> DataFrame:
    """Intercept ``a`` and coefficients ``beta`` of every group in ``rows``.

    They minimise ``sum((y - a - x·beta)^2) + penalty * sum(beta^2)``; the intercept is free.  ``x`` is an array
    of ``size`` values.  Rows only meet in sums; the equations of a group are then solved by elimination, which
    needs no pivots because the penalty (above 0) keeps them positive definite.
    """
    at = lambda i: F.col(x)[i]
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    sums = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__n"), F.sum(y).alias("__y"),
        *[F.sum(at(i)).alias(f"__x{i}") for i in range(size)],
        *[F.sum(at(i) * F.col(y)).alias(f"__xy{i}") for i in range(size)],
        *[F.sum(at(i) * at(j)).alias(f"__xx{i}_{j}") for i, j in pairs],
    )
    centred = lambda total, a, b: F.col(total) - F.col(a) * F.col(b) / F.col("__n")

    def equation(i: int) -> Column:
        left = [centred(f"__xx{min(i, j)}_{max(i, j)}", f"__x{i}", f"__x{j}") + F.lit(penalty if i == j else 0.0) for j in range(size)]
        return F.array(*left, centred(f"__xy{i}", f"__x{i}", "__y"))

    def eliminate(rows_: Column, k: Column) -> Column:
        pivot = F.transform(rows_[k], lambda v: v / rows_[k][k])
        return F.transform(rows_, lambda row, i: F.when(i == k, pivot).otherwise(F.zip_with(row, pivot, lambda v, p: v - row[k] * p)))

    solved = F.aggregate(F.sequence(F.lit(0), F.lit(size - 1)), F.array(*[equation(i) for i in range(size)]), eliminate)
    fitted = sums.withColumn("beta", F.transform(solved, lambda row: row[size]))
    mean_effect = sum((F.col("beta")[i] * F.col(f"__x{i}") for i in range(size)), F.lit(0.0))
    return fitted.select(*keys, ((F.col("__y") - mean_effect) / F.col("__n")).alias("a"), "beta")
