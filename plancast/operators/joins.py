"""Joining rows to series keys and to one-row constants.

``join_on_keys`` treats a NULL key value as one more series: grouping and
window partitioning already keep rows whose key is NULL together, and a
plain equi-join would silently drop them.  The null-safe equality (``<=>``)
is still planned as a hash or sort-merge equi-join.

``with_constants`` attaches a one-row table (an anchor date, a total) to
every row as a scalar subquery, so no cross join is ever planned.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_on_keys(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """``left.join(right, on, how)`` with NULL-safe key equality; the key columns come from ``left``."""
    on = list(on)
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") for c in on], *[c for c in right.columns if c not in on])
    cond = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"__r_{c}")) for c in on])
    return left.join(renamed, cond, how).drop(*[f"__r_{c}" for c in on])


def with_constants(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Every column of a one-row table (such as a global aggregate) added to each row of ``df``.

    The row is an uncorrelated scalar subquery, computed once and inlined, so
    no join or broadcast is planned.  ``one_row`` must hold exactly one row,
    as a global aggregate always does.
    """
    row = one_row.select(F.struct(*one_row.columns).alias("__row")).scalar()
    return df.select("*", *[row[c].alias(c) for c in one_row.columns])
