"""Null-safe cleaning expressions for raw measurements and flags."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower-cased flag texts read as true; anything else, and null, is false.
TRUE_FLAG_TEXTS = ("true", "t", "1")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c: Column | str) -> Column:
    """The value, or NULL for NULL, NaN and infinities."""
    c = _col(c)
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None)).otherwise(c)


def not_nan(c: Column | str) -> Column:
    """The value, or NULL where it is NaN."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def usable(c: Column | str) -> Column:
    """True when the value is neither NULL nor NaN."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c)


def clean_quantity(c: Column | str) -> Column:
    """Sales quantity: NULL, NaN, infinities and negatives (returns) become 0."""
    v = finite(c)
    return F.when(v.isNull() | (v < 0), F.lit(0.0)).otherwise(v.cast("double"))


def truthy(c: Column | str, true_texts: Iterable[str] = TRUE_FLAG_TEXTS) -> Column:
    """Flag text parsed strictly: lower-cased text in ``true_texts`` (no trimming)."""
    return F.coalesce(F.lower(_col(c)).isin(list(true_texts)), F.lit(False))


def clip(c: Column | str, lo: float | None = None, hi: float | None = None) -> Column:
    """Bound a value into [lo, hi], keeping NULL as NULL."""
    c = _col(c)
    out = c
    if lo is not None:
        out = F.when(out < lo, F.lit(float(lo))).otherwise(out)
    if hi is not None:
        out = F.when(out > hi, F.lit(float(hi))).otherwise(out)
    return F.when(c.isNull(), F.lit(None)).otherwise(out)


def safe_ratio(num: Column, den: Column, eps: float = 0.0) -> Column:
    """``num / (den + eps)``, NULL when the denominator is zero or NULL."""
    return F.try_divide(num, den + F.lit(eps))
