"""Fixed-step time arithmetic on DATE and TIMESTAMP_NTZ columns.

Series are handled by integer step positions, which keeps grids, windows and
horizons independent of the time type and of the session time zone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "timestamp_ntz'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


_MICROS = {"hour": 3_600_000_000, "minute": 60_000_000, "second": 1_000_000}


def _wall_micros(ts: Column | str) -> Column:
    """Microseconds from 1970 to a wall-clock time, every day having 24 hours."""
    ts = _col(ts)
    seconds = F.unix_date(F.to_date(ts)) * F.lit(86_400).cast("long") + F.hour(ts) * 3_600 + F.minute(ts) * 60
    return seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("long")


@dataclass(frozen=True)
class Freq:
    """A step of ``n`` units of ``unit`` (month, day, hour, minute or second).

    Daily and monthly steps work on DATE columns; shorter steps on
    TIMESTAMP_NTZ.  Months are not a fixed interval, so monthly steps move
    with ``add_months`` and count whole calendar months.
    """

    unit: str
    n: int = 1

    @property
    def is_daily(self) -> bool:
        return self.unit.lower() == "day"

    @property
    def is_monthly(self) -> bool:
        return self.unit.lower() == "month"

    def add(self, ts: Column | str, steps: Column | int) -> Column:
        """``ts`` moved by ``steps`` whole steps (negative moves back)."""
        steps = F.lit(steps) if isinstance(steps, int) else steps
        if self.is_monthly:
            return F.add_months(_col(ts), steps.cast("int") * self.n)
        if self.is_daily:
            return F.date_add(_col(ts), steps.cast("int") * self.n)
        return F.timestamp_add(self.unit.upper(), steps.cast("long") * self.n, _col(ts))

    def diff(self, start: Column | str, end: Column | str) -> Column:
        """Whole steps from ``start`` to ``end`` (floored)."""
        if self.is_monthly:
            d = (F.year(_col(end)) - F.year(_col(start))) * 12 + F.month(_col(end)) - F.month(_col(start))
            d = d - F.when(F.dayofmonth(_col(end)) < F.dayofmonth(_col(start)), 1).otherwise(0)
        elif self.is_daily:
            d = F.datediff(_col(end), _col(start))
        else:
            # From the clock's own fields: the built-in difference would pass through the session time zone.
            d = F.floor((_wall_micros(end) - _wall_micros(start)) / F.lit(_MICROS[self.unit.lower()]))
        if self.n == 1:
            return d.cast("long")
        return F.floor(d / F.lit(self.n)).cast("long")

    def floor(self, ts: Column | str) -> Column:
        """Clock-aligned, left-labelled bucket start of ``ts``."""
        if self.is_monthly:
            return F.trunc(F.to_date(_col(ts)), "month")
        if self.is_daily:
            return F.to_date(_col(ts))
        epoch = F.expr(_EPOCH_NTZ)
        return self.add(epoch, self.diff(epoch, ts))

    def on_grid(self, origin: Column | str, ts: Column | str) -> Column:
        """True when ``ts`` is a whole number of steps after ``origin``."""
        return self.add(origin, self.diff(origin, ts)) == _col(ts)


MONTHLY = Freq("month")
DAILY = Freq("day")
HOURLY = Freq("hour")
MINUTELY = Freq("minute")
FIVE_MINUTES = Freq("minute", 5)


def ntz_to_instant(ts: Column | str) -> Column:
    """A TIMESTAMP_NTZ wall-clock read as a UTC instant (TIMESTAMP), independent of the session zone."""
    return F.timestamp_micros(_wall_micros(ts))


def instant_to_ntz(ts: Column | str) -> Column:
    """Inverse of ``ntz_to_instant``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), F.expr(_EPOCH_NTZ))
