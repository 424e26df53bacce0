"""Quarter-hour pickup slot, built only from zone-free integer arithmetic on the wall clock.

A pickup at minute ``m`` of hour ``h`` is labelled by adding an offset to the hour.  The offsets
come from inclusive minute ranges that are *not* rounding to the nearest quarter hour: minutes
21, 22, 36, 37, 51 and 52 land differently.  Seconds are ignored.

``hour()`` and ``minute()`` read a ``TIMESTAMP_NTZ`` value as written, whereas ``date_trunc`` and
``date_format`` pass it through the session time zone (02:30 on a daylight-saving night would
print as 03:30).  Every expression here therefore works on minute-of-day integers or builds a new
zone-less timestamp, so neither the session zone nor the run date changes a label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive minute ranges of the hour and the offset in minutes each adds to the hour:
# 0-7 -> +0, 8-20 -> +15, 21-35 -> +30, 36-50 -> +45, 51-59 -> +60 (next hour).
DEFAULT_SLOT_CUTS: tuple[tuple[int, int, int], ...] = (
    (0, 7, 0),
    (8, 20, 15),
    (21, 35, 30),
    (36, 50, 45),
    (51, 59, 60),
)

MINUTES_PER_DAY = 24 * 60


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def minute_of_hour(ts: str | Column) -> Column:
    """Wall-clock minute (0-59) of a zone-less timestamp; seconds are ignored."""
    return F.minute(_col(ts))


def minute_bucket(minute: str | Column, cuts: Sequence[tuple[int, int, int]] = DEFAULT_SLOT_CUTS) -> Column:
    """Offset in minutes chosen by the inclusive range that holds ``minute``; null outside all ranges."""
    m = _col(minute)
    expr = None
    for lo, hi, offset in cuts:
        cond = m.between(lo, hi)
        expr = F.when(cond, F.lit(offset)) if expr is None else expr.when(cond, F.lit(offset))
    return expr


def trunc_hour(ts: str | Column) -> Column:
    """The timestamp with minutes, seconds and fractions set to zero, still zone-less."""
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def add_minutes(ts: str | Column, minutes: str | Column) -> Column:
    """Zone-less timestamp plus a whole number of minutes (crosses days, months and years)."""
    return _col(ts) + F.make_dt_interval(mins=_col(minutes))


def slot_start(ts: str | Column, cuts: Sequence[tuple[int, int, int]] = DEFAULT_SLOT_CUTS) -> Column:
    """Start of the pickup's slot as a dated timestamp: the hour plus the slot's offset."""
    return add_minutes(trunc_hour(ts), minute_bucket(minute_of_hour(ts), cuts))


def _two_digits(n: Column) -> Column:
    return F.lpad(n.cast("string"), 2, "0")


def _hhmm_from_minute_of_day(mod: Column) -> Column:
    return F.concat(_two_digits(F.floor(mod / 60)), F.lit(":"), _two_digits(mod % 60))


def format_hhmm(ts: str | Column) -> Column:
    """24-hour, zero-padded ``HH:mm`` of the wall clock, unaffected by the session zone."""
    t = _col(ts)
    return F.when(t.isNotNull(), _hhmm_from_minute_of_day(F.hour(t) * 60 + F.minute(t)))


def pickup_slot(ts: str | Column, cuts: Sequence[tuple[int, int, int]] = DEFAULT_SLOT_CUTS) -> Column:
    """``HH:mm`` label of the pickup's slot; the slot after 23:51 wraps to ``00:00``.

    Null exactly when the timestamp is null.  At most 96 distinct labels.
    """
    t = _col(ts)
    mod = (F.hour(t) * 60 + minute_bucket(F.minute(t), cuts)) % MINUTES_PER_DAY
    return F.when(t.isNotNull(), _hhmm_from_minute_of_day(mod))
