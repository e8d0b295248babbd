"""Durations, delays and calendar helpers over zone-less timestamps.

Subtracting two ``timestamp_ntz`` columns gives a day-to-second interval; the
helpers read its fields, so no time zone ever enters a computation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

DAY_FIRST = "dd.MM.yyyy"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def span(start: ColumnOrName, end: ColumnOrName) -> Column:
    """``end - start`` as a day-to-second interval; null if either side is null."""
    return _col(end) - _col(start)


def span_minutes(start: ColumnOrName, end: ColumnOrName, wrap_days: bool = True) -> Column:
    """Minutes from ``start`` to ``end`` read as ``hour field * 60 + minute field``.

    Seconds are dropped.  With ``wrap_days`` the day field is dropped too, so a
    span of 26 h 05 min 40 s gives 125, which is how the operational reports have
    always measured flight time; ``wrap_days=False`` gives 1565.  A negative span
    gives the negative of the same fields.
    """
    iv = span(start, end)
    minutes = F.extract(F.lit("HOUR"), iv) * 60 + F.extract(F.lit("MINUTE"), iv)
    if not wrap_days:
        minutes = F.extract(F.lit("DAY"), iv) * 1440 + minutes
    return minutes.cast("bigint")


def span_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole seconds from ``start`` to ``end``, days included, negative when ``end``
    is earlier."""
    return span(start, end).cast("interval second").cast("bigint")


def day_first_text(ts: ColumnOrName) -> Column:
    """A timestamp written as ``dd.MM.yyyy``."""
    return F.date_format(_col(ts), DAY_FIRST)


def parse_day_first(text: str) -> dt.datetime:
    """Midnight of a ``dd.MM.yyyy`` date given as text."""
    return dt.datetime.strptime(text, "%d.%m.%Y")


def ntz_literal(moment: dt.datetime | dt.date) -> Column:
    """A ``timestamp_ntz`` literal; comparisons with it reach the Parquet scan."""
    if not isinstance(moment, dt.datetime):
        moment = dt.datetime(moment.year, moment.month, moment.day)
    return F.lit(moment.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def in_year(ts: ColumnOrName, year: int) -> Column:
    """``ts`` lies in calendar ``year``, written as a range so Parquet row groups
    outside it are skipped."""
    c = _col(ts)
    return (c >= ntz_literal(dt.datetime(year, 1, 1))) & (c < ntz_literal(dt.datetime(year + 1, 1, 1)))


def in_months(ts: ColumnOrName, months: Iterable[int]) -> Column:
    """The calendar month of ``ts`` is one of ``months``, in any year."""
    return F.month(_col(ts)).isin([int(m) for m in months])


def between_days(ts: ColumnOrName, start: str, end: str, end_inclusive: bool = True) -> Column:
    """``ts`` from midnight of ``start`` to midnight of ``end`` (day-first text).

    The end instant itself is included by default: the operational question this
    serves subtracts ``1/86400`` from the end date meaning one second, but that
    integer division evaluates to 0, so midnight of the end date counts.
    ``end_inclusive=False`` gives the half-open range that was intended.
    """
    c = _col(ts)
    lo = ntz_literal(parse_day_first(start))
    hi = ntz_literal(parse_day_first(end))
    return (c >= lo) & ((c <= hi) if end_inclusive else (c < hi))
