"""Calendar arithmetic on wall-clock (``timestamp_ntz``) columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def wall_clock(value: dt.datetime) -> Column:
    """A wall-clock time as a literal.  A plain literal of a datetime would shift with the session's time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def calendar_days(end: str | Column, start: str | Column) -> Column:
    """Calendar days from ``start``'s date to ``end``'s date; NULL if either is NULL."""
    return F.datediff(F.to_date(_c(end)), F.to_date(_c(start)))


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Hours from ``start`` to ``end`` as double, negative when ``end`` is earlier."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end)).cast("double") / F.lit(3.6e9)


def period(ts: str | Column) -> Column:
    """The ``YYYY-MM`` label of a timestamp's month."""
    return F.date_format(_c(ts), "yyyy-MM")


def period_of(year: str | Column, month: str | Column) -> Column:
    """``YYYY-MM`` from numeric year and month columns."""
    return F.concat(_c(year).cast("string"), F.lit("-"), F.lpad(_c(month).cast("string"), 2, "0"))


def month_index(ts: str | Column) -> Column:
    """Months since year 0, so calendar distance is a difference of indexes."""
    return F.year(_c(ts)) * 12 + F.month(_c(ts)) - 1


def month_index_of_period(label: str | Column) -> Column:
    """Month index of a ``YYYY-MM`` label."""
    lab = _c(label)
    return F.substring(lab, 1, 4).cast("int") * 12 + F.substring(lab, 6, 2).cast("int") - 1


def late_by_day(delivered: str | Column, estimated: str | Column) -> Column:
    """True when delivery falls on a later calendar day than the estimate; NULL-safe false."""
    return F.coalesce(calendar_days(delivered, estimated) > 0, F.lit(False))


def standardize_dates(df, cols: list[str], formats: list[str]):
    """Parses each text column in ``cols`` with the first of ``formats`` that matches; NULL if none.

    Parsing happens in the session time zone and the result is turned back
    into wall-clock ``timestamp_ntz``; a wall-clock time that does not exist
    in that zone (a daylight-saving gap) shifts, so a UTC session is best.
    """
    def parse(c: str) -> Column:
        tries = [F.try_to_timestamp(F.trim(F.col(c)), F.lit(f)) for f in formats]
        return F.coalesce(*tries).cast("timestamp_ntz")

    return df.withColumns({c: parse(c) for c in cols})
