"""Date rules: business-day shifts, weekday tests, windows and text stamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(d: str | dt.date) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def previous_business_day(run_date: str | dt.date) -> dt.date:
    """The as-of date of a run: the previous day, or Friday when run on a Monday.

    There is no holiday calendar, so a Sunday run looks at Saturday.
    """
    d = as_date(run_date)
    return d - dt.timedelta(days=3 if d.weekday() == 0 else 1)


def previous_business_day_col(run_date: Column | str) -> Column:
    """Column form of :func:`previous_business_day` (``dayofweek`` 2 is Monday)."""
    d = _col(run_date)
    return F.date_sub(d, F.when(F.dayofweek(d) == 2, F.lit(3)).otherwise(F.lit(1)))


def next_business_day(d: str | dt.date) -> dt.date:
    """The run date whose as-of date is ``d``: the next day, or Monday after a Friday."""
    d = as_date(d)
    step = {4: 3, 5: 2}.get(d.weekday(), 1)
    return d + dt.timedelta(days=step)


def is_weekday(d: Column | str) -> Column:
    """Monday to Friday (``dayofweek`` is 1 on Sunday and 7 on Saturday)."""
    return ~F.dayofweek(_col(d)).isin(1, 7)


def add_months(d: dt.date, n: int) -> dt.date:
    """Calendar month shift clamped at month end, as Spark's ``add_months``."""
    month0 = d.month - 1 + n
    year, month = d.year + month0 // 12, month0 % 12 + 1
    nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
    last = (nxt - dt.timedelta(days=1)).day
    return dt.date(year, month, min(d.day, last))


def trailing_month(as_of: str | dt.date, months: int = 1) -> tuple[dt.date, dt.date]:
    """The window ``[add_months(as_of, -months), as_of]``, both ends inclusive."""
    end = as_date(as_of)
    return add_months(end, -months), end


def run_stamp(run_time: dt.datetime) -> str:
    """Run identifier to the minute, as ``dd-MM-yyyy_HH-mm``."""
    return run_time.strftime("%d-%m-%Y_%H-%M")


def display_date(d: str | dt.date) -> str:
    """Date as ``dd/MM/yyyy`` for message text."""
    return as_date(d).strftime("%d/%m/%Y")
