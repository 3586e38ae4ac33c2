"""Reporting calendar: run date to reporting month, month bounds and ranges.

A run date on days 1-3 of a month still reports the previous month, so the
month can be closed after late deals arrive. The rule is applied once, at
the boundary of a job; everything downstream takes the resolved month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from salespulse.rules import GRACE_DAYS


def reporting_month_of(as_of: dt.date | None = None, grace_days: int = GRACE_DAYS) -> dt.date:
    """First day of the month that a run on `as_of` reports (today when None)."""
    day = as_of or dt.date.today()
    shifted = day - dt.timedelta(days=grace_days)
    return shifted.replace(day=1)


def reporting_month(run_date: Column, grace_days: int = GRACE_DAYS) -> Column:
    """Column form of `reporting_month_of`: a date column of months."""
    return F.trunc(F.date_sub(run_date, grace_days), "MM")


def add_months(month: dt.date, n: int) -> dt.date:
    """First day of the month `n` months after `month` (n may be negative)."""
    index = month.year * 12 + month.month - 1 + n
    return dt.date(index // 12, index % 12 + 1, 1)


def month_start(day: dt.date) -> dt.date:
    return day.replace(day=1)


def months_between(first: dt.date, last: dt.date) -> list[dt.date]:
    """Every first-of-month from `first` to `last`, both included."""
    first, last = month_start(first), month_start(last)
    out = []
    while first <= last:
        out.append(first)
        first = add_months(first, 1)
    return out


def ts_literal(day: dt.date) -> Column:
    """Midnight of `day` as a zone-free timestamp literal.

    A literal keeps the comparison foldable, so a range on a raw timestamp
    column reaches the Parquet reader as a pushed filter.
    """
    return F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")


def ts_ntz(value: dt.datetime) -> Column:
    """A zone-free timestamp literal for a naive datetime."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def in_months(ts: Column, first: dt.date | None, last: dt.date | None) -> Column:
    """Half-open range test: first 00:00 <= ts < (month after last) 00:00.

    With no month at all, only NULL dates fail.
    """
    if first is None:
        return ts.isNotNull()
    return (ts >= ts_literal(month_start(first))) & (ts < ts_literal(add_months(month_start(last), 1)))


def in_month(ts: Column, month: dt.date) -> Column:
    """Half-open range test for one calendar month."""
    return in_months(ts, month, month)


def month_of(ts: Column) -> Column:
    """First day of the month of a timestamp or date, as a date."""
    return F.trunc(F.to_date(ts), "MM")
