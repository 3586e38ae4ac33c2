"""Tenure in months and tenure buckets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from salespulse.rules import TENURE_BUCKETS, TENURE_CUTOFF_DAY


def tenure_months(hired: Column, month: Column | dt.date, cutoff_day: int = TENURE_CUTOFF_DAY) -> Column:
    """Calendar-month difference from the hire date to `month`.

    A hire on days 1..cutoff_day counts its own month too. This is calendar
    arithmetic, not elapsed days; hires after `month` give negative values and
    a missing hire date gives NULL.
    """
    m = F.lit(month) if isinstance(month, dt.date) else month
    diff = (F.year(m) - F.year(hired)) * 12 + (F.month(m) - F.month(hired))
    bonus = F.when(F.dayofmonth(hired) <= cutoff_day, F.lit(1)).otherwise(F.lit(0))
    return (diff + bonus).cast("int")


def tenure_bucket(months: Column, prefix: str = "") -> Column:
    """'0_3' for 0-3, '3_6' for 4-6, '6_plus' for 7 and more; NULL otherwise."""
    out = None
    for label, low, high in TENURE_BUCKETS:
        test = months >= low if high is None else months.between(low, high)
        value = F.lit(prefix + label)
        out = F.when(test, value) if out is None else out.when(test, value)
    return out
