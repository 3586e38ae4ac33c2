"""Employee snapshots and the two rosters built from them.

A roster row for month M comes from the snapshot with period = M exactly, so
every roster function also works over a range of months at once (or over
every month, when the month is None): each row carries its own month in
`date_slice`, and tenure is computed at that month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salespulse import rules
from salespulse.schemas import EMPLOYEES
from salespulse.functions.tenure import tenure_bucket, tenure_months


def _period_filter(first: dt.date | None, last: dt.date | None):
    if first is None:
        return F.lit(True)
    if last is None or last == first:
        return F.col("period") == F.lit(first)
    return F.col("period").between(F.lit(first), F.lit(last))


def employee_snapshot(employees: DataFrame, month: dt.date, last: dt.date | None = None) -> DataFrame:
    """All snapshot rows of `month` (or of every month up to `last`), stamped with date_slice."""
    rows = employees.where(_period_filter(month, last))
    return rows.select(*EMPLOYEES.fieldNames(), F.col("period").alias("date_slice"))


def _eligible(departments) -> F.Column:
    return (
        (F.col("employee_type") == rules.SALES_SPECIALIST)
        & (F.col("employee_work_type") == rules.AGENT_WORK_TYPE)
        & (F.col("employee_status_priority") == F.lit(True))
        & F.col("department_name").isin(*departments)
    )


def sales_roster(
    employees: DataFrame, month: dt.date, last: dt.date | None = None, bucket_prefix: str = ""
) -> DataFrame:
    """Eligible sales agents of a month with hierarchy, tenure and tenure buckets.

    Keeps priority positions of sales specialists working as agents in the
    sales departments; work status is ignored and repeated rows stay.
    `experience_ten_days` is HR's tenure figure, `old_experience_ten_days`
    the calendar tenure at the month with the day-10 bonus.
    """
    rows = employees.where(_period_filter(month, last) & _eligible(rules.SALES_DEPARTMENTS))
    computed = tenure_months(F.col("date_employment"), F.col("period"))
    return rows.select(
        F.col("period").alias("date_slice"),
        "city_name",
        "hrm_id",
        "hrm_name",
        "hsd_id",
        "hsd_name",
        "msd_id",
        "msd_name",
        F.col("employee_id").alias("rieltor_id"),
        F.col("employee_name").alias("rieltor_name"),
        "date_employment",
        F.col("experience_month").alias("experience_ten_days"),
        computed.alias("old_experience_ten_days"),
        tenure_bucket(F.col("experience_month"), bucket_prefix).alias("experience"),
        tenure_bucket(computed, bucket_prefix).alias("old_experience"),
    )


def active_roster(employees: DataFrame, month: dt.date, last: dt.date | None = None) -> DataFrame:
    """Active agents on the headcount roster of a month, with HR and computed tenure.

    As the sales roster, but over the active departments, for active work
    statuses and outside group 0. No buckets; the month is a timestamp.
    """
    rows = employees.where(
        _period_filter(month, last)
        & _eligible(rules.ACTIVE_DEPARTMENTS)
        & (F.col("employee_group_0") == F.lit(False))
        & F.col("employee_work_status").isin(*rules.ACTIVE_STATUSES)
    )
    return rows.select(
        F.col("period").cast("timestamp_ntz").alias("date_slice"),
        "city_name",
        "hsd_name",
        "msd_name",
        F.col("employee_name").alias("rieltor_name"),
        F.col("employee_id").alias("rieltor_id"),
        "date_employment",
        F.col("experience_month").alias("experience_metric"),
        tenure_months(F.col("date_employment"), F.col("period")).alias("old_experience_month"),
    )
