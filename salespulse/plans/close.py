"""The scheduled monthly close: mart upkeep and the three published city reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salespulse.functions.periods import reporting_month_of, ts_ntz
from salespulse.plans.history import months_to_refresh
from salespulse.plans.monthly import agent_activity, city_deals_pivot, city_deposits_pivot, city_roster_pivot
from salespulse.schemas import ACTIVITY_COLUMNS
from salespulse.sources import mart
from salespulse.sources.csv_reports import write_city_report


def refresh_mart(
    spark: SparkSession,
    employees: DataFrame,
    deals: DataFrame,
    interregional: DataFrame,
    table: str,
    as_of: dt.date | None = None,
) -> dt.date:
    """Replace the reporting month of `as_of` in the mart; returns the month.

    The month is resolved here, once, and the slice is computed for that
    month only, so a run on the 1st-3rd replaces the previous month.
    """
    month = reporting_month_of(as_of)
    mart.refresh_slice(spark, table, month, agent_activity(employees, deals, interregional, month))
    return month


def keep_mart(
    spark: SparkSession,
    employees: DataFrame,
    deals: DataFrame,
    interregional: DataFrame,
    table: str,
    location: str,
    as_of: dt.date | None = None,
) -> list[dt.date]:
    """One scheduled run over a lasting mart; returns the months it replaced.

    The run sees the deal rows loaded before its date (today by default). It
    replaces its reporting month, and every earlier month of the mart in which
    a row that arrived since the previous run is dated; a mart without such a
    run gets all of them replaced. The months change together, and only then is
    the run noted as done, so a stopped run is completed by the next one. A
    deleted month returns when late rows arrive for it.
    """
    as_of = as_of or dt.date.today()
    month, seen_until = reporting_month_of(as_of), dt.datetime.combine(as_of, dt.time())
    deals, interregional = (feed.where(F.col("loaded_at") < ts_ntz(seen_until)) for feed in (deals, interregional))
    if not mart.mart_exists(spark, table, location):
        mart.register_mart(spark, table, location)
    months = [m for m in mart.known_months(spark, location) if m < month]
    previous = mart.last_run(spark, location)
    if months and previous:
        late = months_to_refresh(deals, interregional, previous - dt.timedelta(microseconds=1))
        months = sorted(r["month"] for r in late.where(F.col("month").isin(*months)).collect())
    months.append(month)
    rows = agent_activity(employees, deals, interregional, months[0], month).where(F.col("date_slice").isin(*months))
    mart.overwrite_months(spark, table, months, mart.stage(spark, rows.select(*ACTIVITY_COLUMNS)))
    mart.note_run(spark, location, seen_until)
    return months


def monthly_close(
    spark: SparkSession,
    employees: DataFrame,
    deals: DataFrame,
    interregional: DataFrame,
    raw_deposits: DataFrame,
    table: str,
    location: str,
    reports_dir: str,
    as_of: dt.date | None = None,
) -> DataFrame:
    """Resolve the month once, keep the mart, publish the reports; returns the month's mart rows.

    The mart is created (and loaded with the month) when absent, otherwise
    the month is replaced. The roster, deals and deposits city reports are
    written as CSV under `reports_dir`. A rerun gives the same mart rows
    (ids apart) and the same files.
    """
    month = reporting_month_of(as_of)
    current = agent_activity(employees, deals, interregional, month)
    if not mart.create_mart(spark, table, location, current):
        mart.refresh_slice(spark, table, month, current)
    write_city_report(city_roster_pivot(employees, month), f"{reports_dir}/roster")
    write_city_report(city_deals_pivot(employees, deals, interregional, month), f"{reports_dir}/deals")
    write_city_report(city_deposits_pivot(employees, raw_deposits, month), f"{reports_dir}/deposits")
    return mart.read_mart(spark, table).where(F.col("date_slice") == F.lit(month))
