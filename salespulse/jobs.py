"""Runnable jobs: each takes a session and the folder holding the input tables.

Every job reads `<tables_dir>/<table>.parquet` with the declared schemas and
returns a DataFrame. Run parameters come from the session configuration
and otherwise take the defaults below, the November 2025 close over the
2024-2025 snapshot history:

=========================  ===========================  ==================
setting                    meaning                      default
=========================  ===========================  ==================
salespulse.as_of           run date of the close        2025-11-15
salespulse.first_month     first month of histories     2024-01-01
salespulse.last_month      last month of histories      2025-12-01
salespulse.watermark       last mart load (timestamp)   2025-06-01 00:00:00
salespulse.top_k           agents per city in rankings  10
salespulse.first_row_id    smallest id of a numbered    1000
                           slice
salespulse.layout          storage layout of the        files
                           tables (files or loaded)
salespulse.mart            table of the lasting mart    salespulse_activity
salespulse.idle_days       days without a deal before   45
                           an alert
salespulse.alerts_as_of    date up to which alerts are  2025-12-31
                           raised
salespulse.stream_dir      lasting folder of the        a new one
                           streams' progress and output
=========================  ===========================  ==================

`as_of` may be set to `today`, which the jobs that keep the lasting mart take
when it is not set. The reporting month is resolved from it once
per job. Jobs that write (marts, quarantines, published reports, loads,
streams) write under a fresh folder in the shared folder named by
`spark.checkpoint.dir` (or the warehouse) and return what they wrote, read
back.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salespulse import schemas
from salespulse.functions.periods import add_months, months_between, reporting_month_of
from salespulse.operators import feeds, roster
from salespulse.plans import analytics, careers, cities, close, deal_facts, forecasts, history, lookups, monthly, quality, summaries, teams
from salespulse.plans.sql_functions import register_table_functions
from salespulse.schemas import ACTIVITY_COLUMNS, MART_COLUMNS
from salespulse.session import run_dir, shared_dir
from salespulse.sources import conform, csv_reports, loads, mart
from salespulse.sources.tables import Sources
from salespulse.streaming import alerts
from salespulse.streaming import jobs as streaming


@dataclass(frozen=True)
class RunParameters:
    as_of: dt.date | None
    first_month: dt.date
    last_month: dt.date
    watermark: dt.datetime
    top_k: int
    first_row_id: int
    idle_days: int
    alerts_as_of: dt.date

    @property
    def month(self) -> dt.date:
        """The reporting month of the run date."""
        return reporting_month_of(self.as_of)


DEFAULTS = {
    "salespulse.as_of": "2025-11-15",
    "salespulse.first_month": "2024-01-01",
    "salespulse.last_month": "2025-12-01",
    "salespulse.watermark": "2025-06-01 00:00:00",
    "salespulse.top_k": "10",
    "salespulse.first_row_id": "1000",
    "salespulse.idle_days": "45",
    "salespulse.alerts_as_of": "2025-12-31",
}


def parameters(spark: SparkSession) -> RunParameters:
    """The run parameters of this session (configuration, else defaults)."""
    def get(key: str) -> str:
        return spark.conf.get(key, None) or DEFAULTS[key]

    as_of = get("salespulse.as_of")
    return RunParameters(
        as_of=None if as_of == "today" else dt.date.fromisoformat(as_of),
        first_month=dt.date.fromisoformat(get("salespulse.first_month")),
        last_month=dt.date.fromisoformat(get("salespulse.last_month")),
        watermark=dt.datetime.fromisoformat(get("salespulse.watermark")),
        top_k=int(get("salespulse.top_k")),
        first_row_id=int(get("salespulse.first_row_id")),
        idle_days=int(get("salespulse.idle_days")),
        alerts_as_of=dt.date.fromisoformat(get("salespulse.alerts_as_of")),
    )


def _inputs(spark: SparkSession, tables_dir: str):
    s = Sources(spark, tables_dir, spark.conf.get("salespulse.layout", None) or "files")
    return s, parameters(spark)


def _table_name(purpose: str) -> str:
    return f"salespulse_{purpose}_{uuid.uuid4().hex[:12]}"


# --- snapshots, rosters and feeds -------------------------------------------

def employee_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every snapshot row of the reporting month, stamped with the month."""
    s, p = _inputs(spark, tables_dir)
    return roster.employee_snapshot(s.employees, p.month)


def sales_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible sales agents of the month with hierarchy, tenure and buckets."""
    s, p = _inputs(spark, tables_dir)
    return roster.sales_roster(s.employees, p.month)


def active_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active agents of the headcount roster of the month."""
    s, p = _inputs(spark, tables_dir)
    return roster.active_roster(s.employees, p.month)


def deals_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local deal rows dated in the month."""
    s, p = _inputs(spark, tables_dir)
    return feeds.deals_month(s.deals, p.month)


def interregional_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interregional commissions closed in the month."""
    s, p = _inputs(spark, tables_dir)
    return feeds.interregional_month(s.interregional, p.month)


def local_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local deals of the month that count for the reports."""
    s, p = _inputs(spark, tables_dir)
    return feeds.local_deals(s.deals, p.month)


def interregional_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interregional commissions of the month under the strict rules."""
    s, p = _inputs(spark, tables_dir)
    return feeds.interregional_deals(s.interregional, p.month, policy="strict")


def interregional_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interregional commissions of the month under the pattern rules."""
    s, p = _inputs(spark, tables_dir)
    return feeds.interregional_deals(s.interregional, p.month, policy="pattern")


def interregional_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every group-0 'no' interregional commission of the month."""
    s, p = _inputs(spark, tables_dir)
    return feeds.interregional_deals(s.interregional, p.month, policy="all")


def deal_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both feeds of the month in one shape with five class flags."""
    s, p = _inputs(spark, tables_dir)
    return feeds.deal_feed(s.deals, s.interregional, p.month)


def classified_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal-feed rows of the month in a reported property class."""
    s, p = _inputs(spark, tables_dir)
    return feeds.classified_deals(s.deals, s.interregional, p.month)


def class_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class flags of every object class in the feeds; a missing class is no class."""
    s, _ = _inputs(spark, tables_dir)
    return lookups.class_flag_table(s.deals, s.interregional, "false")


def class_flags_nullable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class flags of every object class in the feeds; a missing class gives unknown flags."""
    s, _ = _inputs(spark, tables_dir)
    return lookups.class_flag_table(s.deals, s.interregional, "null")


def reporting_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run date -> reporting month over the calendar dates of deal arrivals."""
    s, _ = _inputs(spark, tables_dir)
    return lookups.reporting_months(s.deals)


def tenure_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Computed tenure at the reporting month of every hire date."""
    s, p = _inputs(spark, tables_dir)
    return lookups.tenure_table(s.employees, p.month)


def tenure_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bucket label of every HR tenure value."""
    s, _ = _inputs(spark, tables_dir)
    return lookups.tenure_bucket_table(s.employees)


def city_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The month's local deals with their city's attributes."""
    s, p = _inputs(spark, tables_dir)
    return lookups.city_lookup(s.deals, s.cities, p.month)


# --- monthly reports ---------------------------------------------------------

def agent_month_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship monthly slice of dealing agents."""
    s, p = _inputs(spark, tables_dir)
    return monthly.agent_month_activity(s.employees, s.deals, s.interregional, p.as_of)


def agent_month_activity_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship slice with the crossed interregional new-building and commercial flags."""
    s, p = _inputs(spark, tables_dir)
    return monthly.agent_month_activity(s.employees, s.deals, s.interregional, p.as_of, legacy_swap=True)


def deal_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal-level report, strict interregional rules."""
    s, p = _inputs(spark, tables_dir)
    return monthly.deal_details(s.employees, s.deals, s.interregional, p.as_of, "strict")


def deal_details_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal-level report, pattern interregional rules."""
    s, p = _inputs(spark, tables_dir)
    return monthly.deal_details(s.employees, s.deals, s.interregional, p.as_of, "pattern")


def tenure_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tenure pivot of deal rows, strict interregional rules."""
    s, p = _inputs(spark, tables_dir)
    return monthly.tenure_pivot_report(s.employees, s.deals, s.interregional, p.as_of, "strict")


def tenure_pivot_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tenure pivot of deal rows counting every interregional commission."""
    s, p = _inputs(spark, tables_dir)
    return monthly.tenure_pivot_report(s.employees, s.deals, s.interregional, p.as_of, "all")


def deal_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Qualifying deal rows of the month from both feeds."""
    s, p = _inputs(spark, tables_dir)
    return monthly.deal_count(s.deals, s.interregional, p.as_of)


def deals_with_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classified deals of the month joined to the eligible roster."""
    s, p = _inputs(spark, tables_dir)
    return monthly.deals_with_roster(s.employees, s.deals, s.interregional, p.month)


def city_roster_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headcount report per city and tenure bucket."""
    s, p = _inputs(spark, tables_dir)
    return monthly.city_roster_pivot(s.employees, p.month)


def city_deals_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deals report per city and tenure bucket."""
    s, p = _inputs(spark, tables_dir)
    return monthly.city_deals_pivot(s.employees, s.deals, s.interregional, p.month)


def city_deposits_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deposits report per city and tenure bucket."""
    s, p = _inputs(spark, tables_dir)
    return monthly.city_deposits_pivot(s.employees, s.raw_deposits, p.month)


def deposits_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed deposits dated in the month."""
    s, p = _inputs(spark, tables_dir)
    return monthly.deposits_month(s.raw_deposits, p.month)


# --- conforming, publishing and loading --------------------------------------

def conform_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conform the raw deal feed, write it as a table and return the table."""
    s, _ = _inputs(spark, tables_dir)
    path = run_dir(spark, "conformed-deals")
    conform.write_conformed(conform.conform_deals(s.raw_deals), path)
    return spark.read.parquet(path).select(*conform.CONFORMED_DEAL_COLUMNS)


def conform_deposits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conform the raw deposit feed, write it as a table and return the table."""
    s, _ = _inputs(spark, tables_dir)
    path = run_dir(spark, "conformed-deposits")
    conform.write_conformed(conform.conform_deposits(s.raw_deposits), path)
    return spark.read.parquet(path).select(*conform.CONFORMED_DEPOSIT_COLUMNS)


def city_report_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the deals report as CSV and return the published rows, read back."""
    s, p = _inputs(spark, tables_dir)
    path = run_dir(spark, "city-report") + "/deals"
    csv_reports.write_city_report(monthly.city_deals_pivot(s.employees, s.deals, s.interregional, p.month), path)
    return csv_reports.read_city_report(spark, path)


def city_report_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the three city reports and load them back as one table."""
    s, p = _inputs(spark, tables_dir)
    folder = run_dir(spark, "city-reports")
    reports = {
        "roster": monthly.city_roster_pivot(s.employees, p.month),
        "deals": monthly.city_deals_pivot(s.employees, s.deals, s.interregional, p.month),
        "deposits": monthly.city_deposits_pivot(s.employees, s.raw_deposits, p.month),
    }
    for kind, report in reports.items():
        csv_reports.write_city_report(report, f"{folder}/{kind}")
    return csv_reports.read_city_reports(spark, [f"{folder}/{kind}" for kind in reports])


def employee_snapshot_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the delivered snapshots into a table partitioned by period; a rerun replaces periods."""
    s, _ = _inputs(spark, tables_dir)
    path = run_dir(spark, "employee-snapshots")
    loads.load_employee_snapshots(s.employees, path)
    return loads.read_employee_snapshots(spark, path)


def deal_feed_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the delivered local deals into a month-partitioned table; a rerun adds nothing."""
    s, _ = _inputs(spark, tables_dir)
    path = run_dir(spark, "deal-feed")
    loads.append_deal_feed(spark, s.deals, path)
    return loads.read_deal_feed(spark, path, schemas.DEALS)


def raw_deal_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the raw deal feed into a current-state table keyed by deal id."""
    s, _ = _inputs(spark, tables_dir)
    path = run_dir(spark, "raw-deals-current")
    loads.upsert_raw_deals(s.raw_deals, path)
    return loads.read_current_deals(spark, path)


# --- the mart ------------------------------------------------------------------

def mart_create(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create a new mart with the current month and return its rows."""
    s, p = _inputs(spark, tables_dir)
    table, location = _table_name("mart"), run_dir(spark, "mart")
    mart.create_mart(spark, table, location, monthly.agent_month_activity(s.employees, s.deals, s.interregional, p.as_of))
    return mart.read_mart(spark, table)


def mart_row_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The month's activity rows numbered with unique ids from the first row id."""
    s, p = _inputs(spark, tables_dir)
    rows = monthly.agent_month_activity(s.employees, s.deals, s.interregional, p.as_of)
    staged = mart.stage(spark, rows.select(*ACTIVITY_COLUMNS))
    return mart.with_row_ids(staged, p.first_row_id).select(*MART_COLUMNS)


def mart_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill a new mart over the history range and return its rows."""
    s, p = _inputs(spark, tables_dir)
    table, location = _table_name("mart"), run_dir(spark, "mart")
    rows = history.agent_activity_history(s.employees, s.deals, s.interregional, p.first_month, p.last_month)
    mart.backfill(spark, table, location, p.first_month, p.last_month, rows)
    return mart.read_mart(spark, table)


def _lasting_mart(spark: SparkSession) -> tuple[str, str, dt.date | None]:
    """Table, folder and run date (None: today) of the mart that `salespulse.mart` names.

    The mart is kept in the shared folder. A catalog that does not know it yet
    finds it there again, or gets an empty one.
    """
    table = spark.conf.get("salespulse.mart", "salespulse_activity")
    location = f"{shared_dir(spark)}/salespulse/marts/{table}"
    if not mart.mart_exists(spark, table, location):
        mart.register_mart(spark, table, location)
    as_of = spark.conf.get("salespulse.as_of", "today")
    return table, location, None if as_of == "today" else dt.date.fromisoformat(as_of)


def mart_upkeep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the current month into the lasting mart, refresh its stale months, and return its rows."""
    s, _ = _inputs(spark, tables_dir)
    table, location, as_of = _lasting_mart(spark)
    close.keep_mart(spark, s.employees, s.deals, s.interregional, table, location, as_of)
    return mart.read_mart(spark, table)


def mart_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the reporting month in the lasting mart, whatever it held, and return the mart's rows."""
    s, _ = _inputs(spark, tables_dir)
    table, _, as_of = _lasting_mart(spark)
    close.refresh_mart(spark, s.employees, s.deals, s.interregional, table, as_of)
    return mart.read_mart(spark, table)


def mart_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the reporting month's rows to the lasting mart, beside any it has, and return the mart's rows."""
    s, _ = _inputs(spark, tables_dir)
    table, _, as_of = _lasting_mart(spark)
    mart.append_slice(spark, table, monthly.agent_month_activity(s.employees, s.deals, s.interregional, as_of))
    return mart.read_mart(spark, table)


def mart_delete_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete the reporting month of `salespulse.as_of`, which must be set, from the lasting mart; returns what is left."""
    if spark.conf.get("salespulse.as_of", None) is None:
        raise ValueError("Set salespulse.as_of to a date whose reporting month is to be deleted.")
    table, _, as_of = _lasting_mart(spark)
    mart.delete_slice(spark, table, reporting_month_of(as_of))
    return mart.read_mart(spark, table)


def mart_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month ever loaded into the lasting mart against a fresh computation; a deleted month's rows count as missing."""
    s, _ = _inputs(spark, tables_dir)
    table, location, _ = _lasting_mart(spark)
    stored, months = mart.read_mart(spark, table), mart.known_months(spark, location)
    if not months:
        return mart.audit_mart(stored, stored)
    fresh = history.agent_activity_history(s.employees, s.deals, s.interregional, months[0], months[-1])
    return mart.audit_mart(stored, fresh.where(F.col("date_slice").isin(*months)))


def monthly_close_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close the reporting month in the lasting mart, publish its reports in a new folder, and return its mart rows."""
    s, _ = _inputs(spark, tables_dir)
    table, location, as_of = _lasting_mart(spark)
    return close.monthly_close(
        spark, s.employees, s.deals, s.interregional, s.raw_deposits,
        table, location, run_dir(spark, "city-reports"), as_of,
    )


# --- SQL table functions -------------------------------------------------------

def _table_functions(spark: SparkSession, tables_dir: str) -> dict[str, str]:
    s, p = _inputs(spark, tables_dir)
    return register_table_functions(spark, s.employees, s.deals, s.interregional,
                                    prefix="salespulse_", today=p.as_of)


def tvf_agent_month_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship slice called through its SQL table function with the run date."""
    names = _table_functions(spark, tables_dir)
    as_of = parameters(spark).as_of
    argument = f"DATE '{as_of.isoformat()}'" if as_of else ""
    return spark.sql(f"SELECT * FROM {names['agent_month_activity']}({argument})")


def tvf_deal_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pattern-rule deal details called through its SQL table function, no argument."""
    names = _table_functions(spark, tables_dir)
    return spark.sql(f"SELECT * FROM {names['deal_details_pattern']}()")


def tvf_tenure_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The all-commission tenure pivot called through its SQL table function, no argument."""
    names = _table_functions(spark, tables_dir)
    return spark.sql(f"SELECT * FROM {names['tenure_pivot_all']}()")


# --- analyses --------------------------------------------------------------------

def cross_city_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agents dealing outside their roster city, per city pair."""
    s, p = _inputs(spark, tables_dir)
    return analytics.cross_city_deals(s.employees, s.deals, s.interregional, p.month)


def top_agents_by_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top agents per roster city by classified deals."""
    s, p = _inputs(spark, tables_dir)
    return analytics.top_agents_by_deals(s.employees, s.deals, s.interregional, p.month, p.top_k)


def deposit_without_deal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agents with a deposit and no classified deal in the month."""
    s, p = _inputs(spark, tables_dir)
    return analytics.deposit_without_deal(s.employees, s.deals, s.interregional, s.raw_deposits, p.month)


def city_activation_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dealing agents against active headcount per city."""
    s, p = _inputs(spark, tables_dir)
    return analytics.city_activation_rate(s.employees, s.deals, s.interregional, p.month)


def city_class_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dealing agents per city and property class."""
    s, p = _inputs(spark, tables_dir)
    return analytics.city_class_mix(s.employees, s.deals, s.interregional, p.month)


def team_activity_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible and dealing agents per management unit."""
    s, p = _inputs(spark, tables_dir)
    return analytics.team_activity_rollup(s.employees, s.deals, s.interregional, p.month)


def approx_city_dealing_agents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-estimated dealing agents per month and city over the history range."""
    s, p = _inputs(spark, tables_dir)
    return analytics.approx_city_dealing_agents(s.employees, s.deals, s.interregional, p.first_month, p.last_month)


def approx_tenure_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate tenure median and 90th percentile of dealing agents per city."""
    s, p = _inputs(spark, tables_dir)
    return analytics.approx_tenure_quantiles(s.employees, s.deals, s.interregional, p.month)


def agent_activity_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship slice for every month of the history range."""
    s, p = _inputs(spark, tables_dir)
    return history.agent_activity_history(s.employees, s.deals, s.interregional, p.first_month, p.last_month)


def monthly_deal_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Qualifying deal rows per month and feed over the history range."""
    s, p = _inputs(spark, tables_dir)
    return history.monthly_deal_counts(spark, s.deals, s.interregional, p.first_month, p.last_month)


def city_deals_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The city deals report for every month of the history range."""
    s, p = _inputs(spark, tables_dir)
    return history.city_deals_trend(s.employees, s.deals, s.interregional, p.first_month, p.last_month)


def roster_headcount_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The city headcount report for every month of the history range."""
    s, p = _inputs(spark, tables_dir)
    return history.roster_headcount_trend(s.employees, p.first_month, p.last_month)


def interregional_policy_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commissions admitted by each interregional policy per month."""
    s, p = _inputs(spark, tables_dir)
    return history.interregional_policy_diff(spark, s.interregional, p.first_month, p.last_month)


def dealing_agent_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month dealing-agent movement from the second month of the history range."""
    s, p = _inputs(spark, tables_dir)
    return history.dealing_agent_churn(
        spark, s.employees, s.deals, s.interregional, add_months(p.first_month, 1), p.last_month
    )


def agent_activity_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dealing months and runs per agent over the history range."""
    s, p = _inputs(spark, tables_dir)
    return history.agent_activity_streaks(s.employees, s.deals, s.interregional, p.first_month, p.last_month)


def deposit_deal_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Depositing eligible agents per month and city, and how many of them dealt."""
    s, p = _inputs(spark, tables_dir)
    return history.deposit_deal_conversion(
        s.employees, s.deals, s.interregional, s.raw_deposits, p.first_month, p.last_month
    )


def late_arrival_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the activity seen at each month's close differs from the activity known now."""
    s, p = _inputs(spark, tables_dir)
    return history.late_arrival_impact(s.employees, s.deals, s.interregional, p.first_month, p.last_month)


def agent_class_switches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continuing dealing agents per month and city whose property classes changed."""
    s, p = _inputs(spark, tables_dir)
    return history.agent_class_switches(s.employees, s.deals, s.interregional, p.first_month, p.last_month)


def city_tenure_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median computed tenure of dealing agents and of the active roster per month and city."""
    s, p = _inputs(spark, tables_dir)
    return history.city_tenure_trend(s.employees, s.deals, s.interregional, p.first_month, p.last_month)


def first_deal_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agents hired per month and city, how many dealt, and months from hire to the first deal."""
    s, p = _inputs(spark, tables_dir)
    return history.first_deal_lag(s.employees, s.deals, s.interregional, p.first_month, p.last_month)


def agent_assignment_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each employee belonged to which city and team."""
    s, _ = _inputs(spark, tables_dir)
    return teams.agent_assignment_history(s.employees)


def hire_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agents hired per month, still on the roster and dealing in each later month."""
    s, p = _inputs(spark, tables_dir)
    return teams.hire_cohort_retention(s.employees, s.deals, s.interregional, p.first_month, p.last_month)


def team_tenure_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster and dealing agents of each team by tenure bucket, with newcomers' first deals."""
    s, p = _inputs(spark, tables_dir)
    return teams.team_tenure_mix(s.employees, s.deals, s.interregional, p.first_month, p.last_month)


def team_deal_credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted deals per month, credited to the team the agent belonged to at the time."""
    s, p = _inputs(spark, tables_dir)
    return teams.team_deal_credit(s.employees, s.deals, s.interregional, p.first_month, p.last_month)


def city_flow_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities ranked by the deals that agents of other cities bring there."""
    s, p = _inputs(spark, tables_dir)
    return cities.city_flow_rank(s.employees, s.deals, s.interregional, p.first_month, p.last_month)


def city_deal_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months in which a city's deals are out of line, after a first year of history."""
    s, p = _inputs(spark, tables_dir)
    start = add_months(p.first_month, 12)
    return cities.city_deal_anomalies(s.deals, s.interregional, s.cities, p.first_month, start, p.last_month)


def activity_range_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dealing agents and tenure for each year, the last quarter and the whole history, from stored summaries."""
    s, p = _inputs(spark, tables_dir)
    path = run_dir(spark, "activity-summaries")
    activity = monthly.agent_activity(s.employees, s.deals, s.interregional, p.first_month, p.last_month)
    summaries.store_summaries(summaries.month_summaries(activity), months_between(p.first_month, p.last_month), path)
    years = [(max(p.first_month, dt.date(y, 1, 1)), min(p.last_month, dt.date(y, 12, 1))) for y in range(p.first_month.year, p.last_month.year + 1)]
    ranges = dict.fromkeys([*years, (add_months(p.last_month, -2), p.last_month), (p.first_month, p.last_month)])
    return summaries.activity_range_summary(summaries.read_summaries(spark, path), list(ranges))


def rehired_agents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Former staff who came back under a new id, found by name, city and dates."""
    s, _ = _inputs(spark, tables_dir)
    return careers.rehired_agents(s.employees, s.former_employees)


def agent_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per directorate, the share of agents still on the roster after each month of tenure."""
    s, p = _inputs(spark, tables_dir)
    return careers.agent_survival(s.employees, p.first_month, p.last_month)


def class_adoption_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The orders in which agents take up property classes."""
    s, p = _inputs(spark, tables_dir)
    return careers.class_adoption_paths(s.deals, s.interregional, p.first_month, p.last_month)


def deal_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every deal once, with its listed city, class and team, as a table partitioned by month."""
    s, _ = _inputs(spark, tables_dir)
    fact = deal_facts.deal_fact(s.employees, s.deals, s.interregional, s.cities)
    return deal_facts.write_deal_fact(fact, run_dir(spark, "deal-fact"))


def regional_deals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deals and dealing agents per month by region and country, with the year before."""
    s, p = _inputs(spark, tables_dir)
    return deal_facts.regional_deals_report(s.deals, s.interregional, s.cities, p.first_month, p.last_month)


def late_deal_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows loaded after their month's grace period, per feed and month."""
    s, _ = _inputs(spark, tables_dir)
    return history.late_deal_arrivals(s.deals, s.interregional)


def months_to_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months with rows loaded after the last mart load."""
    s, p = _inputs(spark, tables_dir)
    return history.months_to_refresh(s.deals, s.interregional, p.watermark)


def deal_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each eligible agent's chance of dealing in the month after the history range."""
    s, p = _inputs(spark, tables_dir)
    return forecasts.deal_propensity(s.employees, s.deals, s.interregional, p.first_month, p.last_month)


def city_deal_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next month's dealing agents per city from the city deals report history."""
    s, p = _inputs(spark, tables_dir)
    return forecasts.city_deal_forecast(s.employees, s.deals, s.interregional, p.first_month, p.last_month)


# --- data quality -----------------------------------------------------------------

def _quarantine(spark: SparkSession, tagged: DataFrame, folder: str) -> DataFrame:
    """Write the failing rows of a tagged table to `folder`; returns them, read back.

    Only failing rows are copied. The clean rows are the complementary
    filter over the source (`quality.split_quarantine`), so a quality run
    never rewrites the whole feed.
    """
    _, failing = quality.split_quarantine(tagged)
    failing.write.parquet(folder)
    return spark.read.schema(failing.schema).parquet(folder)


def employee_feed_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine failing snapshot rows and count them per period and check."""
    s, _ = _inputs(spark, tables_dir)
    quarantined = _quarantine(spark, quality.profile_employee_rows(s.employees), run_dir(spark, "employee-quality"))
    return quality.check_counts(quarantined, ["period"])


def deal_feed_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine failing deal rows of both feeds and count them per feed and check.

    Failing rows go to `<folder>/<feed>` and delivery keys seen more than
    once (with their extra copies) to `<folder>/<feed>_copies`.
    """
    s, _ = _inputs(spark, tables_dir)
    folder = run_dir(spark, "deal-quality")
    parts = []
    for (feed, date_col), df in zip(quality.DEAL_FEEDS, (s.deals, s.interregional)):
        quarantined = _quarantine(spark, quality.tag_deal_rows(df, feed, date_col), f"{folder}/{feed}")
        copies_path = f"{folder}/{feed}_copies"
        copies = quality.delivery_copies(df, quality.DEAL_FEED_KEYS[feed])
        copies.write.parquet(copies_path)
        stored_copies = spark.read.schema(copies.schema).parquet(copies_path).withColumn("feed", F.lit(feed))
        parts.append(quality.check_counts(quarantined, ["feed"]))
        parts.append(quality.copy_counts(stored_copies, ["feed"], "exact_duplicate"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.where(F.col("rows") > 0)


def unclassified_deal_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Object classes outside the reported classes, per feed."""
    s, _ = _inputs(spark, tables_dir)
    return quality.unclassified_deal_classes(s.deals, s.interregional)


def duplicate_deal_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local deal ids delivered more than once."""
    s, _ = _inputs(spark, tables_dir)
    return quality.duplicate_deal_rows(s.deals)


def roster_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agents with several eligible roster rows in the month."""
    s, p = _inputs(spark, tables_dir)
    return quality.roster_duplicates(s.employees, p.month)


def tenure_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agents whose HR and computed tenure buckets differ."""
    s, p = _inputs(spark, tables_dir)
    return quality.tenure_disagreement(s.employees, p.month)


def unmatched_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine the month's classified deals that match no roster agent."""
    s, p = _inputs(spark, tables_dir)
    path = run_dir(spark, "unmatched-deals")
    quality.unmatched_deals(s.employees, s.deals, s.interregional, p.month).write.parquet(path)
    return spark.read.parquet(path)


# --- streaming ----------------------------------------------------------------------

def _feed_paths(tables_dir: str) -> tuple[str, str]:
    base = tables_dir.rstrip("/")
    return f"{base}/deals.parquet", f"{base}/interregional.parquet"


def _stream_dir(spark: SparkSession, purpose: str) -> str:
    """Where a stream keeps its progress and output: below `salespulse.stream_dir`, so that the next run goes on there."""
    lasting = spark.conf.get("salespulse.stream_dir", None)
    return f"{lasting.rstrip('/')}/{purpose}" if lasting else run_dir(spark, purpose)


def streaming_deal_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream both feeds into running monthly counts over the history range."""
    _, p = _inputs(spark, tables_dir)
    folder = _stream_dir(spark, "stream-deal-counts")
    deals_path, interregional_path = _feed_paths(tables_dir)
    return streaming.stream_deal_counts(
        spark, deals_path, interregional_path, f"{folder}/checkpoint", f"{folder}/counts", p.first_month, p.last_month
    )


def streaming_agent_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream both feeds into per-month agent flags; returns the activity history."""
    s, p = _inputs(spark, tables_dir)
    folder = _stream_dir(spark, "stream-activity")
    deals_path, interregional_path = _feed_paths(tables_dir)
    return streaming.stream_agent_activity(
        spark, s.employees, deals_path, interregional_path, f"{folder}/checkpoint", f"{folder}/flags",
        p.first_month, p.last_month,
    )


def streaming_mart_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream both feeds into a new mart, replacing touched months; returns the mart."""
    s, _ = _inputs(spark, tables_dir)
    folder = _stream_dir(spark, "stream-mart")
    deals_path, interregional_path = _feed_paths(tables_dir)
    return streaming.stream_mart_upsert(
        spark, s.employees, deals_path, interregional_path, f"{folder}/checkpoint", _table_name("mart"), f"{folder}/mart"
    )


def idle_agent_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream both feeds and alert for roster agents who have had no deal for a while."""
    s, p = _inputs(spark, tables_dir)
    folder = _stream_dir(spark, "stream-idle-agents")
    return alerts.stream_idle_alerts(
        spark, s.employees, *_feed_paths(tables_dir), f"{folder}/checkpoint", f"{folder}/deal_days", p.idle_days, p.alerts_as_of)
