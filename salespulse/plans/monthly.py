"""Monthly reports: agent activity, deal details, tenure pivot, counts and city pivots.

Each report takes the input DataFrames and either a run date `as_of`
(resolved to the reporting month once, here) or a resolved month `month`.
Inner functions never re-resolve a month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salespulse.functions.periods import in_month, reporting_month_of
from salespulse.functions.tenure import tenure_bucket
from salespulse.operators.activity import activity_rows, agent_flags
from salespulse.operators.feeds import classified_deals, interregional_deals, local_deals
from salespulse.operators.joins import attach_roster
from salespulse.operators.pivots import city_pivot, tenure_pivot
from salespulse.operators.roster import active_roster, sales_roster
from salespulse.schemas import ACTIVITY_COLUMNS, DEAL_DETAIL_COLUMNS, ROSTER_COLUMNS
from salespulse.sources.conform import conform_deposits


def agent_activity(
    employees: DataFrame,
    deals: DataFrame,
    interregional: DataFrame,
    first: dt.date,
    last: dt.date | None = None,
    legacy_swap: bool = False,
) -> DataFrame:
    """Agent activity rows of every month from `first` to `last` in one plan.

    A month's rows come from that month's snapshot and that month's deals
    only; the month is part of the join key, so a range costs one scan of
    each table and one shuffle, not one job per month.
    """
    roster = sales_roster(employees, first, last)
    classified = classified_deals(
        deals, interregional, first, last, policy="all", legacy_swap=legacy_swap, with_month=True
    )
    return activity_rows(roster, agent_flags(classified)).select(*ACTIVITY_COLUMNS)


def agent_month_activity(
    employees: DataFrame,
    deals: DataFrame,
    interregional: DataFrame,
    as_of: dt.date | None = None,
    legacy_swap: bool = False,
) -> DataFrame:
    """Flagship slice: one row per eligible agent with a classified deal in the month.

    Flags OR the classes of the agent's local and interregional deals (all
    interregional commissions with the group-0 'no' marker count). City and
    hierarchy are the agent's roster values.
    """
    month = reporting_month_of(as_of)
    return agent_activity(employees, deals, interregional, month, legacy_swap=legacy_swap)


def deal_details_for_month(
    employees: DataFrame, deals: DataFrame, interregional: DataFrame, month: dt.date, policy: str = "strict"
) -> DataFrame:
    """Deal-level rows of a resolved month (see `deal_details`)."""
    roster = sales_roster(employees, month, bucket_prefix="experience_")
    classified = classified_deals(deals, interregional, month, policy=policy, with_month=True)
    return attach_roster(classified, roster).select(*DEAL_DETAIL_COLUMNS)


def deal_details(
    employees: DataFrame,
    deals: DataFrame,
    interregional: DataFrame,
    as_of: dt.date | None = None,
    policy: str = "strict",
) -> DataFrame:
    """Each classified deal of the month by an eligible agent, with the agent's tenure.

    One row per (deal row, roster row) pair with equal agent id; repeats on
    either side multiply. The city is the deal's. Buckets are labelled
    experience_0_3, experience_3_6 and experience_6_plus.
    """
    return deal_details_for_month(employees, deals, interregional, reporting_month_of(as_of), policy)


def tenure_pivot_report(
    employees: DataFrame,
    deals: DataFrame,
    interregional: DataFrame,
    as_of: dt.date | None = None,
    policy: str = "strict",
) -> DataFrame:
    """Tenure sums and bucket counts of deal rows per deal city and agent name.

    Deals are counted per agent and city before they meet the roster, so an
    account with very many deals is a few rows in the join.
    """
    month = reporting_month_of(as_of)
    counted = (
        classified_deals(deals, interregional, month, policy=policy, with_month=True)
        .groupBy("date_slice", "rieltor_id", "city_name").agg(F.count("*").alias("deals"))
    )
    return tenure_pivot(attach_roster(counted, sales_roster(employees, month, bucket_prefix="experience_")))


def deal_count(deals: DataFrame, interregional: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """One row: qualifying local deals plus strict interregional commissions of the month."""
    month = reporting_month_of(as_of)
    local = local_deals(deals, month).select(F.lit(1).alias("one"))
    remote = interregional_deals(interregional, month, policy="strict").select(F.lit(1).alias("one"))
    return local.unionByName(remote).agg(F.count("*").alias("count"))


def deals_with_roster(employees: DataFrame, deals: DataFrame, interregional: DataFrame, month: dt.date) -> DataFrame:
    """Classified deals (all commissions) paired with roster rows of the same agent.

    The deal's city becomes deal_city_name; city_name is the agent's.
    """
    roster = sales_roster(employees, month)
    classified = classified_deals(deals, interregional, month, policy="all", with_month=True)
    joined = attach_roster(classified, roster, keep_deal_city="deal_city_name")
    deal_side = ["deal_date", "deal_city_name", "rieltor_id", "country_house", "secondary_apartment",
                 "commercial", "new_building", "other_income", "scripts_indicator"]
    return joined.select(*deal_side, *[c for c in ROSTER_COLUMNS if c != "rieltor_id"])


def _measure_bucket(measure: str, hr: str, computed: str) -> str:
    if measure not in ("hr", "computed"):
        raise ValueError(f"measure must be 'hr' or 'computed', not {measure!r}")
    return hr if measure == "hr" else computed


def city_roster_pivot_rows(employees: DataFrame, first: dt.date, last: dt.date | None = None, measure: str = "hr"):
    """Active-roster headcount per (month, city) and tenure bucket."""
    roster = active_roster(employees, first, last)
    metric = _measure_bucket(measure, "experience_metric", "old_experience_month")
    agents = roster.select(
        F.to_date("date_slice").alias("month"), "city_name", "rieltor_id",
        tenure_bucket(F.col(metric)).alias("bucket"),
    )
    return city_pivot(agents, "bucket", keys=("month", "city_name"))


def city_roster_pivot(employees: DataFrame, month: dt.date, measure: str = "hr") -> DataFrame:
    """Headcount report: distinct active agents per city and tenure bucket, with a total."""
    rows = city_roster_pivot_rows(employees, month, measure=measure)
    return rows.select("city_name", "experience_0_3", "experience_3_6", "experience_6_plus", "sum",
                       F.col("month").alias("date_slice"))


def city_deals_pivot_rows(
    employees: DataFrame, deals: DataFrame, interregional: DataFrame,
    first: dt.date, last: dt.date | None = None, measure: str = "hr",
) -> DataFrame:
    """Dealing agents per (month, agent city) and tenure bucket."""
    activity = agent_activity(employees, deals, interregional, first, last)
    bucket = _measure_bucket(measure, "experience", "old_experience")
    agents = activity.select(F.col("date_slice").alias("month"), "city_name", "rieltor_id",
                             F.col(bucket).alias("bucket"))
    return city_pivot(agents, "bucket", keys=("month", "city_name"))


def city_deals_pivot(
    employees: DataFrame, deals: DataFrame, interregional: DataFrame, month: dt.date, measure: str = "hr"
) -> DataFrame:
    """Deals report: distinct agents with a classified deal per city and bucket, with a total."""
    rows = city_deals_pivot_rows(employees, deals, interregional, month, measure=measure)
    return rows.select("city_name", "experience_0_3", "experience_3_6", "experience_6_plus", "sum",
                       F.col("month").alias("date_deal"))


def deposits_month(raw_deposits: DataFrame, month: dt.date, statuses=None) -> DataFrame:
    """Conformed deposit rows dated inside the month, optionally of accepted statuses."""
    rows = conform_deposits(raw_deposits).where(in_month(F.col("date_deposit"), month))
    if statuses is not None:
        rows = rows.where(F.col("deposit_status").isin(*statuses))
    return rows


def city_deposits_pivot(
    employees: DataFrame, raw_deposits: DataFrame, month: dt.date, measure: str = "hr", statuses=None
) -> DataFrame:
    """Deposits report: eligible agents with a deposit in the month, per city and bucket."""
    depositors = deposits_month(raw_deposits, month, statuses).select("rieltor_id").distinct()
    roster = sales_roster(employees, month).join(depositors, "rieltor_id", "left_semi")
    bucket = _measure_bucket(measure, "experience", "old_experience")
    agents = roster.select("city_name", "rieltor_id", F.col(bucket).alias("bucket"))
    rows = city_pivot(agents, "bucket")
    return rows.select("city_name", "experience_0_3", "experience_3_6", "experience_6_plus", "sum",
                       F.lit(month).alias("date_deposit"))
