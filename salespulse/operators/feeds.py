"""The two deal feeds: month slices, report filters and the common deal feed.

Month filters are half-open ranges on the raw timestamp columns with literal
bounds, so they reach the Parquet scan as pushed filters. Every function
takes a first and an optional last month, so a range of months is one scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salespulse import rules
from salespulse.rules import FLAGS
from salespulse.functions.classes import any_flag, class_tests
from salespulse.functions.periods import in_months, month_of, month_start
from salespulse.schemas import FEED_MONTH


def month_slice(df: DataFrame, date_col: str, first: dt.date | None, last: dt.date | None = None) -> DataFrame:
    """Rows whose `date_col` lies in the months first..last.

    When the feed is stored partitioned by deal month, the same range is
    also stated on the partition column, so only those months' files are
    listed and read; the result is the same.
    """
    last = last or first
    test = in_months(F.col(date_col), first, last)
    if first is not None and FEED_MONTH in df.columns:
        test = test & F.col(FEED_MONTH).between(F.lit(month_start(first)), F.lit(month_start(last)))
    return df.where(test)


def deals_month(deals: DataFrame, month: dt.date | None, last: dt.date | None = None) -> DataFrame:
    """Local deal rows dated inside the month(s); NULL dates are out."""
    return month_slice(deals, "date_deal_findep", month, last)


def interregional_month(interregional: DataFrame, month: dt.date | None, last: dt.date | None = None) -> DataFrame:
    """Interregional commission rows closed inside the month(s)."""
    return month_slice(interregional, "date_close_month", month, last)


def _is_no_group0() -> F.Column:
    return F.lower(F.col("employee_group_0")) == rules.GROUP0_NO


def local_deals(deals: DataFrame, month: dt.date | None, last: dt.date | None = None) -> DataFrame:
    """Local deals that count: group-0 marker 'no', purchase or sale side.

    Markers are lower-cased (full Unicode folding) but not trimmed.
    """
    return deals_month(deals, month, last).where(
        _is_no_group0() & F.lower(F.col("deal_type_sell_buyer")).isin(*rules.DEAL_SIDES)
    )


def interregional_policy(policy: str) -> F.Column:
    """The status rules of an interregional filter policy as one predicate.

    strict: closed successfully, non-general subtype, approved ticket and
    commission type (first system); or closed, purchase/sale ticket and deal
    revenue (second system). pattern: as strict, but in the first system any
    ticket except a general one and any revenue starting with 'commission'
    pass, ignoring case. all: no status rule.
    """
    if policy not in rules.POLICIES:
        raise ValueError(f"policy must be one of {rules.POLICIES}, not {policy!r}")
    if policy == "all":
        return F.lit(True)
    kosmos, status = F.col("kosmos"), F.col("deal_status")
    ticket, revenue = F.col("mortgage_ticket_type"), F.col("revenue_type")
    first_common = (kosmos == 0) & (status == rules.CLOSED_STATUS_SYSTEM0) & (
        F.col("deal_sub_type") != rules.GENERAL_SUBTYPE
    )
    if policy == "strict":
        first = first_common & ticket.isin(*rules.TICKET_TYPES) & revenue.isin(*rules.COMMISSION_TYPES)
    else:
        first = first_common & ~ticket.ilike(rules.GENERAL_TICKET) & revenue.ilike(rules.COMMISSION_PREFIX + "%")
    second = (
        (kosmos == 1)
        & (status == rules.CLOSED_STATUS_SYSTEM1)
        & F.lower(ticket).isin(*rules.DEAL_SIDES)
        & (revenue == rules.DEAL_REVENUE)
    )
    # A NULL inside a branch makes it NULL, which fails the filter as intended.
    return F.coalesce(first, F.lit(False)) | F.coalesce(second, F.lit(False))


def interregional_deals(
    interregional: DataFrame, month: dt.date | None, last: dt.date | None = None, policy: str = "all"
) -> DataFrame:
    """Interregional commissions of the month(s) with group-0 'no' under a policy."""
    rows = interregional_month(interregional, month, last).where(_is_no_group0())
    return rows if policy == "all" else rows.where(interregional_policy(policy))


def feed_shape(rows: DataFrame, date_col: str, nulls: str, swap: bool) -> DataFrame:
    """A feed's rows in the common shape: deal date, city, agent, five flags, scripts flag."""
    tests = class_tests(F.col("object_class"), nulls)
    if swap:
        # A positional union with the two classes listed in opposite order
        # crosses them: new_building lands in commercial and vice versa.
        tests["commercial"], tests["new_building"] = tests["new_building"], tests["commercial"]
    return rows.select(
        F.col(date_col).alias("deal_date"),
        "city_name",
        "rieltor_id",
        *[tests[name].alias(name) for name in FLAGS],
        "scripts_indicator",
    )


def deal_feed(
    deals: DataFrame,
    interregional: DataFrame,
    month: dt.date,
    last: dt.date | None = None,
    policy: str = "all",
    nulls: str = "null",
    legacy_swap: bool = False,
    with_month: bool = False,
) -> DataFrame:
    """Local and interregional deals of the month(s) in one shape.

    deal_date is the deal or closing date; city_name is the deal's city. The
    feeds are combined by column name, so no flag is crossed, unless
    `legacy_swap` asks for the crossed new_building/commercial flags of a
    positional union. `with_month` adds date_slice, the deal's month.
    """
    local = feed_shape(local_deals(deals, month, last), "date_deal_findep", nulls, False)
    remote = feed_shape(
        interregional_deals(interregional, month, last, policy), "date_close_month", nulls, legacy_swap
    )
    feed = local.unionByName(remote)
    if with_month:
        feed = feed.withColumn("date_slice", month_of(F.col("deal_date")))
    return feed


def classified_deals(
    deals: DataFrame,
    interregional: DataFrame,
    month: dt.date,
    last: dt.date | None = None,
    policy: str = "all",
    legacy_swap: bool = False,
    with_month: bool = False,
) -> DataFrame:
    """Deal-feed rows in one of the five reported classes; no flag is NULL."""
    feed = deal_feed(deals, interregional, month, last, policy, "false", legacy_swap, with_month)
    return feed.where(any_flag())
