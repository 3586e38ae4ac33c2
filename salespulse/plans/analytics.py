"""Analyses built on the monthly slice: cross-city work, rankings, mixes and roll-ups.

Deal volumes are reduced per agent before any join with the roster, so a
hot agent or the shared office account never reaches a join or a window as
a mass of rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from salespulse.operators.feeds import classified_deals
from salespulse.operators.roster import sales_roster
from salespulse.plans.monthly import agent_activity, city_deals_pivot, city_roster_pivot, deposits_month
from salespulse.rules import FLAGS


def _norm_city(col: str) -> F.Column:
    return F.lower(F.trim(F.col(col)))


def monthly_cross_city_deals(
    employees: DataFrame, deals: DataFrame, interregional: DataFrame, first: dt.date, last: dt.date | None = None
) -> DataFrame:
    """Agents whose classified deals of a month were made outside their roster city, per month and city pair.

    Cities compare after trimming and lower-casing. Deals are counted per
    (month, agent, deal city) before meeting the roster's (month, agent, city) rows.
    """
    per_city = (
        classified_deals(deals, interregional, first, last, policy="all", with_month=True)
        .where(F.col("rieltor_id").isNotNull())
        .select("date_slice", "rieltor_id", _norm_city("city_name").alias("deal_city"))
        .where(F.col("deal_city").isNotNull())
        .groupBy("date_slice", "rieltor_id", "deal_city")
        .agg(F.count("*").alias("deals"))
    )
    homes = (
        sales_roster(employees, first, last)
        .select("date_slice", "rieltor_id", _norm_city("city_name").alias("agent_city"))
        .where(F.col("agent_city").isNotNull())
        .distinct()
    )
    return homes.join(per_city, ["date_slice", "rieltor_id"]).where(F.col("agent_city") != F.col("deal_city"))


def cross_city_deals(employees: DataFrame, deals: DataFrame, interregional: DataFrame, month: dt.date) -> DataFrame:
    """Agents whose classified deals were made outside their roster city, per city pair."""
    return monthly_cross_city_deals(employees, deals, interregional, month).select("rieltor_id", "agent_city", "deal_city", "deals")


def agent_deal_counts(deals: DataFrame, interregional: DataFrame, month: dt.date) -> DataFrame:
    """Classified deal rows (all commissions) per agent of the month."""
    return (
        classified_deals(deals, interregional, month, policy="all")
        .where(F.col("rieltor_id").isNotNull())
        .groupBy("rieltor_id")
        .agg(F.count("*").alias("deals"))
    )


def top_agents_by_deals(
    employees: DataFrame, deals: DataFrame, interregional: DataFrame, month: dt.date, k: int = 10
) -> DataFrame:
    """Top `k` eligible agents per roster city by classified deals.

    Ties go to the lower agent id. Deal counts meet the roster rows first,
    so the (city, agent) grouping reuses the join's agent partitioning. The
    rank filter lets Spark keep only the top `k` per city inside each task
    before the city shuffle, so a large city does not move all its agents
    to one task.
    """
    candidates = (
        sales_roster(employees, month)
        .select("city_name", "rieltor_id", "rieltor_name")
        .join(agent_deal_counts(deals, interregional, month), "rieltor_id", "inner")
        .groupBy("city_name", "rieltor_id")
        .agg(F.min("rieltor_name").alias("rieltor_name"), F.max("deals").alias("deals"))
    )
    by_city = Window.partitionBy("city_name").orderBy(F.col("deals").desc(), F.col("rieltor_id").asc())
    return (
        candidates.withColumn("rank", F.row_number().over(by_city))
        .where(F.col("rank") <= k)
        .select("city_name", F.col("rank").cast("int").alias("rank"), "rieltor_id", "rieltor_name", "deals")
    )


def deposit_without_deal(
    employees: DataFrame, deals: DataFrame, interregional: DataFrame, raw_deposits: DataFrame, month: dt.date
) -> DataFrame:
    """Eligible agents with a deposit but no classified deal in the month, per roster city."""
    deposits = (
        deposits_month(raw_deposits, month)
        .where(F.col("rieltor_id").isNotNull())
        .groupBy("rieltor_id")
        .agg(F.count("*").alias("deposits"))
    )
    dealers = agent_deal_counts(deals, interregional, month).select("rieltor_id")
    return (
        sales_roster(employees, month)
        .select("rieltor_id", "city_name")
        .distinct()
        .join(deposits, "rieltor_id", "inner")
        .join(dealers, "rieltor_id", "left_anti")
        .select("rieltor_id", "city_name", "deposits")
    )


def city_activation_rate(employees: DataFrame, deals: DataFrame, interregional: DataFrame, month: dt.date) -> DataFrame:
    """Dealing agents against active headcount per city, from the two city reports."""
    roster = city_roster_pivot(employees, month).select("city_name", F.col("sum").alias("roster_agents"))
    dealing = city_deals_pivot(employees, deals, interregional, month).select(
        F.col("city_name").alias("deal_city"), F.col("sum").alias("dealing_agents")
    )
    joined = roster.join(dealing, roster["city_name"].eqNullSafe(dealing["deal_city"]), "full_outer")
    roster_agents = F.coalesce("roster_agents", F.lit(0)).cast("bigint")
    dealing_agents = F.coalesce("dealing_agents", F.lit(0)).cast("bigint")
    return joined.select(
        F.when(F.col("roster_agents").isNotNull(), F.col("city_name")).otherwise(F.col("deal_city")).alias("city_name"),
        roster_agents.alias("roster_agents"),
        dealing_agents.alias("dealing_agents"),
        F.when(roster_agents != 0, dealing_agents.cast("double") / roster_agents.cast("double")).alias("rate"),
    )


def city_class_mix(employees: DataFrame, deals: DataFrame, interregional: DataFrame, month: dt.date) -> DataFrame:
    """Distinct dealing agents per agent city, overall and per property class."""
    per_agent = (
        agent_activity(employees, deals, interregional, month)
        .groupBy("city_name", "rieltor_id")
        .agg(*[F.bool_or(f).alias(f) for f in FLAGS])
    )
    return per_agent.groupBy("city_name").agg(
        F.count("*").alias("agents"), *[F.count_if(f).alias(f"{f}_agents") for f in FLAGS]
    )


def team_activity_rollup(employees: DataFrame, deals: DataFrame, interregional: DataFrame, month: dt.date) -> DataFrame:
    """Eligible and dealing agents per management unit at every hierarchy level.

    Each roster row is expanded into the units it belongs to (at most four:
    team, sales head, directorate, all); a NULL id removes the row from that
    level and the levels below. Agents are counted once per unit.
    """
    roster = sales_roster(employees, month).select("rieltor_id", "hrm_id", "hsd_id", "msd_id")
    dealing = agent_deal_counts(deals, interregional, month).select("rieltor_id", F.lit(True).alias("dealing"))
    rows = roster.join(dealing, "rieltor_id", "left").withColumn("dealing", F.coalesce("dealing", F.lit(False)))
    null_int = F.lit(None).cast("int")
    hrm_ok = F.col("hrm_id").isNotNull()
    hsd_ok = hrm_ok & F.col("hsd_id").isNotNull()
    msd_ok = hsd_ok & F.col("msd_id").isNotNull()

    def unit(level: str, hrm, hsd, msd) -> F.Column:
        return F.struct(F.lit(level).alias("level"), hrm.alias("hrm_id"), hsd.alias("hsd_id"), msd.alias("msd_id"))

    hrm, hsd, msd = F.col("hrm_id"), F.col("hsd_id"), F.col("msd_id")
    units = F.array_compact(
        F.array(
            unit("all", null_int, null_int, null_int),
            F.when(hrm_ok, unit("hrm", hrm, null_int, null_int)),
            F.when(hsd_ok, unit("hsd", hrm, hsd, null_int)),
            F.when(msd_ok, unit("msd", hrm, hsd, msd)),
        )
    )
    exploded = rows.select("rieltor_id", "dealing", F.explode(units).alias("u")).select("u.*", "rieltor_id", "dealing")
    per_agent = exploded.groupBy("level", "hrm_id", "hsd_id", "msd_id", "rieltor_id").agg(F.bool_or("dealing").alias("dealing"))
    return per_agent.groupBy("level", "hrm_id", "hsd_id", "msd_id").agg(
        F.count("*").alias("roster_agents"), F.count_if("dealing").alias("dealing_agents")
    )


def approx_city_dealing_agents(
    employees: DataFrame, deals: DataFrame, interregional: DataFrame, first: dt.date, last: dt.date, lg_k: int = 14
) -> DataFrame:
    """Estimated distinct dealing agents per (month, agent city), from HLL sketches.

    The sketch keeps exact coupon lists for small groups and a fixed-size
    register array for large ones, so its memory per group is bounded and
    sketches of months or cities can be merged later.
    """
    activity = agent_activity(employees, deals, interregional, first, last)
    return activity.groupBy(F.col("date_slice").alias("month"), "city_name").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("rieltor_id", lg_k)).cast("double").alias("agents_estimate")
    )


def approx_tenure_quantiles(
    employees: DataFrame, deals: DataFrame, interregional: DataFrame, month: dt.date, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median and 90th percentile of dealing agents' computed tenure per city."""
    values = (
        agent_activity(employees, deals, interregional, month)
        .where(F.col("old_experience_ten_days").isNotNull())
        .select("city_name", "rieltor_id", "old_experience_ten_days")
        .distinct()
    )
    tenure = F.col("old_experience_ten_days")
    return values.groupBy("city_name").agg(
        F.count("*").alias("n"),
        F.percentile_approx(tenure, 0.5, accuracy).cast("int").alias("p50"),
        F.percentile_approx(tenure, 0.9, accuracy).cast("int").alias("p90"),
    )
