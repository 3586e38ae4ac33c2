"""Reports on the roster over time: team membership, retention and newcomers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salespulse.operators.roster import sales_roster
from salespulse.plans.deal_facts import latest_deals
from salespulse.plans.monthly import agent_activity
from salespulse.schemas import BUCKET_CELLS

ASSIGNMENT = ["city_name", "hrm_id", "hsd_id", "msd_id"]
TEAM = ASSIGNMENT[1:]
BUCKETS = [cell.removeprefix("experience_") for cell in BUCKET_CELLS]


def agent_assignment_history(employees: DataFrame) -> DataFrame:
    """When each employee belonged to which city and team, from all monthly snapshots.

    One row per unbroken stretch of the employee's own snapshots that hold the
    assignment on a priority position. Months in which the employee has no
    such position do not break a stretch. Assignments held at once overlap.
    """
    held = employees.where("employee_status_priority").select("employee_id", "period", *ASSIGNMENT).distinct()
    by_employee = Window.partitionBy("employee_id").orderBy("period")
    by_assignment = Window.partitionBy("employee_id", *ASSIGNMENT).orderBy("period")
    stretches = (
        held.withColumn("nth", F.dense_rank().over(by_employee))
        .withColumn("stretch", F.col("nth") - F.row_number().over(by_assignment))
        .groupBy("employee_id", *ASSIGNMENT, "stretch")
        .agg(F.min("period").alias("valid_from"), F.max("period").alias("valid_to"), F.count("*").cast("int").alias("months"))
    )
    latest = employees.agg(F.max("period")).scalar()
    return stretches.drop("stretch").withColumn("is_current", F.col("valid_to") == latest)


def team_deal_credit(
    employees: DataFrame, deals: DataFrame, interregional: DataFrame, first: dt.date, last: dt.date
) -> DataFrame:
    """Counted deals per month and team, credited to the team the agent belonged to then.

    A deal closed after its agent left goes to the agent's last team, one
    before the agent came to the first. Deals are counted per agent and month
    before they meet the assignments. Deals without any assignment stay under
    a team of NULLs, so a month adds up to all its deals.
    """
    month, began, ended = F.col("month"), F.col("valid_from"), F.col("valid_to")
    counted = (
        latest_deals(deals, interregional)
        .where(F.col("counted") & month.between(F.lit(first), F.lit(last)))
        .groupBy("month", "rieltor_id").agg(F.count("*").alias("deals"))
    )
    # 0: held in the month, 1: ended before it, 2: begins after it; the nearest in time first.
    kind = F.when(month < began, 2).when(month > ended, 1).otherwise(0)
    distance = F.greatest(F.datediff(began, month), F.datediff(month, ended), F.lit(0))
    team = [x for c in TEAM for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    best = F.min(F.when(F.col("employee_id").isNotNull(), F.struct(
        kind.alias("kind"), distance.alias("distance"), (-F.unix_date(began)).alias("age"), *team)))
    credited = (
        counted.join(agent_assignment_history(employees), F.col("rieltor_id") == F.col("employee_id"), "left")
        .groupBy("month", "rieltor_id", "deals").agg(best.alias("credit"))
    )
    part = lambda test: F.sum(F.when(test, F.col("deals")).otherwise(0)).cast("bigint")
    return credited.groupBy("month", *[F.col(f"credit.{c}").alias(c) for c in TEAM]).agg(
        F.sum("deals").alias("deals"),
        part(F.col("credit.kind") == 1).alias("former_deals"),
        part(F.col("credit.kind") == 2).alias("early_deals"),
        part(F.col("credit").isNull()).alias("unknown_deals"),
        F.count("rieltor_id").alias("agents"),
    )


def hire_cohort_retention(
    employees: DataFrame, deals: DataFrame, interregional: DataFrame, first: dt.date, last: dt.date
) -> DataFrame:
    """Per hire month and months since: agents hired, still on the sales roster, and dealing.

    Each agent is reduced to one row with its months before the two sides
    meet, and counted in every month from its hire to the end of the range.
    """
    hired = (
        sales_roster(employees, first, last)
        .groupBy("rieltor_id")
        .agg(F.trunc(F.min("date_employment"), "MM").alias("hire_month"), F.collect_set("date_slice").alias("present"))
        .where(F.col("hire_month").between(F.lit(first), F.lit(last)))
    )
    dealing = agent_activity(employees, deals, interregional, first, last).groupBy("rieltor_id").agg(
        F.collect_set("date_slice").alias("dealt")
    )
    months = F.sequence("hire_month", F.lit(last), F.expr("INTERVAL 1 MONTH"))
    agent_months = hired.join(dealing, "rieltor_id", "left").select(
        "hire_month", "present", "dealt", F.posexplode(months).alias("months_since", "month")
    )
    return (
        agent_months.groupBy("hire_month", "months_since")
        .agg(
            F.count("*").alias("cohort_agents"),
            F.count_if(F.array_contains("present", F.col("month"))).alias("on_roster"),
            F.count_if(F.array_contains("dealt", F.col("month"))).alias("dealing"),
        )
        .withColumn("retention", F.col("on_roster") / F.col("cohort_agents"))
    )


def team_tenure_mix(
    employees: DataFrame, deals: DataFrame, interregional: DataFrame, first: dt.date, last: dt.date, measure: str = "hr"
) -> DataFrame:
    """Per month and team: roster and dealing agents by tenure bucket, and newcomers' first deals.

    `measure` picks HR's tenure figure ('hr') or the calendar tenure
    ('computed'). A first deal is one in the agent's first dealing month of
    the range, in any team. An agent on rows of two teams or buckets counts
    in each.
    """
    bucket = {"hr": "experience", "computed": "old_experience"}[measure]
    columns = [F.col("date_slice").alias("month"), "hsd_id", "msd_id", "rieltor_id", F.col(bucket).alias("bucket")]
    roster = sales_roster(employees, first, last).select(*columns, F.lit(False).alias("deals"))
    active = agent_activity(employees, deals, interregional, first, last).select(*columns, F.lit(True).alias("deals"))
    sides = {"roster": F.lit(True), "dealing": F.col("deals")}
    cells = {f"{side}_{b}": test & (F.col("bucket") == b) for side, test in sides.items() for b in BUCKETS}
    agents = (
        roster.unionByName(active)
        .groupBy("rieltor_id", "month", "hsd_id", "msd_id")
        .agg(F.bool_or("deals").alias("dealing_agents"),
             *[F.coalesce(F.bool_or(test), F.lit(False)).alias(name) for name, test in cells.items()])
        .withColumn("first_month", F.min(F.when(F.col("dealing_agents"), F.col("month"))).over(Window.partitionBy("rieltor_id")))
    )
    newcomer = f"dealing_{BUCKETS[0]}"
    return (
        agents.groupBy("month", "hsd_id", "msd_id")
        .agg(
            F.count("*").alias("roster_agents"),
            *[F.count_if(f"roster_{b}").alias(f"roster_{b}") for b in BUCKETS],
            F.count_if("dealing_agents").alias("dealing_agents"),
            *[F.count_if(f"dealing_{b}").alias(f"dealing_{b}") for b in BUCKETS],
            F.count_if(F.col(newcomer) & (F.col("month") == F.col("first_month"))).alias("first_deals"),
        )
        .withColumn("newcomer_rate", F.try_divide(F.col(newcomer), F.col(f"roster_{BUCKETS[0]}")))
    )
