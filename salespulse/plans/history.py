"""Reports over a range of months, each computed in one pass.

The month is a grouping or join key, never a driver-side loop: a 24-month
history is one scan of each table and the same shuffles as a single month.
Only the month calendar (a few hundred rows at most) is built on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from salespulse.functions.periods import add_months, in_months, month_of, months_between, ts_ntz
from salespulse.operators.feeds import interregional_month, interregional_policy, local_deals
from salespulse.operators.roster import active_roster, sales_roster
from salespulse.plans.monthly import agent_activity, city_deals_pivot_rows, city_roster_pivot_rows
from salespulse.rules import FLAGS as FLAG_NAMES
from salespulse.rules import GROUP0_NO
from salespulse.sources.conform import conform_deposits


def month_calendar(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """One row per month from first to last: column `month` (date), generated in the JVM."""
    months = F.sequence(F.lit(first), F.lit(months_between(first, last)[-1]), F.expr("INTERVAL 1 MONTH"))
    return spark.range(1).select(F.explode(months).alias("month"))


def agent_activity_history(
    employees: DataFrame, deals: DataFrame, interregional: DataFrame, first: dt.date, last: dt.date
) -> DataFrame:
    """The flagship slice for every month of the range, as one table."""
    return agent_activity(employees, deals, interregional, first, last)


def monthly_deal_counts(spark: SparkSession, deals: DataFrame, interregional: DataFrame,
                        first: dt.date, last: dt.date) -> DataFrame:
    """Qualifying local deals and strict interregional commissions per month, empty months included."""
    local = local_deals(deals, first, last).select(
        month_of(F.col("date_deal_findep")).alias("month"), F.lit(True).alias("is_local")
    )
    remote = (
        interregional_month(interregional, first, last)
        .where((F.lower("employee_group_0") == GROUP0_NO) & interregional_policy("strict"))
        .select(month_of(F.col("date_close_month")).alias("month"), F.lit(False).alias("is_local"))
    )
    counts = local.unionByName(remote).groupBy("month").agg(
        F.count_if("is_local").alias("local_rows"), F.count_if(~F.col("is_local")).alias("interregional_rows")
    )
    return (
        month_calendar(spark, first, last)
        .join(counts, "month", "left")
        .select(
            "month",
            F.coalesce("local_rows", F.lit(0)).cast("bigint").alias("local_rows"),
            F.coalesce("interregional_rows", F.lit(0)).cast("bigint").alias("interregional_rows"),
        )
        .withColumn("count", F.col("local_rows") + F.col("interregional_rows"))
    )


def interregional_policy_diff(spark: SparkSession, interregional: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Rows admitted by the strict, pattern and all policies per month, in one scan."""
    rows = interregional_month(interregional, first, last).where(F.lower("employee_group_0") == GROUP0_NO)
    counts = rows.groupBy(month_of(F.col("date_close_month")).alias("month")).agg(
        F.count_if(interregional_policy("strict")).alias("strict_rows"),
        F.count_if(interregional_policy("pattern")).alias("pattern_rows"),
        F.count("*").alias("all_rows"),
    )
    return month_calendar(spark, first, last).join(counts, "month", "left").select(
        "month", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("strict_rows", "pattern_rows", "all_rows")]
    )


CITY_TREND_COLUMNS = ["month", "city_name", "experience_0_3", "experience_3_6", "experience_6_plus", "sum"]


def city_deals_trend(employees, deals, interregional, first: dt.date, last: dt.date, measure: str = "hr") -> DataFrame:
    """The city deals report for every month of the range."""
    return city_deals_pivot_rows(employees, deals, interregional, first, last, measure).select(*CITY_TREND_COLUMNS)


def roster_headcount_trend(employees, first: dt.date, last: dt.date, measure: str = "hr") -> DataFrame:
    """The city headcount report for every month of the range."""
    return city_roster_pivot_rows(employees, first, last, measure).select(*CITY_TREND_COLUMNS)


def _dealing_agents(employees, deals, interregional, first, last) -> DataFrame:
    return agent_activity(employees, deals, interregional, first, last).select(
        F.col("date_slice").alias("month"), "rieltor_id"
    ).distinct()


def dealing_agent_churn(spark: SparkSession, employees, deals, interregional, first: dt.date, last: dt.date) -> DataFrame:
    """Dealing agents per month, split into retained and new, and those lost since last month.

    Each (month, agent) is marked in its own month and, shifted, in the next
    month, both from one pass over the agents; one aggregation per (month,
    agent) then tells whether the agent dealt now, before, or both. The
    month before `first` is computed too.
    """
    agents = _dealing_agents(employees, deals, interregional, add_months(first, -1), last)
    both_months = F.array(
        F.struct(F.col("month").alias("month"), F.lit(True).alias("now"), F.lit(False).alias("before")),
        F.struct(F.add_months("month", 1).alias("month"), F.lit(False).alias("now"), F.lit(True).alias("before")),
    )
    marks = agents.select("rieltor_id", F.explode(both_months).alias("m")).select("m.*", "rieltor_id")
    per_agent = marks.groupBy("month", "rieltor_id").agg(F.bool_or("now").alias("now"), F.bool_or("before").alias("before"))
    counts = per_agent.groupBy("month").agg(
        F.count_if("now").alias("agents"),
        F.count_if(F.col("now") & F.col("before")).alias("retained"),
        F.count_if(F.col("now") & ~F.col("before")).alias("new_agents"),
        F.count_if(~F.col("now") & F.col("before")).alias("lost"),
    )
    return month_calendar(spark, first, last).join(counts, "month", "left").select(
        "month", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("agents", "retained", "new_agents", "lost")]
    )


def agent_activity_streaks(employees, deals, interregional, first: dt.date, last: dt.date) -> DataFrame:
    """Dealing months, first and last month, longest and current run per agent.

    Runs are found with the gaps-and-islands rule: month index minus row
    number is constant along a run of consecutive months. A window holds one
    agent's dealing months, at most the months of the range.
    """
    agents = _dealing_agents(employees, deals, interregional, first, last)
    index = F.year("month") * 12 + F.month("month")
    by_agent = Window.partitionBy("rieltor_id").orderBy("month")
    runs = (
        agents.withColumn("idx", index)
        .withColumn("island", F.col("idx") - F.row_number().over(by_agent))
        .groupBy("rieltor_id", "island")
        .agg(F.count("*").alias("length"), F.max("month").alias("run_end"), F.min("month").alias("run_start"))
    )
    last_month = F.lit(months_between(first, last)[-1])
    return runs.groupBy("rieltor_id").agg(
        F.sum("length").cast("int").alias("active_months"),
        F.min("run_start").alias("first_month"),
        F.max("run_end").alias("last_month"),
        F.max("length").cast("int").alias("longest_streak"),
        F.coalesce(F.max(F.when(F.col("run_end") == last_month, F.col("length"))), F.lit(0)).cast("int").alias("current_streak"),
    )


def late_deal_arrivals(deals: DataFrame, interregional: DataFrame) -> DataFrame:
    """Rows loaded after their month's grace period, per feed and deal month.

    A row is late when loaded at or after 00:00 on the 4th day of the month
    after its deal month.
    """
    def feed(df, name, date_col):
        month = month_of(F.col(date_col))
        grace_end = F.date_add(F.add_months(month, 1), 3).cast("timestamp_ntz")
        return df.where(F.col(date_col).isNotNull() & (F.col("loaded_at") >= grace_end)).select(
            F.lit(name).alias("feed"), month.alias("deal_month"), "rieltor_id", "loaded_at"
        )

    late = feed(deals, "local", "date_deal_findep").unionByName(feed(interregional, "interregional", "date_close_month"))
    return late.groupBy("feed", "deal_month").agg(
        F.count("*").alias("late_rows"),
        F.count_distinct("rieltor_id").alias("late_agents"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def months_to_refresh(deals: DataFrame, interregional: DataFrame, watermark: dt.datetime) -> DataFrame:
    """Months holding the deal date of a row loaded after `watermark`, per feed."""
    mark = ts_ntz(watermark)

    def feed(df, is_local, date_col):
        return df.where((F.col("loaded_at") > mark) & F.col(date_col).isNotNull()).select(
            month_of(F.col(date_col)).alias("month"), F.lit(is_local).alias("is_local")
        )

    arrivals = feed(deals, True, "date_deal_findep").unionByName(feed(interregional, False, "date_close_month"))
    return arrivals.groupBy("month").agg(
        F.count_if("is_local").alias("local_rows"), F.count_if(~F.col("is_local")).alias("interregional_rows")
    )


def deposit_deal_conversion(
    employees: DataFrame, deals: DataFrame, interregional: DataFrame, raw_deposits: DataFrame,
    first: dt.date, last: dt.date,
) -> DataFrame:
    """Per month and roster city: eligible agents who took a deposit, and how many of them dealt.

    A deposit of month M counts for the eligible agents of M (sales roster,
    their roster city). `dealt_same_month` counts those who are dealing
    agents of M, `dealt_next_month` those who are dealing agents of M + 1,
    and `converted` those who are either. The month after `last` is
    computed too, so the last month's next-month figure is complete when
    its data is.
    """
    deposits = (
        conform_deposits(raw_deposits)
        .where(in_months(F.col("date_deposit"), first, last) & F.col("rieltor_id").isNotNull())
        .select(month_of(F.col("date_deposit")).alias("month"), "rieltor_id")
        .distinct()
    )
    depositors = (
        sales_roster(employees, first, last)
        .select(F.col("date_slice").alias("month"), "city_name", "rieltor_id")
        .distinct()
        .join(deposits, ["month", "rieltor_id"], "left_semi")
    )
    dealing = _dealing_agents(employees, deals, interregional, first, add_months(last, 1))
    same = dealing.withColumn("same", F.lit(True))
    following = dealing.select(F.add_months("month", -1).alias("month"), "rieltor_id", F.lit(True).alias("next"))
    tagged = (
        depositors.join(same, ["month", "rieltor_id"], "left")
        .join(following, ["month", "rieltor_id"], "left")
        .select("month", "city_name", "rieltor_id",
                F.coalesce("same", F.lit(False)).alias("same"), F.coalesce("next", F.lit(False)).alias("next"))
    )
    return tagged.groupBy("month", "city_name").agg(
        F.count("*").alias("depositing_agents"),
        F.count_if("same").alias("dealt_same_month"),
        F.count_if("next").alias("dealt_next_month"),
        F.count_if(F.col("same") | F.col("next")).alias("converted"),
    )


def arrived_by_close(df: DataFrame, date_col: str) -> DataFrame:
    """Rows loaded before their month's close (00:00 on the 4th day of the next month)."""
    close = F.date_add(F.add_months(month_of(F.col(date_col)), 1), 3).cast("timestamp_ntz")
    return df.where(F.col("loaded_at") < close)


def late_arrival_impact(
    employees: DataFrame, deals: DataFrame, interregional: DataFrame, first: dt.date, last: dt.date
) -> DataFrame:
    """Per month: how the agent activity seen at the close differs from the activity known now.

    The close sees only rows loaded before the end of the three-day grace
    period. Late rows can add dealing agents (`agents_added`) or add
    classes to agents already dealing (`agents_with_new_classes`); flags
    only ever turn from false to true.
    """
    def per_agent(d, i):
        rows = agent_activity(employees, d, i, first, last)
        return rows.groupBy("date_slice", "rieltor_id").agg(*[F.bool_or(f).alias(f) for f in FLAG_NAMES])

    at_close = per_agent(arrived_by_close(deals, "date_deal_findep"), arrived_by_close(interregional, "date_close_month"))
    now = per_agent(deals, interregional)
    paired = now.alias("n").join(at_close.alias("c"), ["date_slice", "rieltor_id"], "left")
    changed = F.lit(False)
    for f in FLAG_NAMES:
        changed = changed | (F.col(f"n.{f}") != F.col(f"c.{f}"))
    marks = paired.select(
        F.col("date_slice").alias("month"),
        F.col("c.country_house").isNotNull().alias("at_close"),
        F.coalesce(changed, F.lit(False)).alias("changed"),
    )
    counts = marks.groupBy("month").agg(
        F.count_if("at_close").alias("agents_at_close"),
        F.count("*").alias("agents_now"),
        F.count_if(~F.col("at_close")).alias("agents_added"),
        F.count_if(F.col("at_close") & F.col("changed")).alias("agents_with_new_classes"),
    )
    return month_calendar(deals.sparkSession, first, last).join(counts, "month", "left").select(
        "month", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                   for c in ("agents_at_close", "agents_now", "agents_added", "agents_with_new_classes")]
    )


def agent_class_switches(
    employees: DataFrame, deals: DataFrame, interregional: DataFrame, first: dt.date, last: dt.date
) -> DataFrame:
    """Per month and agent city: how the property classes of continuing dealing agents changed.

    An agent continues in month M when it deals in M and in M - 1 (the month
    before `first` is computed too). Its class set in a month is the OR of
    its flags. `switched` counts continuing agents whose set changed,
    `widened` those whose set grew strictly, `narrowed` those whose set
    shrank strictly; a set can also change both ways. The agent's city is
    that of its roster rows in M (an agent on rows of two cities counts in
    both; NULL is a city of its own). Each agent-month's set is emitted as the current set of M and,
    shifted, as the previous set of M + 1, from one pass; one aggregate per
    (month, agent) then pairs them, with no self-join.
    """
    activity = agent_activity(employees, deals, interregional, add_months(first, -1), last)
    sets = activity.groupBy(F.col("date_slice").alias("month"), "rieltor_id").agg(
        F.struct(*[F.bool_or(f).alias(f) for f in FLAG_NAMES]).alias("classes"),
        F.collect_set(F.struct("city_name")).alias("cities"),
    )
    no_classes = F.lit(None).cast(sets.schema["classes"].dataType)
    no_cities = F.lit(None).cast(sets.schema["cities"].dataType)
    both = F.array(
        F.struct(F.col("month").alias("month"), F.col("classes").alias("now"), no_classes.alias("before"),
                 F.col("cities").alias("cities")),
        F.struct(F.add_months("month", 1).alias("month"), no_classes.alias("now"), F.col("classes").alias("before"),
                 no_cities.alias("cities")),
    )
    marks = sets.select("rieltor_id", F.explode(both).alias("m")).select("m.*", "rieltor_id")
    pairs = (
        marks.groupBy("month", "rieltor_id")
        .agg(F.max("now").alias("now"), F.max("before").alias("before"), F.max("cities").alias("cities"))
        .where(F.col("now").isNotNull() & F.col("before").isNotNull() & (F.col("month") >= F.lit(first)))
    )
    gained = F.lit(False)
    lost = F.lit(False)
    for f in FLAG_NAMES:
        gained = gained | (F.col(f"now.{f}") & ~F.col(f"before.{f}"))
        lost = lost | (~F.col(f"now.{f}") & F.col(f"before.{f}"))
    tagged = pairs.select("month", F.explode("cities").alias("c"), gained.alias("gained"), lost.alias("lost")).select(
        "month", F.col("c.city_name").alias("city_name"), "gained", "lost"
    )
    return tagged.groupBy("month", "city_name").agg(
        F.count("*").alias("continuing_agents"),
        F.count_if(F.col("gained") | F.col("lost")).alias("switched"),
        F.count_if(F.col("gained") & ~F.col("lost")).alias("widened"),
        F.count_if(F.col("lost") & ~F.col("gained")).alias("narrowed"),
    )


def city_tenure_trend(
    employees: DataFrame, deals: DataFrame, interregional: DataFrame, first: dt.date, last: dt.date,
    accuracy: int = 10_000,
) -> DataFrame:
    """Per month and city: median computed tenure of dealing agents and of the active roster.

    Shows whether newcomers or long-serving agents carry a city's deals.
    Both sides use the computed calendar tenure. Dealing agents come from
    the eligible sales roster (work status ignored) and the headcount from
    the active roster, so a city can show more dealing agents than roster
    agents. Each side takes one value per (agent, tenure) with a known tenure; the
    medians are approximate (rank error at most 1/`accuracy` of the group)
    with a bounded summary per group, so a city holding a large share of
    agents needs no more memory than a small one. Counts are exact.
    """
    dealing = (
        agent_activity(employees, deals, interregional, first, last)
        .where(F.col("old_experience_ten_days").isNotNull())
        .select(F.col("date_slice").alias("month"), "city_name", "rieltor_id",
                F.col("old_experience_ten_days").alias("tenure"))
        .distinct()
        .groupBy("month", "city_name")
        .agg(F.count("*").alias("dealing_agents"),
             F.percentile_approx("tenure", 0.5, accuracy).cast("int").alias("dealing_median_tenure"))
    )
    roster = (
        active_roster(employees, first, last)
        .where(F.col("old_experience_month").isNotNull())
        .select(F.to_date("date_slice").alias("month"), "city_name", "rieltor_id",
                F.col("old_experience_month").alias("tenure"))
        .distinct()
        .groupBy("month", "city_name")
        .agg(F.count("*").alias("roster_agents"),
             F.percentile_approx("tenure", 0.5, accuracy).cast("int").alias("roster_median_tenure"))
        .withColumnRenamed("month", "r_month")
        .withColumnRenamed("city_name", "r_city")
    )
    joined = dealing.join(
        roster, (dealing["month"] == roster["r_month"]) & dealing["city_name"].eqNullSafe(roster["r_city"]), "full_outer"
    )
    on_left = F.col("dealing_agents").isNotNull()
    return joined.select(
        F.when(on_left, F.col("month")).otherwise(F.col("r_month")).alias("month"),
        F.when(on_left, F.col("city_name")).otherwise(F.col("r_city")).alias("city_name"),
        F.coalesce("dealing_agents", F.lit(0)).cast("bigint").alias("dealing_agents"),
        "dealing_median_tenure",
        F.coalesce("roster_agents", F.lit(0)).cast("bigint").alias("roster_agents"),
        "roster_median_tenure",
    )


def first_deal_lag(
    employees: DataFrame, deals: DataFrame, interregional: DataFrame, first: dt.date, last: dt.date,
    accuracy: int = 10_000,
) -> DataFrame:
    """Per hire month and city: agents hired, how many dealt, and months from hire to the first deal.

    Follows onboarding. Agents are the eligible sales roster of the range
    with a hire date in the range; each takes the city and hire date of its
    latest snapshot row (ties go to the greatest city, then hire date). The
    first deal is the agent's earliest dealing month in the range; the lag
    is the difference in calendar months (0 for a deal in the hire month).
    Both sides are reduced to one row per agent with partial aggregates
    before they meet, so an agent with a large share of rows costs no more
    than any other; the median is approximate (rank error at most
    1/`accuracy` of the group), counts and the mean are exact.
    """
    latest = (
        sales_roster(employees, first, last)
        .where(F.col("date_employment").isNotNull())
        .groupBy("rieltor_id")
        .agg(F.max(F.struct("date_slice", "city_name", "date_employment")).alias("r"))
        .select("rieltor_id", F.col("r.city_name").alias("city_name"),
                F.trunc("r.date_employment", "MM").alias("hire_month"))
        .where(F.col("hire_month").between(F.lit(first), F.lit(last)))
    )
    firsts = _dealing_agents(employees, deals, interregional, first, last).groupBy("rieltor_id").agg(
        F.min("month").alias("first_deal_month")
    )
    lag = F.months_between("first_deal_month", "hire_month").cast("int")
    return (
        latest.join(firsts, "rieltor_id", "left")
        .withColumn("lag", lag)
        .groupBy("hire_month", "city_name")
        .agg(
            F.count("*").alias("hired_agents"),
            F.count("first_deal_month").alias("agents_with_deal"),
            F.percentile_approx("lag", 0.5, accuracy).alias("median_months_to_first_deal"),
            F.avg("lag").alias("avg_months_to_first_deal"),
        )
    )
