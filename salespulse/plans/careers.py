"""Agents' careers: who came back, how long they stay, and how they widen their work."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salespulse.operators.roster import sales_roster
from salespulse.plans.deal_facts import latest_deals

EDITS = 2


def _months(start: Column, end: Column) -> Column:
    """Calendar months from one date to another, days ignored."""
    return ((F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)).cast("int")


def plain_name(name: str) -> Column:
    """A name in lower case, with single spaces inside and none around."""
    return F.lower(F.trim(F.regexp_replace(name, r"(?U)\s+", " ")))


def _pieces(name: Column) -> Column:
    """A name cut into one piece more than it may have edits, so that one piece stays as it was."""
    length = F.length(name)
    cuts = [F.floor(length * i / (EDITS + 1)).cast("int") for i in range(EDITS + 2)]
    return F.array(*[
        F.struct(length.alias("length"), F.lit(i).alias("piece"), F.substring(name, a + 1, b - a).alias("letters"))
        for i, (a, b) in enumerate(zip(cuts, cuts[1:]))])


def _possible_pieces(name: Column) -> Column:
    """Every piece of other names that this one may hold, if they are at most EDITS edits apart.

    `longer` is by how much this name is longer than the other, `moved` how far
    the piece has moved; edits before and behind the piece pay for both.
    """
    found = []
    for longer in range(-EDITS, EDITS + 1):
        length = F.length(name) - longer
        cuts = [F.floor(length * i / (EDITS + 1)).cast("int") for i in range(EDITS + 2)]
        for moved in range(-EDITS, EDITS + 1):
            if abs(moved) + abs(longer - moved) <= EDITS:
                for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    inside = (length >= 0) & (a + moved >= 0) & (b + moved <= F.length(name))
                    found.append(F.when(inside, F.struct(
                        length.alias("length"), F.lit(i).alias("piece"), F.substring(name, a + moved + 1, b - a).alias("letters"))))
    return F.array_distinct(F.array_compact(F.array(*found)))


def rehired_agents(employees: DataFrame, former_employees: DataFrame) -> DataFrame:
    """Former staff who may be today's employees under a new id.

    Someone fits who works in the same city, was hired after the dismissal and
    whose name is at most two edits away. Only names that share an unchanged
    piece in its place are compared, which loses no such pair and spares the
    comparison of everyone in a large city. `candidates` tells namesakes.
    """
    people = employees.select("employee_id", "city_name", F.col("date_employment").alias("hired"), plain_name("employee_name").alias("name"))
    people = people.dropna().distinct().withColumn("key", F.explode(_possible_pieces(F.col("name"))))
    before = former_employees.select(
        "former_id", "city_name", "date_dismissal", _months(F.col("date_employment"), F.col("date_dismissal")).alias("prior_months"),
        plain_name("employee_name").alias("former_name"),
    ).dropna(subset=["city_name", "date_dismissal", "former_name"]).withColumn("key", F.explode(_pieces(F.col("former_name"))))
    pairs = (
        people.join(before, ["city_name", "key"])
        .where(F.col("hired") > F.col("date_dismissal"))
        .withColumn("edits", F.levenshtein("name", "former_name", EDITS))
        .where(F.col("edits") >= 0)
        .groupBy("employee_id", "former_id", "prior_months")
        .agg(F.min("edits").alias("edits"), F.min("hired").alias("rehired_on"))
    )
    return pairs.select("employee_id", "former_id", "edits", "rehired_on", "prior_months",
                        F.count("*").over(Window.partitionBy("former_id")).alias("candidates"))


def agent_survival(employees: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Share of agents still on the roster after each month of tenure, per directorate.

    The product-limit estimate: agents count from the tenure at which the range
    first shows them, so earlier leavers do not distort it, and those on the
    last month's roster are open cases.
    """
    by_month = sales_roster(employees, first, last).groupBy("rieltor_id", "date_slice").agg(
        F.min("date_employment").alias("hired"), F.min("hrm_id").alias("hrm_id"))
    agents = by_month.groupBy("rieltor_id").agg(
        F.min("hired").alias("hired"), F.min("date_slice").alias("began"), F.max("date_slice").alias("ended"),
        F.min_by("hrm_id", "date_slice").alias("hrm_id")).where("hired is not null")
    tenure = lambda month: F.greatest(F.lit(0), _months(F.col("hired"), F.col(month)))
    watched = agents.select("hrm_id", tenure("ended").alias("until"), (F.col("ended") < F.lit(last)).alias("left"),
                            F.explode(F.sequence(tenure("began"), tenure("ended"))).alias("tenure"))
    counts = watched.groupBy("hrm_id", "tenure").agg(
        F.count("*").alias("at_risk"), F.count_if(F.col("left") & (F.col("tenure") == F.col("until"))).alias("leavers"))
    stayed = F.product(1 - F.col("leavers") / F.col("at_risk"))
    return counts.withColumn("survival", stayed.over(Window.partitionBy("hrm_id").orderBy("tenure")))


def class_adoption_paths(deals: DataFrame, interregional: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """The orders in which agents start to deal in property classes, with how many follow each.

    An agent follows every path whose classes it started one after the other,
    whatever it started in between.
    """
    starts = (
        latest_deals(deals, interregional)
        .where(F.col("counted") & F.col("rieltor_id").isNotNull() & F.col("month").between(F.lit(first), F.lit(last)))
        .groupBy("rieltor_id", "property_class").agg(F.min("month").alias("month"))
    )
    path = lambda names, began, latest: F.struct(names.alias("path"), began.alias("began"), latest.alias("latest"))

    def extended(paths: Column, start: Column) -> Column:
        """All paths so far, the new class alone, and every path that it continues."""
        name, month = start["property_class"], start["month"]
        longer = F.transform(F.filter(paths, lambda p: p["latest"] < month),
                             lambda p: path(F.concat(p["path"], F.lit(" > "), name), p["began"], month))
        return F.concat(paths, F.array(path(name, month, month)), longer)

    none = F.array().cast("array<struct<path:string,began:date,latest:date>>")
    agents = starts.groupBy("rieltor_id").agg(F.array_sort(F.collect_list(F.struct("month", "property_class"))).alias("starts"))
    followed = agents.select(F.explode(F.aggregate("starts", none, extended)).alias("followed")).select("followed.*")
    total = starts.agg(F.count_distinct("rieltor_id")).scalar()
    return followed.groupBy("path").agg(F.count("*").alias("agents"), F.avg(_months(F.col("began"), F.col("latest"))).alias("mean_months")).select(
        "path", "agents", (F.col("agents") / total).alias("share"), "mean_months")
