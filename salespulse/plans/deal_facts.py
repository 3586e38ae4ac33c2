"""Every deal once, with its listed city and team, and the regional report built on it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salespulse import rules
from salespulse.functions.classes import class_tests
from salespulse.functions.periods import add_months, month_of
from salespulse.operators.roster import sales_roster

DEAL_FACT_COLUMNS = [
    "feed", "id", "deal_date", "month", "rieltor_id", "property_class", "counted", "source_city",
    "city_name", "country_name", "region_name", "hsd_id", "msd_id", "loaded_at",
]


def _latest_deals(feed: DataFrame, name: str, id_column: str, date_column: str, counts: Column) -> DataFrame:
    """The latest version of each deal of a feed, in the common shape."""
    classes = class_tests(F.col("object_class"))
    property_class = F.coalesce(*[F.when(test, F.lit(flag)) for flag, test in classes.items()])
    version = F.struct(
        F.col(date_column).alias("deal_date"), month_of(F.col(date_column)).alias("month"), "rieltor_id",
        property_class.alias("property_class"),
        F.coalesce(counts & property_class.isNotNull() & F.col(date_column).isNotNull(), F.lit(False)).alias("counted"),
        F.col("city_name").alias("source_city"), "loaded_at",
    )
    latest = feed.groupBy(F.col(id_column).alias("id")).agg(F.max_by(version, "loaded_at").alias("version"))
    return latest.select(F.lit(name).alias("feed"), "id", "version.*")


def latest_deals(deals: DataFrame, interregional: DataFrame) -> DataFrame:
    """Every deal of both feeds in its latest version, and whether it counts for the reports."""
    no_group = F.lower("employee_group_0") == rules.GROUP0_NO
    sides = F.lower("deal_type_sell_buyer").isin(*rules.DEAL_SIDES)
    return _latest_deals(deals, "local", "deal_id", "date_deal_findep", no_group & sides).unionByName(
        _latest_deals(interregional, "interregional", "commission_id", "date_close_month", no_group))


def match_cities(rows: DataFrame, cities: DataFrame) -> DataFrame:
    """Add the listed city of `source_city`, ignoring case and any white space around it.

    Of several listed spellings an exact match wins, then the least name.
    Rows without a listed city keep NULLs.
    """
    def spelling(name: str) -> Column:
        return F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))

    listed = cities.groupBy(spelling("city_name").alias("spelling")).agg(
        F.array_sort(F.collect_list(F.struct("city_name", "country_name", "region_name"))).alias("listed"))
    exact = F.filter("listed", lambda city: city["city_name"] == F.col("source_city"))
    matched = rows.withColumn("spelling", spelling("source_city")).join(listed, "spelling", "left")
    return matched.withColumn("city", F.coalesce(F.get(exact, F.lit(0)), F.get("listed", F.lit(0)))).select(
        *rows.columns, "city.*")


def deal_fact(employees: DataFrame, deals: DataFrame, interregional: DataFrame, cities: DataFrame) -> DataFrame:
    """Every deal of both feeds once, with its listed city, property class and the agent's team.

    The team is that of the agent's sales roster row of the deal's month; of
    several the least (hsd_id, msd_id), NULLs last. No deal is dropped.
    """
    team = F.struct(F.col("hsd_id").isNull(), "hsd_id", F.col("msd_id").isNull(), "msd_id")
    teams = sales_roster(employees, None).groupBy(F.col("date_slice").alias("month"), "rieltor_id").agg(F.min(team).alias("team"))
    return match_cities(latest_deals(deals, interregional), cities).join(teams, ["month", "rieltor_id"], "left").select(
        "*", "team.hsd_id", "team.msd_id").select(*DEAL_FACT_COLUMNS)


def write_deal_fact(fact: DataFrame, path: str) -> DataFrame:
    """Write the deals to a new folder partitioned by month, and read them back.

    Rows are gathered by month before the write, and large months are split,
    so that each month gets few files of even size.
    """
    fact.hint("rebalance", F.col("month")).write.partitionBy("month").parquet(path)
    return fact.sparkSession.read.schema(fact.schema).parquet(path).select(*DEAL_FACT_COLUMNS)


def regional_deals_report(
    deals: DataFrame, interregional: DataFrame, cities: DataFrame, first: dt.date, last: dt.date
) -> DataFrame:
    """Counted deals and dealing agents per month by region, country and in all, and the year before.

    Deals are first counted per place and agent; the levels add those counts
    up. Places without a listed city stay under NULL. The year before is NULL
    when it lies outside the range.
    """
    counted = latest_deals(deals, interregional).where(F.col("counted") & F.col("month").between(F.lit(first), F.lit(last)))
    agents = counted.groupBy("month", "source_city", "rieltor_id").agg(F.count("*").alias("deals"))
    none = F.lit(None).cast("string")
    levels = [("region", F.col("country_name"), F.col("region_name")), ("country", F.col("country_name"), none), ("all", none, none)]
    places = F.array(*[F.struct(F.lit(level).alias("level"), country.alias("country_name"), region.alias("region_name"))
                       for level, country, region in levels])
    report = (
        match_cities(agents, cities)
        .select("month", "rieltor_id", "deals", F.explode(places).alias("place"))
        .groupBy("month", "place", "rieltor_id").agg(F.sum("deals").alias("deals"))
        .groupBy("month", "place").agg(F.sum("deals").alias("deals"), F.count("rieltor_id").alias("agents"))
        .select("month", "place.*", "deals", "agents")
    )
    months = F.year("month") * 12 + F.month("month")
    year_before = Window.partitionBy("level", "country_name", "region_name").orderBy(months).rangeBetween(-12, -12)
    before = F.coalesce(F.sum("deals").over(year_before), F.lit(0))
    return report.withColumn("deals_year_before", F.when(F.col("month") >= F.lit(add_months(first, 12)), before))
