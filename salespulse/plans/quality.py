"""Data-quality checks on the feeds and the rosters, with quarantine of failing rows.

Row checks tag each row with the names of the checks it fails, so a table
splits into clean and quarantined rows and the counts come from the same
tags. Copies are counted with partial-then-final aggregates, never with a
window over a group of copies, so a group of copies holding a large share
of a table is combined inside each map task.

* Deal feeds: rows equal in their id and `loaded_at` are copies, so copies
  are counted on that two-column key and the row checks run where the rows
  are read; the quarantine holds the failing rows and the duplicated keys.
* Employee snapshots have no delivery key, so copies are found on a hash
  of the whole row, and only failing rows and repeated hashes are reduced
  to distinct rows with their number of `copies` (an aggregate over all
  columns); a failing row counts once per copy, and a duplicate counts
  each copy beyond the first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salespulse.operators.feeds import classified_deals
from salespulse.operators.roster import sales_roster
from salespulse.rules import CLASSIFIED_VALUES, DEAL_SIDES, GROUP0_NO, SALES_DEPARTMENTS

KNOWN_DEPARTMENTS = SALES_DEPARTMENTS + ("Департамент коммерческой недвижимости",)
DEAL_FEEDS = (("local", "date_deal_findep"), ("interregional", "date_close_month"))


def _checks_array(named_tests: dict[str, F.Column]) -> F.Column:
    """Array of the names whose test is true (NULL tests count as passing)."""
    return F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in named_tests.items()]))


def row_profile(df: DataFrame) -> DataFrame:
    """Distinct rows with their number of `copies` (NULLs compare equal, as in GROUP BY)."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def profile_employee_rows(employees: DataFrame) -> DataFrame:
    """Distinct failing snapshot rows with `copies` and `failed_checks`.

    'duplicate_row' marks a row with more than one copy; 'several_priority_rows'
    marks priority rows of an employee-month with more than one priority row.

    Whole rows are shuffled only for the rows that fail: copies are first
    found on a 96-bit row hash (two independent hashes of every column),
    which equal rows always share, so the shuffle of the full table carries
    twelve bytes and a count per row after map-side combining. Rows that fail
    a row check, or whose hash is repeated, are then grouped on all their
    columns, which gives exact copy counts; a hash collision only adds a
    candidate that this grouping clears. The two flag tables (repeated
    hashes, employee-months with several priority rows) hold only failing
    keys, so adaptive execution broadcasts them when their measured size is
    small and joins by sort-merge otherwise.
    """
    columns = employees.columns
    hashed = employees.withColumns({"_h1": F.xxhash64(*columns), "_h2": F.hash(*columns)})
    repeated = (
        hashed.groupBy("_h1", "_h2").count()
        .where(F.col("count") > 1)
        .select("_h1", "_h2", F.lit(True).alias("_repeated"))
    )
    priority = F.col("employee_status_priority") == F.lit(True)
    several = (
        employees.where(priority)
        .groupBy("employee_id", "period").count()
        .where(F.col("count") > 1)
        .select("employee_id", "period", F.lit(True).alias("_several"))
    )
    row_checks = {
        "priority_null": F.col("employee_status_priority").isNull(),
        "department_unknown": F.col("department_name").isNull() | ~F.col("department_name").isin(*KNOWN_DEPARTMENTS),
        "hire_date_null": F.col("date_employment").isNull(),
        "hired_after_period": F.col("date_employment") > F.last_day("period"),
        "experience_null": F.col("experience_month").isNull(),
        "several_priority_rows": priority & F.col("_several"),
    }
    candidates = (
        hashed.join(repeated, ["_h1", "_h2"], "left")
        .join(several, ["employee_id", "period"], "left")
        .where((F.size(_checks_array(row_checks)) > 0) | F.col("_repeated").eqNullSafe(True))
        .select(*columns, F.coalesce("_several", F.lit(False)).alias("_several"))
    )
    profile = candidates.groupBy(*columns, "_several").agg(F.count("*").alias("copies"))
    checks = {**row_checks, "duplicate_row": F.col("copies") > 1}
    return (
        profile.withColumn("failed_checks", _checks_array(checks))
        .where(F.size("failed_checks") > 0)
        .select(*columns, "copies", "failed_checks")
    )


def clean_employee_rows(employees: DataFrame, profile: DataFrame) -> DataFrame:
    """The snapshot rows without a failing check, and one copy of rows whose only fault is being repeated."""
    columns = employees.columns
    only_repeated = F.col("failed_checks") == F.array(F.lit("duplicate_row"))
    failing = profile.select(*[F.col(c).alias(f"_{c}") for c in columns])
    clean = employees.join(failing, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns], "left_anti")
    return clean.unionByName(profile.where(only_repeated).select(*columns))


def clean_deal_rows(tagged: DataFrame, key: str) -> DataFrame:
    """The rows of a tagged deal feed without a failing check, one of each delivered (`key`, loaded_at)."""
    return tagged.where(F.size("failed_checks") == 0).drop("failed_checks", "feed").dropDuplicates([key, "loaded_at"])


def tag_deal_rows(df: DataFrame, feed: str, date_col: str) -> DataFrame:
    """Rows of a deal feed with `feed` and the row-level `failed_checks`, computed in place."""
    def spacing(col: str, values) -> F.Column:
        return ~F.lower(F.col(col)).isin(*values) & F.lower(F.trim(F.col(col))).isin(*values)

    checks = {
        "agent_null": F.col("rieltor_id").isNull(),
        "date_null": F.col(date_col).isNull(),
        "date_before_2000": F.col(date_col) < F.lit("2000-01-01 00:00:00").cast("timestamp_ntz"),
        "date_after_load": F.col(date_col) > F.col("loaded_at"),
        "class_unknown": F.col("object_class").isNull() | ~F.col("object_class").isin(*CLASSIFIED_VALUES),
        "group0_spacing": spacing("employee_group_0", (GROUP0_NO,)),
    }
    if feed == "local":
        checks["side_spacing"] = spacing("deal_type_sell_buyer", DEAL_SIDES)
    return df.withColumn("failed_checks", _checks_array(checks)).withColumn("feed", F.lit(feed))


def delivery_copies(df: DataFrame, key: str) -> DataFrame:
    """Delivery keys (`key`, loaded_at) seen more than once, with `extra_copies`.

    The feeds guarantee that rows equal in their id and `loaded_at` are
    equal in every column, so copies are counted on that two-column key:
    the shuffle carries two columns and a count, after map-side combining.
    """
    return (
        df.groupBy(key, "loaded_at")
        .agg((F.count("*") - 1).alias("extra_copies"))
        .where(F.col("extra_copies") > 0)
    )


DEAL_FEED_KEYS = {"local": "deal_id", "interregional": "commission_id"}


# Checks about copies count each copy beyond the first; the others count every copy.
COPY_CHECKS = ("duplicate_row", "exact_duplicate")


def split_quarantine(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, failing rows) of a tagged table or profile; both are filters."""
    failing = F.size("failed_checks") > 0
    clean = tagged.where(~failing).drop("failed_checks", "copies", "feed")
    return clean, tagged.where(failing)


def check_counts(quarantined: DataFrame, keys) -> DataFrame:
    """Failing rows per key and check; a row failing two checks counts in both.

    Profiled rows count once per copy, and a copy check counts each copy
    beyond the first; rows without a `copies` column count once.
    """
    copies = F.col("copies") if "copies" in quarantined.columns else F.lit(1)
    return (
        quarantined.select(*keys, copies.alias("copies"), F.explode("failed_checks").alias("check"))
        .withColumn("weight", F.when(F.col("check").isin(*COPY_CHECKS), F.col("copies") - 1).otherwise(F.col("copies")))
        .groupBy(*keys, "check")
        .agg(F.sum("weight").cast("bigint").alias("rows"))
    )


def copy_counts(copies: DataFrame, keys, check: str) -> DataFrame:
    """Extra copies per key, as the count of a copy check."""
    return copies.groupBy(*keys).agg(F.lit(check).alias("check"), F.sum("extra_copies").cast("bigint").alias("rows"))


def employee_feed_quality(employees: DataFrame) -> DataFrame:
    """Failing snapshot rows per (period, check)."""
    _, quarantined = split_quarantine(profile_employee_rows(employees))
    return check_counts(quarantined, ["period"])


def deal_feed_quality(deals: DataFrame, interregional: DataFrame) -> DataFrame:
    """Failing deal rows per (feed, check)."""
    parts = []
    for (feed, date_col), df in zip(DEAL_FEEDS, (deals, interregional)):
        tagged = tag_deal_rows(df, feed, date_col)
        copies = delivery_copies(df, DEAL_FEED_KEYS[feed]).withColumn("feed", F.lit(feed))
        parts.append(check_counts(tagged.where(F.size("failed_checks") > 0), ["feed"]))
        parts.append(copy_counts(copies, ["feed"], "exact_duplicate"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.where(F.col("rows") > 0)


def unclassified_deal_classes(deals: DataFrame, interregional: DataFrame) -> DataFrame:
    """Object classes outside the five reported classes, per feed, with rows and agents."""
    def feed(df, name):
        return df.where(F.col("object_class").isNull() | ~F.col("object_class").isin(*CLASSIFIED_VALUES)).select(
            F.lit(name).alias("feed"), "object_class", "rieltor_id"
        )

    rows = feed(deals, "local").unionByName(feed(interregional, "interregional"))
    return rows.groupBy("feed", "object_class").agg(
        F.count("*").alias("rows"), F.count_distinct("rieltor_id").alias("agents")
    )


def duplicate_deal_rows(deals: DataFrame) -> DataFrame:
    """Deal ids delivered more than once: rows, distinct rows, first and last load.

    Rows equal in deal_id and loaded_at are copies, so the distinct rows of
    a deal are its distinct loaded_at values; only those two columns move.
    """
    deliveries = deals.groupBy("deal_id", "loaded_at").agg(F.count("*").alias("copies"))
    return (
        deliveries.groupBy("deal_id")
        .agg(
            F.sum("copies").alias("rows"),
            F.count("*").alias("distinct_rows"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .where(F.col("rows") > 1)
    )


def roster_duplicates(employees: DataFrame, month: dt.date) -> DataFrame:
    """Agents with more than one eligible roster row in the month."""
    versions = row_profile(sales_roster(employees, month))
    return (
        versions.groupBy("rieltor_id")
        .agg(F.sum("copies").alias("roster_rows"), F.count("*").alias("versions"))
        .where(F.col("roster_rows") > 1)
    )


def tenure_disagreement(employees: DataFrame, month: dt.date) -> DataFrame:
    """Eligible agents whose HR and computed tenure fall in different buckets."""
    return (
        sales_roster(employees, month)
        .where(~F.col("experience").eqNullSafe(F.col("old_experience")))
        .select(
            "rieltor_id",
            "rieltor_name",
            "date_employment",
            "experience_ten_days",
            "old_experience_ten_days",
            "experience",
            "old_experience",
            (F.col("old_experience_ten_days") - F.col("experience_ten_days")).alias("difference"),
        )
        .distinct()
    )


def unmatched_deals(employees: DataFrame, deals: DataFrame, interregional: DataFrame, month: dt.date) -> DataFrame:
    """Classified deals that the roster join drops, with the reason.

    An anti-join against the month's distinct roster agents; a NULL agent
    never matches and is reported as 'no_agent'.
    """
    agents = sales_roster(employees, month).select("rieltor_id").distinct()
    return (
        classified_deals(deals, interregional, month, policy="all")
        .join(agents, "rieltor_id", "left_anti")
        .select(
            "deal_date",
            "city_name",
            "rieltor_id",
            *FLAG_ORDER,
            "scripts_indicator",
            F.when(F.col("rieltor_id").isNull(), F.lit("no_agent")).otherwise(F.lit("not_on_roster")).alias("reason"),
        )
    )


FLAG_ORDER = ("country_house", "secondary_apartment", "commercial", "new_building", "other_income")
