"""The employee quality profile equals a brute-force grouping of whole rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from salespulse.plans.quality import KNOWN_DEPARTMENTS, clean_employee_rows, profile_employee_rows, row_profile
from salespulse.sources.tables import Sources


def brute_force(employees):
    """Every distinct row with its copies and failed checks, from one grouping of all columns."""
    profile = row_profile(employees)
    priority = F.col("employee_status_priority") == F.lit(True)
    priority_rows = (
        profile.where(priority).groupBy("employee_id", "period").agg(F.sum("copies").alias("_n"))
    )
    joined = profile.join(priority_rows, ["employee_id", "period"], "left")
    names = {
        "priority_null": F.col("employee_status_priority").isNull(),
        "department_unknown": F.col("department_name").isNull() | ~F.col("department_name").isin(*KNOWN_DEPARTMENTS),
        "hire_date_null": F.col("date_employment").isNull(),
        "hired_after_period": F.col("date_employment") > F.last_day("period"),
        "experience_null": F.col("experience_month").isNull(),
        "several_priority_rows": priority & (F.col("_n") > 1),
        "duplicate_row": F.col("copies") > 1,
    }
    checks = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in names.items()]))
    return (
        joined.withColumn("failed_checks", checks)
        .where(F.size("failed_checks") > 0)
        .select(*employees.columns, "copies", "failed_checks")
    )


def bag(df):
    return Counter((tuple(r[:-1]), tuple(r[-1])) for r in df.collect())


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_profile_matches_brute_force(spark, tables):
    employees = Sources(spark, os.path.join(data_root(), tables)).employees
    assert bag(profile_employee_rows(employees)) == bag(brute_force(employees))


def test_profile_on_built_rows(spark):
    employees = Sources(spark, os.path.join(data_root(), "sf0.001")).employees
    first = employees.where(F.col("employee_status_priority")).limit(1).collect()[0].asDict()
    period = first["period"]
    # Made-up rows: an exact copy, a second priority version, a row with NULL
    # name and hire date, and the same row twice with NULLs in it.
    second = {**first, "employee_name": (first["employee_name"] or "") + " second"}
    nulls = {**first, "employee_id": first["employee_id"] + 10**9, "employee_name": None, "date_employment": None}
    late = {**first, "employee_id": first["employee_id"] + 2 * 10**9, "date_employment": period + dt.timedelta(days=40)}
    rows = [first, first, second, nulls, nulls, late]
    built = spark.createDataFrame(rows, employees.schema)
    got = {(r.employee_id, r.employee_name): (r.copies, sorted(r.failed_checks)) for r in profile_employee_rows(built).collect()}
    assert got == {
        (first["employee_id"], first["employee_name"]): (2, ["duplicate_row", "several_priority_rows"]),
        (first["employee_id"], second["employee_name"]): (1, ["several_priority_rows"]),
        (nulls["employee_id"], None): (2, ["duplicate_row", "hire_date_null", "several_priority_rows"]),
        (late["employee_id"], late["employee_name"]): (1, ["hired_after_period"]),
    }
    assert bag(profile_employee_rows(built)) == bag(brute_force(built))


def test_clean_and_failing_rows_make_up_the_source(spark):
    employees = Sources(spark, os.path.join(data_root(), "odd")).employees
    profile = profile_employee_rows(employees)
    clean = Counter(tuple(r) for r in clean_employee_rows(employees, profile).collect())
    quarantined = Counter()
    for row in profile.collect():
        *values, copies, checks = row
        quarantined[tuple(values)] += copies - (checks == ["duplicate_row"])
    assert clean and max(clean.values()) == 1
    assert clean + quarantined == Counter(tuple(r) for r in employees.collect())
