"""Reporting month, computed tenure and tenure buckets on built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salespulse.functions.periods import add_months, months_between, reporting_month, reporting_month_of
from salespulse.functions.tenure import tenure_bucket, tenure_months

D = dt.date


@pytest.mark.parametrize(
    "run_date,month",
    [
        (D(2025, 11, 3), D(2025, 10, 1)),
        (D(2025, 11, 4), D(2025, 11, 1)),
        (D(2026, 1, 1), D(2025, 12, 1)),
        (D(2024, 3, 3), D(2024, 2, 1)),
        (D(2024, 3, 31), D(2024, 3, 1)),
    ],
)
def test_reporting_month_examples(spark, run_date, month):
    assert reporting_month_of(run_date) == month
    df = spark.createDataFrame([(run_date,)], "d date")
    assert df.select(reporting_month(F.col("d"))).first()[0] == month


def test_reporting_month_is_not_idempotent():
    month = reporting_month_of(D(2025, 11, 15))
    assert month == D(2025, 11, 1)
    assert reporting_month_of(month) == D(2025, 10, 1)


def test_column_and_python_rules_agree_on_every_day(spark):
    days = spark.sql("SELECT explode(sequence(DATE'2019-01-01', DATE'2030-12-31')) AS d")
    got = {r.d: r.m for r in days.select("d", reporting_month(F.col("d")).alias("m")).collect()}
    assert len(got) == 4383
    assert all(reporting_month_of(d) == m for d, m in got.items())


@pytest.mark.parametrize(
    "hired,expected",
    [(D(2025, 8, 10), 4), (D(2025, 8, 11), 3), (D(2025, 5, 10), 7), (D(2025, 12, 15), -1), (D(2024, 1, 20), 22), (None, None)],
)
def test_tenure_months_examples(spark, hired, expected):
    df = spark.createDataFrame([(hired,)], "hired date")
    assert df.select(tenure_months(F.col("hired"), D(2025, 11, 1))).first()[0] == expected


@pytest.mark.parametrize(
    "months,label",
    [(-1, None), (0, "0_3"), (3, "0_3"), (4, "3_6"), (6, "3_6"), (7, "6_plus"), (250, "6_plus"), (None, None)],
)
def test_tenure_bucket_bounds(spark, months, label):
    df = spark.createDataFrame([(months,)], "m int")
    assert df.select(tenure_bucket(F.col("m"))).first()[0] == label
    prefixed = df.select(tenure_bucket(F.col("m"), "experience_")).first()[0]
    assert prefixed == (None if label is None else "experience_" + label)


def test_month_helpers():
    assert add_months(D(2025, 12, 1), 1) == D(2026, 1, 1)
    assert add_months(D(2024, 1, 1), -1) == D(2023, 12, 1)
    assert months_between(D(2024, 11, 1), D(2025, 2, 1)) == [D(2024, 11, 1), D(2024, 12, 1), D(2025, 1, 1), D(2025, 2, 1)]
