"""Mart upkeep: create once, append, refresh one month, delete, number rows, backfill."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from salespulse.plans.history import agent_activity_history
from salespulse.plans.monthly import agent_month_activity
from salespulse.schemas import ACTIVITY_COLUMNS
from salespulse.session import run_dir
from salespulse.sources import mart
from salespulse.sources.tables import Sources

OCT, NOV = dt.date(2025, 10, 1), dt.date(2025, 11, 1)


@pytest.fixture(scope="module")
def src(spark):
    return Sources(spark, os.path.join(data_root(), "sf0.001"))


def slice_of(src, as_of):
    return agent_month_activity(src.employees, src.deals, src.interregional, as_of)


def new_mart(spark):
    table = f"test_mart_{uuid.uuid4().hex[:10]}"
    location = run_dir(spark, "test-mart")
    mart.register_mart(spark, table, location)
    return table, location


def rows_without_ids(df):
    return sorted((tuple(r) for r in df.select(*ACTIVITY_COLUMNS).collect()), key=repr)


def test_create_only_when_absent(spark, src):
    table, location = f"test_mart_{uuid.uuid4().hex[:10]}", run_dir(spark, "test-mart")
    assert mart.create_mart(spark, table, location, slice_of(src, dt.date(2025, 11, 15)))
    before = sorted((tuple(r) for r in mart.read_mart(spark, table).collect()), key=repr)
    assert not mart.create_mart(spark, table, location, slice_of(src, dt.date(2025, 10, 15)))
    assert sorted((tuple(r) for r in mart.read_mart(spark, table).collect()), key=repr) == before
    assert {r.date_slice for r in mart.read_mart(spark, table).select("date_slice").distinct().collect()} == {NOV}


def test_existing_location_is_found_again(spark, src):
    table, location = f"test_mart_{uuid.uuid4().hex[:10]}", run_dir(spark, "test-mart")
    mart.create_mart(spark, table, location, slice_of(src, dt.date(2025, 11, 15)))
    other_name = f"test_mart_{uuid.uuid4().hex[:10]}"
    assert not mart.create_mart(spark, other_name, location, slice_of(src, dt.date(2025, 10, 15)))
    assert mart.read_mart(spark, other_name).count() == mart.read_mart(spark, table).count()


def test_append_keeps_rows_and_gives_fresh_ids(spark, src):
    table, _ = new_mart(spark)
    mart.append_slice(spark, table, slice_of(src, dt.date(2025, 10, 15)))
    first = {tuple(r) for r in mart.read_mart(spark, table).collect()}
    mart.append_slice(spark, table, slice_of(src, dt.date(2025, 11, 15)))
    mart.append_slice(spark, table, slice_of(src, dt.date(2025, 11, 15)))
    after = mart.read_mart(spark, table)
    assert first <= {tuple(r) for r in after.collect()}
    nov = after.where(F.col("date_slice") == NOV).count()
    assert nov == 2 * slice_of(src, dt.date(2025, 11, 15)).count()
    assert after.select("id").distinct().count() == after.count()


def test_refresh_replaces_only_its_month(spark, src):
    table, _ = new_mart(spark)
    mart.append_slice(spark, table, slice_of(src, dt.date(2025, 10, 15)))
    mart.append_slice(spark, table, slice_of(src, dt.date(2025, 11, 15)))
    october = sorted((tuple(r) for r in mart.read_mart(spark, table).where(F.col("date_slice") == OCT).collect()), key=repr)
    for _ in range(2):
        mart.refresh_slice(spark, table, NOV, slice_of(src, dt.date(2025, 11, 15)))
    after = mart.read_mart(spark, table)
    assert sorted((tuple(r) for r in after.where(F.col("date_slice") == OCT).collect()), key=repr) == october
    assert rows_without_ids(after.where(F.col("date_slice") == NOV)) == rows_without_ids(slice_of(src, dt.date(2025, 11, 15)))
    assert after.select("id").distinct().count() == after.count()


def test_refresh_with_empty_slice_clears_the_month(spark, src):
    table, _ = new_mart(spark)
    mart.append_slice(spark, table, slice_of(src, dt.date(2025, 11, 15)))
    mart.refresh_slice(spark, table, NOV, slice_of(src, dt.date(2025, 11, 15)).limit(0))
    assert mart.read_mart(spark, table).count() == 0


def test_refresh_resolves_the_month_once(spark, src):
    # A run on 2025-11-01 reports October; the rows carry October.
    rows = slice_of(src, dt.date(2025, 11, 1))
    assert {r.date_slice for r in rows.select("date_slice").distinct().collect()} <= {OCT}


def test_delete_is_final(spark, src):
    table, _ = new_mart(spark)
    mart.append_slice(spark, table, slice_of(src, dt.date(2025, 10, 15)))
    mart.append_slice(spark, table, slice_of(src, dt.date(2025, 11, 15)))
    october = sorted((tuple(r) for r in mart.read_mart(spark, table).where(F.col("date_slice") == OCT).collect()), key=repr)
    mart.delete_slice(spark, table, NOV)
    mart.delete_slice(spark, table, dt.date(2020, 1, 1))
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    mart.append_slice(spark, table, slice_of(src, dt.date(2025, 9, 15)))
    after = mart.read_mart(spark, table)
    assert after.where(F.col("date_slice") == NOV).count() == 0
    assert sorted((tuple(r) for r in after.where(F.col("date_slice") == OCT).collect()), key=repr) == october


def test_deleted_rows_are_gone_from_storage(spark, src):
    table, location = new_mart(spark)
    october, november = (slice_of(src, dt.date(2025, m, 15)) for m in (10, 11))
    for rows in (october, november):
        mart.append_slice(spark, table, rows)
    mart.refresh_slice(spark, table, NOV, november)  # leaves an earlier version of November behind
    mart.delete_slice(spark, table, NOV)
    stored = spark.read.schema(mart.STAGED).option("recursiveFileLookup", "true").parquet(f"{location}/months")
    assert stored.count() == october.count() == mart.read_mart(spark, table).count() == spark.table(table).count()


def test_a_change_stopped_half_way_is_whole_or_absent(spark, src, monkeypatch):
    table, location = new_mart(spark)
    both = slice_of(src, dt.date(2025, 10, 15)).unionByName(slice_of(src, dt.date(2025, 11, 15)))
    mart.append_slice(spark, table, both)
    fewer = mart.stage(spark, both.where("country_house").select(*ACTIVITY_COLUMNS))
    before, after = rows_without_ids(both), rows_without_ids(fewer)
    assert before != after

    def stop(*args):
        raise InterruptedError

    for step, expected in (("_note_change", before), ("_point_months", after)):
        with monkeypatch.context() as patched, pytest.raises(InterruptedError):
            patched.setattr(mart, step, stop)
            mart.overwrite_months(spark, table, [OCT, NOV], fewer)
        assert rows_without_ids(mart.read_mart(spark, table)) == expected
    mart.append_slice(spark, table, slice_of(src, dt.date(2025, 9, 15)))  # the next change brings the catalog up to date
    assert spark.table(table).count() == mart.read_mart(spark, table).count()


def test_row_ids_are_unique_ints_from_start(spark, src):
    staged = mart.stage(spark, slice_of(src, dt.date(2025, 11, 15)).select(*ACTIVITY_COLUMNS).repartition(3))
    numbered = mart.with_row_ids(staged, 1000)
    ids = [r.id for r in numbered.select("id").collect()]
    assert len(ids) == staged.count() and len(set(ids)) == len(ids) and min(ids) >= 1000
    assert dict(numbered.dtypes)["id"] == "int"


def test_backfill_resumes_without_doubling(spark, src):
    first, last = dt.date(2024, 1, 1), dt.date(2025, 12, 1)
    history = agent_activity_history(src.employees, src.deals, src.interregional, first, last)
    table, location = f"test_mart_{uuid.uuid4().hex[:10]}", run_dir(spark, "test-mart")
    # A run stopped after part of its staging and one month's write ...
    partial = run_dir(spark, "test-staging")
    mart.register_mart(spark, table, location)
    staged = mart.stage(spark, history.select(*ACTIVITY_COLUMNS), "date_slice", partial)
    mart.overwrite_months(spark, table, [first], staged.select(*ACTIVITY_COLUMNS))
    # ... then started again with the same staging path, then once more.
    mart.backfill(spark, table, location, first, last, history, partial)
    completed = run_dir(spark, "test-staging")
    mart.backfill(spark, table, location, first, last, history, completed)
    mart.backfill(spark, table, location, first, last, history, completed)
    after = mart.read_mart(spark, table)
    assert rows_without_ids(after) == rows_without_ids(history)
    assert after.select("id").distinct().count() == after.count()
    assert rows_without_ids(spark.read.parquet(partial)) == rows_without_ids(history)


def test_audit_counts_bag_differences(spark, src):
    fresh = slice_of(src, dt.date(2025, 11, 15)).select(*ACTIVITY_COLUMNS)
    rows = fresh.collect()
    assert len(rows) >= 3
    # A stored month that lost one row, has one row twice and one row with a changed flag.
    changed = rows[2].asDict()
    changed["country_house"] = not changed["country_house"]
    stored_rows = [tuple(r) for r in rows[1:]] + [tuple(rows[1])]
    stored_rows[1] = tuple(changed[c] for c in ACTIVITY_COLUMNS)
    stored = spark.createDataFrame(stored_rows, fresh.schema)
    audit = {r.month: r for r in mart.audit_mart(stored, fresh).collect()}
    nov = audit[NOV]
    assert (nov.stored_rows, nov.fresh_rows) == (len(rows), len(rows))
    assert (nov.missing_rows, nov.extra_rows) == (2, 2)
    assert {r.month for r in mart.audit_mart(fresh, fresh).where("missing_rows > 0 OR extra_rows > 0").collect()} == set()


def test_failed_refresh_leaves_the_month(spark, src):
    table, _ = new_mart(spark)
    good = slice_of(src, dt.date(2025, 11, 15))
    mart.append_slice(spark, table, good)
    before = {tuple(r) for r in mart.read_mart(spark, table).collect()}
    with pytest.raises(Exception):
        mart.refresh_slice(spark, table, NOV, good.withColumn("city_name", F.raise_error(F.lit("stopped")).cast("string")))
    with pytest.raises(Exception):
        broken = good.withColumn("id", F.lit(1)).withColumn("city_name", F.raise_error(F.lit("stopped")).cast("string"))
        mart._replace_months(spark, table, [NOV], broken)
    assert {tuple(r) for r in mart.read_mart(spark, table).collect()} == before


def test_failed_creation_can_be_repeated(spark, src):
    table, location = f"test_mart_{uuid.uuid4().hex[:10]}", run_dir(spark, "test-mart")
    good = slice_of(src, dt.date(2025, 11, 15))
    with pytest.raises(Exception):
        mart.create_mart(spark, table, location, good.withColumn("city_name", F.raise_error(F.lit("stopped")).cast("string")))
    assert mart.create_mart(spark, table, location, good)
    assert mart.read_mart(spark, table).count() == good.count()


def test_ids_of_replaced_months_are_used_again(spark, src):
    table, _ = new_mart(spark)
    good = slice_of(src, dt.date(2025, 11, 15))
    for _ in range(3):
        mart.refresh_slice(spark, table, NOV, good)
    assert mart.read_mart(spark, table).agg(F.max("id")).first()[0] == good.count()
