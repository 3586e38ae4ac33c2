"""Loading deliveries: period replacement, append without doubling, latest-wins merge."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from salespulse import schemas
from salespulse.session import run_dir
from salespulse.sources import loads
from salespulse.sources.conform import conform_deals
from salespulse.sources.tables import Sources


@pytest.fixture(scope="module")
def src(spark):
    return Sources(spark, os.path.join(data_root(), "odd"))


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_snapshot_reload_replaces_periods(spark, src):
    path = run_dir(spark, "test-snapshots")
    loads.load_employee_snapshots(src.employees, path)
    loads.load_employee_snapshots(src.employees, path)
    assert bag(loads.read_employee_snapshots(spark, path)) == bag(src.employees)
    one_period = src.employees.where(F.col("period") == F.lit(dt.date(2025, 11, 1))).limit(3)
    loads.load_employee_snapshots(spark.createDataFrame(one_period.collect(), schemas.EMPLOYEES), path)
    stored = loads.read_employee_snapshots(spark, path)
    assert stored.where(F.col("period") == F.lit(dt.date(2025, 11, 1))).count() == 3
    others = src.employees.where(F.col("period") != F.lit(dt.date(2025, 11, 1)))
    assert stored.where(F.col("period") != F.lit(dt.date(2025, 11, 1))).count() == others.count()


def test_deal_feed_append_is_rerunnable(spark, src):
    path = run_dir(spark, "test-feed")
    cutoff = F.lit("2025-01-01 00:00:00").cast("timestamp_ntz")
    loads.append_deal_feed(spark, src.deals.where(F.col("loaded_at") < cutoff), path)
    loads.append_deal_feed(spark, src.deals, path)
    loads.append_deal_feed(spark, src.deals, path)
    assert bag(loads.read_deal_feed(spark, path, schemas.DEALS)) == bag(src.deals)


def test_raw_deal_merge_is_order_free_and_idempotent(spark, src):
    raw = src.raw_deals
    cutoff = F.lit("2025-01-01 00:00:00").cast("timestamp_ntz")
    early, late = raw.where(F.col("loaded_at") < cutoff), raw.where(F.col("loaded_at") >= cutoff)
    once, split, reverse = (run_dir(spark, "test-upsert") for _ in range(3))
    loads.upsert_raw_deals(raw, once)
    for delivery in (early, late, early):
        loads.upsert_raw_deals(delivery, split)
    for delivery in (late, early):
        loads.upsert_raw_deals(delivery, reverse)
    expected = bag(loads.read_current_deals(spark, once))
    assert bag(loads.read_current_deals(spark, split)) == expected
    assert bag(loads.read_current_deals(spark, reverse)) == expected
    current = loads.read_current_deals(spark, once)
    assert current.select("deal_id").distinct().count() == current.count() == raw.select("deal_id").distinct().count()
    stopped = early.where(F.pmod(F.hash("deal_id"), F.lit(2)) == 0)  # what a merge that stopped half-way has stored
    for delivery in (stopped, early, late):
        loads.upsert_raw_deals(delivery, f"{split}_stopped")
    assert bag(loads.read_current_deals(spark, f"{split}_stopped")) == expected
    loads.compact_raw_deals(spark, split, f"{split}_compacted")
    assert bag(spark.read.parquet(f"{split}_compacted")) == expected
    newest = conform_deals(raw).groupBy("deal_id").agg(F.max("loaded_at").alias("loaded_at"))
    assert current.join(newest, ["deal_id", "loaded_at"], "left_anti").count() == 0


def test_restart_completes_a_half_stored_delivery(spark, src):
    path = run_dir(spark, "test-feed")
    half = src.deals.where(F.pmod(F.hash("deal_id"), F.lit(2)) == 0)
    stored = half.withColumn(schemas.FEED_MONTH, F.trunc("date_deal_findep", "month"))
    stored.write.partitionBy(schemas.FEED_MONTH).parquet(path)  # what a stopped load leaves
    for _ in range(2):
        loads.append_deal_feed(spark, src.deals, path)
    assert bag(loads.read_deal_feed(spark, path, schemas.DEALS)) == bag(src.deals)
