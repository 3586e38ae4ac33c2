"""Streaming jobs end where the batch reports are, and a restart doubles nothing."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest

from conftest import data_root
from salespulse import jobs
from salespulse.operators.activity import agent_flags
from salespulse.operators.feeds import classified_deals
from salespulse.plans.history import agent_activity_history, monthly_deal_counts
from salespulse.schemas import ACTIVITY_COLUMNS
from salespulse.session import run_dir
from salespulse.sources.tables import Sources
from salespulse.streaming import jobs as streaming

FIRST, LAST = dt.date(2024, 1, 1), dt.date(2025, 12, 1)


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="module")
def src(spark, folder):
    return Sources(spark, folder)


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_deal_counts_stream_equals_batch_and_restarts(spark, folder, src):
    work = run_dir(spark, "test-stream")
    args = (spark, f"{folder}/deals.parquet", f"{folder}/interregional.parquet", f"{work}/cp", f"{work}/out", FIRST, LAST)
    first = bag(streaming.stream_deal_counts(*args))
    again = bag(streaming.stream_deal_counts(*args))
    expected = bag(monthly_deal_counts(spark, src.deals, src.interregional, FIRST, LAST))
    assert first == expected and again == expected


def test_agent_activity_stream_equals_history(spark, folder, src):
    work = run_dir(spark, "test-stream")
    args = (spark, src.employees, f"{folder}/deals.parquet", f"{folder}/interregional.parquet",
            f"{work}/cp", f"{work}/flags", FIRST, LAST)
    streamed = bag(streaming.stream_agent_activity(*args))
    restarted = bag(streaming.stream_agent_activity(*args))
    expected = bag(agent_activity_history(src.employees, src.deals, src.interregional, FIRST, LAST))
    assert streamed == expected and restarted == expected


def test_flags_merged_twice_or_half_way_count_once(spark, src):
    path = run_dir(spark, "test-flags")
    flags = agent_flags(classified_deals(src.deals, src.interregional, FIRST, LAST, with_month=True))
    for stored in (flags.where("rieltor_id % 2 = 0"), flags, flags):
        streaming.merge_agent_flags(stored, path)
        merged = streaming.read_agent_flags(spark, path)
    assert bag(merged.select(*flags.columns)) == bag(flags)


def test_a_stream_job_goes_on_in_its_lasting_folder(spark, folder):
    spark.conf.set("salespulse.stream_dir", run_dir(spark, "test-stream"))
    try:
        first = bag(jobs.streaming_mart_upsert(spark, folder))
        assert bag(jobs.streaming_mart_upsert(spark, folder)) == first  # nothing arrived, so ids stay too
    finally:
        spark.conf.unset("salespulse.stream_dir")


def test_mart_upsert_stream_equals_history(spark, folder, src):
    work = run_dir(spark, "test-stream")
    table = f"test_mart_{uuid.uuid4().hex[:10]}"
    result = streaming.stream_mart_upsert(
        spark, src.employees, f"{folder}/deals.parquet", f"{folder}/interregional.parquet", f"{work}/cp", table, f"{work}/mart"
    )
    expected = bag(agent_activity_history(src.employees, src.deals, src.interregional, FIRST, LAST))
    assert bag(result.select(*ACTIVITY_COLUMNS)) == expected
    assert result.select("id").distinct().count() == result.count()


def test_feeds_stored_as_folders_stream_in_several_batches(spark, src):
    work = run_dir(spark, "test-stream")
    for name in ("deals", "interregional"):
        half = src.table(name).repartition(4)
        half.write.parquet(f"{work}/{name}.parquet")
    args = (spark, f"{work}/deals.parquet", f"{work}/interregional.parquet", f"{work}/cp", f"{work}/out", FIRST, LAST)
    expected = bag(monthly_deal_counts(spark, src.deals, src.interregional, FIRST, LAST))
    assert bag(streaming.stream_deal_counts(*args)) == expected
    src.deals.write.mode("append").parquet(f"{work}/deals.parquet")  # a later arrival counts once more
    doubled = bag(monthly_deal_counts(spark, src.deals.union(src.deals), src.interregional, FIRST, LAST))
    assert bag(streaming.stream_deal_counts(*args)) == doubled
