"""The monthly close: creates the mart once, replaces its month, and republishes identical reports."""

from __future__ import annotations

import datetime as dt
import glob
import os
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from salespulse import jobs
from salespulse.plans import close
from salespulse.plans.close import keep_mart, monthly_close
from salespulse.plans.monthly import agent_activity, agent_month_activity
from salespulse.schemas import ACTIVITY_COLUMNS
from salespulse.session import run_dir
from salespulse.sources import mart
from salespulse.sources.tables import Sources

AS_OF = dt.date(2025, 11, 15)


def report_texts(folder):
    return {kind: open(glob.glob(f"{folder}/{kind}/*.csv")[0], encoding="utf-8").read()
            for kind in ("roster", "deals", "deposits")}


def test_close_twice_gives_the_same_mart_and_files(spark):
    src = Sources(spark, os.path.join(data_root(), "odd"))
    folder = run_dir(spark, "test-close")
    table = f"test_mart_{uuid.uuid4().hex[:10]}"

    def run():
        rows = monthly_close(spark, src.employees, src.deals, src.interregional, src.raw_deposits,
                             table, f"{folder}/mart", f"{folder}/reports", AS_OF)
        return Counter(tuple(r) for r in rows.select(*ACTIVITY_COLUMNS).collect()), report_texts(f"{folder}/reports")

    first_rows, first_files = run()
    second_rows, second_files = run()
    expected = Counter(tuple(r) for r in agent_month_activity(src.employees, src.deals, src.interregional, AS_OF).collect())
    assert first_rows == second_rows == expected
    assert first_files == second_files
    assert all(text.splitlines()[0].endswith(column) for text, column in
               zip(first_files.values(), ("date_slice", "date_deal", "date_deposit")))
    stored = mart.read_mart(spark, table)
    assert stored.count() == sum(expected.values())
    assert stored.select("id").distinct().count() == stored.count()


def test_upkeep_refreshes_only_months_with_late_rows_and_completes_a_stopped_run(spark, monkeypatch):
    src = Sources(spark, os.path.join(data_root(), "sf0.001"))
    table, location = f"test_mart_{uuid.uuid4().hex[:10]}", run_dir(spark, "test-upkeep")

    def on_time(feed, date):
        """The feed as if every row had arrived on the day after its deal."""
        return feed.withColumn("loaded_at", F.date_add(F.to_date(date), 1).cast("timestamp_ntz"))

    deals, interregional = on_time(src.deals, "date_deal_findep"), on_time(src.interregional, "date_close_month")
    september = F.trunc("date_deal_findep", "MM") == F.lit(dt.date(2025, 9, 1))
    late = F.when(september & (F.col("deal_id") % 2 == 0), F.lit("2025-11-10 00:00:00").cast("timestamp_ntz"))
    deals = deals.withColumn("loaded_at", F.coalesce(late, "loaded_at"))

    def run(day):
        return keep_mart(spark, src.employees, deals, interregional, table, location, day)

    def stored():
        return Counter(tuple(r) for r in mart.read_mart(spark, table).select(*ACTIVITY_COLUMNS).collect())

    def expected(day, last):
        seen = [f.where(F.col("loaded_at") < F.lit(day.isoformat()).cast("timestamp_ntz")) for f in (deals, interregional)]
        return Counter(tuple(r) for r in agent_activity(src.employees, *seen, dt.date(2025, 9, 1), last).select(*ACTIVITY_COLUMNS).collect())

    months = [dt.date(2025, m, 1) for m in (9, 10, 11)]
    assert run(dt.date(2025, 10, 2)) == months[:1]
    assert run(dt.date(2025, 11, 3)) == [months[1]]  # nothing of September arrived since
    before = stored()
    assert before == expected(dt.date(2025, 11, 3), months[1])

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="stopped"):
        patched.setattr(close.mart, "overwrite_months", stop)
        run(dt.date(2025, 11, 10))
    assert stored() == before
    assert months[0] not in run(dt.date(2025, 11, 10))  # the late rows arrive at its very end
    assert months[0] in run(dt.date(2025, 11, 15))
    assert stored() == expected(dt.date(2025, 11, 15), months[2])
    ids = [r[0] for r in mart.read_mart(spark, table).select("id").collect()]
    assert len(ids) == len(set(ids))
    assert run(dt.date(2025, 11, 15)) == months[2:]
    assert stored() == expected(dt.date(2025, 11, 15), months[2])


def test_mart_jobs_keep_one_lasting_mart(spark):
    tables = os.path.join(data_root(), "odd")
    src = Sources(spark, tables)
    bag = lambda df: Counter(tuple(r) for r in df.select(*ACTIVITY_COLUMNS).collect())
    month = {day: bag(agent_month_activity(src.employees, src.deals, src.interregional, day)) for day in (dt.date(2025, 10, 15), AS_OF)}
    october, november = month.values()
    assert october and november
    table = f"test_mart_{uuid.uuid4().hex[:10]}"
    spark.conf.set("salespulse.mart", table)
    try:
        assert jobs.mart_audit(spark, tables).count() == 0
        with pytest.raises(ValueError):
            jobs.mart_delete_slice(spark, tables)
        spark.conf.set("salespulse.as_of", "2025-10-15")
        assert bag(jobs.mart_refresh(spark, tables)) == october
        spark.conf.set("salespulse.as_of", AS_OF.isoformat())
        assert bag(jobs.monthly_close_run(spark, tables)) == november
        assert bag(jobs.mart_append(spark, tables)) == october + november + november
        audited = {r["month"].month: (r["missing_rows"], r["extra_rows"]) for r in jobs.mart_audit(spark, tables).collect()}
        assert audited == {10: (0, 0), 11: (0, sum(november.values()))}
        spark.sql(f"DROP TABLE {table}")  # a new catalog finds the mart in its folder
        assert bag(jobs.mart_refresh(spark, tables)) == october + november
        assert bag(jobs.mart_delete_slice(spark, tables)) == october
        audited = {r["month"].month: (r["missing_rows"], r["extra_rows"]) for r in jobs.mart_audit(spark, tables).collect()}
        assert audited == {10: (0, 0), 11: (sum(november.values()), 0)}
    finally:
        spark.conf.unset("salespulse.mart")
        spark.conf.unset("salespulse.as_of")
