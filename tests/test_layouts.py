"""Reports agree between the delivered files and the loaded, partitioned layout."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os
from collections import Counter

import pytest

from conftest import data_root
from salespulse.operators.feeds import deals_month
from salespulse.plans import history, monthly
from salespulse.session import run_dir
from salespulse.sources.tables import Sources, load_delivery

AS_OF = dt.date(2025, 11, 15)
FIRST, LAST = dt.date(2024, 1, 1), dt.date(2025, 12, 1)


@pytest.fixture(scope="module")
def both(spark):
    files = Sources(spark, os.path.join(data_root(), "odd"))
    loaded = load_delivery(files, run_dir(spark, "test-loaded"))
    return files, loaded


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("report", [
    lambda s: monthly.agent_month_activity(s.employees, s.deals, s.interregional, AS_OF),
    lambda s: monthly.deal_details(s.employees, s.deals, s.interregional, AS_OF),
    lambda s: monthly.city_deals_pivot(s.employees, s.deals, s.interregional, dt.date(2025, 11, 1)),
    lambda s: history.agent_activity_history(s.employees, s.deals, s.interregional, FIRST, LAST),
    lambda s: history.monthly_deal_counts(s.spark, s.deals, s.interregional, FIRST, LAST),
])
def test_same_rows_in_both_layouts(both, report):
    files, loaded = both
    assert bag(report(loaded)) == bag(report(files))


def test_reload_adds_nothing(spark, both):
    files, loaded = both
    again = load_delivery(files, loaded.tables_dir)
    assert again.deals.count() == files.deals.count()
    assert again.employees.count() == files.employees.count()


def test_monthly_scan_prunes_partitions(both):
    _, loaded = both
    plan = plan_text(monthly.agent_month_activity(loaded.employees, loaded.deals, loaded.interregional, AS_OF))
    assert "PartitionFilters: [isnotnull(deal_month" in plan and "deal_month#" in plan
    assert "PartitionFilters: [isnotnull(period" in plan
    month_plan = plan_text(deals_month(loaded.deals, dt.date(2025, 11, 1)))
    assert "(deal_month" in month_plan and ">= 2025-11-01)" in month_plan and "<= 2025-11-01)" in month_plan
