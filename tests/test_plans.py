"""Plan shape: month ranges reach the scans, columns are pruned, no Python or nested loops."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from conftest import data_root
from salespulse import jobs
from salespulse.plans.sql_functions import register_table_functions
from salespulse.sources.tables import Sources


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython")


@pytest.mark.parametrize("name", ["agent_month_activity", "deal_details", "tenure_pivot", "deal_count",
                                  "city_deals_pivot", "agent_activity_history", "monthly_deal_counts"])
def test_month_ranges_are_pushed_and_no_slow_operators(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, os.path.join(data_root(), "sf0.001")))
    assert "GreaterThanOrEqual(date_deal_findep" in plan and "LessThan(date_deal_findep" in plan
    assert not any(op in plan for op in FORBIDDEN)


def test_flagship_reads_only_needed_columns(spark):
    plan = plan_text(jobs.agent_month_activity(spark, os.path.join(data_root(), "sf0.001")))
    deal_scan = [line for line in plan.splitlines() if line.startswith("ReadSchema: struct<rieltor_id:bigint,object_class")]
    assert deal_scan and all("loaded_at" not in line and "deal_id" not in line for line in deal_scan)
    assert "EqualTo(period,2025-11-01)" in plan
    assert "GreaterThanOrEqual(date_close_month" in plan


def test_table_function_date_range_reaches_the_scan(spark):
    src = Sources(spark, os.path.join(data_root(), "sf0.001"))
    names = register_table_functions(spark, src.employees, src.deals, src.interregional, prefix="plan_")
    plan = plan_text(spark.sql(f"SELECT * FROM {names['agent_month_activity']}(DATE '2025-11-15')"))
    assert "GreaterThanOrEqual(date_deal_findep,2025-11-01T00:00)" in plan
    assert "LessThan(date_close_month,2025-12-01T00:00)" in plan
    assert not any(op in plan for op in FORBIDDEN)


def test_snapshot_copies_shuffle_hashes_not_rows(spark):
    from salespulse.plans.quality import profile_employee_rows

    plan = plan_text(profile_employee_rows(Sources(spark, os.path.join(data_root(), "sf0.001")).employees))
    sections = plan.split("\n\n")
    shuffles = [s for s in sections if s.lstrip().split("\n", 1)[0].endswith(") Exchange")]
    assert any("hashpartitioning(_h1" in s for s in shuffles)
    whole_rows = [s for s in shuffles if "employee_name" in s]
    # With small flag tables the only whole-row shuffle is the final regroup of
    # failing rows, which is partially aggregated (it carries a count) first.
    assert len(whole_rows) == 1 and "count#" in whole_rows[0].split("Arguments", 1)[0]
