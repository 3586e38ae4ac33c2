"""Sketch-based estimates stay within their error bounds of the exact answers."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from salespulse.plans import analytics, history
from salespulse.plans.monthly import agent_activity
from salespulse.sources.tables import Sources


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def src(spark, request):
    return Sources(spark, os.path.join(data_root(), request.param))


def test_distinct_agent_estimates(src):
    first, last = dt.date(2024, 1, 1), dt.date(2025, 12, 1)
    estimate = analytics.approx_city_dealing_agents(src.employees, src.deals, src.interregional, first, last)
    exact = (
        history.agent_activity_history(src.employees, src.deals, src.interregional, first, last)
        .groupBy(F.col("date_slice").alias("month"), "city_name")
        .agg(F.count_distinct("rieltor_id").alias("exact"))
    )
    joined = exact.join(estimate, [exact.month == estimate.month, exact.city_name.eqNullSafe(estimate.city_name)], "full_outer")
    rows = joined.collect()
    assert all(r.exact is not None and r.agents_estimate is not None for r in rows)
    errors = [abs(r.agents_estimate - r.exact) / r.exact for r in rows]
    assert all(r.agents_estimate == r.exact for r in rows if r.exact < 20)
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_tenure_quantiles_within_rank_error(src):
    month = dt.date(2025, 11, 1)
    result = {r.city_name: r for r in analytics.approx_tenure_quantiles(src.employees, src.deals, src.interregional, month).collect()}
    values = (
        agent_activity(src.employees, src.deals, src.interregional, month)
        .where(F.col("old_experience_ten_days").isNotNull())
        .select("city_name", "rieltor_id", "old_experience_ten_days").distinct().collect()
    )
    per_city = {}
    for row in values:
        per_city.setdefault(row.city_name, []).append(row.old_experience_ten_days)
    assert set(per_city) == set(result)
    for city, vals in per_city.items():
        vals.sort()
        n = len(vals)
        row = result[city]
        assert row.n == n
        for q, got in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def _within_rank(vals, got, q=0.5):
    vals = sorted(vals)
    n = len(vals)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(vals) if v == got]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= 0.001 * n + 1


def test_city_tenure_trend_medians_and_counts(src):
    from salespulse.operators.roster import active_roster

    first, last = dt.date(2025, 9, 1), dt.date(2025, 12, 1)
    result = {
        (r.month, r.city_name): r
        for r in history.city_tenure_trend(src.employees, src.deals, src.interregional, first, last).collect()
    }
    dealing, roster = {}, {}
    for row in (
        agent_activity(src.employees, src.deals, src.interregional, first, last)
        .where(F.col("old_experience_ten_days").isNotNull())
        .select("date_slice", "city_name", "rieltor_id", "old_experience_ten_days").distinct().collect()
    ):
        dealing.setdefault((row.date_slice, row.city_name), []).append(row.old_experience_ten_days)
    for row in (
        active_roster(src.employees, first, last)
        .where(F.col("old_experience_month").isNotNull())
        .select(F.to_date("date_slice").alias("month"), "city_name", "rieltor_id", "old_experience_month")
        .distinct().collect()
    ):
        roster.setdefault((row.month, row.city_name), []).append(row.old_experience_month)
    assert set(result) == set(dealing) | set(roster)
    for key, row in result.items():
        assert row.dealing_agents == len(dealing.get(key, []))
        assert row.roster_agents == len(roster.get(key, []))
        if key in dealing:
            assert _within_rank(dealing[key], row.dealing_median_tenure)
        else:
            assert row.dealing_median_tenure is None
        if key in roster:
            assert _within_rank(roster[key], row.roster_median_tenure)
        else:
            assert row.roster_median_tenure is None


def test_first_deal_lag_against_brute_force(src):
    from salespulse.operators.roster import sales_roster

    first, last = dt.date(2024, 1, 1), dt.date(2025, 12, 1)
    got = {(r.hire_month, r.city_name): r for r in history.first_deal_lag(src.employees, src.deals, src.interregional, first, last).collect()}

    def nulls_first(value, empty):
        return (value is not None, value if value is not None else empty)

    latest = {}
    for r in sales_roster(src.employees, first, last).where(F.col("date_employment").isNotNull()).collect():
        key = (r.date_slice, nulls_first(r.city_name, ""), nulls_first(r.date_employment, dt.date.min))
        if r.rieltor_id not in latest or key > latest[r.rieltor_id][0]:
            latest[r.rieltor_id] = (key, r.city_name, r.date_employment.replace(day=1))
    first_deal = {}
    for r in agent_activity(src.employees, src.deals, src.interregional, first, last).select("date_slice", "rieltor_id").collect():
        if r.rieltor_id not in first_deal or r.date_slice < first_deal[r.rieltor_id]:
            first_deal[r.rieltor_id] = r.date_slice
    groups = {}
    for agent, (_, city, hired) in latest.items():
        if first <= hired <= last:
            deal = first_deal.get(agent)
            lag = None if deal is None else (deal.year - hired.year) * 12 + deal.month - hired.month
            groups.setdefault((hired, city), []).append(lag)
    assert set(got) == set(groups)
    for key, lags in groups.items():
        row = got[key]
        known = [v for v in lags if v is not None]
        assert row.hired_agents == len(lags) and row.agents_with_deal == len(known)
        if known:
            assert math.isclose(row.avg_months_to_first_deal, sum(known) / len(known))
            assert _within_rank(known, row.median_months_to_first_deal)
        else:
            assert row.median_months_to_first_deal is None and row.avg_months_to_first_deal is None
