"""Laws the reports obey, checked on the odd tables (NULLs, repeats, repeated keys)."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from salespulse.operators.feeds import classified_deals, interregional_deals
from salespulse.operators.roster import sales_roster
from salespulse.plans import analytics, history, monthly
from salespulse.plans.quality import unmatched_deals
from salespulse.schemas import ACTIVITY_COLUMNS, ACTIVITY_KEY, FLAG_COLUMNS
from salespulse.sources.tables import Sources

MONTH, AS_OF = dt.date(2025, 11, 1), dt.date(2025, 11, 15)


@pytest.fixture(scope="module")
def src(spark):
    return Sources(spark, os.path.join(data_root(), "odd"))


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_policies_nest(src):
    strict, pattern, everything = (bag(interregional_deals(src.interregional, MONTH, policy=p)) for p in ("strict", "pattern", "all"))
    assert not strict - pattern and not pattern - everything
    assert sum(strict.values()) < sum(pattern.values()) < sum(everything.values())


def test_deal_details_pattern_contains_strict(src):
    strict = bag(monthly.deal_details(src.employees, src.deals, src.interregional, AS_OF, "strict"))
    pattern = bag(monthly.deal_details(src.employees, src.deals, src.interregional, AS_OF, "pattern"))
    assert not strict - pattern


def test_activity_equals_join_then_group(src):
    """The pre-aggregated slice equals a brute-force join of every deal with every roster row."""
    roster = sales_roster(src.employees, MONTH)
    deals = classified_deals(src.deals, src.interregional, MONTH, with_month=True).drop("city_name")
    brute = (
        deals.join(roster, ["date_slice", "rieltor_id"])
        .groupBy(*ACTIVITY_KEY)
        .agg(*[F.bool_or(f).alias(f) for f in FLAG_COLUMNS])
        .select(*ACTIVITY_COLUMNS)
    )
    fast = monthly.agent_month_activity(src.employees, src.deals, src.interregional, AS_OF)
    assert bag(fast) == bag(brute)
    assert fast.count() == fast.distinct().count()


def test_legacy_differs_only_in_crossed_flags(src):
    plain = monthly.agent_month_activity(src.employees, src.deals, src.interregional, AS_OF)
    legacy = monthly.agent_month_activity(src.employees, src.deals, src.interregional, AS_OF, legacy_swap=True)
    keep = [c for c in ACTIVITY_COLUMNS if c not in ("commercial", "new_building")]
    assert bag(plain.select(*keep)) == bag(legacy.select(*keep))


def test_pivot_totals_and_bucket_counts(src):
    for report in (
        monthly.city_roster_pivot(src.employees, MONTH),
        monthly.city_deals_pivot(src.employees, src.deals, src.interregional, MONTH),
        monthly.city_deposits_pivot(src.employees, src.raw_deposits, MONTH),
    ):
        for row in report.collect():
            cells = [row.experience_0_3, row.experience_3_6, row.experience_6_plus]
            assert 0 not in cells and row["sum"] == sum(c or 0 for c in cells) > 0
    pivot = monthly.tenure_pivot_report(src.employees, src.deals, src.interregional, AS_OF)
    for row in pivot.collect():
        assert row.experience == row.experience_0_3 + row.experience_3_6 + row.experience_6_plus
        assert row.old_experience == row.old_experience_0_3 + row.old_experience_3_6 + row.old_experience_6_plus


def test_tenure_pivot_all_counts_at_least_strict(src):
    key = ["city_name", "hsd_name", "msd_name", "rieltor_name"]
    strict = {tuple(r[k] for k in key): r for r in monthly.tenure_pivot_report(src.employees, src.deals, src.interregional, AS_OF).collect()}
    everything = {tuple(r[k] for k in key): r for r in monthly.tenure_pivot_report(src.employees, src.deals, src.interregional, AS_OF, "all").collect()}
    for group, row in strict.items():
        assert everything[group].experience >= row.experience
        assert everything[group].old_experience >= row.old_experience


def test_unmatched_plus_matched_is_every_classified_deal(src):
    classified = classified_deals(src.deals, src.interregional, MONTH)
    agents = sales_roster(src.employees, MONTH).select("rieltor_id").distinct()
    matched = classified.join(agents, "rieltor_id", "left_semi")
    unmatched = unmatched_deals(src.employees, src.deals, src.interregional, MONTH).drop("reason")
    assert bag(matched.select(*classified.columns)) + bag(unmatched) == bag(classified)


def test_churn_adds_up(spark, src):
    churn = history.dealing_agent_churn(spark, src.employees, src.deals, src.interregional,
                                        dt.date(2024, 2, 1), dt.date(2025, 12, 1))
    rows = churn.collect()
    assert len(rows) == 23
    for row in rows:
        assert row.agents == row.retained + row.new_agents


def test_streaks_are_consistent(src):
    streaks = history.agent_activity_streaks(src.employees, src.deals, src.interregional,
                                             dt.date(2024, 1, 1), dt.date(2025, 12, 1))
    for row in streaks.collect():
        assert 1 <= row.longest_streak <= row.active_months
        assert 0 <= row.current_streak <= row.longest_streak
        assert row.first_month <= row.last_month
        assert (row.current_streak > 0) == (row.last_month == dt.date(2025, 12, 1))


def test_top_agents_ranks(src):
    top = analytics.top_agents_by_deals(src.employees, src.deals, src.interregional, MONTH, 3)
    by_city = {}
    for row in top.collect():
        by_city.setdefault(row.city_name, []).append((row.rank, row.deals, row.rieltor_id))
    for ranks in by_city.values():
        ranks.sort()
        assert [r for r, _, _ in ranks] == list(range(1, len(ranks) + 1)) and len(ranks) <= 3
        assert [(-d, i) for _, d, i in ranks] == sorted((-d, i) for _, d, i in ranks)


def test_class_switches_are_consistent(src):
    switches = history.agent_class_switches(src.employees, src.deals, src.interregional,
                                            dt.date(2024, 1, 1), dt.date(2025, 12, 1))
    rows = switches.collect()
    assert rows
    for row in rows:
        assert row.continuing_agents >= row.switched >= row.widened + row.narrowed
        assert row.month >= dt.date(2024, 1, 1)
