"""Reports over a hand-built world whose results were worked out by hand."""

from __future__ import annotations

import pytest

from fixture_rows import AS_OF, MONTH, frames
from salespulse.operators.feeds import classified_deals, deal_feed
from salespulse.operators.roster import active_roster, sales_roster
from salespulse.plans import monthly


@pytest.fixture(scope="module")
def world(spark):
    return frames(spark)


@pytest.mark.parametrize("policy,rows", [("strict", 8), ("pattern", 9), ("all", 10)])
def test_feed_rows_per_policy(world, policy, rows):
    _, deals, interregional = world
    assert deal_feed(deals, interregional, MONTH, policy=policy).count() == rows


def test_deal_count(world):
    _, deals, interregional = world
    assert monthly.deal_count(deals, interregional, AS_OF).first()["count"] == 8


@pytest.mark.parametrize("policy,rows", [("strict", 5), ("pattern", 6), ("all", 7)])
def test_deal_detail_rows(world, policy, rows):
    employees, deals, interregional = world
    assert monthly.deal_details(employees, deals, interregional, AS_OF, policy).count() == rows


def _pivot(df):
    return {
        (r.city_name, r.rieltor_name): (r.experience_ten_days, r.old_experience_ten_days, r)
        for r in df.collect()
    }


def test_tenure_pivot_strict(world):
    employees, deals, interregional = world
    rows = _pivot(monthly.tenure_pivot_report(employees, deals, interregional, AS_OF, "strict"))
    sums = {key: value[:2] for key, value in rows.items()}
    assert sums == {
        ("Alpha", "Agent A"): (3, 4),
        ("Beta", "Agent A"): (3, 4),
        ("Alpha", "Agent B"): (4, 3),
        ("Beta", "Agent C"): (6, 7),
        ("Beta", "Agent D"): (None, -1),
    }
    d = rows[("Beta", "Agent D")][2]
    assert (d.experience, d.old_experience, d.experience_0_3, d.old_experience_6_plus) == (0, 0, 0, 0)
    a = rows[("Alpha", "Agent A")][2]
    assert (a.experience_0_3, a.old_experience_3_6, a.experience, a.old_experience) == (1, 1, 1, 1)


def test_tenure_pivot_all_commissions(world):
    employees, deals, interregional = world
    sums = {k: v[:2] for k, v in _pivot(monthly.tenure_pivot_report(employees, deals, interregional, AS_OF, "all")).items()}
    assert sums[("Alpha", "Agent A")] == (6, 8)
    assert sums[("Beta", "Agent C")] == (12, 14)


def _flags(df):
    names = ("country_house", "secondary_apartment", "commercial", "new_building", "other_income")
    return {r.rieltor_name: {n for n in names if r[n]} for r in df.collect()}


def test_agent_month_activity_flags(world):
    employees, deals, interregional = world
    flags = _flags(monthly.agent_month_activity(employees, deals, interregional, AS_OF))
    assert flags == {
        "Agent A": {"country_house", "secondary_apartment", "new_building"},
        "Agent B": {"commercial"},
        "Agent C": {"commercial", "new_building"},
        "Agent D": {"other_income"},
    }


def test_legacy_swap_crosses_interregional_flags(world):
    employees, deals, interregional = world
    flags = _flags(monthly.agent_month_activity(employees, deals, interregional, AS_OF, legacy_swap=True))
    assert flags["Agent A"] == {"country_house", "secondary_apartment", "commercial"}
    assert flags["Agent B"] == {"new_building"}
    assert flags["Agent C"] == {"commercial", "new_building"}


def test_city_deals_pivot(world):
    employees, deals, interregional = world
    rows = {
        r.city_name: (r.experience_0_3, r.experience_3_6, r.experience_6_plus, r["sum"])
        for r in monthly.city_deals_pivot(employees, deals, interregional, MONTH).collect()
    }
    assert rows == {"Alpha": (1, 1, None, 2), "Beta": (None, 1, None, 1)}


def test_classified_rows_have_one_flag(world):
    _, deals, interregional = world
    for row in classified_deals(deals, interregional, MONTH).collect():
        flags = [row[n] for n in ("country_house", "secondary_apartment", "commercial", "new_building", "other_income")]
        assert flags.count(True) == 1 and None not in flags


def test_active_roster_excludes_sick_leave_and_secondary_positions(world):
    employees, _, _ = world
    assert {r.rieltor_id for r in active_roster(employees, MONTH).collect()} == {1, 2, 3, 4}
    assert {r.rieltor_id for r in sales_roster(employees, MONTH).collect()} == {1, 2, 3, 4, 5}
