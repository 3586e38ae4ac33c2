"""Rehired agents, idle alerts, city ranks, anomalies and stored summaries against direct computations."""

from __future__ import annotations

import datetime as dt
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_root
from salespulse import jobs
from salespulse.plans import careers, cities, summaries
from salespulse.plans.history import agent_activity_history
from salespulse.session import run_dir
from salespulse.sources.tables import Sources
from salespulse.streaming.alerts import idle_alerts

FIRST, LAST = dt.date(2024, 1, 1), dt.date(2025, 12, 1)


@pytest.fixture(scope="module")
def src(spark):
    return Sources(spark, os.path.join(data_root(), "sf0.001"))


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_rehired_agents_are_all_names_within_two_edits(spark):
    pick = random.Random(4)
    word = lambda n: "".join(pick.choice("абв") for _ in range(n))  # few letters, so that many made-up names are close
    names = [word(pick.randrange(0, 9)) for _ in range(150)] + ["Ёлкина  Анна", "ёлкина анна ", "Елкина Анна", None]
    day = lambda: dt.date(2020, 1, 1) + dt.timedelta(days=pick.randrange(1500))
    employees = [(i % 100, pick.choice(names), pick.choice(["Х", "У", None]), pick.choice([day(), None])) for i in range(300)]
    former = [(i, pick.choice(names), pick.choice(["Х", "У", None]), pick.choice([day(), None]), day()) for i in range(120)]
    found = careers.rehired_agents(
        spark.createDataFrame(employees + employees[:50], "employee_id long, employee_name string, city_name string, date_employment date"),
        spark.createDataFrame(former, "former_id long, employee_name string, city_name string, date_employment date, date_dismissal date"),
    ).collect()
    plain, expected = lambda name: " ".join(name.lower().split()), {}
    for e, name, city, hired in employees:
        for f, old, old_city, began, left in former:
            if None in (name, city, hired, old) or city != old_city or hired <= left or (n := edits(plain(name), plain(old))) > 2:
                continue
            months = None if began is None else (left.year - began.year) * 12 + left.month - began.month
            least, first, _ = expected.get((e, f), (9, dt.date.max, None))
            expected[e, f] = min(n, least), min(hired, first), months
    assert expected and {(r.employee_id, r.former_id): (r.edits, r.rehired_on, r.prior_months) for r in found} == expected
    assert all(r.candidates == sum(f == r.former_id for _, f in expected) for r in found)


def test_late_deal_days_remove_and_move_alerts(spark, src):
    agents = [r[0] for r in src.employees.where("employee_status_priority and period = '2025-11-01'").select("employee_id").distinct().limit(50).collect()]
    table = lambda days: spark.createDataFrame([(a, d) for a in agents for d in days], "rieltor_id long, day date")
    alerts = lambda days, as_of: {tuple(r)[1:] for r in idle_alerts(table(days), src.employees, 45, as_of).collect()}
    first, later = dt.date(2025, 9, 20), dt.date(2025, 11, 20)
    due = first + dt.timedelta(days=45)
    assert alerts([first], due - dt.timedelta(days=1)) == set()
    assert alerts([first, first], due) == {(first, due, None)}  # due without another deal
    assert alerts([first, later], later) == {(first, due, later)}
    late = dt.date(2025, 10, 20)  # a late row within 45 days of both
    assert alerts([first, later, late], later) == set()


def test_page_rank_solves_its_equation(spark):
    pick = random.Random(2)
    flows = [(f"c{pick.randrange(12)}", f"c{pick.randrange(16)}", pick.randrange(1, 50)) for _ in range(60)]
    table = spark.createDataFrame(flows, "agent_city string, deal_city string, deals long").groupBy("agent_city", "deal_city").agg(F.sum("deals").alias("deals"))
    ranks = {r.city_name: r["rank"] for r in cities.weighted_page_rank(table).collect()}
    names = sorted(ranks)
    sent = np.zeros((len(names), len(names)))
    for a, b, n in flows:
        sent[names.index(a), names.index(b)] += n
    sent[sent.sum(axis=1) == 0] = 1
    step = (sent / sent.sum(axis=1, keepdims=True)).T
    exact = np.linalg.solve(np.eye(len(names)) - 0.85 * step, np.full(len(names), 0.15 / len(names)))
    assert abs(np.array([ranks[n] for n in names]) / exact - 1).max() < 1e-4
    assert cities.weighted_page_rank(table.limit(0)).count() == 0


def test_later_deals_never_change_a_months_range(spark, src):
    def judged(deals):
        rows = cities.city_deal_anomalies(deals, src.interregional, src.cities, FIRST, dt.date(2025, 1, 1), LAST).collect()
        return {(r.month, r.city_name): (r.expected, r.low, r.high) for r in rows}

    whole, cut = judged(src.deals), judged(src.deals.where("date_deal_findep < '2025-07-01'"))
    early = {k for k in whole if k[0] <= dt.date(2025, 7, 1)}
    assert early and all(whole[k] == cut[k] for k in early)
    assert all(0 <= low <= expected <= high for expected, low, high in whole.values())


def test_ranges_are_answered_from_stored_summaries(spark, src):
    activity = agent_activity_history(src.employees, src.deals, src.interregional, FIRST, LAST)
    path, months = run_dir(spark, "test-summaries"), [dt.date(2025, 10, 1), dt.date(2025, 11, 1)]
    summaries.store_summaries(summaries.month_summaries(activity), months, path)
    summaries.store_summaries(summaries.month_summaries(activity.limit(0)), [months[0]], path)  # October is replaced by nothing
    summaries.store_summaries(summaries.month_summaries(activity), [months[0]], path)
    found = summaries.activity_range_summary(summaries.read_summaries(spark, path), [(months[0], months[1]), (months[1], months[1])])
    rows = activity.where(F.col("date_slice").isin(*months)).select("date_slice", "city_name", "rieltor_id", F.col("old_experience_ten_days").alias("tenure")).toPandas()
    assert found.count() > 2
    for r in found.collect():
        own = rows[(rows["date_slice"] >= r.first_month) & (rows["date_slice"] <= r.last_month)]
        if r.level == "city":
            own = own[own["city_name"].isna() if r.city_name is None else own["city_name"] == r.city_name]
        tenures = sorted(own["tenure"].dropna())
        agents = own["rieltor_id"].nunique()
        assert r.n == len(tenures) and abs(r.agents_estimate - agents) <= 0.05 * agents
        assert [r.p50, r.p90] == [tenures[-(-len(tenures) * q // 10) - 1] if tenures else None for q in (5, 9)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["rehired_agents", "city_flow_rank", "city_deal_anomalies", "activity_range_summary"])
def test_jobs_run_over_the_tables(spark, name, folder):
    rows = getattr(jobs, name)(spark, os.path.join(data_root(), folder))
    assert rows.count() == rows.distinct().count()
