"""A small hand-built world: six agents, eight local deals, four commissions.

All names, cities and rows are made up for the tests. The run date is
2025-11-15, so the reporting month is November 2025. Fields not under test
take values that pass every filter; all agents share one sales head and
one team lead.
"""

from __future__ import annotations

import datetime as dt

from salespulse import schemas

AS_OF = dt.date(2025, 11, 15)
MONTH = dt.date(2025, 11, 1)
IN_MONTH = dt.datetime(2025, 11, 15, 10, 0, 0)

# agent -> (id, city, hire date, HR tenure, work status, priority)
AGENTS = {
    "A": (1, "Alpha", dt.date(2025, 8, 10), 3, "В работе", True),
    "B": (2, "Alpha", dt.date(2025, 8, 11), 4, "В работе", True),
    "C": (3, "Beta", dt.date(2025, 5, 10), 6, "В работе", True),
    "D": (4, "Beta", dt.date(2025, 12, 15), None, "В работе", True),
    "E": (5, "Beta", dt.date(2024, 1, 20), 22, "На больничном", True),
    "F": (6, "Alpha", dt.date(2025, 1, 5), 10, "В работе", False),
}


def employees_rows():
    rows = []
    for name, (agent_id, city, hired, tenure, status, priority) in AGENTS.items():
        rows.append((
            MONTH, agent_id, f"Agent {name}", city, 1, "Directorate 1", 10, "Head 10", 100, "Lead 100",
            hired, tenure, "Специалист отдела продаж", "Риэлтор", "Отдел продаж", priority, False, status, "active",
        ))
    return rows


def _local(deal_id, agent, city, cls, when=IN_MONTH, group0="нет", side="Покупка"):
    agent_id = AGENTS[agent][0] if agent else None
    return (deal_id, agent_id, city, cls, group0, side, False, when, dt.datetime(2025, 12, 2))


def deals_rows():
    return [
        _local(11, "A", "Alpha", "Квартира", when=dt.datetime(2025, 11, 1, 0, 0, 0), group0="Нет"),
        _local(12, "A", "Beta", "Загородная", when=dt.datetime(2025, 11, 30, 23, 59, 59), side="ПРОДАЖА"),
        _local(13, "B", "Alpha", "Новостройка", when=dt.datetime(2025, 12, 1, 0, 0, 0)),
        _local(14, "E", "Beta", "Гараж"),
        _local(15, "D", "Beta", "Прочие поступления"),
        _local(16, "F", "Alpha", "Вторичная"),
        _local(17, "B", "Alpha", "Вторичная", group0=None),
        _local(18, "E", "Beta", None),
    ]


def _remote(commission_id, agent, city, cls, kosmos, ticket, revenue, subtype="Частный"):
    status = "Закрыта (успех)" if kosmos == 0 else "Закрыта"
    return (commission_id, AGENTS[agent][0], city, cls, "нет", True, IN_MONTH, kosmos, status, subtype, ticket,
            revenue, dt.datetime(2025, 12, 2))


def interregional_rows():
    return [
        _remote(21, "B", "Alpha", "Коммерческая", 0, "Покупка коммерческой", "Комиссия (услуга)"),
        _remote(22, "C", "Beta", "Коммерческая", 0, "Продажа коммерческой", "Комиссия (услуга)"),
        _remote(23, "C", "Beta", "Новостройки", 1, "Покупка", "Сделка", subtype=None),
        _remote(24, "A", "Alpha", "Новостройка", 0, "Покупка вторичная", "Комиссия (услуга)", subtype=None),
    ]


def frames(spark):
    return (
        spark.createDataFrame(employees_rows(), schemas.EMPLOYEES),
        spark.createDataFrame(deals_rows(), schemas.DEALS),
        spark.createDataFrame(interregional_rows(), schemas.INTERREGIONAL),
    )
