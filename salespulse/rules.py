"""Business vocabulary of the monthly sales-force reports.

Every value here must match the source systems exactly (case and white
space included), so they are kept together, as plain text, in one place.
"""

from __future__ import annotations

# Roster eligibility: the HR position and the work type of a sales agent.
SALES_SPECIALIST = "Специалист отдела продаж"
AGENT_WORK_TYPE = "Риэлтор"

# Departments shared by both rosters.
SHARED_DEPARTMENTS = (
    "Отдел новостроек",
    "Отдел продаж",
    "Департамент межрегиональных сделок",
    "Департамент новостроек",
    "Департамент продаж",
    "Отдел загородной недвижимости",
    "Отдел коммерческой недвижимости",
)

# The eligible (sales) roster adds the interregional and international office.
SALES_DEPARTMENTS = SHARED_DEPARTMENTS + ("Отдел межрегиональных и международных сделок",)

# The active (headcount) roster adds the commercial real-estate directorate.
ACTIVE_DEPARTMENTS = SHARED_DEPARTMENTS + ("Департамент коммерческой недвижимости",)

# Work statuses that count as active on the headcount roster.
ACTIVE_STATUSES = ("В ежегодном отпуске", "В работе", "Приостановить прием заявок")

# Deal-feed markers, compared after lower-casing: group-0 "no", and the
# purchase and sale sides of a deal.
GROUP0_NO = "нет"
DEAL_SIDES = ("покупка", "продажа")

# Property classes: the object_class values behind each of the five flags.
CLASS_VALUES = {
    "country_house": ("Загородная",),
    "secondary_apartment": ("Вторичная", "Квартира"),
    "commercial": ("Коммерческая",),
    "new_building": ("Новостройка", "Новостройки"),
    "other_income": ("Прочие поступления",),
}
FLAGS = tuple(CLASS_VALUES)
CLASSIFIED_VALUES = tuple(v for values in CLASS_VALUES.values() for v in values)

# Interregional commissions come from two source systems, told apart by
# `kosmos`; each has its own closed status.
CLOSED_STATUS_SYSTEM0 = "Закрыта (успех)"
CLOSED_STATUS_SYSTEM1 = "Закрыта"

# Subtype excluded in the first system ("general").
GENERAL_SUBTYPE = "Общий"

# Strict rules, first system: approved ticket types and commission types.
TICKET_TYPES = (
    "Новостройки",
    "Покупка вторичная",
    "Покупка гаражи",
    "Покупка загородной",
    "Покупка коммерческой",
    "Продажа вторичная",
    "Продажа гаражи",
    "Продажа загородной",
)
COMMISSION_TYPES = (
    "Комиссия (покупатель / наниматель)",
    "Комиссия (продавец / наймодатель)",
    "Комиссия (услуга)",
)

# Second system: the revenue type of a deal.
DEAL_REVENUE = "Сделка"

# Pattern rules, first system: a general ticket (any case) is excluded and any
# revenue starting with "commission" (any case) is accepted.
GENERAL_TICKET = "общее"
COMMISSION_PREFIX = "комиссия"

# Tenure buckets, in months, inclusive: label -> (low, high); None is open.
TENURE_BUCKETS = (("0_3", 0, 3), ("3_6", 4, 6), ("6_plus", 7, None))
BUCKET_LABELS = tuple(label for label, _, _ in TENURE_BUCKETS)

# Run dates on days 1-3 still report the previous month.
GRACE_DAYS = 3

# Hires on days 1-10 of a month count that month in computed tenure.
TENURE_CUTOFF_DAY = 10

# Interregional filter policies, from strictest to loosest.
POLICIES = ("strict", "pattern", "all")
