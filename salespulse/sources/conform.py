"""Conforming the raw feeds to the reporting column names.

The raw feeds arrive under their source systems' names. Each feed has its
own source-to-target dictionary; values are copied as they are, with no
trimming, re-casing or validation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Raw deal feed: source column -> reporting column. date_deal_fin feeds two
# targets, and revenue_type takes type_platezh, else deal_or_service.
DEAL_DICTIONARY = {
    "date_deal_fin": ("date_deal_findep", "date_close_month"),
    "status_deal": ("deal_status",),
    "city_name": ("city_name",),
    "podtip": ("deal_sub_type",),
    "status_priority": ("employee_status_priority",),
    "uchit": ("msd_rieltor_result",),
    "department_name": ("department_name",),
    "type_position": ("employee_type",),
    "group_0_day_deal": ("employee_group_0",),
    "type_ticket": ("mortgage_ticket_type",),
}
REVENUE_SOURCES = ("type_platezh", "deal_or_service")

# Raw deposit feed: source column -> reporting column.
DEPOSIT_DICTIONARY = {
    "date_deposit": "date_deposit",
    "work_status": "employee_work_status",
    "status_deposit": "deposit_status",
    "user_status": "employee_status",
    "uchit": "employee_work_type",
    "group_o": "employee_group_0",
    "status_priority": "employee_status_priority",
    "department": "department_name",
}

CONFORMED_DEAL_COLUMNS = [
    "deal_id",
    "rieltor_id",
    "date_deal_findep",
    "date_close_month",
    "deal_status",
    "city_name",
    "object_class",
    "deal_sub_type",
    "employee_status_priority",
    "msd_rieltor_result",
    "department_name",
    "employee_type",
    "employee_group_0",
    "mortgage_ticket_type",
    "revenue_type",
    "loaded_at",
]

CONFORMED_DEPOSIT_COLUMNS = [
    "deposit_id",
    "rieltor_id",
    "date_deposit",
    "employee_work_status",
    "deposit_status",
    "employee_status",
    "employee_work_type",
    "employee_group_0",
    "employee_status_priority",
    "department_name",
    "city_name",
    "loaded_at",
]


def conform_deals(raw: DataFrame) -> DataFrame:
    """Raw deal feed -> conformed deal feed, one row per raw row."""
    renamed = {}
    for source, targets in DEAL_DICTIONARY.items():
        for target in targets:
            renamed[target] = F.col(source)
    renamed["revenue_type"] = F.coalesce(*[F.col(c) for c in REVENUE_SOURCES])
    kept = {c: F.col(c) for c in ("deal_id", "rieltor_id", "object_class", "loaded_at")}
    columns = {**kept, **renamed}
    return raw.select([columns[c].alias(c) for c in CONFORMED_DEAL_COLUMNS])


def conform_deposits(raw: DataFrame) -> DataFrame:
    """Raw deposit feed -> conformed deposit feed, one row per raw row."""
    columns = {target: F.col(source) for source, target in DEPOSIT_DICTIONARY.items()}
    columns.update({c: F.col(c) for c in ("deposit_id", "rieltor_id", "city_name", "loaded_at")})
    return raw.select([columns[c].alias(c) for c in CONFORMED_DEPOSIT_COLUMNS])


def write_conformed(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write a conformed feed as a new Parquet table at `path` (which must not exist)."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
