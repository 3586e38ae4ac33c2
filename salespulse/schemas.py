"""Declared schemas of the input tables and of the report outputs.

Inputs are always read with these schemas, never inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T


EMPLOYEES = T.StructType(
    [
        T.StructField("period", T.DateType()),
        T.StructField("employee_id", T.LongType()),
        T.StructField("employee_name", T.StringType()),
        T.StructField("city_name", T.StringType()),
        T.StructField("hrm_id", T.IntegerType()),
        T.StructField("hrm_name", T.StringType()),
        T.StructField("hsd_id", T.IntegerType()),
        T.StructField("hsd_name", T.StringType()),
        T.StructField("msd_id", T.IntegerType()),
        T.StructField("msd_name", T.StringType()),
        T.StructField("date_employment", T.DateType()),
        T.StructField("experience_month", T.IntegerType()),
        T.StructField("employee_type", T.StringType()),
        T.StructField("employee_work_type", T.StringType()),
        T.StructField("department_name", T.StringType()),
        T.StructField("employee_status_priority", T.BooleanType()),
        T.StructField("employee_group_0", T.BooleanType()),
        T.StructField("employee_work_status", T.StringType()),
        T.StructField("employee_status", T.StringType()),
    ]
)

DEALS = T.StructType(
    [
        T.StructField("deal_id", T.LongType()),
        T.StructField("rieltor_id", T.LongType()),
        T.StructField("city_name", T.StringType()),
        T.StructField("object_class", T.StringType()),
        T.StructField("employee_group_0", T.StringType()),
        T.StructField("deal_type_sell_buyer", T.StringType()),
        T.StructField("scripts_indicator", T.BooleanType()),
        T.StructField("date_deal_findep", T.TimestampNTZType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

INTERREGIONAL = T.StructType(
    [
        T.StructField("commission_id", T.LongType()),
        T.StructField("rieltor_id", T.LongType()),
        T.StructField("city_name", T.StringType()),
        T.StructField("object_class", T.StringType()),
        T.StructField("employee_group_0", T.StringType()),
        T.StructField("scripts_indicator", T.BooleanType()),
        T.StructField("date_close_month", T.TimestampNTZType()),
        T.StructField("kosmos", T.IntegerType()),
        T.StructField("deal_status", T.StringType()),
        T.StructField("deal_sub_type", T.StringType()),
        T.StructField("mortgage_ticket_type", T.StringType()),
        T.StructField("revenue_type", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

RAW_DEALS = T.StructType(
    [
        T.StructField("deal_id", T.LongType()),
        T.StructField("rieltor_id", T.LongType()),
        T.StructField("date_deal_fin", T.TimestampNTZType()),
        T.StructField("status_deal", T.StringType()),
        T.StructField("city_name", T.StringType()),
        T.StructField("object_class", T.StringType()),
        T.StructField("podtip", T.StringType()),
        T.StructField("status_priority", T.BooleanType()),
        T.StructField("uchit", T.StringType()),
        T.StructField("department_name", T.StringType()),
        T.StructField("type_position", T.StringType()),
        T.StructField("group_0_day_deal", T.StringType()),
        T.StructField("type_ticket", T.StringType()),
        T.StructField("type_platezh", T.StringType()),
        T.StructField("deal_or_service", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

RAW_DEPOSITS = T.StructType(
    [
        T.StructField("deposit_id", T.LongType()),
        T.StructField("rieltor_id", T.LongType()),
        T.StructField("date_deposit", T.TimestampNTZType()),
        T.StructField("work_status", T.StringType()),
        T.StructField("status_deposit", T.StringType()),
        T.StructField("user_status", T.StringType()),
        T.StructField("uchit", T.StringType()),
        T.StructField("group_o", T.BooleanType()),
        T.StructField("status_priority", T.BooleanType()),
        T.StructField("department", T.StringType()),
        T.StructField("city_name", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

CITIES = T.StructType(
    [
        T.StructField("city_name", T.StringType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("region_name", T.StringType()),
        T.StructField("is_foreign", T.BooleanType()),
        T.StructField("office_opened", T.DateType()),
    ]
)

FORMER_EMPLOYEES = T.StructType(
    [
        T.StructField("former_id", T.LongType()),
        T.StructField("employee_name", T.StringType()),
        T.StructField("city_name", T.StringType()),
        T.StructField("date_employment", T.DateType()),
        T.StructField("date_dismissal", T.DateType()),
    ]
)

INPUTS = {
    "employees": EMPLOYEES,
    "deals": DEALS,
    "interregional": INTERREGIONAL,
    "raw_deals": RAW_DEALS,
    "raw_deposits": RAW_DEPOSITS,
    "cities": CITIES,
    "former_employees": FORMER_EMPLOYEES,
}

# Partition column of the deal feeds in the loaded layout: the deal month.
FEED_MONTH = "deal_month"

# Output column orders shared by several reports.
FLAG_COLUMNS = ["country_house", "secondary_apartment", "commercial", "new_building", "other_income"]
TENURE_COLUMNS = ["experience_ten_days", "old_experience_ten_days", "experience", "old_experience"]

ACTIVITY_KEY = [
    "date_slice",
    "city_name",
    "hrm_id",
    "hrm_name",
    "hsd_id",
    "hsd_name",
    "msd_id",
    "msd_name",
    "rieltor_id",
    "rieltor_name",
] + TENURE_COLUMNS
ACTIVITY_COLUMNS = ACTIVITY_KEY[:10] + FLAG_COLUMNS + TENURE_COLUMNS
MART_COLUMNS = ["id"] + ACTIVITY_COLUMNS

MART = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("date_slice", T.DateType()),
        T.StructField("city_name", T.StringType()),
        T.StructField("hrm_id", T.IntegerType()),
        T.StructField("hrm_name", T.StringType()),
        T.StructField("hsd_id", T.IntegerType()),
        T.StructField("hsd_name", T.StringType()),
        T.StructField("msd_id", T.IntegerType()),
        T.StructField("msd_name", T.StringType()),
        T.StructField("rieltor_id", T.LongType()),
        T.StructField("rieltor_name", T.StringType()),
    ]
    + [T.StructField(c, T.BooleanType()) for c in FLAG_COLUMNS]
    + [
        T.StructField("experience_ten_days", T.IntegerType()),
        T.StructField("old_experience_ten_days", T.IntegerType()),
        T.StructField("experience", T.StringType()),
        T.StructField("old_experience", T.StringType()),
    ]
)

ROSTER_COLUMNS = [
    "date_slice",
    "city_name",
    "hrm_id",
    "hrm_name",
    "hsd_id",
    "hsd_name",
    "msd_id",
    "msd_name",
    "rieltor_id",
    "rieltor_name",
    "date_employment",
] + TENURE_COLUMNS

FEED_COLUMNS = ["deal_date", "city_name", "rieltor_id"] + FLAG_COLUMNS + ["scripts_indicator"]

DEAL_DETAIL_COLUMNS = [
    "deal_date",
    "city_name",
    "hsd_name",
    "msd_name",
    "rieltor_name",
    "rieltor_id",
    "date_employment",
] + TENURE_COLUMNS + FLAG_COLUMNS + ["scripts_indicator"]

BUCKET_CELLS = ["experience_0_3", "experience_3_6", "experience_6_plus"]

CITY_REPORT_COLUMNS = ["city_name"] + BUCKET_CELLS + ["sum"]


def city_report_schema(date_column: str) -> T.StructType:
    """Schema of a published city report whose date column is `date_column`."""
    return T.StructType(
        [T.StructField("city_name", T.StringType())]
        + [T.StructField(c, T.LongType()) for c in BUCKET_CELLS + ["sum"]]
        + [T.StructField(date_column, T.DateType())]
    )
