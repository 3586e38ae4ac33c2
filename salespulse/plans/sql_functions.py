"""The monthly reports as SQL table functions.

`register_table_functions` publishes three temporary SQL table functions in
a session, for analysts who work in SQL:

* `agent_month_activity(as_of DATE DEFAULT NULL)`: the flagship slice.
* `deal_details_pattern(as_of DATE DEFAULT NULL)`: deal-level report under
  the pattern rules for interregional commissions.
* `tenure_pivot_all(as_of DATE DEFAULT NULL)`: the tenure pivot counting
  every interregional commission.

Called without a date (or with NULL) they report the current reporting
month. The roster and the classified deal feeds are registered as views
built with the DataFrame operators; the function bodies only pick the
month and join. The month expression is inlined in each filter, so once
the argument (or the current date) is known it folds to a literal and the
date range reaches the Parquet scans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from salespulse.operators.feeds import classified_deals
from salespulse.operators.pivots import TENURE_PIVOT_COLUMNS
from salespulse.operators.roster import sales_roster
from salespulse.rules import BUCKET_LABELS, FLAGS, GRACE_DAYS
from salespulse.schemas import ACTIVITY_COLUMNS, DEAL_DETAIL_COLUMNS, MART

_TYPES = {f.name: f.dataType.simpleString() for f in MART.fields}
_TYPES.update({"deal_date": "timestamp_ntz", "date_employment": "date", "scripts_indicator": "boolean"})


def _returns(columns, types=None) -> str:
    types = {**_TYPES, **(types or {})}
    return ", ".join(f"{c} {types[c].upper()}" for c in columns)


def _month(today: dt.date | None) -> str:
    now = f"DATE '{today.isoformat()}'" if today else "current_date()"
    return f"trunc(date_sub(coalesce(as_of, {now}), {GRACE_DAYS}), 'MM')"


def _deal_range(month: str) -> str:
    return f"deal_date >= CAST({month} AS TIMESTAMP_NTZ) AND deal_date < CAST(add_months({month}, 1) AS TIMESTAMP_NTZ)"


def register_table_functions(
    spark: SparkSession,
    employees: DataFrame,
    deals: DataFrame,
    interregional: DataFrame,
    prefix: str = "",
    today: dt.date | None = None,
) -> dict[str, str]:
    """Register the views and the three table functions; returns their names.

    `today` pins the date used when no argument is given (for reruns of a
    past close); by default it is the current date.
    """
    views = {
        "roster": f"{prefix}sales_roster_all",
        "roster_labelled": f"{prefix}sales_roster_labelled_all",
        "feed_all": f"{prefix}classified_feed_all",
        "feed_pattern": f"{prefix}classified_feed_pattern",
    }
    sales_roster(employees, None).createOrReplaceTempView(views["roster"])
    sales_roster(employees, None, bucket_prefix="experience_").createOrReplaceTempView(views["roster_labelled"])
    classified_deals(deals, interregional, None, policy="all").createOrReplaceTempView(views["feed_all"])
    classified_deals(deals, interregional, None, policy="pattern").createOrReplaceTempView(views["feed_pattern"])

    month = _month(today)
    names = {
        "agent_month_activity": f"{prefix}agent_month_activity",
        "deal_details_pattern": f"{prefix}deal_details_pattern",
        "tenure_pivot_all": f"{prefix}tenure_pivot_all",
    }

    flag_or = ", ".join(f"bool_or({f}) AS {f}" for f in FLAGS)
    roster_keys = ["date_slice", "city_name", "hrm_id", "hrm_name", "hsd_id", "hsd_name", "msd_id", "msd_name",
                   "rieltor_id", "rieltor_name"]
    activity_select = ", ".join(
        [f"r.{c}" for c in roster_keys] + [f"f.{c}" for c in FLAGS]
        + [f"r.{c}" for c in ("experience_ten_days", "old_experience_ten_days", "experience", "old_experience")]
    )
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {names['agent_month_activity']}(as_of DATE DEFAULT NULL)
        RETURNS TABLE ({_returns(ACTIVITY_COLUMNS)})
        RETURN
        SELECT DISTINCT {activity_select}
        FROM {views['roster']} r
        JOIN (SELECT rieltor_id, {flag_or} FROM {views['feed_all']}
              WHERE {_deal_range(month)} GROUP BY rieltor_id) f
          ON f.rieltor_id = r.rieltor_id
        WHERE r.date_slice = {month}
        """
    )

    detail_select = ", ".join(
        ("f." if c in ("deal_date", "city_name", "scripts_indicator", *FLAGS) else "r.") + c for c in DEAL_DETAIL_COLUMNS
    )
    detail_body = f"""
        SELECT {detail_select}
        FROM {{feed}} f JOIN {views['roster_labelled']} r ON f.rieltor_id = r.rieltor_id
        WHERE f.{_deal_range(month)} AND r.date_slice = {month}
    """
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {names['deal_details_pattern']}(as_of DATE DEFAULT NULL)
        RETURNS TABLE ({_returns(DEAL_DETAIL_COLUMNS)})
        RETURN {detail_body.format(feed=views['feed_pattern'])}
        """
    )

    weighted = ", ".join(
        [f"CAST(sum({m} * deals) AS BIGINT) AS {m}" for m in ("experience_ten_days", "old_experience_ten_days")]
        + [f"sum(if({m} IS NULL, 0, deals)) AS {m}" for m in ("experience", "old_experience")]
        + [f"sum(if({m} = 'experience_{label}', deals, 0)) AS {m}_{label}"
           for m in ("experience", "old_experience") for label in BUCKET_LABELS]
    )
    pivot_types = {c: "bigint" for c in TENURE_PIVOT_COLUMNS[4:]}
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {names['tenure_pivot_all']}(as_of DATE DEFAULT NULL)
        RETURNS TABLE ({_returns(TENURE_PIVOT_COLUMNS, pivot_types)})
        RETURN
        SELECT f.city_name, hsd_name, msd_name, rieltor_name, {weighted}
        FROM (SELECT rieltor_id, city_name, count(*) AS deals FROM {views['feed_all']}
              WHERE {_deal_range(month)} GROUP BY rieltor_id, city_name) f
        JOIN {views['roster_labelled']} r ON f.rieltor_id = r.rieltor_id
        WHERE r.date_slice = {month}
        GROUP BY f.city_name, hsd_name, msd_name, rieltor_name
        """
    )
    return names
