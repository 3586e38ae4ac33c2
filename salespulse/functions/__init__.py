"""Column-level building blocks: calendar, tenure and property classes."""

from salespulse.functions.classes import any_flag, class_flags
from salespulse.functions.periods import (
    add_months,
    in_month,
    in_months,
    month_of,
    months_between,
    reporting_month,
    reporting_month_of,
)
from salespulse.functions.tenure import tenure_bucket, tenure_months

__all__ = [
    "add_months",
    "any_flag",
    "class_flags",
    "in_month",
    "in_months",
    "month_of",
    "months_between",
    "reporting_month",
    "reporting_month_of",
    "tenure_bucket",
    "tenure_months",
]
