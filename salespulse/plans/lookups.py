"""Views of the reporting rules over the values found in the data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salespulse.functions.classes import class_flags
from salespulse.functions.periods import reporting_month
from salespulse.functions.tenure import tenure_bucket, tenure_months
from salespulse.operators.feeds import deals_month
from salespulse.operators.joins import attach_cities


def class_flag_table(deals: DataFrame, interregional: DataFrame, nulls: str = "false") -> DataFrame:
    """The five class flags of every object class seen in either feed, NULL included."""
    classes = deals.select("object_class").unionByName(interregional.select("object_class")).distinct()
    return classes.select("object_class", *class_flags(F.col("object_class"), nulls))


def reporting_months(deals: DataFrame) -> DataFrame:
    """Run date -> reporting month, for every calendar date of the feed's arrivals."""
    dates = deals.select(F.to_date("loaded_at").alias("as_of")).where(F.col("as_of").isNotNull()).distinct()
    return dates.select("as_of", reporting_month(F.col("as_of")).alias("month"))


def tenure_table(employees: DataFrame, month: dt.date) -> DataFrame:
    """Computed tenure at `month` of every distinct hire date."""
    hires = employees.select("date_employment").where(F.col("date_employment").isNotNull()).distinct()
    return hires.select("date_employment", tenure_months(F.col("date_employment"), month).alias("tenure"))


def tenure_bucket_table(employees: DataFrame) -> DataFrame:
    """Bucket label of every distinct HR tenure value, NULL included."""
    values = employees.select("experience_month").distinct()
    return values.select("experience_month", tenure_bucket(F.col("experience_month")).alias("bucket"))


def city_lookup(deals: DataFrame, cities: DataFrame, month: dt.date) -> DataFrame:
    """The month's local deals with their city's country, region and foreign flag."""
    return attach_cities(deals_month(deals, month), cities)
