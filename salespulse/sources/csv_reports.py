"""Publishing city reports as spreadsheet-ready CSV and reading them back.

A report is written as one UTF-8 CSV file (one part file in the report's
folder) with a header line, rows sorted by city in code-point order with a
NULL city last, empty cells for NULL, dates as YYYY-MM-DD, and fields
holding a comma, quote or line break quoted with doubled quotes. A report
has one row per city, so the single-file write moves a small table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salespulse.schemas import CITY_REPORT_COLUMNS, city_report_schema

# The date column of each published report names its kind.
REPORT_KINDS = {"date_slice": "roster", "date_deal": "deals", "date_deposit": "deposits"}

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
    "multiLine": "true",
    # Keep text exactly: Spark trims values on write unless told otherwise.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_city_report(report: DataFrame, path: str) -> None:
    """Write a city pivot as one sorted CSV file in the folder `path`."""
    (
        report.repartition(1)
        .sortWithinPartitions(F.col("city_name").asc_nulls_last())
        .write.mode("overwrite")
        .options(**CSV_OPTIONS)
        .csv(path)
    )


def report_date_column(spark: SparkSession, path: str) -> str:
    """The name of a published report's date column, read from its header line."""
    header = spark.read.options(header="true", inferSchema="false", multiLine="true").csv(path).columns
    if not header or header[-1] not in REPORT_KINDS:
        raise ValueError(f"{path} is not a city report: header {header}")
    return header[-1]


def read_city_report(spark: SparkSession, path: str) -> DataFrame:
    """One published report with its declared schema (never inferred)."""
    date_column = report_date_column(spark, path)
    return spark.read.schema(city_report_schema(date_column)).options(**CSV_OPTIONS).csv(path)


def read_city_reports(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Published reports of any kind as one table with report_kind and report_date."""
    parts = []
    for path in paths:
        date_column = report_date_column(spark, path)
        rows = spark.read.schema(city_report_schema(date_column)).options(**CSV_OPTIONS).csv(path)
        parts.append(
            rows.select(
                F.lit(REPORT_KINDS[date_column]).alias("report_kind"),
                *CITY_REPORT_COLUMNS,
                F.col(date_column).alias("report_date"),
            )
        )
    return reduce(DataFrame.unionByName, parts)
