"""Reading the input tables with their declared schemas, in either storage layout.

* `files`: one Parquet file (or folder) per table, `<dir>/<table>.parquet`,
  as tables are delivered.
* `loaded`: the warehouse layout written by `load_delivery`, one folder per
  table, `<dir>/<table>`: employee snapshots partitioned by `period`, both
  deal feeds partitioned by `deal_month` (the month of the deal date). The
  reports' month filters then also name the partition, so a monthly report
  lists and reads one month's files only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from salespulse import schemas
from salespulse.sources.loads import append_deal_feed, load_employee_snapshots

LAYOUTS = ("files", "loaded")

# Deal feeds in the loaded layout carry their partition column.
FEED_DATES = {"deals": "date_deal_findep", "interregional": "date_close_month"}


def table_schema(name: str, layout: str = "files") -> T.StructType:
    """The declared schema of a table as stored in `layout`."""
    schema = schemas.INPUTS[name]
    if layout == "loaded" and name in FEED_DATES:
        return T.StructType(list(schema.fields) + [T.StructField(schemas.FEED_MONTH, T.DateType())])
    return schema


def table_path(tables_dir: str, name: str, layout: str = "files") -> str:
    base = tables_dir.rstrip("/")
    if layout not in LAYOUTS:
        raise ValueError(f"layout must be one of {LAYOUTS}, not {layout!r}")
    return f"{base}/{name}.parquet" if layout == "files" else f"{base}/{name}"


def read_table(spark: SparkSession, tables_dir: str, name: str, layout: str = "files") -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(table_schema(name, layout)).parquet(table_path(tables_dir, name, layout))


@dataclass(frozen=True)
class Sources:
    """The input tables of one delivery, read lazily."""

    spark: SparkSession
    tables_dir: str
    layout: str = "files"

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name, self.layout)

    @property
    def employees(self) -> DataFrame:
        return self.table("employees")

    @property
    def deals(self) -> DataFrame:
        return self.table("deals")

    @property
    def interregional(self) -> DataFrame:
        return self.table("interregional")

    @property
    def raw_deals(self) -> DataFrame:
        return self.table("raw_deals")

    @property
    def raw_deposits(self) -> DataFrame:
        return self.table("raw_deposits")

    @property
    def cities(self) -> DataFrame:
        return self.table("cities")

    @property
    def former_employees(self) -> DataFrame:
        return self.table("former_employees")


def load_delivery(delivery: Sources, target_dir: str) -> Sources:
    """Load a delivery into the `loaded` layout under `target_dir`; returns its sources.

    Snapshots replace the periods they hold, deal rows are appended under
    their deal month (skipping rows already loaded), and the other tables
    are rewritten whole. Safe to rerun.
    """
    spark = delivery.spark
    load_employee_snapshots(delivery.employees, table_path(target_dir, "employees", "loaded"))
    for name, date_col in FEED_DATES.items():
        rows = delivery.table(name).select(*schemas.INPUTS[name].fieldNames())
        append_deal_feed(spark, rows, table_path(target_dir, name, "loaded"), date_col)
    for name in ("raw_deals", "raw_deposits", "cities", "former_employees"):
        delivery.table(name).write.mode("overwrite").parquet(table_path(target_dir, name, "loaded"))
    return Sources(spark, target_dir, "loaded")
