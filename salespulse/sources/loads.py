"""Loading deliveries into partitioned tables, safely rerunnable.

* Employee snapshots: each period present in a delivery replaces that
  period's stored rows (dynamic partition overwrite); other periods stay.
* Deal feeds: rows are appended under their deal month. Each finished load
  notes its newest `loaded_at`; later loads skip rows up to it, and rows that
  an unfinished load had already stored are not added again.
* Raw deals: a current-state table with one row per deal id, the latest
  delivery winning. Deliveries are appended and the latest row of each deal is
  taken on reading, so no stored row is ever rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from salespulse import schemas
from salespulse.functions.periods import month_of
from salespulse.session import ensure_checkpoint_dir
from salespulse.sources.conform import CONFORMED_DEAL_COLUMNS, conform_deals

LOADED = "loaded_at timestamp_ntz"


def _dynamic_overwrite(df: DataFrame, path: str, partition_by: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_by).parquet(path)


def load_employee_snapshots(employees: DataFrame, path: str) -> None:
    """Store snapshot rows by period; a re-delivered period replaces the stored one."""
    _dynamic_overwrite(employees.select(*schemas.EMPLOYEES.fieldNames()), path, "period")


def read_employee_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """The stored snapshots, read with the declared schema."""
    return spark.read.schema(schemas.EMPLOYEES).parquet(path).select(*schemas.EMPLOYEES.fieldNames())


def _stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def feed_schema(feed: T.StructType) -> T.StructType:
    return T.StructType(list(feed.fields) + [T.StructField(schemas.FEED_MONTH, T.DateType())])


def append_deal_feed(spark: SparkSession, rows: DataFrame, path: str, date_col: str = "date_deal_findep") -> None:
    """Append arriving feed rows under their deal month.

    Only rows loaded after the newest `loaded_at` of all finished loads are
    added, less those that a load stopped half-way has left, so a restart
    completes it with every row once. A NULL deal date is stored under a NULL
    month. Works for both deal feeds.
    """
    schema = feed_schema(T.StructType([rows.schema[c] for c in rows.columns]))
    finished = _stored(spark, f"{path}_finished", LOADED)
    newest = finished.agg(F.max("loaded_at")).first()[0] if finished is not None else None
    later = F.col("loaded_at") > F.lit(newest.isoformat(sep=" ")).cast("timestamp_ntz") if newest else F.lit(True)
    fresh = rows.where(later)
    stored = _stored(spark, path, schema)
    if stored is not None and not (left := stored.where(later).select(*rows.columns)).isEmpty():
        fresh = fresh.exceptAll(left)
        ensure_checkpoint_dir(spark)
        fresh = fresh.checkpoint()  # the write must not change what it is compared with
    fresh.withColumn(schemas.FEED_MONTH, month_of(F.col(date_col))).write.mode("append").partitionBy(schemas.FEED_MONTH).parquet(path)
    rows.agg(F.max("loaded_at").alias("loaded_at")).write.mode("append").parquet(f"{path}_finished")


def read_deal_feed(spark: SparkSession, path: str, feed: T.StructType) -> DataFrame:
    """The stored feed rows, with the declared schema, without the month column."""
    return spark.read.schema(feed_schema(feed)).parquet(path).select(*feed.fieldNames())


def latest_per_deal(rows: DataFrame) -> DataFrame:
    """One row per deal_id: the one with the greatest loaded_at.

    Rows equal in deal_id and loaded_at are copies, so the greatest
    (loaded_at, rest of the row) is that row. Taking it with an aggregate
    rather than a window combines each task's rows of a deal before the
    shuffle, so even a deal id delivered very many times never gathers in
    one task.
    """
    others = [c for c in rows.columns if c not in ("deal_id", "loaded_at")]
    latest = F.max(F.struct("loaded_at", *others)).alias("latest")
    return rows.groupBy("deal_id").agg(latest).select("deal_id", "latest.*").select(*rows.columns)


CONFORMED_DEALS = T.StructType(
    [
        T.StructField(c, {
            "deal_id": T.LongType(), "rieltor_id": T.LongType(),
            "date_deal_findep": T.TimestampNTZType(), "date_close_month": T.TimestampNTZType(),
            "employee_status_priority": T.BooleanType(), "loaded_at": T.TimestampNTZType(),
        }.get(c, T.StringType()))
        for c in CONFORMED_DEAL_COLUMNS
    ]
)


def upsert_raw_deals(raw_delivery: DataFrame, path: str) -> None:
    """Merge a raw deal delivery into the current-state table at `path`.

    The delivery is conformed, reduced to the latest row per deal id and
    appended. Merging is commutative and idempotent: the result does not
    depend on delivery order, on repeats or on a merge that stopped half-way
    and ran again.
    """
    latest_per_deal(conform_deals(raw_delivery)).write.mode("append").parquet(path)


def read_current_deals(spark: SparkSession, path: str) -> DataFrame:
    """The current-state raw deal table: the latest delivery of every deal."""
    return latest_per_deal(spark.read.schema(CONFORMED_DEALS).parquet(path))


def compact_raw_deals(spark: SparkSession, path: str, new_path: str) -> None:
    """Write the current state of the table at `path` as a new table, without superseded rows."""
    read_current_deals(spark, path).write.parquet(new_path)
