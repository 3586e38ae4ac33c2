"""Streaming jobs that keep monthly outputs current as deal rows arrive.

All three read both deal feeds as file streams and keep their progress in
a checkpoint folder, so a stopped job restarts where it left off. Their
sinks are idempotent per micro-batch, so a batch replayed after a failure
changes nothing a second time:

* deal counts: a streaming aggregation per (month, feed) in complete mode,
  whose whole (calendar-bounded) result replaces the output each batch;
* agent activity: per (month, agent) class flags, appended to a table that is
  read by OR, so a batch stored twice or half-way and then again counts once;
* mart upsert: every month a batch touches is recomputed from the landed
  feeds and replaced in the mart.

Late rows update their own deal month however late they arrive; no
watermark drops them, and no per-key state grows in the stream itself.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from salespulse.functions.classes import any_flag
from salespulse.functions.periods import in_months, month_of
from salespulse.operators.activity import activity_rows, agent_flags
from salespulse.operators.feeds import feed_shape, interregional_policy
from salespulse.operators.roster import sales_roster
from salespulse.plans.history import month_calendar
from salespulse.plans.monthly import agent_activity
from salespulse.rules import DEAL_SIDES, FLAGS, GROUP0_NO
from salespulse.schemas import ACTIVITY_COLUMNS, DEALS, INTERREGIONAL
from salespulse.sources import mart
from salespulse.streaming.feeds import read_feed_stream


def run_available(query_writer, checkpoint: str) -> None:
    """Process everything that has arrived since the checkpoint, then stop."""
    query = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _local_qualifying(df: DataFrame) -> DataFrame:
    return df.where(
        (F.lower("employee_group_0") == GROUP0_NO) & F.lower(F.col("deal_type_sell_buyer")).isin(*DEAL_SIDES)
    )


def _interregional_no_group0(df: DataFrame) -> DataFrame:
    return df.where(F.lower("employee_group_0") == GROUP0_NO)


def stream_deal_counts(
    spark: SparkSession, deals_path: str, interregional_path: str, checkpoint: str, output: str,
    first: dt.date, last: dt.date,
) -> DataFrame:
    """Running qualifying-row counts per month and feed; returns the counts after the run.

    Local rows count under the local report rules, interregional rows under
    the strict rules. Months of the range without rows show zeros.
    """
    local = _local_qualifying(read_feed_stream(spark, deals_path, DEALS)).where(
        in_months(F.col("date_deal_findep"), first, last)
    ).select(month_of(F.col("date_deal_findep")).alias("month"), F.lit(True).alias("is_local"))
    remote = (
        _interregional_no_group0(read_feed_stream(spark, interregional_path, INTERREGIONAL))
        .where(in_months(F.col("date_close_month"), first, last) & interregional_policy("strict"))
        .select(month_of(F.col("date_close_month")).alias("month"), F.lit(False).alias("is_local"))
    )
    counts = local.unionByName(remote).groupBy("month").agg(
        F.count_if("is_local").alias("local_rows"), F.count_if(~F.col("is_local")).alias("interregional_rows")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    run_available(counts.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)
    try:
        stored = spark.read.schema("month date, local_rows bigint, interregional_rows bigint").parquet(output)
    except AnalysisException:
        stored = spark.createDataFrame([], "month date, local_rows bigint, interregional_rows bigint")
    return (
        month_calendar(spark, first, last)
        .join(stored, "month", "left")
        .select(
            "month",
            F.coalesce("local_rows", F.lit(0)).cast("bigint").alias("local_rows"),
            F.coalesce("interregional_rows", F.lit(0)).cast("bigint").alias("interregional_rows"),
        )
        .withColumn("count", F.col("local_rows") + F.col("interregional_rows"))
    )


def classified_stream(spark: SparkSession, deals_path: str, interregional_path: str) -> DataFrame:
    """Classified rows of both feeds as they arrive, with their deal month."""
    local = feed_shape(_local_qualifying(read_feed_stream(spark, deals_path, DEALS)), "date_deal_findep", "false", False)
    remote = feed_shape(
        _interregional_no_group0(read_feed_stream(spark, interregional_path, INTERREGIONAL)), "date_close_month", "false", False
    )
    return (
        local.unionByName(remote)
        .where(any_flag() & F.col("deal_date").isNotNull())
        .withColumn("date_slice", month_of(F.col("deal_date")))
    )


FLAGS_SCHEMA = "rieltor_id bigint, " + ", ".join(f"{f} boolean" for f in FLAGS) + ", date_slice date"


def merge_agent_flags(new_flags: DataFrame, flags_path: str) -> None:
    """Add (month, agent) flags to the flag table; stored rows are never touched."""
    new_flags.select("rieltor_id", *FLAGS, "date_slice").write.mode("append").partitionBy("date_slice").parquet(flags_path)


def read_agent_flags(spark: SparkSession, flags_path: str) -> DataFrame:
    """The classes each agent has dealt in per month, over everything merged so far."""
    try:
        stored = spark.read.schema(FLAGS_SCHEMA).parquet(flags_path)
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = spark.createDataFrame([], FLAGS_SCHEMA)
    return stored.groupBy("date_slice", "rieltor_id").agg(*[F.bool_or(f).alias(f) for f in FLAGS])


def stream_agent_activity(
    spark: SparkSession, employees: DataFrame, deals_path: str, interregional_path: str,
    checkpoint: str, flags_path: str, first: dt.date, last: dt.date,
) -> DataFrame:
    """Keep per-month agent class flags current from the streams; returns the activity rows.

    The returned rows join the flag table with the static roster of each
    month from first to last, exactly as the batch history does.
    """
    classified = classified_stream(spark, deals_path, interregional_path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_agent_flags(agent_flags(batch), flags_path)

    run_available(classified.writeStream.foreachBatch(merge), checkpoint)
    flags = read_agent_flags(spark, flags_path).where(F.col("date_slice").between(F.lit(first), F.lit(last)))
    return activity_rows(sales_roster(employees, first, last), flags).select(*ACTIVITY_COLUMNS)


def stream_mart_upsert(
    spark: SparkSession, employees: DataFrame, deals_path: str, interregional_path: str,
    checkpoint: str, table: str, location: str,
) -> DataFrame:
    """Replace every mart month that arriving rows touch; returns the mart afterwards.

    A touched month is recomputed from everything landed in both feeds so
    far and replaced as a refresh would; months without snapshots come out
    empty and are left without rows.
    """
    if not mart.mart_exists(spark, table, location):
        mart.register_mart(spark, table, location)
    arrivals = read_feed_stream(spark, deals_path, DEALS).select(month_of(F.col("date_deal_findep")).alias("month")).unionByName(
        read_feed_stream(spark, interregional_path, INTERREGIONAL).select(month_of(F.col("date_close_month")).alias("month"))
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        months = sorted(r[0] for r in batch.where(F.col("month").isNotNull()).distinct().collect())
        if not months:
            return
        deals = spark.read.schema(DEALS).parquet(deals_path)
        interregional = spark.read.schema(INTERREGIONAL).parquet(interregional_path)
        held = [r[0] for r in employees.select("period").where(F.col("period").isin(*months)).distinct().collect()]
        if not held:  # no roster, so nothing to report: stray dates cost nothing
            return
        fresh = agent_activity(employees, deals, interregional, min(held), max(held))
        staged = mart.stage(spark, fresh.where(F.col("date_slice").isin(*months)).select(*ACTIVITY_COLUMNS))
        mart.overwrite_months(spark, table, months, staged)

    run_available(arrivals.writeStream.foreachBatch(upsert), checkpoint)
    return mart.read_mart(spark, table)
