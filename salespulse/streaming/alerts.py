"""Alerts for agents who have stopped dealing, kept current while deal rows stream in.

The stream keeps only the days on which each agent dealt. What it has seen is
never rewritten, and repeated days do not matter, so a batch stored twice or
half-way and then again changes nothing. Alerts follow from the days at any
date: they are due without another deal, and a late row moves or removes those
it disproves.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salespulse.operators.roster import sales_roster
from salespulse.streaming.jobs import classified_stream, run_available

DEAL_DAYS = "rieltor_id bigint, day date"


def idle_alerts(deal_days: DataFrame, employees: DataFrame, days: int, as_of: dt.date) -> DataFrame:
    """Each time an agent on the roster had dealt on no day for `days` days, up to `as_of`.

    Returns rieltor_id, last_deal_on, alert_on and resumed_on, the agent's next
    deal day if there was one.
    """
    known = deal_days.where(F.col("day") <= F.lit(as_of)).distinct()
    gaps = known.select(
        "rieltor_id", F.col("day").alias("last_deal_on"), F.date_add("day", days).alias("alert_on"),
        F.lead("day").over(Window.partitionBy("rieltor_id").orderBy("day")).alias("resumed_on"))
    due = (F.col("alert_on") <= F.lit(as_of)) & F.coalesce(F.col("resumed_on") > F.col("alert_on"), F.lit(True))
    roster = sales_roster(employees, None).select("rieltor_id", "date_slice")
    return gaps.where(due).withColumn("date_slice", F.trunc("alert_on", "MM")).join(
        roster, ["rieltor_id", "date_slice"], "left_semi").drop("date_slice")


def stream_idle_alerts(
    spark: SparkSession, employees: DataFrame, deals_path: str, interregional_path: str,
    checkpoint: str, deal_days_path: str, days: int, as_of: dt.date,
) -> DataFrame:
    """Take in what has arrived on both feeds and return the alerts as of `as_of`."""

    def keep(batch: DataFrame, batch_id: int) -> None:
        batch.distinct().write.mode("append").parquet(deal_days_path)

    arrived = classified_stream(spark, deals_path, interregional_path).where("rieltor_id is not null")
    deal_days = arrived.select("rieltor_id", F.to_date("deal_date").alias("day"))
    run_available(deal_days.writeStream.foreachBatch(keep), checkpoint)
    return idle_alerts(spark.read.schema(DEAL_DAYS).parquet(deal_days_path), employees, days, as_of)
