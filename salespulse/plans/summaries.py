"""Small monthly summaries of dealing agents that answer questions about any range of months.

A summary holds, per month and city, a sketch of the dealing agents, which can
be merged without counting anyone twice, and how many rows have each tenure.
Stored summaries are only ever added to: a month stored again gets a new
version, and the latest complete one counts.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SKETCH_SIZE = 14
SUMMARY = "month date, version bigint, city_name string, agents binary, tenures array<struct<tenure:int,n:bigint>>, complete boolean"


def month_summaries(activity: DataFrame) -> DataFrame:
    """One summary per month and city of agent activity rows."""
    by_tenure = activity.groupBy(F.col("date_slice").alias("month"), "city_name", F.col("old_experience_ten_days").alias("tenure")).agg(
        F.hll_sketch_agg("rieltor_id", SKETCH_SIZE).alias("agents"), F.count("*").alias("n"))
    return by_tenure.groupBy("month", "city_name").agg(
        F.hll_union_agg("agents").alias("agents"), F.collect_list(F.when(F.col("tenure").isNotNull(), F.struct("tenure", "n"))).alias("tenures"))


def store_summaries(summaries: DataFrame, months: list[dt.date], path: str) -> None:
    """Store the summaries of `months`, replacing those stored for the same months and no others."""
    spark, version = summaries.sparkSession, time.time_ns()
    rows = summaries.where(F.col("month").isin(*months)).select(
        "month", F.lit(version).alias("version"), "city_name", "agents", "tenures", F.lit(False).alias("complete"))
    rows.write.mode("append").parquet(path)
    # Only now does the version count, so a run that stops before leaves the months as they were.
    spark.createDataFrame([(m, version, None, None, None, True) for m in months], SUMMARY).coalesce(1).write.mode("append").parquet(path)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The latest complete summaries of every stored month."""
    stored = spark.read.schema(SUMMARY).parquet(path)
    latest = stored.where("complete").groupBy("month").agg(F.max("version").alias("version"))
    return stored.where("not complete").join(latest, ["month", "version"]).select("month", "city_name", "agents", "tenures")


def activity_range_summary(summaries: DataFrame, ranges: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """Dealing agents and quantiles of their tenure per range of months, by city and overall, from summaries alone."""
    asked = F.array(*[F.struct(F.lit(a).alias("first_month"), F.lit(b).alias("last_month")) for a, b in ranges])
    inside = F.filter(asked, lambda r: F.col("month").between(r["first_month"], r["last_month"]))
    levels = F.array(F.struct(F.lit("city").alias("level"), "city_name"), F.struct(F.lit("all").alias("level"), F.lit(None).cast("string").alias("city_name")))
    keys = ["range", "place"]
    parts = summaries.select("city_name", "agents", "tenures", F.explode(inside).alias("range")).select("agents", "tenures", "range", F.explode(levels).alias("place"))

    counts = parts.select(*keys, F.explode("tenures").alias("t")).groupBy(*keys, "t.tenure").agg(F.sum("t.n").alias("rows"))
    group = Window.partitionBy(*keys)
    ranked = counts.withColumn("up_to", F.sum("rows").over(group.orderBy("tenure"))).withColumn("n", F.sum("rows").over(group))
    quantile = lambda q: F.min(F.when(F.col("up_to") >= F.ceil(F.col("n") * q), F.col("tenure")))
    tenures = ranked.groupBy(*keys).agg(F.max("n").alias("n"), quantile(0.5).alias("p50"), quantile(0.9).alias("p90"))
    agents = parts.groupBy(*keys).agg(F.hll_sketch_estimate(F.hll_union_agg("agents")).cast("double").alias("agents_estimate"))

    both = agents.select(*keys, "agents_estimate", F.lit(None).cast("bigint").alias("n"), F.lit(None).cast("int").alias("p50"), F.lit(None).cast("int").alias("p90")).union(
        tenures.select(*keys, F.lit(None), "n", "p50", "p90"))
    return both.groupBy(*keys).agg(
        F.max("agents_estimate").alias("agents_estimate"), F.coalesce(F.max("n"), F.lit(0)).alias("n"), F.max("p50").alias("p50"), F.max("p90").alias("p90")
    ).select("range.*", "place.*", "agents_estimate", "n", "p50", "p90")
