"""Pivots: city by tenure bucket, and the per-agent tenure pivot of deal rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salespulse.rules import BUCKET_LABELS
from salespulse.schemas import BUCKET_CELLS


def city_pivot(agents: DataFrame, bucket_col: str, keys=("city_name",), strip_prefix: str = "") -> DataFrame:
    """Distinct agents per key and tenure bucket, with a row total.

    Cells are experience_0_3, experience_3_6 and experience_6_plus; an empty
    cell is NULL, never 0. `sum` adds the cells with NULL as 0. NULL buckets
    are not counted and a key with no counted agent has no row. The distinct
    step shuffles on (keys, bucket, agent), so a city holding a large share
    of agents spreads over many tasks; the final step sees one row per
    (key, bucket) from each task.
    """
    bucket = F.col(bucket_col)
    if strip_prefix:
        bucket = F.regexp_replace(bucket, "^" + strip_prefix, "")
    counted = (
        agents.select(*keys, bucket.alias("_bucket"), "rieltor_id")
        .where(F.col("_bucket").isin(*BUCKET_LABELS))
        .distinct()
    )
    cells = [
        F.nullif(F.count_if(F.col("_bucket") == label), F.lit(0)).alias(cell)
        for label, cell in zip(BUCKET_LABELS, BUCKET_CELLS)
    ]
    pivot = counted.groupBy(*keys).agg(*cells)
    total = sum((F.coalesce(F.col(c), F.lit(0)) for c in BUCKET_CELLS[1:]), F.coalesce(F.col(BUCKET_CELLS[0]), F.lit(0)))
    return pivot.withColumn("sum", total.cast("bigint"))


TENURE_PIVOT_COLUMNS = [
    "city_name",
    "hsd_name",
    "msd_name",
    "rieltor_name",
    "experience_ten_days",
    "old_experience_ten_days",
    "experience",
    "old_experience",
    "experience_0_3",
    "experience_3_6",
    "experience_6_plus",
    "old_experience_0_3",
    "old_experience_3_6",
    "old_experience_6_plus",
]


def tenure_pivot(agents: DataFrame, label_prefix: str = "experience_") -> DataFrame:
    """Tenure sums and bucket counts of deal rows per (city, hsd, msd, agent name).

    `agents` holds roster rows joined to their number of `deals` per deal
    city. Counts are of deal rows, not of people. NULL is a group value of its
    own and namesakes in one team merge. Sums are NULL when all inputs are
    NULL; bucket counts are 0 when none.
    """
    deals = F.col("deals")

    def count(test: Column) -> Column:
        return F.sum(F.when(test, deals).otherwise(0)).cast("bigint")

    buckets = {f"{measure}_{label}": F.col(measure) == label_prefix + label
               for measure in ("experience", "old_experience") for label in BUCKET_LABELS}
    return (
        agents.groupBy("city_name", "hsd_name", "msd_name", "rieltor_name")
        .agg(
            *[F.sum(F.col(c) * deals).cast("bigint").alias(c) for c in ("experience_ten_days", "old_experience_ten_days")],
            *[count(F.col(c).isNotNull()).alias(c) for c in ("experience", "old_experience")],
            *[count(test).alias(name) for name, test in buckets.items()],
        )
        .select(*TENURE_PIVOT_COLUMNS)
    )
