"""Written intermediate tables, and groups that stay balanced however large one key is."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salespulse.session import run_dir

# One key may hold a third of all rows; its rows are dealt over so many
# partial groups before any join meets them.
SALTS = 256


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` to a fresh folder of the shared storage and read it back.

    This cuts the lineage: lost executors cost a reread, not a recomputation,
    and generated row numbers stay as they were written.
    """
    path = run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_small_batches(spark: SparkSession) -> None:
    """Send Python workers at most 1000 rows at once from now on; documents are long, and every task holds a batch twice."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= 1000:
        spark.conf.set(setting, "1000")


def with_group_totals(rows: DataFrame, keys: list[str], partial: dict[str, Column],
                      total: dict[str, Column],
                      extend: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Attach to every row the aggregates of its group.

    `partial` reduces the rows of a salted part of a group, `total` reduces
    those parts (it names the columns of `partial`). A row meets only its own
    part, so no task receives all rows of a large group. `extend` may add
    columns to the totals, which hold one row per group under `keys`. `rows`
    is read twice and should be a stored table. Null keys form one group.
    """
    names = [f"group_{k}" for k in keys]
    salted = rows.withColumn("group_salt", F.pmod(F.xxhash64(*rows.columns), F.lit(SALTS)).cast("int"))
    parts = (
        salted.groupBy(*[F.col(k).alias(n) for k, n in zip(keys, names, strict=True)], F.col("group_salt").alias("part_salt"))
        .agg(*[c.alias(n) for n, c in partial.items()])
    )
    totals = parts.groupBy(*[F.col(n).alias(k) for n, k in zip(names, keys, strict=True)]).agg(
        *[c.alias(n) for n, c in total.items()])
    if extend:
        totals = extend(totals)
    added = [c for c in totals.columns if c not in keys]
    totals = totals.withColumnsRenamed({k: f"total_{k}" for k in keys})
    whole = parts.select(*names, "part_salt").join(
        totals, on=[F.col(n).eqNullSafe(F.col(f"total_{k}")) for n, k in zip(names, keys, strict=True)]
    ).select(*names, "part_salt", *added)
    on = [F.col(k).eqNullSafe(F.col(n)) for k, n in zip(keys, names, strict=True)]
    joined = salted.join(whole, on=[*on, F.col("group_salt") == F.col("part_salt")])
    return joined.select(*rows.columns, *added)
