"""The month-partitioned agent-activity mart.

The mart is a Parquet table in the catalog, partitioned by `date_slice`,
with an integer `id` unique over the table. Every change touches whole
months:

* create: only when the table is absent; loads one slice.
* append: adds rows with fresh ids; nothing is de-duplicated.
* refresh: replaces one month; an empty new slice clears it.
* delete: leaves the month without rows, in the catalog and on disk.
* backfill: one plan for the whole range, staged once, then every month of
  the range replaced; rerunning after a stop repeats idempotent steps.

Months are replaced by writing their new rows to a folder of their own and then
adding one entry to a journal beside the months, which says which folder each
month is in. `read_mart` reads what the journal lists, so it sees all months of
a change or none, wherever a run stops. The table's partitions follow the
journal: every change points all of them anew, and a new catalog finds the mart
again from it. The mart expects one writer at a time.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from salespulse.functions.periods import months_between
from salespulse.schemas import ACTIVITY_COLUMNS, MART, MART_COLUMNS
from salespulse.session import run_dir

# Table column order: the partition column comes last.
TABLE_COLUMNS = [c for c in MART_COLUMNS if c != "date_slice"] + ["date_slice"]
DATA_COLUMNS = [c for c in TABLE_COLUMNS if c != "date_slice"]
INT_MAX = 2**31 - 1

# Staged activity rows: the mart without ids, partitioned by month.
STAGED = T.StructType([f for f in MART.fields if f.name not in ("id", "date_slice")] + [T.StructField("date_slice", T.DateType())])


def _ddl() -> str:
    fields = {f.name: f.dataType.simpleString() for f in MART.fields}
    return ", ".join(f"{name} {fields[name]}" for name in TABLE_COLUMNS)


def _readable(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The Parquet data at `path`, or None when there is none."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


JOURNAL = "change int, month date, folder string"


def _entries(spark: SparkSession, location: str) -> list:
    """Every journal entry, oldest first."""
    stored = _readable(spark, f"{location}/journal", JOURNAL)
    return sorted(stored.collect(), key=lambda r: r["change"]) if stored is not None else []


def _journal(spark: SparkSession, location: str) -> dict[dt.date, str | None]:
    """Each month's folder (None: no rows)."""
    return {r["month"]: r["folder"] for r in _entries(spark, location)}


def _note_change(spark: SparkSession, location: str, folders: dict[dt.date, str | None]) -> None:
    """Make months live in new folders, all at once."""
    entries = _entries(spark, location)
    change = entries[-1]["change"] + 1 if entries else 1
    rows = spark.createDataFrame([(change, m, f) for m, f in folders.items()], JOURNAL)
    rows.coalesce(1).write.mode("append").parquet(f"{location}/journal")


def known_months(spark: SparkSession, location: str) -> list[dt.date]:
    """Every month that was ever loaded into the mart, those without rows included."""
    return sorted(_journal(spark, location))


RUNS = "run int, seen_until timestamp_ntz"


def _runs(spark: SparkSession, location: str) -> list:
    stored = _readable(spark, f"{location}/runs", RUNS)
    return sorted(stored.collect()) if stored is not None else []


def last_run(spark: SparkSession, location: str) -> dt.datetime | None:
    """The time before which the last noted run saw every arrival."""
    runs = _runs(spark, location)
    return runs[-1]["seen_until"] if runs else None


def note_run(spark: SparkSession, location: str, seen_until: dt.datetime) -> None:
    """Note that the mart holds what had arrived before `seen_until`."""
    run = spark.createDataFrame([(len(_runs(spark, location)) + 1, seen_until)], RUNS)
    run.coalesce(1).write.mode("append").parquet(f"{location}/runs")


def _point_months(spark: SparkSession, table: str, folders: dict[dt.date, str | None]) -> None:
    """Make the catalog read each month from its folder."""
    for month, folder in folders.items():
        partition = f"PARTITION (date_slice = DATE '{month.isoformat()}')"
        if folder is None:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {partition}")
        else:
            spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partition} LOCATION '{folder}'")
            spark.sql(f"ALTER TABLE {table} {partition} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(table)


def mart_exists(spark: SparkSession, table: str, location: str | None = None) -> bool:
    """True when the catalog knows the table, or its location already holds a mart.

    A mart found at its location but missing from the catalog (a catalog
    that does not outlive the session) is registered again over its files.
    """
    if spark.catalog.tableExists(table):
        return True
    if location and (folders := _journal(spark, location)):
        register_mart(spark, table, location)
        _point_months(spark, table, folders)
        return True
    return False


def register_mart(spark: SparkSession, table: str, location: str) -> None:
    """Declare the mart table over `location` in the catalog (no data is written)."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({_ddl()}) USING parquet "
        f"PARTITIONED BY (date_slice) LOCATION '{location}'"
    )


def mart_location(spark: SparkSession, table: str) -> str:
    """The folder that the table was declared over."""
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()
    return described["data_type"].rstrip("/")


def read_mart(spark: SparkSession, table: str) -> DataFrame:
    """Every row of the mart as of its last complete change, in report column order."""
    changes: dict[str, list[str]] = {}
    for folder in filter(None, _journal(spark, mart_location(spark, table)).values()):
        changes.setdefault(folder.rpartition("/")[0], []).append(folder)
    rows = spark.createDataFrame([], MART)
    for change, folders in sorted(changes.items()):
        rows = rows.unionByName(spark.read.schema(MART).option("basePath", change).parquet(*folders))
    return rows.select(*MART_COLUMNS)


def next_id(spark: SparkSession, table: str, n: int = 1, leaving: tuple[dt.date, ...] = ()) -> int:
    """The first of `n` free ids in a row, once the months `leaving` are gone.

    Ids between those of other months are used again, so refreshing for ever
    does not run out of them.
    """
    stored = read_mart(spark, table)
    kept = stored.where(~F.col("date_slice").isin(*leaving)) if leaving else stored
    start = 1
    for first, last in sorted((r[1], r[2]) for r in kept.groupBy("date_slice").agg(F.min("id"), F.max("id")).collect()):
        if first - start >= n:
            break
        start = max(start, last + 1)
    return start


def with_row_ids(df: DataFrame, start: int) -> DataFrame:
    """Give every row an int id, dense from `start`, with no window over all rows.

    Rows are numbered inside each partition (monotonically_increasing_id
    holds the in-partition position in its low 33 bits) and shifted by the
    number of rows in earlier partitions. The offsets table has one row per
    partition, a bound known before it is broadcast. `df` should be a scan
    of staged data, so both passes see the same partitions and a task rerun
    after a lost executor gives the same ids.
    """
    spark = df.sparkSession
    tagged = df.withColumn("_pid", F.spark_partition_id()).withColumn("_mono", F.monotonically_increasing_id())
    counts = sorted((r[0], r[1]) for r in tagged.groupBy("_pid").count().collect())
    offsets, total = [], start
    for pid, n in counts:
        offsets.append((pid, total))
        total += n
    if total - 1 > INT_MAX:
        raise OverflowError(f"ids would pass the int range: last id {total - 1}")
    table = spark.createDataFrame(offsets, "_pid int, _offset long")
    position = F.col("_mono") - F.col("_pid").cast("long") * F.lit(1 << 33)
    return tagged.join(F.broadcast(table), "_pid").select(
        (F.col("_offset") + position).cast("int").alias("id"), *df.columns
    )


def stage(spark: SparkSession, rows: DataFrame, partition_by: str | None = None, path: str | None = None) -> DataFrame:
    """Write `rows` to a new staging folder (a fresh one under the shared folder by default).

    The folder must not exist yet: staging never replaces files.
    """
    path = path or run_dir(spark, "mart-staging")
    writer = rows.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


def _replace_months(spark: SparkSession, table: str, months: list[dt.date], numbered: DataFrame) -> None:
    """Replace `months` by the numbered rows, all in one new folder; months without rows are cleared."""
    location = mart_location(spark, table)
    folder = f"{location}/months/{uuid.uuid4().hex}"
    numbered.select(*TABLE_COLUMNS).write.partitionBy("date_slice").parquet(folder)
    written = spark.read.schema(STAGED).parquet(folder).select("date_slice").distinct().collect()
    _note_change(spark, location, dict.fromkeys(months) | {r[0]: f"{folder}/date_slice={r[0].isoformat()}" for r in written})
    _point_months(spark, table, _journal(spark, location))


def append_slice(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Add activity rows to the mart, each with a fresh id; existing rows keep theirs."""
    staged = stage(spark, rows.select(*ACTIVITY_COLUMNS))
    months = [r[0] for r in staged.select("date_slice").distinct().collect()]
    if months:
        numbered = with_row_ids(staged, next_id(spark, table, staged.count()))
        stored = read_mart(spark, table).where(F.col("date_slice").isin(*months))
        _replace_months(spark, table, months, stored.select(*TABLE_COLUMNS).unionByName(numbered.select(*TABLE_COLUMNS)))


def create_mart(spark: SparkSession, table: str, location: str, current_slice: DataFrame) -> bool:
    """Create the mart and load `current_slice`, only when it does not exist yet.

    Returns True when the mart was created. An existing mart is left exactly
    as it is and `current_slice` is never computed. The slice is computed
    before the table is declared, so a failed creation can be repeated.
    """
    if mart_exists(spark, table, location):
        return False
    staged = stage(spark, current_slice.select(*ACTIVITY_COLUMNS))
    register_mart(spark, table, location)
    append_slice(spark, table, staged)
    return True


def refresh_slice(spark: SparkSession, table: str, month: dt.date, rows: DataFrame) -> None:
    """Replace month `month` of the mart with `rows` (which must all be of that month).

    An empty slice leaves the month with no rows.
    """
    staged = stage(spark, rows.where(F.col("date_slice") == F.lit(month)).select(*ACTIVITY_COLUMNS))
    _replace_months(spark, table, [month], with_row_ids(staged, next_id(spark, table, staged.count(), (month,))))


def delete_slice(spark: SparkSession, table: str, month: dt.date) -> None:
    """Remove one month's rows from the mart and from its storage; a missing month is a no-op.

    Earlier versions of the month are emptied too, by overwriting its
    partition with no rows in each place where it ever was. Readers lose the
    month before that begins, and a run that stops in between can be repeated.
    """
    location = mart_location(spark, table)
    folders = [r["folder"] for r in _entries(spark, location) if r["month"] == month and r["folder"]]
    if not folders:
        return
    _note_change(spark, location, {month: None})
    no_rows = ", ".join(["NULL"] * len(DATA_COLUMNS))
    for folder in folders:
        _point_months(spark, table, {month: folder})
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (date_slice = DATE '{month.isoformat()}') "
                  f"SELECT {no_rows} WHERE false")
    _point_months(spark, table, _journal(spark, location))


def overwrite_months(spark: SparkSession, table: str, months: list[dt.date], staged: DataFrame) -> None:
    """Replace every month in `months` with the staged rows of that month, in one write."""
    wanted = staged.where(F.col("date_slice").isin(*months))
    _replace_months(spark, table, months, with_row_ids(wanted, next_id(spark, table, wanted.count(), tuple(months))))


def backfill(
    spark: SparkSession,
    table: str,
    location: str,
    first: dt.date,
    last: dt.date,
    history: DataFrame,
    staging_path: str | None = None,
) -> None:
    """Load every month first..last into the mart from one activity plan.

    `history` holds the activity rows of the whole range. It is staged once
    (partitioned by month) in a new folder, `staging_path` when given and
    still free; a rerun given the path of a completed staging reuses it.
    Each month of the range is then overwritten, so a run stopped at any
    point and started again ends with exactly the rows of one uninterrupted
    run: no month is doubled or missing.
    """
    months = months_between(first, last)
    if not mart_exists(spark, table, location):
        register_mart(spark, table, location)
    if staging_path is None or _readable(spark, staging_path.rstrip("/") + "_complete", "staged_at timestamp") is None:
        if staging_path is None or _readable(spark, staging_path, STAGED) is not None:
            # No staging to resume from; a partial one is left as it is.
            staging_path = run_dir(spark, "mart-backfill")
        stage(spark, history.select(*ACTIVITY_COLUMNS), "date_slice", staging_path)
        marker = staging_path.rstrip("/") + "_complete"
        spark.range(1).select(F.current_timestamp().alias("staged_at")).write.mode("errorifexists").parquet(marker)
    staged = spark.read.schema(STAGED).parquet(staging_path)
    overwrite_months(spark, table, months, staged.select(*ACTIVITY_COLUMNS))


AUDIT_COLUMNS = ["month", "stored_rows", "fresh_rows", "missing_rows", "extra_rows"]


def audit_mart(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Per month, how the stored mart rows differ from a fresh computation.

    Rows are compared as bags of activity rows, ids aside: `missing_rows`
    are fresh rows the mart lacks, `extra_rows` stored rows a fresh run
    would not produce. Months present on either side appear; a month with
    both counts at 0 is current. Both sides are counted per distinct row in
    one partial-then-final aggregate (NULLs compare equal, as in GROUP BY),
    so no join on nullable columns is needed.
    """
    sides = stored.select(*ACTIVITY_COLUMNS, F.lit(1).alias("s"), F.lit(0).alias("f")).unionByName(
        fresh.select(*ACTIVITY_COLUMNS, F.lit(0).alias("s"), F.lit(1).alias("f"))
    )
    per_row = sides.groupBy(*ACTIVITY_COLUMNS).agg(F.sum("s").alias("s"), F.sum("f").alias("f"))
    return per_row.groupBy(F.col("date_slice").alias("month")).agg(
        F.sum("s").cast("bigint").alias("stored_rows"),
        F.sum("f").cast("bigint").alias("fresh_rows"),
        F.sum(F.greatest(F.col("f") - F.col("s"), F.lit(0))).cast("bigint").alias("missing_rows"),
        F.sum(F.greatest(F.col("s") - F.col("f"), F.lit(0))).cast("bigint").alias("extra_rows"),
    )
