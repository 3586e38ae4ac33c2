"""Compare a Spark result with an independently written DuckDB query."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("employees", "deals", "interregional", "raw_deals", "raw_deposits", "cities")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def as_bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(spark_df, tables_dir: str, sql: str) -> int:
    """Spark rows equal the DuckDB rows as bags, in the same column order."""
    columns, expected = duckdb_rows(tables_dir, sql)
    assert spark_df.columns == columns, (spark_df.columns, columns)
    got = as_bag(tuple(r) for r in spark_df.collect())
    want = as_bag(expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
    return sum(want.values())
