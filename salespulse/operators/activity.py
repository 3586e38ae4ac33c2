"""Per-agent monthly activity: which property classes each agent dealt in.

The deal side is reduced to one row per (month, agent) before it meets the
roster, so the join never sees the raw deal volume. The reduction is a
partial-then-final aggregate, so a hot agent or a shared office account
holding a large share of the rows is combined inside each map task instead
of landing in one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salespulse.rules import FLAGS
from salespulse.schemas import ACTIVITY_COLUMNS, ACTIVITY_KEY


def agent_flags(classified: DataFrame) -> DataFrame:
    """OR of each class flag per (date_slice, rieltor_id); NULL agents drop out."""
    return (
        classified.where(F.col("rieltor_id").isNotNull())
        .groupBy("date_slice", "rieltor_id")
        .agg(*[F.bool_or(name).alias(name) for name in FLAGS])
    )


def activity_rows(roster: DataFrame, flags: DataFrame) -> DataFrame:
    """One row per distinct roster row (the 14 key columns) with a matching agent.

    Both join sides hold about one row per (month, agent), so the equi-join
    has no hot key. The de-duplication runs on the join output, which is
    already partitioned by (date_slice, rieltor_id), so it adds no shuffle.
    Roster rows of one agent that differ in any key column stay apart.
    """
    matched = roster.select(*ACTIVITY_KEY).join(flags, ["date_slice", "rieltor_id"], "inner")
    return matched.select(*ACTIVITY_COLUMNS).distinct()
