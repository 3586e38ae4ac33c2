"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salespulse.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """`id` and `component`, its component's smallest id, for every end of a link (a, b).

    Each round takes the smallest label among neighbours and then follows
    labels one step further, so long chains need few rounds.
    """
    both = staged(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = staged(both.groupBy(F.col("a").alias("id")).agg(F.least(F.col("id"), F.min("b")).alias("component")), "labels")
    while True:
        near = both.join(labels, F.col("b") == F.col("id")).groupBy(F.col("a").alias("near_id")).agg(F.min("component").alias("near"))
        lowered = staged(labels.join(near, F.col("id") == F.col("near_id"))
                         .select("id", F.least("component", "near").alias("component"), F.col("component").alias("old")), "labels")
        onward = lowered.select(F.col("id").alias("via"), F.col("component").alias("onward"))
        jumped = staged(lowered.join(onward, F.col("component") == F.col("via")).select("id", F.col("onward").alias("component"), "old"), "labels")
        labels = jumped.select("id", "component")
        if jumped.where("component <> old").isEmpty():
            return labels
