"""Session settings and the shared work folder.

Jobs that write tables (marts, quarantines, published reports, streaming
checkpoints) need a folder every executor can reach. It is taken from the
session: `spark.checkpoint.dir` when the cluster names one, else the SQL
warehouse folder. A job never falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: adaptive execution re-plans joins from runtime
# sizes (broadcast only when the measured side is small), splits skewed
# partitions and coalesces small shuffle partitions. Runtime Bloom filters
# built from a filtered roster drop deals of unknown agents (such as a
# shared office account) before the shuffle; the filter is capped at
# spark.sql.optimizer.runtime.bloomFilter.maxNumBits (8 MB by default), so
# letting a large roster build one keeps the broadcast bounded.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1g",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(app_name: str = "salespulse", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with the recommended settings; `conf` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder: the checkpoint folder, else the warehouse."""
    checkpoint = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make `DataFrame.checkpoint()` usable, keeping a folder the cluster set."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/checkpoints")
    return spark.sparkContext.getCheckpointDir()


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/salespulse/{purpose}/{uuid.uuid4().hex}"
