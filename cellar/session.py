"""Session settings and the shared working folder.

Jobs that cut lineage (``DataFrame.checkpoint``), stage stand-in files or
keep streaming state need a folder every executor can reach.  That folder
is the session's ``spark.checkpoint.dir``.  Only a local-mode session may
fall back to a fresh temporary folder, because on a cluster a
machine-local path would not survive the loss of an executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that keep the plans adaptive at scale: AQE re-plans joins and
# coalesces small shuffle partitions at run time, and splits skewed
# sort-merge join partitions.
SCALE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.parquet.filterPushdown.string.startsWith": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "cellar",
                  extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the scale settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SCALE_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


_LOCAL_FALLBACK: dict[int, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The session's shared working folder, from ``spark.checkpoint.dir``.

    The folder is also registered as the checkpoint directory so that
    ``DataFrame.checkpoint()`` writes there.  A local-mode session without
    the setting gets one temporary folder for its lifetime (the setting
    itself cannot change after the session starts).
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None) or _LOCAL_FALLBACK.get(id(sc))
    if not base:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors")
        base = _LOCAL_FALLBACK.setdefault(id(sc), tempfile.mkdtemp(prefix="cellar-"))
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base.rstrip("/") + "/checkpoints")
    return base.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, not yet existing path under the shared folder for one run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written under the shared folder and read back: computed once, safe from
    lost executors, and of a size that Spark knows when it plans joins."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
