"""Session construction and the shared work folder.

Jobs that materialise tables need a folder that every executor can reach.
On a cluster that is the folder named by ``spark.checkpoint.dir``; it is read
from the running session and only filled in when nothing is set (local runs
and tests).
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed around.  Static broadcast joins are off:
# file-size estimates of compressed Parquet can be far below the real size, so
# a side is only broadcast by adaptive execution once its measured shuffle
# output is known to be small.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a hot customer-window in the gold join too, where that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


# Tasks of the job that lists a table's files and partition folders.  Spark's
# default (10,000) suits the largest clusters; a bronze table with a couple of
# thousand date folders then becomes thousands of tiny listing tasks.  Twice
# the session's parallelism lists the same folders in a few waves.
LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def build_session(master: str | None = None, app_name: str = "tidelake",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or return) a session configured for the lake jobs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if LISTING_PARALLELISM not in conf:
        spark.conf.set(LISTING_PARALLELISM, str(2 * spark.sparkContext.defaultParallelism))
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for materialised tables and stream checkpoints.

    Uses the session's checkpoint folder (``spark.checkpoint.dir``).  When the
    session has none, a local run gets a fresh local folder, installed as the
    checkpoint folder so that ``DataFrame.checkpoint`` works too.  A cluster's
    executors could not reach such a folder, so there it is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = sc.getConf().get("spark.checkpoint.dir", None)
    if not current:
        if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        current = tempfile.mkdtemp(prefix="tidelake-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir() or current
    return current


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under :func:`work_root` for one job run."""
    root = work_root(spark)
    return os.path.join(root, f"{label}-{uuid.uuid4().hex[:12]}")
