"""Spark session settings and shared working folders.

Jobs rely on a UTC session time zone and adaptive execution: AQE turns a
sort-merge join into a broadcast join only after it has measured the smaller
side at run time, splits skewed join partitions and coalesces small shuffle
partitions.  Explicit ``broadcast()`` hints are used only for inputs whose size
is bounded by construction (hour grids, a fixed number of levels).
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "nftally", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, state tables and lineage cuts live there so that they
    survive the loss of any executor.  A local session without the setting uses a
    folder under its warehouse directory; on a cluster the setting is required.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not value:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        value = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_nftally_checkpoints"
    return value.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def output_root(spark: SparkSession) -> str:
    """Where publishing jobs write when no folder is passed: ``nftally.output.dir``,
    else a folder under the checkpoint root."""
    value = spark.conf.get("nftally.output.dir", None)
    return value.rstrip("/") if value else f"{checkpoint_root(spark)}/published"


def cut_lineage(df):
    """Materialize ``df`` once with a reliable checkpoint in the shared checkpoint folder.

    Used where two branches of a plan must see exactly the same rows, for example
    partition ids assigned after a sampled range partitioning.  The session's
    checkpoint folder is used; it is set from :func:`checkpoint_root` only when unset.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{checkpoint_root(df.sparkSession)}/lineage")
    return df.checkpoint(eager=True)
