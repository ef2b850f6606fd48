"""Session settings and the shared work folder.

Jobs that write (zones, label store, exports, stream checkpoints) put their
files under the folder the cluster names in ``spark.checkpoint.dir``; on a
cluster that is a shared file system. Only when the setting is absent, as in a
local session, a fresh local folder is created and registered as the
checkpoint folder, so that later calls in the same session reuse it.
"""

from __future__ import annotations

import logging
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

# Settings the jobs are designed for: adaptive execution re-plans joins with
# runtime sizes (a small side is broadcast only when its measured size is below
# the threshold) and splits skewed shuffle partitions; timestamps are UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output of this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = tempfile.mkdtemp(prefix="lakegate-")
        log.warning("spark.checkpoint.dir is unset; using local folder %s", root)
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` into the session's checkpoint folder and return the checkpointed frame.

    Used where several actions read the same expensive result: it is computed
    once and later actions read the written files, which also survive the
    loss of the executors that computed them.
    """
    root = checkpoint_root(df.sparkSession)
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return df.checkpoint(eager=True)


def work_folder(spark: SparkSession, purpose: str, fresh: bool = True) -> str:
    """A folder under the checkpoint root; a new one per call unless ``fresh`` is False."""
    base = f"{checkpoint_root(spark)}/lakegate/{purpose}"
    return f"{base}/{uuid.uuid4().hex}" if fresh else base


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once into the session's shared work folder and return it as read from there.

    Later jobs then neither repeat the work nor depend on executors that may be
    gone, and Spark knows the true size of the table when it plans a join.
    """
    path = work_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
