"""Where jobs keep their tables.

Jobs take explicit table locations. The standard runs place them under a
workspace: the session setting ``spark.ledgerspark.workspace`` if given,
otherwise the cluster's shared ``spark.checkpoint.dir``. Only where neither
is set is a fresh local folder created, and only for a local session: on a
cluster every machine would write to its own disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WORKSPACE_CONF = "spark.ledgerspark.workspace"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, registered with the session so that ``checkpoint()`` works.

    A local session without one gets a fresh local folder; on a cluster that is an error.
    """
    context = spark.sparkContext
    folder, registered = spark.conf.get(CHECKPOINT_CONF, None), context.getCheckpointDir()
    if not folder and registered is None:
        if context.master.split("[")[0] != "local":
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that the whole cluster shares")
        folder = tempfile.mkdtemp(prefix="ledgerspark-checkpoints-")
    if registered is None:
        context.setCheckpointDir(folder)
    return (folder or registered).rstrip("/")


def cut(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the checkpoint folder, without its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def workspace(spark: SparkSession) -> str:
    root = spark.conf.get(WORKSPACE_CONF, None)
    if root:
        return root.rstrip("/")
    return f"{checkpoint_dir(spark)}/ledgerspark"


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder no earlier run has used, for one job's tables."""
    return f"{workspace(spark)}/runs/{label}-{uuid.uuid4().hex[:12]}"
