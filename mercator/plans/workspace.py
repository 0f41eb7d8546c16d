"""Where jobs keep the tables they write.

Jobs that materialize tables write under the shared folder the cluster names
in ``spark.checkpoint.dir`` (readable by every executor, unlike a machine's
local temporary folder). The folder for a data set is derived from its source
path, so rerunning a job rewrites the same tables instead of adding new ones,
and from the version of the stored format.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; required for jobs that write."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    return root.rstrip("/")


#: Raised when tables or streaming state of an earlier version can't be read any more or would be wrong.
FORMAT_VERSION = 2


def dataset_root(spark: SparkSession, source_dir: str) -> str:
    """Folder for tables derived from ``source_dir`` in this version's format."""
    digest = hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{shared_root(spark)}/mercator/v{FORMAT_VERSION}/{digest}"


def job_root(spark: SparkSession, source_dir: str, job: str) -> str:
    """Folder for the tables one job writes for ``source_dir``."""
    return f"{dataset_root(spark, source_dir)}/{job}"


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder; set ``fallback`` only when none is set."""
    current = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if current:
        return current
    spark.sparkContext.setCheckpointDir(fallback)
    return spark.sparkContext.getCheckpointDir()


def cut_lineage(df):
    """Materialize ``df`` in the shared checkpoint folder and read it back.

    Later plans over the result start from the checkpoint files: their
    analysis stays small, every consumer reuses the same rows, and a lost
    executor does not force recomputation of ``df``'s inputs.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/rdd-checkpoints")
    return df.checkpoint(eager=True)
