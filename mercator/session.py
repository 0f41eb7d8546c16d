"""Session settings suited to these jobs."""

from __future__ import annotations

from typing import Optional

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time (landing times are UTC
# instants), adaptive execution (runtime coalescing of shuffle partitions and
# skew-join splitting for the hot partner), and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def cluster_conf(total_cores: int) -> dict:
    """Settings for a large cluster with ``total_cores`` executor cores.

    Shuffles start with three partitions per core and adaptive execution
    coalesces them towards 256 MiB each; file scans split at 256 MiB; a skewed
    partition (five times the median and over 512 MiB) is split in joins.
    Broadcasts stay at the default threshold: only dictionaries and checked
    small tables are broadcast.
    """
    return {
        "spark.sql.shuffle.partitions": str(max(200, 3 * int(total_cores))),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
        "spark.sql.sources.partitionOverwriteMode": "static",
    }


def get_session(app_name: str = "mercator", master: Optional[str] = None, conf: Optional[dict] = None) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
