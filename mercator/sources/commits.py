"""The log that says which files make up a set of tables.

Tables are written to new folders beside the old ones; one line appended to
the log then switches readers to them. Until that line is complete every
reader sees the former state, and afterwards the new one, so a job that stops
at any point leaves the tables whole.
"""

from __future__ import annotations

import json
from typing import Tuple

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

_LINE = "number long, writer string, state string"


class ConcurrentCommit(RuntimeError):
    """Another application has changed the tables meanwhile; nothing of this change counts."""


def _first(spark: SparkSession, root: str):
    """The newest line; of two with the same number, the one written first."""
    try:
        lines = spark.read.schema(_LINE).json(f"{root}/commits")
        written = F.col("_metadata.file_modification_time")
        return lines.orderBy(F.desc("number"), written, F.col("_metadata.file_path")).first()
    except AnalysisException:  # no commit yet
        return None


def last_commit(spark: SparkSession, root: str) -> Tuple[int, dict]:
    """Number and state of the last commit; (0, {}) before the first."""
    line = _first(spark, root)
    return (line.number, json.loads(line.state)) if line else (0, {})


def commit(spark: SparkSession, root: str, number: int, state: dict, writer: str) -> None:
    """Make ``state`` commit ``number``, unless another writer took that number first."""
    line = spark.createDataFrame([(number, writer, json.dumps(state))], _LINE)
    line.coalesce(1).write.mode("append").json(f"{root}/commits")
    newest = _first(spark, root)
    if newest.writer != writer:
        raise ConcurrentCommit(f"{root}: commit {number} was made by another application; run the job again")
