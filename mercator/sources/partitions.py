"""Writing records into folders by year without sorting them first, and reading them in small pieces."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"
PIECE_CONF = "spark.sql.files.maxPartitionBytes"

#: Folders that one task writes to side by side. Only rows for further ones are sorted, as Spark otherwise does with all.
OPEN_FILES = 20

#: Stored records take about 20 bytes each, so a piece has about a million of them.
PIECE = "16m"


@contextmanager
def _setting(spark: SparkSession, name: str, value: int | str) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def open_side_by_side(spark: SparkSession):
    """Within this block a task keeps a file open for each folder, so whole records needn't be sorted, which spills."""
    return _setting(spark, OPEN_FILES_CONF, OPEN_FILES)


def in_small_pieces(spark: SparkSession):
    """Within this block a task reads few records, so the groups it sums them up to fit its memory however large the table is."""
    return _setting(spark, PIECE_CONF, PIECE)
