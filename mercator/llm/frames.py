"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercator.plans.workspace import cut_lineage

__all__ = ["column", "cut_lineage", "read_table", "small_batches", "text_function", "with_fields", "with_outputs"]

#: Texts handed to Python at once. Texts can be long, and Spark's default of 10,000 can fill a worker's memory.
TEXTS_PER_BATCH = "1000"
_BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"


def small_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to :data:`TEXTS_PER_BATCH` rows, unless it sets a size of its own."""
    if spark.conf.get(_BATCH_CONF) == "10000":
        spark.conf.set(_BATCH_CONF, TEXTS_PER_BATCH)


def text_function(function: Callable, returns: str) -> Callable[..., Column]:
    """Pandas function over texts that runs once per row, also where its result is filtered on.

    Spark would otherwise push such a filter below the function's own column
    and run it again there.
    """
    small_batches(SparkSession.active())
    return F.pandas_udf(function, returns).asNondeterministic()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def column(name: str) -> Column:
    """Column by its exact name, dots included."""
    return F.col("`" + name.replace("`", "``") + "`")


def with_outputs(df: DataFrame, outputs: dict[str, Column]) -> DataFrame:
    """``df`` plus ``outputs``; an existing column of the same name is replaced."""
    taken = {name.lower() for name in outputs}
    kept = [column(c) for c in df.columns if c.lower() not in taken]
    return df.select(*kept, *[value.alias(name) for name, value in outputs.items()])


def with_fields(df: DataFrame, result: Column, fields: list[str]) -> DataFrame:
    """``df`` plus the ``fields`` of the struct column ``result``, which is computed once."""
    packed = df.select(F.struct(*[column(c) for c in df.columns]).alias("row"), result.alias("result"))
    taken = {name.lower() for name in fields}
    kept = [F.col("row").getField(c).alias(c) for c in df.columns if c.lower() not in taken]
    return packed.select(*kept, *[F.col("result").getField(name).alias(name) for name in fields])
