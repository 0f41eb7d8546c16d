"""Fixed-schema readers for the landed data and the code dictionaries.

Every table is read with an explicit ``StructType`` so that no job ever pays
for (or depends on) schema inference, and so that column pruning and filter
pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercator.schemas import INPUT_SCHEMAS


def table_path(source_dir: str, name: str) -> str:
    """Location of table ``name`` under ``source_dir``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one input table with its fixed schema."""
    schema = INPUT_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(source_dir, name))


class TradeSources:
    """Lazy handles on every input table of one data set.

    A table is opened (its files listed) on first use, so a question that
    needs only the dictionaries never lists the large record table.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._tables = {}

    @classmethod
    def load(cls, spark: SparkSession, source_dir: str) -> "TradeSources":
        return cls(spark, source_dir)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in INPUT_SCHEMAS:
            raise AttributeError(name)
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.source_dir, name)
        return self._tables[name]


def read_in_table_order(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a table with ``_row_order``: (file path, row index in the file).

    Spark does not keep file order across tasks, so operators that need
    "the later row wins" order by this explicit column instead.
    """
    from pyspark.sql import functions as F

    df = read_table(spark, source_dir, name)
    return df.select("*", F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index")).alias("_row_order"))
