"""Reading a landing tree of raw JSON files, and JSON-array dictionaries.

A landing tree holds one JSON array of records per file, at
``{raw|raw_imports}/{year}/{chapter}/{MM}_{prov_id}.json``. :func:`read_landing_tree`
turns a tree into the two tables the ingest reads:

* ``landed_files``: one row per ``.json`` file, with the path relative to the
  tree (``flow/year/chapter/name``), the file's modification time as the
  landing time, its size, a landing id derived from path and time, and the
  body text when the file holds no decodable records;
* ``trade_lines``: one row per record, every field as text, numbered by its
  position in the file.

Files are listed and read whole by the binary-file source, many small files
packed per task; the record arrays are decoded with ``from_json`` and
``posexplode``. Zero-byte files are skipped by Spark's file sources and so
show up as missing slices. A missing
root is skipped. Both flows land in one pair of tables (the flow comes from
the path during ingest).
"""

from __future__ import annotations

from typing import Iterable, Tuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from mercator import schemas as S
from mercator.constants import EXPORT_ROOT, IMPORT_ROOT

# Field names of a raw record, in file order, and the column each becomes.
RAW_FIELDS = [
    ("Date", "date"),
    ("Value", "value"),
    ("Quantity", "quantity"),
    ("Province", "province"),
    ("ProvinceCode", "province_code"),
    ("Destination", "destination"),
    ("DestinationISO", "destination_iso"),
    ("DestinationState", "destination_state"),
    ("CountryCode", "country_code"),
    ("HSCode", "hs_code"),
    ("Chapter", "chapter"),
    ("Heading", "heading"),
    ("Commodity", "commodity"),
    ("UOM", "uom"),
    ("TradeType", "trade_type"),
]

RAW_RECORD = StructType([StructField(name, StringType(), True) for name, _ in RAW_FIELDS])


def _read_files(spark: SparkSession, roots: Iterable[str]) -> DataFrame:
    """Every ``*.json`` file under ``roots`` with its text, path, time and size.

    The binary-file source lists the files and reads each whole. Spark's
    file sources skip zero-byte files, so such a file never lands: the
    coverage jobs report its slice as missing.
    """
    frames = []
    for root in roots:
        try:
            frames.append(
                spark.read.format("binaryFile")
                .option("recursiveFileLookup", True)
                .option("pathGlobFilter", "*.json")
                .load(root)
                .select(
                    F.col("content").cast("string").alias("value"),
                    F.col("path").alias("uri"),
                    F.col("modificationTime").alias("modified"),
                    F.col("length").alias("size"),
                )
            )
        except AnalysisException:  # a missing root is skipped
            continue
    if not frames:
        return spark.createDataFrame([], "value string, uri string, modified timestamp, size bigint")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def read_landing_tree(
    spark: SparkSession, tree_root: str, flows: Tuple[str, ...] = (EXPORT_ROOT, IMPORT_ROOT)
) -> Tuple[DataFrame, DataFrame]:
    """(landed_files, trade_lines) read from the JSON files under ``tree_root``."""
    root = tree_root.rstrip("/")
    files = _read_files(spark, [f"{root}/{flow}" for flow in flows])
    text = F.regexp_replace("value", r"\A[\s\p{Z}\x{FEFF}]+", "")  # white space and byte order marks before the list
    decoded = files.select(
        F.regexp_extract("uri", r"([^/]+/[^/]+/[^/]+/[^/]+)$", 1).alias("file_path"),
        F.col("modified").alias("landed_at"),
        F.col("size").alias("byte_size"),
        "value",
        # An object is an error message, not a list of one record.
        F.when(text.startswith("["), F.from_json(text, ArrayType(RAW_RECORD))).alias("records"),
    ).withColumn("landing_id", F.xxhash64("file_path", "landed_at"))
    has_records = F.coalesce(F.size("records"), F.lit(0)) > 0
    landed = decoded.select(
        "landing_id",
        "file_path",
        "landed_at",
        F.col("byte_size").cast("bigint").alias("byte_size"),
        F.when(~has_records, F.col("value")).alias("body"),
    )
    lines = decoded.where(has_records).select("landing_id", F.posexplode("records").alias("line_no", "r")).select(
        "landing_id",
        F.col("line_no").cast("int").alias("line_no"),
        *[F.col(f"r.{name}").alias(column) for name, column in RAW_FIELDS],
    )
    return landed.select(*S.LANDED_FILES.fieldNames()), lines.select(*S.TRADE_LINES.fieldNames())


def load_json_dictionary(spark: SparkSession, path: str, schema: StructType, key: str) -> DataFrame:
    """A JSON-array dictionary file as a table, one row per key.

    When a key is listed more than once, the later entry wins (file order,
    then position in the array).
    """
    entries = (
        spark.read.option("wholetext", True)
        .text(path)
        .select(F.col("_metadata.file_path").alias("_file"), F.from_json("value", ArrayType(schema)).alias("_a"))
        .select("_file", F.posexplode("_a").alias("_pos", "_e"))
    )
    others = [f.name for f in schema.fields if f.name != key]
    return (
        entries.where(F.col(f"_e.{key}").isNotNull())
        .groupBy(F.col(f"_e.{key}").alias(key))
        .agg(F.max_by(F.col("_e"), F.struct("_file", "_pos")).alias("_w"))
        .select(key, *[F.col(f"_w.{c}").alias(c) for c in others])
    )
