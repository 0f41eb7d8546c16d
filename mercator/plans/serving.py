"""Serving dashboard questions from stored summaries that follow the inputs.

Re-deriving the fact from the landed records for every question scans and
parses the largest table each time. Instead, the first question about a data
set builds one store (fact, T1, T2, lookup, profile) under the session's shared
checkpoint folder; later questions read the (much smaller) summaries.

Every question first compares the inputs with those the store was built from:
path, modification time and size of every input file. If files with landings or
records were only added, the store is refreshed: the new landings are applied
and only their years rewritten. After any other change it is rebuilt. Either way
readers are switched over in one commit and not disturbed.
"""

from __future__ import annotations

import threading
from typing import Dict, Optional, Tuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, TimestampType

from mercator.plans import build, refresh, workspace
from mercator.plans.routing import TradeData
from mercator.schemas import INPUT_SCHEMAS, nullable_struct
from mercator.sources.commits import ConcurrentCommit
from mercator.sources.store import TradeStore
from mercator.sources.tables import TradeSources, table_path

# Serializes store lookups and builds, so that questions asked from several
# threads of one application never build the same store twice at once.
_LOCK = threading.Lock()

#: The stores that this process has opened, by application and folder.
_STORES: Dict[Tuple[str, str], TradeStore] = {}

#: With more new files than this, a rebuild is cheaper than a refresh.
MAX_ADDED_FILES = 10_000

INPUT_FILES = nullable_struct(("path", StringType()), ("modificationTime", TimestampType()), ("length", LongType()))


def input_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """(path, modificationTime, length) of every input file; no content is read."""
    tables = [table_path(source_dir, name) for name in INPUT_SCHEMAS]
    return spark.read.format("binaryFile").load(tables).select("path", "modificationTime", "length")


def _digest(files: DataFrame) -> str:
    file = F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)")
    # The listing is already in one place; one task sums it up without a shuffle.
    total = files.coalesce(1).agg(F.count(F.lit(1)).alias("files"), F.sum(file).alias("digest")).first()
    return f"{total.files}:{total.digest}"


def fingerprint(spark: SparkSession, source_dir: str) -> str:
    """Changes whenever an input file is added, replaced, changed or removed."""
    return _digest(input_files(spark, source_dir))


def landings_with_new_records(store: TradeStore, files: DataFrame) -> Optional[DataFrame]:
    """Landings with records in files added since the store was built; None if anything else has changed."""
    if not store.has("input_files"):
        return None
    known = store.read("input_files", INPUT_FILES)
    if known.exceptAll(files).limit(1).count():
        return None
    added = [r.path for r in files.exceptAll(known).select("path").limit(MAX_ADDED_FILES + 1).collect()]
    growing = {name: [p for p in added if f"/{name}.parquet" in p] for name in ("landed_files", "trade_lines")}
    if len(added) > MAX_ADDED_FILES or sum(map(len, growing.values())) < len(added):
        return None
    if not growing["trade_lines"]:
        return store.spark.createDataFrame([], "landing_id long")
    lines = store.spark.read.schema(INPUT_SCHEMAS["trade_lines"]).parquet(*growing["trade_lines"])
    return lines.select("landing_id").distinct()


def _store_for(spark: SparkSession, source_dir: str, sources: TradeSources) -> TradeStore:
    root = f"{workspace.dataset_root(spark, source_dir)}/serving"
    with _LOCK:
        files = input_files(spark, source_dir)
        inputs = _digest(files)
        store = _STORES.get((spark.sparkContext.applicationId, root))
        if not store or store.inputs != inputs:
            store = TradeStore(spark, root)
        if store.inputs != inputs:
            try:
                changed = landings_with_new_records(store, files)
                store.write_table("input_files", files)
                if changed is None:
                    build.build_store(sources, store, inputs=inputs)
                else:
                    refresh.refresh(sources, store, inputs, changed)
            except ConcurrentCommit:  # another application was faster; its tables serve as well if the inputs are the same
                store = TradeStore(spark, store.root)
                if store.inputs != inputs:
                    raise
        _STORES[spark.sparkContext.applicationId, root] = store
        return store


def store_for(spark: SparkSession, source_dir: str) -> TradeStore:
    """The complete store of ``source_dir``'s current inputs (built if needed)."""
    return _store_for(spark, source_dir, TradeSources.load(spark, source_dir))


def open_data(spark: SparkSession, source_dir: str) -> TradeData:
    """Fact and summaries of ``source_dir`` read from its serving store."""
    sources = TradeSources.load(spark, source_dir)
    return TradeData.from_store(sources, _store_for(spark, source_dir, sources), complete=True)
