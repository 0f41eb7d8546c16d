"""Streaming ingest of the landing log and its records.

Both input tables are read as unbounded file streams and unioned into one
stream, processed per micro-batch by :class:`LandingStreamSink` through
``foreachBatch``. The sink keeps four tables under its root folder, each
partitioned by the micro-batch id (``epoch``):

* ``landings/``   every ``.json`` landing seen, with its province id, flow and
  rejection reason (a property of the landing row alone);
* ``records/``    typed fact rows (plus ``landing_id`` and ``line_no``) of
  landings that are not rejected, national US overlap dropped, partitioned by
  ``year`` and ``epoch``;
* ``partials/``   per landing, month and flow: summed value and record count;
* ``quarantine/`` rejected landings as they arrive;
* ``waiting/``    records read before their landing row. The batch that brings
  the landing applies them, so the order in which files are picked up never
  loses a record.

Supersession is resolved when reading: the current landing of a path is the
latest landing seen, so a replacement makes the earlier landing's rows drop
out of :func:`current_fact` and :func:`monthly_totals` without rewriting
them. Lateness never drops anything: a landing for an old month simply adds
rows to that month. For that reason there is no watermark (a watermark would
discard landings that arrive months after their trade month), and the state
lives in tables partitioned by batch rather than in a state store keyed by
month.

Exactly once: a micro-batch writes only partitions named by its own epoch,
with dynamic partition overwrite, so if Spark replays an epoch after a failure
the replay replaces that epoch's output instead of adding to it. Together with
the checkpointed source offsets, a restart neither loses nor repeats rows.
Compaction leaves out the latest epoch, the only one that can still be replayed.
"""

from __future__ import annotations

import uuid
from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from mercator import schemas as S
from mercator.operators import ingest
from mercator.schemas import FACT_COLUMNS, LINEAGE_COLUMNS, RESULT_MONEY
from mercator.sources import commits
from mercator.sources import landings as L
from mercator.sources.partitions import open_side_by_side
from mercator.sources.sizing import broadcast_if_small
from mercator.sources.tables import table_path

LANDING_STATE = S.nullable_struct(
    ("landing_id", S.LongType()),
    ("file_path", S.StringType()),
    ("landed_at", S.TimestampType()),
    ("prov_id", S.IntegerType()),
    ("trade_type", S.StringType()),
    ("reason", S.StringType()),
    ("epoch", S.LongType()),
)

RECORD_STATE = S.StructType(
    S.FACT.fields
    + [
        S.StructField("landing_id", S.LongType(), True),
        S.StructField("line_no", S.IntegerType(), True),
        S.StructField("epoch", S.LongType(), True),
    ]
)

PARTIAL_STATE = S.nullable_struct(
    ("landing_id", S.LongType()),
    ("date", S.DateType()),
    ("trade_type", S.StringType()),
    ("value", RESULT_MONEY),
    ("record_count", S.LongType()),
    ("epoch", S.LongType()),
)

WAITING_STATE = S.StructType(S.TRADE_LINES.fields + [S.StructField("epoch", S.LongType(), True)])

QUARANTINE_STATE = S.StructType(S.QUARANTINE.fields + [S.StructField("epoch", S.LongType(), True)])

MONTHLY_TOTALS = S.nullable_struct(
    ("date", S.DateType()),
    ("trade_type", S.StringType()),
    ("value", RESULT_MONEY),
    ("record_count", S.LongType()),
)


def stream_path(source_dir: str, name: str) -> str:
    """File-stream source path of a table: a glob, so that a table stored as one
    file and a table stored as a folder of part files both work."""
    return table_path(source_dir, name) + "*"


def landing_stream(spark: SparkSession, landed_files_path: str, trade_lines_path: str,
                   max_files_per_trigger: int = 1000) -> DataFrame:
    """One stream of landing rows and record rows (``kind`` tells them apart)."""
    landings = (
        spark.readStream.schema(S.LANDED_FILES)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landed_files_path)
        .withColumn("kind", F.lit("landing"))
    )
    records = (
        spark.readStream.schema(S.TRADE_LINES)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(trade_lines_path)
        .withColumnRenamed("trade_type", "record_trade_type")
        .withColumn("kind", F.lit("record"))
    )
    return landings.unionByName(records, allowMissingColumns=True)


class LandingStreamSink:
    """``foreachBatch`` handler maintaining the streaming fact under ``root``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self._compaction = None

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    # ------------------------------------------------------------ state readers

    def _compacted(self, spark: SparkSession) -> dict:
        """Folder of the last compaction and the last epoch in it."""
        if self._compaction is None:
            self._compaction = commits.last_commit(spark, self.root)
        return self._compaction[1]

    def _written(self, spark: SparkSession, table: str, schema) -> DataFrame:
        try:
            return spark.read.schema(schema).parquet(self.path(table)).select(*schema.fieldNames())
        except AnalysisException:  # nothing written yet
            return spark.createDataFrame([], schema)

    def _read(self, spark: SparkSession, table: str, schema) -> DataFrame:
        """Compacted rows plus the epochs after them."""
        rows, state = self._written(spark, table, schema), self._compacted(spark)
        if not state:
            return rows
        old = spark.read.schema(schema).parquet(f"{state['folder']}/{table}").select(*schema.fieldNames())
        return rows.where(F.col("epoch") > state["upto"]).unionByName(old)

    def landings(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, "landings", LANDING_STATE)

    def current_accepted(self, spark: SparkSession) -> DataFrame:
        """Ids of current landings that are not rejected."""
        latest = L.latest_per_path(self.landings(spark).drop("epoch"))
        return latest.where(F.col("reason").isNull()).select("landing_id")

    # ------------------------------------------------------------ micro-batch

    def _write(self, df: DataFrame, table: str, partitions) -> None:
        with open_side_by_side(df.sparkSession):
            (
                df.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(*partitions)
                .parquet(self.path(table))
            )

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        """Process one micro-batch.

        The two kinds of rows are selected by ``kind``; Spark pushes that
        filter into each side of the unioned source, so each branch reads only
        its own input files and the batch is never cached as a whole.
        """
        spark = batch.sparkSession
        epoch = F.lit(int(epoch_id)).cast("bigint")

        landing_rows = batch.where(F.col("kind") == "landing").select(*S.LANDED_FILES.fieldNames())
        new_landings = L.landing_attributes(landing_rows.where(F.col("file_path").endswith(".json"))).drop(
            "holds_json"
        )
        self._write(new_landings.withColumn("epoch", epoch), "landings", ["epoch"])
        self._write(
            self._read(spark, "landings", LANDING_STATE)
            .where((F.col("epoch") == epoch) & F.col("reason").isNotNull())
            .select("landing_id", "file_path", "reason", "epoch"),
            "quarantine",
            ["epoch"],
        )

        record_rows = batch.where(F.col("kind") == "record").select(
            *[c for c in S.TRADE_LINES.fieldNames() if c != "trade_type"],
            F.col("record_trade_type").alias("trade_type"),
        )
        # A record whose landing row has not been read yet waits for the batch that brings it.
        # The landings go to the records, which would otherwise be moved and sorted as soon as there are many landings.
        seen = self.landings(spark)
        unknown = record_rows.join(broadcast_if_small(seen.select("landing_id")), "landing_id", "left_anti")
        self._write(unknown.withColumn("epoch", epoch), "waiting", ["epoch"])
        waiting = self._read(spark, "waiting", WAITING_STATE).where(F.col("epoch") < epoch).drop("epoch")
        arrived = seen.where(F.col("epoch") == epoch).select("landing_id")
        record_rows = record_rows.unionByName(waiting.join(broadcast_if_small(arrived), "landing_id", "left_semi"))
        # Landings seen so far, narrowed to those these records belong to, so
        # the join side stays batch-sized.
        batch_ids = record_rows.select(F.col("landing_id").alias("_batch_id")).distinct()
        known = (
            self.landings(spark)
            .where(F.col("reason").isNull())
            .join(batch_ids, F.col("landing_id") == F.col("_batch_id"), "left_semi")
            .select("landing_id", "prov_id", "trade_type")
        )
        typed = ingest.typed_records(record_rows, known)
        rows = typed.where(~ingest.is_national_overlap()).select(*FACT_COLUMNS, *LINEAGE_COLUMNS)
        self._write(rows.withColumn("epoch", epoch), "records", ["year", "epoch"])

        # Partial sums from the rows just written (read back, not recomputed).
        written = self._read(spark, "records", RECORD_STATE).where(F.col("epoch") == epoch)
        partials = written.groupBy(
            "landing_id", F.trunc("date", "month").cast("date").alias("date"), "trade_type"
        ).agg(
            F.sum("value").cast(RESULT_MONEY).alias("value"),
            F.count(F.lit(1)).alias("record_count"),
        )
        self._write(partials.withColumn("epoch", epoch), "partials", ["epoch"])
        self.publish_totals(spark, epoch_id)

    # ------------------------------------------------------------ results

    def current_fact(self, spark: SparkSession) -> DataFrame:
        """The fact as of the batches processed: rows of current, accepted landings."""
        records = self._read(spark, "records", RECORD_STATE)
        current = broadcast_if_small(self.current_accepted(spark))
        return records.join(current, "landing_id", "left_semi").select(*FACT_COLUMNS)

    def quarantine(self, spark: SparkSession) -> DataFrame:
        """Rejected landings that are current (each once)."""
        latest = L.latest_per_path(self.landings(spark).drop("epoch"))
        return latest.where(F.col("reason").isNotNull()).select("landing_id", "file_path", "reason")

    def monthly_totals(self, spark: SparkSession) -> DataFrame:
        """Value and record totals per month and flow over current, accepted landings."""
        partials = self._read(spark, "partials", PARTIAL_STATE)
        current = broadcast_if_small(self.current_accepted(spark))
        return (
            partials.join(current, "landing_id", "left_semi")
            .groupBy("date", "trade_type")
            .agg(
                F.sum("value").cast(RESULT_MONEY).alias("value"),
                F.sum("record_count").cast("bigint").alias("record_count"),
            )
        )

    def publish_totals(self, spark: SparkSession, epoch_id: Optional[int] = None) -> None:
        """Update the published monthly totals (partitioned by month).

        Only the months a batch touches are recomputed: months of its new
        partial sums and months of the landings its landings replace. They
        are rewritten with a dynamic partition overwrite; when a touched
        month has no rows left, or nothing is published yet, the table is
        rewritten whole.
        """
        totals = self.monthly_totals(spark)
        if epoch_id is None or not self._published(spark):
            self._write_totals(totals, dynamic=False)
            return
        landings = self.landings(spark)
        partials = self._read(spark, "partials", PARTIAL_STATE)
        this_epoch = F.col("epoch") == F.lit(int(epoch_id))
        paths = landings.where(this_epoch).select(F.col("file_path").alias("_p"))
        same_path = landings.join(paths, F.col("file_path") == F.col("_p"), "left_semi").select("landing_id")
        touched = same_path.unionByName(partials.where(this_epoch).select("landing_id"))
        months = {r["date"] for r in partials.join(touched, "landing_id", "left_semi").select("date").distinct().collect()}
        if not months:
            return
        known = sorted(m for m in months if m is not None)
        scope = F.col("date").isin(known) if known else F.lit(False)
        if None in months:
            scope = scope | F.col("date").isNull()
        fresh = totals.where(scope)
        present = {r["date"] for r in fresh.select("date").distinct().collect()}
        self._write_totals(fresh if present == months else totals, dynamic=present == months)

    def _published(self, spark: SparkSession) -> bool:
        try:
            spark.read.parquet(self.path("monthly_totals")).schema
            return True
        except AnalysisException:
            return False

    def _write_totals(self, totals: DataFrame, dynamic: bool) -> None:
        writer = totals.write.mode("overwrite").partitionBy("date")
        if dynamic:
            writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path("monthly_totals"))

    def compact(self, spark: SparkSession) -> None:
        """Fold all micro-batches but the latest into one set of files, dropping rows no longer current.

        Run it while the stream is stopped. The latest batch stays as it is,
        because Spark may run it again. Landing rows are all kept (later
        batches need them to decide what is current); records, partial sums
        and quarantine entries of superseded landings are dropped. The new
        files are written apart and switched to by one commit, so a stop
        halfway changes nothing.
        """
        latest = self.landings(spark).agg(F.max("epoch")).first()[0]
        if latest is None or latest < 1:
            return
        upto = int(latest) - 1
        old = F.col("epoch") <= upto
        landings = self.landings(spark).where(old)
        newest = L.latest_per_path(landings.drop("epoch"))
        current = newest.where(F.col("reason").isNull()).select("landing_id")
        rejected = newest.where(F.col("reason").isNotNull()).select("landing_id")
        tables = {
            "landings": (landings, ["epoch"]),
            "records": (self._read(spark, "records", RECORD_STATE).where(old).join(current, "landing_id", "left_semi"), ["year", "epoch"]),
            "partials": (self._read(spark, "partials", PARTIAL_STATE).where(old).join(current, "landing_id", "left_semi"), ["epoch"]),
            "quarantine": (self._read(spark, "quarantine", QUARANTINE_STATE).where(old).join(rejected, "landing_id", "left_semi"), ["epoch"]),
            "waiting": (self._read(spark, "waiting", WAITING_STATE).where(old).join(landings.select("landing_id"), "landing_id", "left_anti"), ["epoch"]),
        }
        folder = f"{self.root}/compacted/{uuid.uuid4().hex}"
        for table, (rows, partitions) in tables.items():
            rows.withColumn("epoch", F.lit(upto).cast("bigint")).write.partitionBy(*partitions).parquet(f"{folder}/{table}")
        number = self._compaction[0] + 1
        state = {"folder": folder, "upto": upto}
        commits.commit(spark, self.root, number, state, uuid.uuid4().hex)
        self._compaction = (number, state)

    def published_totals(self, spark: SparkSession) -> DataFrame:
        return self._written(spark, "monthly_totals", MONTHLY_TOTALS)


def start_landing_stream(
    spark: SparkSession,
    source_dir: str,
    sink_root: str,
    checkpoint_location: str,
    available_now: bool = True,
    processing_time: str = "1 minute",
    sink_type: type[LandingStreamSink] = LandingStreamSink,
) -> StreamingQuery:
    """Start the streaming ingest of ``source_dir``'s landing log and records."""
    stream = landing_stream(spark, stream_path(source_dir, "landed_files"), stream_path(source_dir, "trade_lines"))
    sink = sink_type(sink_root)
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
