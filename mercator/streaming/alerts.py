"""Alerts on dependent provinces while files stream in.

Each micro-batch publishes the pairs of province and partner that first reach
the threshold with its landings. Besides the tables of the landing stream the
sink keeps, partitioned by micro-batch:

* ``pair_sums/`` value per landing and pair;
* ``moves/``     opening value of each pair, and its changes by the batch's landings;
* ``alerts/``    the alerts the batch published;
* ``progress/``  the last landing settled, and the batch from which alerts count.

A batch reads the closing values of the batch before, not the whole history.
If it brings landings, or records of landings, that come before one already
settled, all steps are worked out again from ``pair_sums``, and that batch's
alerts take the place of all earlier ones. So the alerts depend only on what
has landed, not on how it was cut into batches, and a batch that Spark runs
again replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from mercator import schemas as S
from mercator.operators import onsets
from mercator.streaming.landings import RECORD_STATE, LandingStreamSink

ALERTS = S.nullable_struct(
    ("trade_type", S.StringType()),
    ("province", S.StringType()),
    ("destination", S.StringType()),
    ("landing_id", S.LongType()),
    ("landed_at", S.TimestampType()),
    ("pct_of_province_total", S.DoubleType()),
)

_EPOCH = S.StructField("epoch", S.LongType(), True)
_PAIR = [f for f in ALERTS.fields if f.name in onsets.PAIR]
_STEP = [f for f in ALERTS.fields if f.name in onsets.STEP]

ALERT_STATE = S.StructType([*ALERTS.fields, _EPOCH])
PAIR_SUM_STATE = S.StructType(
    [S.StructField("landing_id", S.LongType(), True), *_PAIR, S.StructField("value", S.RESULT_MONEY, True), _EPOCH]
)
MOVE_STATE = S.StructType([*_PAIR, *_STEP, S.StructField("change", S.RESULT_MONEY, True), _EPOCH])
PROGRESS_STATE = S.nullable_struct(
    ("micros", S.LongType()), ("landing_id", S.LongType()), ("alerts_from", S.LongType()), ("epoch", S.LongType())
)


class DependencyAlertSink(LandingStreamSink):
    """Landing stream that also alerts once per pair reaching the threshold."""

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        super().__call__(batch, epoch_id)
        self._settle(batch.sparkSession, int(epoch_id))

    def _write_epoch(self, rows: DataFrame, table: str, epoch: int) -> None:
        self._write(rows.withColumn("epoch", F.lit(epoch).cast("bigint")), table, ["epoch"])

    def _progress(self, spark: SparkSession, before: int | None = None) -> Row | None:
        """The latest settled batch, or the latest one before batch ``before``."""
        progress = self._written(spark, "progress", PROGRESS_STATE)
        if before is not None:
            progress = progress.where(F.col("epoch") < before)
        return progress.orderBy(F.col("epoch").desc()).first()

    def _settle(self, spark: SparkSession, epoch: int) -> None:
        """Work out and publish the alerts of one batch."""
        this_batch = F.col("epoch") == epoch
        self._write_epoch(onsets.pair_sums(self._read(spark, "records", RECORD_STATE).where(this_batch)), "pair_sums", epoch)
        sums = self._written(spark, "pair_sums", PAIR_SUM_STATE)
        landings = self.landings(spark)
        brought = landings.where(this_batch).select("landing_id").unionByName(sums.where(this_batch).select("landing_id"))
        touched = landings.join(brought, "landing_id", "left_semi")

        # Landing times as whole numbers, which no time zone changes on their way through Python.
        step = F.struct(F.unix_micros("landed_at").alias("micros"), "landing_id")
        first, last = touched.agg(F.min(step), F.max(step)).first()
        settled = self._progress(spark, before=epoch)
        in_order = settled is not None and (first is None or first > (settled.micros or 0, settled.landing_id or 0))

        if in_order:
            same_paths = landings.join(touched.select("file_path"), "file_path", "left_semi")
            micros, last_micros = F.unix_micros("landed_at"), settled.micros or 0
            unsettled = (micros > last_micros) | ((micros == last_micros) & (F.col("landing_id") > (settled.landing_id or 0)))
            changes = onsets.balance_changes(same_paths, sums).where(unsettled)
            before = self._written(spark, "moves", MOVE_STATE).where(F.col("epoch") == settled.epoch)
            opening = before.groupBy(*onsets.PAIR).agg(F.sum("change").cast(S.RESULT_MONEY).alias("change"))
            changes = changes.unionByName(opening, allowMissingColumns=True)
            alerts_from, last = settled.alerts_from, last or (settled.micros, settled.landing_id)
        else:
            changes = onsets.balance_changes(landings, sums)
            alerts_from, last = epoch, landings.agg(F.max(step)).first()[0] or (None, None)
        self._write_epoch(changes, "moves", epoch)

        found = onsets.dependency_onsets(self._written(spark, "moves", MOVE_STATE).where(this_batch).drop("epoch"))
        known = self._written(spark, "alerts", ALERT_STATE).where(F.col("epoch").between(alerts_from, epoch - 1))
        known = known.select(*[F.col(c).alias(f"_{c}") for c in onsets.PAIR])
        same_pair = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in onsets.PAIR]
        self._write_epoch(found.join(known, same_pair, "left_anti"), "alerts", epoch)
        self._write(spark.createDataFrame([(*last, alerts_from, epoch)], PROGRESS_STATE), "progress", ["epoch"])

    def alerts(self, spark: SparkSession) -> DataFrame:
        """All alerts published so far, one per flow, province and partner."""
        latest = self._progress(spark)
        if latest is None:
            return spark.createDataFrame([], ALERTS)
        counted = F.col("epoch").between(latest.alerts_from, latest.epoch)
        return self._written(spark, "alerts", ALERT_STATE).where(counted).select(*ALERTS.fieldNames())
