"""Streaming ingest equals the batch fact, with files arriving in several batches.

The landing log is split by landing time into three arrivals; each arrival
appends its landings and their records as new files, and the stream is run
to completion after each (the same checkpoint throughout). Replacement
landings of a path therefore arrive after the landing they supersede.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from pyspark.sql import Window

from mercator.operators import ingest
from mercator.sources.tables import TradeSources
from mercator.streaming.landings import LandingStreamSink, start_landing_stream
from tests.compare import assert_same_rows


def _arrivals(spark, sources, parts=3):
    order = Window.orderBy("landed_at", "landing_id")
    ranked = sources.landed_files.withColumn("_n", F.ntile(parts).over(order))
    return [ranked.where(F.col("_n") == k).drop("_n") for k in range(1, parts + 1)]


def test_stream_matches_batch_and_restarts_cleanly(spark, small_dir, scratch):
    sources = TradeSources.load(spark, small_dir)
    work = os.path.join(scratch, "stream-arrivals")
    inbox = os.path.join(work, "in")
    sink_root, checkpoint = os.path.join(work, "sink"), os.path.join(work, "checkpoint")
    sink = LandingStreamSink(sink_root)

    for chunk in _arrivals(spark, sources):
        chunk = chunk.persist()
        chunk.coalesce(1).write.mode("append").parquet(os.path.join(inbox, "landed_files.parquet"))
        records = sources.trade_lines.join(chunk.select("landing_id"), "landing_id", "left_semi")
        records.coalesce(1).write.mode("append").parquet(os.path.join(inbox, "trade_lines.parquet"))
        start_landing_stream(spark, inbox, sink_root, checkpoint).awaitTermination()
        chunk.unpersist()

    batch_fact = ingest.ingest_trade_fact(sources.landed_files, sources.trade_lines)
    assert_same_rows(sink.current_fact(spark).collect(), batch_fact.collect())

    expected_totals = batch_fact.groupBy(F.trunc("date", "month").cast("date").alias("date"), "trade_type").agg(
        F.sum("value").cast("decimal(38,2)").alias("value"), F.count(F.lit(1)).alias("record_count")
    )
    assert_same_rows(sink.published_totals(spark).collect(), expected_totals.collect())

    # A restart on the same checkpoint finds nothing new and changes nothing.
    start_landing_stream(spark, inbox, sink_root, checkpoint).awaitTermination()
    assert sink.current_fact(spark).count() == batch_fact.count()


def test_replacement_file_moves_a_month_out_of_the_totals(spark, scratch):
    """Made-up landings: a file is replaced by a version whose records fall in
    another month, so the first month must leave the published totals."""
    from mercator import schemas as S

    def line(landing_id, date, value):
        return (landing_id, 0, date, value, None, "Prov", "35", "AAA - Alpha", "AAA", None, "101",
                "87032300", "87 - Vehicles", "8703 - Cars", "Small cars", "NMB", "Export")

    work = os.path.join(scratch, "stream-replacement")
    inbox = os.path.join(work, "in")
    sink = LandingStreamSink(os.path.join(work, "sink"))
    arrivals = [
        ((1, "raw/2023/87/01_35.json", dt.datetime(2023, 2, 1, tzinfo=dt.timezone.utc), 10, None), line(1, "2023-01-01", "5")),
        ((2, "raw/2023/87/01_35.json", dt.datetime(2023, 3, 1, tzinfo=dt.timezone.utc), 10, None), line(2, "2023-02-01", "7")),
    ]
    for landing, record in arrivals:
        spark.createDataFrame([landing], S.LANDED_FILES).coalesce(1).write.mode("append").parquet(
            os.path.join(inbox, "landed_files.parquet")
        )
        spark.createDataFrame([record], S.TRADE_LINES).coalesce(1).write.mode("append").parquet(
            os.path.join(inbox, "trade_lines.parquet")
        )
        start_landing_stream(spark, inbox, sink.root, os.path.join(work, "checkpoint")).awaitTermination()

    totals = [(r.date, r.trade_type, float(r.value), r.record_count) for r in sink.published_totals(spark).collect()]
    assert totals == [(dt.date(2023, 2, 1), "Export", 7.0, 1)]
    assert [float(r.value) for r in sink.current_fact(spark).collect()] == [7.0]


def test_compaction_keeps_results_and_later_batches_still_apply(spark, small_dir, scratch):
    sources = TradeSources.load(spark, small_dir)
    work = os.path.join(scratch, "stream-compaction")
    inbox = os.path.join(work, "in")
    sink = LandingStreamSink(os.path.join(work, "sink"))
    checkpoint = os.path.join(work, "checkpoint")
    chunks = _arrivals(spark, sources, parts=2)
    for i, chunk in enumerate(chunks):
        chunk = chunk.persist()
        chunk.coalesce(1).write.mode("append").parquet(os.path.join(inbox, "landed_files.parquet"))
        records = sources.trade_lines.join(chunk.select("landing_id"), "landing_id", "left_semi")
        records.coalesce(1).write.mode("append").parquet(os.path.join(inbox, "trade_lines.parquet"))
        start_landing_stream(spark, inbox, sink.root, checkpoint).awaitTermination()
        chunk.unpersist()
        if i == 0:
            before = sink.current_fact(spark).collect()
            sink.compact(spark)
            assert_same_rows(sink.current_fact(spark).collect(), before)
    batch_fact = ingest.ingest_trade_fact(sources.landed_files, sources.trade_lines)
    assert_same_rows(sink.current_fact(spark).collect(), batch_fact.collect())


def _made_up_line(landing_id, date, value):
    return (landing_id, 0, date, value, None, "Prov", "35", "AAA - Alpha", "AAA", None, "101",
            "87032300", "87 - Vehicles", "8703 - Cars", "Small cars", "NMB", "Export")


def _batch(spark, landings=(), lines=()):
    """One micro-batch as the landing stream delivers it, from made-up rows."""
    from pyspark.sql import functions as F

    from mercator import schemas as S

    left = spark.createDataFrame(list(landings), S.LANDED_FILES).withColumn("kind", F.lit("landing"))
    right = spark.createDataFrame(list(lines), S.TRADE_LINES).withColumnRenamed("trade_type", "record_trade_type")
    return left.unionByName(right.withColumn("kind", F.lit("record")), allowMissingColumns=True)


def test_records_before_their_landing_wait_and_replays_after_compaction_change_nothing(spark, scratch):
    def landing(i, month):
        return (i, f"raw/2023/87/{month}_35.json", dt.datetime(2023, 2, i, tzinfo=dt.timezone.utc), 10, None)

    sink = LandingStreamSink(os.path.join(scratch, "stream-order"))
    sink(_batch(spark, [landing(1, "01")], [_made_up_line(1, "2023-01-01", "5"), _made_up_line(2, "2023-02-01", "7")]), 0)
    assert [float(r.value) for r in sink.current_fact(spark).collect()] == [5.0]
    last = _batch(spark, [landing(2, "02")], [_made_up_line(3, "2023-03-01", "9")])
    sink(last, 1)

    def state():
        rows = sorted(float(r.value) for r in sink.current_fact(spark).collect())
        return rows, sorted((r.date, float(r.value)) for r in sink.published_totals(spark).collect())

    before = state()
    assert before[0] == [5.0, 7.0]
    sink.compact(spark)
    assert state() == before
    sink(last, 1)
    assert state() == before
    sink = LandingStreamSink(sink.root)
    sink(_batch(spark, [landing(3, "03")]), 2)
    assert state()[0] == [5.0, 7.0, 9.0]
