"""Whole records are neither moved nor sorted more than needed; all records here are made up for the test."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
from decimal import Decimal

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from mercator import schemas as S
from mercator.operators import drivers, prices, sketches
from mercator.sources import partitions
from mercator.sources.partitions import OPEN_FILES_CONF, PIECE_CONF
from mercator.sources.store import FACT_WITH_LINEAGE, TradeStore
from mercator.streaming.landings import LandingStreamSink
from tests.test_published import fact_of


def steps(df):
    """Names of the plan's steps, the last one first."""
    shown = io.StringIO()
    with contextlib.redirect_stdout(shown):
        df.explain()
    return [line.lstrip(" :+-*(0123456789)").split("(")[0].split(" ")[0] for line in shown.getvalue().splitlines()]


def sales(spark, n=12):
    rows = [
        {"date": dt.date(2023 + i % 2, 1, 5), "year": 2023 + i % 2, "month": 1, "trade_type": "Export", "province": "Yukon",
         "destination": "AAA - A", "hs_code": "01012100", "value": Decimal(5 + i // 4), "quantity": 1.0, "uom": "KGM"}
        for i in range(n)
    ]
    return fact_of(spark, rows)


def test_fact_records_are_written_where_they_are_read(spark, tmp_path):
    fact = sales(spark).repartition(3).withColumns({"landing_id": F.lit(1).cast("long"), "line_no": F.lit(1)})
    store = TradeStore(spark, str(tmp_path))
    store.write_fact(fact.select(*FACT_WITH_LINEAGE.fieldNames()))
    assert store.fact().exceptAll(fact.select(*S.FACT_COLUMNS)).count() == 0 and store.fact().count() == 12
    files = store.fact().select("year", F.input_file_name()).distinct().groupBy("year").count().collect()
    assert sorted(map(tuple, files)) == [(2023, 3), (2024, 3)]


def test_records_stay_in_place_when_compared_with_the_median(spark):
    found = steps(prices.unit_value_outliers(sales(spark)))
    assert "BroadcastHashJoin" in found and "Exchange" not in found


def test_records_are_summed_up_without_sorting_them(spark):
    for summary in (drivers.growth_drivers(sales(spark)), sketches.partner_sketches(sales(spark))):
        assert [s for s in steps(summary) if s.endswith("Aggregate")][-1] == "HashAggregate"


def test_streamed_records_are_written_without_sorting_them(spark, tmp_path, monkeypatch):
    before, write, seen = spark.conf.get(OPEN_FILES_CONF), DataFrameWriter.parquet, []
    monkeypatch.setattr(
        DataFrameWriter, "parquet", lambda *args: (seen.append(int(spark.conf.get(OPEN_FILES_CONF))), write(*args))
    )
    LandingStreamSink(str(tmp_path))._write(sales(spark), "records", ["year"])
    assert seen[0] > 1 and spark.conf.get(OPEN_FILES_CONF) == before
    assert spark.read.parquet(f"{tmp_path}/records").count() == 12


def test_value_sketches_are_summed_up_from_small_pieces(spark, tmp_path, monkeypatch):
    before, write, seen = spark.conf.get(PIECE_CONF), DataFrameWriter.parquet, []
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda *args: (seen.append(spark.conf.get(PIECE_CONF)), write(*args)))
    store = TradeStore(spark, str(tmp_path))
    store.write_summary("value_sketches", sketches.value_sketches(sales(spark)))
    assert seen == ["16m"] and spark.conf.get(PIECE_CONF) == before
    assert [r["record_count"] for r in store.read("value_sketches", S.VALUE_SKETCHES).collect()] == [6, 6]


def test_summaries_of_a_large_fact_are_built_by_many_tasks(spark, tmp_path, monkeypatch):
    """Each task then holds the groups of few records."""
    write, tasks = DataFrameWriter.parquet, []
    monkeypatch.setattr(partitions, "PIECE", "1k")
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda *args: (tasks.append(scan.rdd.getNumPartitions()), write(*args)))
    sales(spark, 4000).repartition(1).write.format("parquet").save(f"{tmp_path}/fact")
    scan = spark.read.schema(S.FACT).load(f"{tmp_path}/fact")
    TradeStore(spark, f"{tmp_path}/store").write_summary("totals", scan.groupBy("year").count())
    assert tasks[0] > 4


def test_streamed_records_stay_in_place_however_many_landings_there_are(spark, tmp_path, monkeypatch):
    """Without a size limit for landings that Spark itself would send to the records."""
    monkeypatch.setattr(LandingStreamSink, "publish_totals", lambda *args: None)
    found, write = {}, LandingStreamSink._write
    monkeypatch.setattr(LandingStreamSink, "_write", lambda self, df, table, by: (found.update({table: steps(df)}), write(self, df, table, by)))
    landings = spark.createDataFrame([(1, "raw/2023/01/01_10.json", dt.datetime(2023, 2, 1), 9, None)], S.LANDED_FILES)
    lines = spark.createDataFrame([(n, 0, *[None] * (len(S.TRADE_LINES) - 2)) for n in (1, 2)], S.TRADE_LINES)
    records = lines.withColumnRenamed("trade_type", "record_trade_type").withColumn("kind", F.lit("record"))
    batch = landings.withColumn("kind", F.lit("landing")).unionByName(records, allowMissingColumns=True)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        sink = LandingStreamSink(str(tmp_path))
        sink(batch, 0)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in found["waiting"] and "SortMergeJoin" not in found["waiting"]
    assert sink.current_fact(spark).count() == 1
