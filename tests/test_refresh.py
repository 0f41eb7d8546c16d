"""Incremental refresh equals a full rebuild and is idempotent."""

from __future__ import annotations

import datetime as dt
import os

from mercator.operators import ingest, summaries
from mercator.plans import refresh
from mercator.sources.store import TradeStore
from mercator.sources.tables import TradeSources
from tests.compare import assert_same_rows

CUTOFFS = [
    dt.datetime(2023, 6, 1, tzinfo=dt.timezone.utc),
    dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc),
]


def _assert_store_equals_rebuild(spark, sources, store):
    fact = ingest.ingest_trade_fact(sources.landed_files, sources.trade_lines)
    assert_same_rows(store.fact().collect(), fact.collect())
    if store.has("ingest_audit"):
        assert_same_rows(store.ingest_audit().collect(), ingest.ingest_audit(sources.landed_files, fact).collect())
        assert store.profile().first().total_records == fact.count()
    t2 = summaries.heading_summary(fact, sources.chapter_summaries, sources.category_ranges)
    t1 = summaries.chapter_summary(fact, sources.chapter_summaries, sources.category_ranges)
    assert_same_rows(store.heading_summary().collect(), t2.collect())
    assert_same_rows(store.chapter_summary().collect(), t1.collect())


def test_refresh_equals_rebuild_and_reruns_change_nothing(spark, small_dir, scratch):
    sources = TradeSources.load(spark, small_dir)
    for i, cutoff in enumerate(CUTOFFS):
        store = TradeStore(spark, os.path.join(scratch, f"refresh-{i}"))
        refresh.build_as_of(sources, store, cutoff)
        rewritten = refresh.refresh(sources, store)
        assert rewritten, "landings after the cutoff touch at least one year"
        _assert_store_equals_rebuild(spark, sources, store)
        refresh.refresh(sources, store)
        _assert_store_equals_rebuild(spark, sources, store)


def test_refresh_with_nothing_new_is_a_no_op(spark, small_dir, scratch):
    sources = TradeSources.load(spark, small_dir)
    cutoff = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
    store = TradeStore(spark, os.path.join(scratch, "refresh-none"))
    refresh.build_as_of(sources, store, cutoff)
    assert refresh.refresh(sources, store) == []
    _assert_store_equals_rebuild(spark, sources, store)


def _line(landing_id, line_no, date, value):
    return (landing_id, line_no, date, value, None, "Prov", "35", "AAA - Alpha", "AAA", None, "101",
            "87032300", "87 - Vehicles", "8703 - Cars", "Small cars", "NMB", "Export")


def test_refresh_clears_a_year_left_empty_and_handles_moved_and_null_years(spark, small_dir, scratch):
    """Made-up landings: a file of 2023 is replaced by one whose records are dated
    2022, and a new file has records without a date."""
    from mercator import schemas as S

    def t(text):
        return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)
    landed = spark.createDataFrame(
        [
            (1, "raw/2023/87/01_35.json", t("2023-02-01T00:00:00"), 10, None),
            (2, "raw/2024/87/01_35.json", t("2024-02-01T00:00:00"), 10, None),
            (3, "raw/2023/87/01_35.json", t("2024-07-01T00:00:00"), 10, None),
            (4, "raw/2025/87/01_35.json", t("2025-02-01T00:00:00"), 10, None),
        ],
        S.LANDED_FILES,
    )
    lines = spark.createDataFrame(
        [_line(1, 0, "2023-01-01", "1"), _line(1, 1, "2023-01-01", "2"), _line(2, 0, "2024-01-01", "3"),
         _line(3, 0, "2022-12-01", "4"), _line(4, 0, None, "5")],
        S.TRADE_LINES,
    )
    real = TradeSources.load(spark, small_dir)

    class Sources:
        landed_files, trade_lines = landed, lines
        chapter_summaries, category_ranges = real.chapter_summaries, real.category_ranges
        chapter_names, heading_names, commodity_names = real.chapter_names, real.heading_names, real.commodity_names

    cutoff = t("2024-06-01T00:00:00")
    store = TradeStore(spark, os.path.join(scratch, "refresh-synthetic"))
    refresh.build_as_of(Sources, store, cutoff)
    assert sorted(r.year for r in store.fact().collect()) == [2023, 2023, 2024]
    years = refresh.refresh(Sources, store)
    assert set(years) == {2022, 2023, None}
    assert {(r.year, float(r.value)) for r in store.fact().collect()} == {(2024, 3.0), (2022, 4.0), (None, 5.0)}
    _assert_store_equals_rebuild(spark, Sources, store)
