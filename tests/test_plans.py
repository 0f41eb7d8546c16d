"""Physical-plan checks: pruning, pushdown, broadcast joins, no Python UDFs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from mercator.operators import concentration, ingest
from mercator.operators.filters import TradeFilter, apply_filter
from mercator.plans import build, jobs
from mercator.sources.store import TradeStore
from mercator.sources.tables import TradeSources

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def store(spark, small_dir, scratch):
    sources = TradeSources.load(spark, small_dir)
    built = TradeStore(spark, os.path.join(scratch, "plan-store"))
    build.build_store(sources, built)
    return built


def test_year_filter_prunes_stored_partitions(store, capsys):
    plan = plan_of(store.fact().where(F.col("year").isin([2024, 2025])), capsys)
    assert "PartitionFilters" in plan and "year" in plan.split("PartitionFilters")[1].split("\n")[0]


def test_date_filter_adds_year_pruning(store, capsys):
    f = TradeFilter.for_months("2024-01", "2024-06")
    plan = plan_of(apply_filter(store.chapter_summary(), f), capsys)
    line = plan.split("PartitionFilters")[1].split("\n")[0]
    assert "year" in line


def test_province_filter_is_pushed_to_the_scan(store, capsys):
    plan = plan_of(apply_filter(store.fact(), TradeFilter(province="Kata")), capsys)
    assert "EqualTo(province,Kata)" in plan


def test_fact_joins_landings_by_broadcast(spark, small_dir, capsys):
    sources = TradeSources.load(spark, small_dir)
    plan = plan_of(ingest.ingest_trade_fact(sources.landed_files, sources.trade_lines), capsys)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_concentration_plan_has_no_cross_join(store, spark, small_dir, capsys):
    plan = plan_of(concentration.market_concentration(store.chapter_summary()), capsys)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize(
    "job",
    ["market_concentration", "dependency_pivot", "province_scorecard", "overview_kpis", "trade_flows",
     "concentration_by_year", "top_destinations_by_year", "expected_slices", "enrich_records"],
)
def test_jobs_stay_in_the_jvm(spark, small_dir, job, capsys):
    plan = plan_of(getattr(jobs, job)(spark, small_dir), capsys)
    assert not any(node in plan for node in PYTHON_NODES)
