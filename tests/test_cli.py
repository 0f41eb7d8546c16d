"""The command line builds, refreshes and runs jobs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from mercator.__main__ import main
from mercator.plans import jobs
from mercator.session import cluster_conf
from mercator.sources.store import TradeStore
from tests.compare import assert_same_rows


def test_jobs_listing(capsys):
    assert main(["jobs"]) == 0
    out = capsys.readouterr().out
    assert "market_concentration" in out and "province_scorecard" in out


def test_run_writes_the_job_result(spark, small_dir, scratch):
    out = os.path.join(scratch, "cli-scorecard")
    assert main(["run", "--source", small_dir, "--job", "province_scorecard", "--out", out]) == 0
    assert_same_rows(spark.read.parquet(out).collect(), jobs.province_scorecard(spark, small_dir).collect())


def test_run_with_a_filter(spark, small_dir, scratch):
    out = os.path.join(scratch, "cli-headings")
    chosen = ["--filter", "hs_chapter=87", "--filter", "trade_type=Export", "--filter", "exclude_national=true"]
    assert main(["run", "--source", small_dir, "--job", "top_headings", "--out", out, *chosen]) == 0
    rows = jobs.ingest_trade_fact(spark, small_dir).where("hs_chapter = '87' and trade_type = 'Export'")
    sums = rows.where("province <> 'Canada (Total)'").groupBy("hs_heading").agg(F.sum("value").alias("value")).collect()
    largest = sorted((r.value for r in sums), key=lambda v: (v is not None, v or 0), reverse=True)[:20]
    assert largest and [r.value for r in spark.read.parquet(out).orderBy(F.desc("value")).collect()] == largest


@pytest.mark.parametrize("wrong", ["chapter=87", "hs_chapter", "exclude_usa=yes"])
def test_wrong_filters_are_refused(wrong):
    with pytest.raises(SystemExit):
        main(["run", "--source", "x", "--job", "top_headings", "--filter", wrong])


def test_build_then_refresh(spark, small_dir, scratch):
    root = os.path.join(scratch, "cli-store")
    assert main(["build", "--source", small_dir, "--store", root]) == 0
    before = TradeStore(spark, root).fact().count()
    assert main(["refresh", "--source", small_dir, "--store", root]) == 0
    assert TradeStore(spark, root).fact().count() == before


def test_cluster_conf_scales_shuffle_partitions():
    assert cluster_conf(8000)["spark.sql.shuffle.partitions"] == "24000"
    assert cluster_conf(8)["spark.sql.shuffle.partitions"] == "200"
