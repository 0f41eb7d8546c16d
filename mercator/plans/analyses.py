"""Runnable jobs that look beyond the dashboard: double counting, turnover, breaks, drift and planning.

Like the jobs of :mod:`mercator.plans.jobs`, each takes ``(spark, source_dir)``
and returns a DataFrame. Most read the clean fact, which is published once for
each state of the inputs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from mercator import schemas as S
from mercator.operators import (
    advice,
    breaks,
    cleaning,
    complexity,
    coverage,
    drift,
    drivers,
    forecast,
    matching,
    revisions,
    sketches,
    spelling,
)
from mercator.plans import jobs, published, serving
from mercator.sources.store import TradeStore
from mercator.sources.tables import TradeSources


def _clean_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return published.clean_store(spark, source_dir).read("clean_fact", S.FACT)


def national_provincial_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """National records that provincial files hold too, paired one to one."""
    return matching.national_provincial_matches(jobs.ingest_trade_fact(spark, source_dir))


def partner_turnover(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trade partners each province gained and lost per year, from stored partner sketches."""

    def write(store: TradeStore, built: TradeStore) -> None:
        store.write_table("partner_sketches", sketches.partner_sketches(_clean_fact(spark, source_dir)))

    store = published.publish(spark, source_dir, "partner_turnover", write)
    return sketches.partner_turnover(store.read("partner_sketches", S.PARTNER_SKETCHES))


def value_distribution(
    spark: SparkSession, source_dir: str, first: dt.date | None = None, last: dt.date | None = None
) -> DataFrame:
    """Percentiles of record value per flow and commodity over any months, from stored monthly sketches."""

    def write(store: TradeStore, built: TradeStore) -> None:
        store.write_summary("value_sketches", sketches.value_sketches(_clean_fact(spark, source_dir)))

    store = published.publish(spark, source_dir, "value_distribution", write)
    return sketches.value_distribution(store.read("value_sketches", S.VALUE_SKETCHES), first, last)


def series_breaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months in which trade moved to a lasting new level, in total and per province, partner and chapter."""
    return breaks.series_breaks(_clean_fact(spark, source_dir))


def fetch_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fewest date ranges that cover exactly the missing monthly files."""
    return coverage.fetch_plan(jobs.missing_slices(spark, source_dir))


def partner_label_suggestions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The likely right label for each rare, probably misspelt partner label."""
    return spelling.partner_label_suggestions(jobs.ingest_trade_fact(spark, source_dir))


def economic_complexity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Provinces by how demanding their specialities are, and chapters by who specialises in them, per year."""
    return complexity.economic_complexity(_clean_fact(spark, source_dir))


def payload_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """When raw fields of the landed records appeared, vanished or changed their type."""
    sources = TradeSources.load(spark, source_dir)
    return drift.payload_drift(sources.landed_files, sources.trade_lines)


def summary_advice(spark: SparkSession, source_dir: str) -> DataFrame:
    """The summary tables that save most reading within a size limit."""
    return advice.summary_advice(jobs.ingest_trade_fact(spark, source_dir))


def growth_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each partner's yearly change in trade by prices, quantities, new and ended products."""
    return drivers.growth_drivers(_clean_fact(spark, source_dir))


def release_nowcast(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each trade month's total should come to once its late files have landed."""
    sources = TradeSources.load(spark, source_dir)
    return revisions.release_nowcast(sources.landed_files, sources.trade_lines)


def replacement_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records that each replacement of a monthly file added or removed."""
    sources = TradeSources.load(spark, source_dir)
    return revisions.replacement_changes(sources.landed_files, sources.trade_lines)


def trade_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each partner's monthly trade for the next year, with a test on the last known year."""
    return forecast.trade_forecast(_clean_fact(spark, source_dir))


def repair_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records set aside by the cleaning whose date, value or code can be told from elsewhere."""
    sources = TradeSources.load(spark, source_dir)
    fact = serving.store_for(spark, source_dir).fact(with_lineage=True)
    return cleaning.repair_quarantine(fact, sources.landed_files, sources.trade_lines, sources.commodity_names)
