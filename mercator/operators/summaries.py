"""Monthly summary tables built from the fact.

* Chapter summary ``T1``: one row per (month, year, flow, province, partner,
  chapter code, chapter name) with the summed value and the record count.
* Heading summary ``T2``: ``T1``'s grain plus heading code and heading name.

Rows with a null chapter code are left out; every other null forms its own
group. Record counts include rows whose value is null, so summing
``record_count`` of ``T1`` gives the number of fact rows with a chapter.

The aggregation runs first (a hash aggregate with a map-side partial stage,
which also absorbs the one dominant partner); labels and categories are
joined to the much smaller group rows afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercator.functions.labels import coded_label_code, coded_label_name
from mercator.operators.labels import with_chapter_labels
from mercator.schemas import (
    CHAPTER_SUMMARY_COLUMNS,
    HEADING_SUMMARY_COLUMNS,
    SUMMARY_MONEY,
)


def _month_grain(fact: DataFrame, with_heading: bool) -> list:
    keys = [
        F.trunc("date", "month").cast("date").alias("date"),
        F.col("year").cast("smallint").alias("year"),
        "trade_type",
        "province",
        "destination",
        "hs_chapter",
        coded_label_name(F.col("chapter")).alias("chapter_name"),
    ]
    if with_heading:
        keys += ["hs_heading", coded_label_name(F.col("heading")).alias("heading_name")]
    return keys


def _finish(grouped: DataFrame, chapter_summaries: DataFrame, category_ranges: DataFrame, columns) -> DataFrame:
    labelled = grouped.withColumns(
        {
            "destination_name": coded_label_name(F.col("destination")),
            "destination_iso": coded_label_code(F.col("destination")),
        }
    )
    return with_chapter_labels(labelled, chapter_summaries, category_ranges).select(*columns)


def _summarize(fact: DataFrame, with_heading: bool) -> DataFrame:
    return (
        fact.where(F.col("hs_chapter").isNotNull())
        .groupBy(*_month_grain(fact, with_heading))
        .agg(
            F.sum("value").cast(SUMMARY_MONEY).alias("value"),
            F.count(F.lit(1)).alias("record_count"),
        )
    )


def chapter_summary(fact: DataFrame, chapter_summaries: DataFrame, category_ranges: DataFrame) -> DataFrame:
    """T1 from the fact."""
    return _finish(_summarize(fact, False), chapter_summaries, category_ranges, CHAPTER_SUMMARY_COLUMNS)


def heading_summary(fact: DataFrame, chapter_summaries: DataFrame, category_ranges: DataFrame) -> DataFrame:
    """T2 from the fact."""
    return _finish(_summarize(fact, True), chapter_summaries, category_ranges, HEADING_SUMMARY_COLUMNS)


def chapter_summary_from_headings(t2: DataFrame) -> DataFrame:
    """T1 re-aggregated from T2 (cheaper than rescanning the fact).

    The label columns depend only on the partner or the chapter code, so
    grouping by them as well leaves the groups unchanged.
    """
    keys = [c for c in CHAPTER_SUMMARY_COLUMNS if c not in ("value", "record_count")]
    return t2.groupBy(*keys).agg(
        F.sum("value").cast(SUMMARY_MONEY).alias("value"),
        F.sum("record_count").cast("bigint").alias("record_count"),
    ).select(*CHAPTER_SUMMARY_COLUMNS)
