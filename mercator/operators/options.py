"""Picker options and data extent: distinct values for the dashboard filters.

Each is a ``distinct`` (a partial aggregation per task, then a small shuffle)
over the coarsest table holding the column, followed by a sort of the few
distinct values.
"""

from __future__ import annotations

from typing import Iterable, Optional

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercator.constants import COMMODITY_OPTIONS_LIMIT, NATIONAL_PROVINCE
from mercator.operators.filters import provincial_rows
from mercator.operators.labels import with_partner_display


def chapter_options(t1: DataFrame) -> DataFrame:
    """Distinct (code, name) pairs with a code, by code."""
    return (
        t1.where(F.col("hs_chapter").isNotNull())
        .select("hs_chapter", "chapter_name")
        .distinct()
        .orderBy("hs_chapter", F.col("chapter_name").asc_nulls_last())
    )


def trade_type_options(t1: DataFrame) -> DataFrame:
    """Distinct flows present, ascending."""
    return t1.where(F.col("trade_type").isNotNull()).select("trade_type").distinct().orderBy("trade_type")


def province_options(
    t1: DataFrame, trade_type: Optional[str] = None, national_label: str = NATIONAL_PROVINCE
) -> DataFrame:
    """Distinct named provinces, optionally of one flow, ascending."""
    rows = t1 if trade_type is None else t1.where(F.col("trade_type") == F.lit(trade_type))
    return provincial_rows(rows, national_label).select("province").distinct().orderBy("province")


def partner_options(t1: DataFrame, partner_overrides: DataFrame, trade_type: Optional[str] = None) -> DataFrame:
    """One row per display name, mapped to the greatest raw label carrying it."""
    rows = t1 if trade_type is None else t1.where(F.col("trade_type") == F.lit(trade_type))
    labels = rows.where(F.col("destination").isNotNull()).select("destination").distinct()
    named = with_partner_display(labels, partner_overrides)
    return (
        named.groupBy("display_name")
        .agg(F.max("destination").alias("destination"))
        .orderBy(F.col("display_name").asc_nulls_last())
    )


def heading_options(t2: DataFrame, chapter: Optional[str] = None) -> DataFrame:
    """Distinct (heading code, heading name) pairs, optionally of one chapter, by code."""
    rows = t2.where(F.col("hs_heading").isNotNull())
    if chapter is not None:
        rows = rows.where(F.col("hs_chapter") == F.lit(chapter))
    return rows.select("hs_heading", "heading_name").distinct().orderBy(
        "hs_heading", F.col("heading_name").asc_nulls_last()
    )


def commodity_options(
    fact: DataFrame,
    chapter: Optional[str] = None,
    heading: Optional[str] = None,
    years: Optional[Iterable[int]] = None,
    limit: int = COMMODITY_OPTIONS_LIMIT,
) -> DataFrame:
    """The first ``limit`` distinct (code, description) pairs by code, then description."""
    rows = fact.where(F.col("hs_code").isNotNull())
    if chapter is not None:
        rows = rows.where(F.col("hs_chapter") == F.lit(chapter))
    if heading is not None:
        rows = rows.where(F.col("hs_heading") == F.lit(heading))
    if years is not None:
        rows = rows.where(F.col("year").isin([int(y) for y in years]))
    return (
        rows.select("hs_code", "commodity")
        .distinct()
        .orderBy("hs_code", F.col("commodity").asc_nulls_last())
        .limit(limit)
    )


def date_bounds(t1: DataFrame) -> DataFrame:
    """First and last month and year of the summary (nulls when empty)."""
    return t1.agg(
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
        F.min("year").cast("int").alias("min_year"),
        F.max("year").cast("int").alias("max_year"),
    )


def record_count(fact: DataFrame) -> DataFrame:
    """Number of fact rows, unfiltered."""
    return fact.agg(F.count(F.lit(1)).cast("bigint").alias("n"))
