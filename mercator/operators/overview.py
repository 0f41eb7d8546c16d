"""Overview: KPIs, monthly trend and rankings for one filter.

These operators read *measure rows*: any table with the month ``date``, the
dimension columns, ``value`` and ``record_count``. Measure rows come from the
chapter summary, the heading summary or the fact itself (one record each),
whichever is the coarsest table that answers the filter exactly (see
:mod:`mercator.plans.routing`), so every operator gives the same answer from
every source.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercator.constants import (
    NATIONAL_PROVINCE,
    TOP_CHAPTERS_N,
    TOP_DESTINATIONS_N,
    TOP_HEADINGS_N,
    TOP_PROVINCES_N,
)
from mercator.functions.labels import coded_label_name
from mercator.operators.filters import TradeFilter, provincial_rows
from mercator.operators.labels import with_chapter_labels, with_partner_display
from mercator.operators.ranking import top_n, value_order
from mercator.schemas import RESULT_MONEY

MEASURE_DIMENSIONS = [
    "date", "year", "trade_type", "province", "destination", "hs_chapter", "chapter_name",
]
HEADING_DIMENSIONS = ["hs_heading", "heading_name"]


def measures_from_fact(fact: DataFrame, with_heading: bool = False) -> DataFrame:
    """Fact rows with a chapter code as measure rows (one record each).

    Filter the fact *before* calling this: the month truncation here must
    come after any exact-date test.
    """
    cols = [
        F.trunc("date", "month").cast("date").alias("date"),
        "year",
        "trade_type",
        "province",
        "destination",
        "hs_chapter",
        coded_label_name(F.col("chapter")).alias("chapter_name"),
    ]
    if with_heading:
        cols += ["hs_heading", coded_label_name(F.col("heading")).alias("heading_name")]
    return fact.where(F.col("hs_chapter").isNotNull()).select(
        *cols, "value", F.lit(1).cast("bigint").alias("record_count")
    )


def _sum_value():
    return F.sum("value").cast(RESULT_MONEY).alias("value")


def overview_kpis(measures: DataFrame) -> DataFrame:
    """Total value, number of records and the mean of the monthly totals (0s when empty)."""
    monthly = measures.groupBy("date").agg(
        F.sum("value").alias("v"), F.sum("record_count").alias("n")
    )
    return monthly.agg(
        F.coalesce(F.sum("v"), F.lit(0)).cast(RESULT_MONEY).alias("total_value"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_records"),
        F.coalesce(F.avg(F.when(F.col("date").isNotNull(), F.col("v"))).cast("double"), F.lit(0.0)).alias(
            "avg_monthly"
        ),
    )


def monthly_series(measures: DataFrame) -> DataFrame:
    """Value per month present, oldest first (no gap filling)."""
    return (
        measures.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(_sum_value())
        .orderBy("date")
    )


def top_destinations(measures: DataFrame, partner_overrides: DataFrame, n: int = TOP_DESTINATIONS_N) -> DataFrame:
    """Partners ranked by value with their display name (null partner included)."""
    groups = measures.groupBy("destination").agg(_sum_value())
    top = top_n(groups, n, ["destination"])
    named = with_partner_display(top, partner_overrides, out_col="destination_name")
    return named.orderBy(*value_order(["destination"])).select("destination", "destination_name", "value")


def top_provinces(
    measures: DataFrame, n: int = TOP_PROVINCES_N, national_label: str = NATIONAL_PROVINCE
) -> DataFrame:
    """Named provinces ranked by value."""
    groups = provincial_rows(measures, national_label).groupBy("province").agg(_sum_value())
    return top_n(groups, n, ["province"]).select("province", "value")


def top_chapters(
    measures: DataFrame,
    chapter_summaries: DataFrame,
    category_ranges: DataFrame,
    n: int = TOP_CHAPTERS_N,
) -> DataFrame:
    """Chapters ranked by value, with name, short name and category."""
    groups = (
        measures.where(F.col("hs_chapter").isNotNull())
        .groupBy("hs_chapter")
        .agg(F.max("chapter_name").alias("description"), _sum_value())
    )
    top = top_n(groups, n, ["hs_chapter"])
    labelled = with_chapter_labels(top, chapter_summaries, category_ranges)
    return labelled.orderBy(*value_order(["hs_chapter"])).select(
        F.col("hs_chapter").alias("code"), "description", "chapter_summary", "category", "value"
    )


def top_headings(measures: DataFrame, f: Optional[TradeFilter], n: int = TOP_HEADINGS_N) -> DataFrame:
    """Headings of the selected chapter ranked by value; empty without a chapter."""
    if f is None or f.hs_chapter is None:
        return measures.where(F.lit(False)).select(
            F.lit(None).cast("string").alias("code"),
            F.lit(None).cast("string").alias("description"),
            F.lit(None).cast(RESULT_MONEY).alias("value"),
        )
    rows = measures.where(F.col("hs_heading").isNotNull())
    groups = rows.groupBy("hs_heading").agg(F.max("heading_name").alias("description"), _sum_value())
    return top_n(groups, n, ["hs_heading"]).select(F.col("hs_heading").alias("code"), "description", "value")


def contextual_breakdown(
    measures: DataFrame, f: Optional[TradeFilter], partner_overrides: DataFrame
) -> DataFrame:
    """Break the total down along what the filter leaves open.

    Province and partner set: by month. Partner only: by province.
    Otherwise: by partner.
    """
    f = f or TradeFilter()
    if f.province is not None and f.destination is not None:
        out = monthly_series(measures).select(
            F.lit("month").alias("dimension"), F.date_format("date", "yyyy-MM-dd").alias("label"), "value"
        )
    elif f.destination is not None:
        out = top_provinces(measures).select(
            F.lit("province").alias("dimension"), F.col("province").alias("label"), "value"
        )
    else:
        out = top_destinations(measures, partner_overrides).select(
            F.lit("destination").alias("dimension"), F.col("destination_name").alias("label"), "value"
        )
    return out


def share_of_shown(top: DataFrame) -> DataFrame:
    """Each listed row's share of the listed rows' combined value (unrounded).

    ``top`` is a top-k result (at most k rows), so the window over it is small.
    """
    listed = F.sum("value").over(Window.partitionBy())
    return top.select(
        "code", "value", F.try_divide(F.col("value").cast("double") * F.lit(100.0), listed.cast("double")).alias(
            "percentage"
        )
    )
