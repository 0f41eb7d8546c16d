"""Product trees over a ranking: category -> chapter (-> heading) subtotals.

The trees are ``rollup`` aggregations over top-k results, so their inputs
are at most k rows; ``grouping_id`` tells the levels apart.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercator.operators.filters import TradeFilter
from mercator.operators.labels import with_category
from mercator.schemas import RESULT_MONEY


def _share(value, whole):
    return F.try_divide(value.cast("double") * F.lit(100.0), whole.cast("double"))


def category_hierarchy(top_chapters: DataFrame) -> DataFrame:
    """Levels 'chapter', 'category' and 'total' over the listed chapters."""
    rows = top_chapters.select("category", F.col("code").alias("hs_chapter"), "value")
    tree = rows.rollup("category", "hs_chapter").agg(
        F.sum("value").cast(RESULT_MONEY).alias("value"), F.grouping_id().alias("_gid")
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("chapter"))
        .when(F.col("_gid") == 1, F.lit("category"))
        .otherwise(F.lit("total"))
    )
    total = F.max(F.when(F.col("_gid") == 3, F.col("value"))).over(Window.partitionBy())
    return tree.select(
        level.alias("level"), "category", "hs_chapter", "value", _share(F.col("value"), total).alias("pct")
    )


def heading_hierarchy(
    top_headings: DataFrame,
    top_chapters: DataFrame,
    f: Optional[TradeFilter],
    category_ranges: DataFrame,
) -> DataFrame:
    """Levels 'heading', 'chapter' and 'category' for the selected chapter.

    Without a chapter in the filter, or when the chapter has no listed
    headings, the category tree of the top chapters is returned instead
    (with a null ``hs_heading``). The emptiness test is a scalar subquery,
    so the choice is made inside the one Spark job.
    """
    fallback = category_hierarchy(top_chapters).select(
        "level", "category", "hs_chapter", F.lit(None).cast("string").alias("hs_heading"), "value", "pct"
    )
    if f is None or f.hs_chapter is None:
        return fallback
    rows = with_category(
        top_headings.select(F.lit(f.hs_chapter).alias("hs_chapter"), F.col("code").alias("hs_heading"), "value"),
        category_ranges,
    ).select("category", "hs_chapter", "hs_heading", "value")
    tree = rows.rollup("category", "hs_chapter", "hs_heading").agg(
        F.sum("value").cast(RESULT_MONEY).alias("value"), F.grouping_id().alias("_gid")
    ).where(F.col("_gid") != 7)
    level = (
        F.when(F.col("_gid") == 0, F.lit("heading"))
        .when(F.col("_gid") == 1, F.lit("chapter"))
        .otherwise(F.lit("category"))
    )
    chapter_value = F.max(F.when(F.col("_gid") == 1, F.col("value"))).over(Window.partitionBy())
    headings = tree.select(
        level.alias("level"), "category", "hs_chapter", "hs_heading", "value",
        _share(F.col("value"), chapter_value).alias("pct"),
    )
    listed = top_headings.agg(F.count(F.lit(1))).scalar()
    return headings.where(listed > 0).unionByName(fallback.where(listed == 0))
