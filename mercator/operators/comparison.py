"""Province comparison: diversity, leading partner and chapter, scorecard, flows.

These read chapter-summary rows of named provinces (national rows and null
provinces removed). The province filter key is ignored (they compare
provinces), except by :func:`trade_flows`, which honours it.

Distinct counts are taken over a pre-aggregate at (province, partner,
chapter) grain, so the exact ``count(DISTINCT)`` never sees raw rows; the
leading partner and chapter are ``min_by`` aggregations (partial per task),
not a sort of every group.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercator.constants import NATIONAL_PROVINCE, TRADE_FLOWS_N
from mercator.operators.concentration import SUMMARY_IGNORED_KEYS
from mercator.operators.filters import TradeFilter, apply_filter, provincial_rows
from mercator.operators.ranking import top_n
from mercator.schemas import RESULT_MONEY

# Relative standard deviation of the HyperLogLog++ sketches used for the
# approximate distinct counts; 1% keeps estimates well inside a 5% band.
APPROX_DISTINCT_RSD = 0.01


def comparison_rows(t1: DataFrame, f: Optional[TradeFilter] = None, national_label: str = NATIONAL_PROVINCE):
    """Named-province summary rows passing ``f`` with province, heading, commodity ignored."""
    return provincial_rows(
        apply_filter(t1, f, ignore=("province",) + SUMMARY_IGNORED_KEYS), national_label
    )


def _province_grain(rows: DataFrame) -> DataFrame:
    return rows.groupBy("province", "destination", "destination_name", "hs_chapter", "chapter_name").agg(
        F.sum("value").alias("value")
    )


def province_diversity(t1: DataFrame, f: Optional[TradeFilter] = None) -> DataFrame:
    """Per province: total value and exact distinct partner and chapter counts."""
    grain = _province_grain(comparison_rows(t1, f))
    return (
        grain.groupBy("province")
        .agg(
            F.sum("value").cast(RESULT_MONEY).alias("total_value"),
            F.count_distinct("destination").cast("bigint").alias("num_countries"),
            F.count_distinct("hs_chapter").cast("bigint").alias("num_chapters"),
        )
        .orderBy(F.col("total_value").desc_nulls_last(), "province")
    )


def province_diversity_approx(t1: DataFrame, f: Optional[TradeFilter] = None) -> DataFrame:
    """As :func:`province_diversity` with HyperLogLog++ distinct counts (no Expand)."""
    rows = comparison_rows(t1, f)
    return (
        rows.groupBy("province")
        .agg(
            F.sum("value").cast(RESULT_MONEY).alias("total_value"),
            F.approx_count_distinct("destination", APPROX_DISTINCT_RSD).cast("bigint").alias("num_countries"),
            F.approx_count_distinct("hs_chapter", APPROX_DISTINCT_RSD).cast("bigint").alias("num_chapters"),
        )
        .orderBy(F.col("total_value").desc_nulls_last(), "province")
    )


def _ranking_key(*keys: str, value_col: str = "value"):
    """Smallest for the winner: largest value first (null sums last), then keys ascending, nulls last."""
    parts = [F.col(value_col).isNull(), -F.col(value_col)]
    for k in keys:
        parts += [F.col(k).isNull(), F.col(k)]
    return F.struct(*parts)


def leading_partner(t1: DataFrame, f: Optional[TradeFilter] = None) -> DataFrame:
    """Each province's largest partner by value (a null partner can win)."""
    pairs = comparison_rows(t1, f).groupBy("province", "destination", "destination_name").agg(
        F.sum("value").alias("value")
    )
    best = pairs.groupBy("province").agg(
        F.min_by(F.struct("destination", "destination_name"), _ranking_key("destination")).alias("_best")
    )
    return best.select("province", "_best.destination", "_best.destination_name")


def leading_chapter(t1: DataFrame, f: Optional[TradeFilter] = None) -> DataFrame:
    """Each province's largest chapter, labelled ``code - name`` (null without a name)."""
    pairs = (
        comparison_rows(t1, f)
        .where(F.col("hs_chapter").isNotNull())
        .groupBy("province", "hs_chapter", "chapter_name")
        .agg(F.sum("value").alias("value"))
    )
    best = pairs.groupBy("province").agg(
        F.min_by(F.struct("hs_chapter", "chapter_name"), _ranking_key("hs_chapter", "chapter_name")).alias("_best")
    )
    return best.select(
        "province", F.concat(F.col("_best.hs_chapter"), F.lit(" - "), F.col("_best.chapter_name")).alias("top_chapter")
    )


def province_scorecard(t1: DataFrame, f: Optional[TradeFilter] = None) -> DataFrame:
    """Diversity plus leading partner and chapter per province, largest total first.

    The summary is read once, down to one row per province, partner and
    chapter. The totals of partners and of chapters are windows over those.
    """
    grain = _province_grain(comparison_rows(t1, f))

    def total(*keys: str):
        return F.sum("value").over(Window.partitionBy("province", *keys))

    grain = grain.withColumn("of_partner", total("destination", "destination_name"))
    grain = grain.withColumn("of_chapter", total("hs_chapter", "chapter_name"))
    partner = F.struct("destination", "destination_name")
    chapter = F.struct("hs_chapter", "chapter_name")
    by_chapter = F.when(F.col("hs_chapter").isNotNull(), _ranking_key("hs_chapter", "chapter_name", value_col="of_chapter"))
    cards = grain.groupBy("province").agg(
        F.sum("value").cast(RESULT_MONEY).alias("total_value"),
        F.size(F.collect_set("destination")).cast("bigint").alias("num_countries"),
        F.size(F.collect_set("hs_chapter")).cast("bigint").alias("num_chapters"),
        F.min_by(partner, _ranking_key("destination", value_col="of_partner")).alias("partner"),
        F.min_by(chapter, by_chapter).alias("chapter"),
    )
    return cards.select(
        "province",
        "total_value",
        "num_countries",
        "num_chapters",
        F.col("partner.destination").alias("top_destination"),
        F.col("partner.destination_name").alias("top_destination_name"),
        F.concat(F.col("chapter.hs_chapter"), F.lit(" - "), F.col("chapter.chapter_name")).alias("top_chapter"),
    ).orderBy(F.col("total_value").desc_nulls_last(), "province")


FLOW_KEYS = [
    "province", "destination", "destination_name", "hs_chapter", "chapter_name",
    "chapter_summary", "category", "category_color",
]


def trade_flows(
    t1: DataFrame, f: Optional[TradeFilter] = None, n: int = TRADE_FLOWS_N, national_label: str = NATIONAL_PROVINCE
) -> DataFrame:
    """The ``n`` largest positive province -> partner -> chapter paths."""
    rows = provincial_rows(apply_filter(t1, f, ignore=SUMMARY_IGNORED_KEYS), national_label)
    paths = rows.groupBy(*FLOW_KEYS).agg(F.sum("value").cast(RESULT_MONEY).alias("value"))
    return top_n(paths.where(F.col("value") > 0), n, ["province", "destination", "hs_chapter", "chapter_name"]).select(
        *FLOW_KEYS, "value"
    )


def comparative_advantage(t1: DataFrame) -> DataFrame:
    """Revealed comparative advantage of every province and chapter in exports, per year.

    ``rca`` is the chapter's share of the province's exports by its share of
    all provinces' exports: above 1, the province is specialised in it. A
    ratio to a total of zero is null.
    """
    rows = provincial_rows(t1).where((F.col("trade_type") == "Export") & F.col("year").isNotNull() & F.col("hs_chapter").isNotNull())
    sums = rows.groupBy(F.col("year").cast("int").alias("year"), "province", "hs_chapter").agg(
        F.coalesce(F.sum("value"), F.lit(0)).cast(RESULT_MONEY).alias("value")
    )

    def total(*keys: str):
        return F.sum("value").over(Window.partitionBy("year", *keys)).cast("double")

    shares = sums.withColumns(
        {
            "province_share": F.try_divide(F.col("value").cast("double"), total("province")),
            "overall_share": F.try_divide(total("hs_chapter"), total()),
        }
    )
    return shares.withColumn("rca", F.try_divide("province_share", "overall_share"))
