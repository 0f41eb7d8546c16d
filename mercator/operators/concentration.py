"""Market and product concentration, ratios and risk bands.

Shares are taken of the total over **all** groups (before the top-k cut),
computed on doubles and rounded to 2 decimals with halves away from zero. The
ratios sum the already rounded shares of the first 1, 3 and 5 groups and
round again; the risk band classifies the top-1 share.

Every operator takes an optional ``by`` list. With ``by`` empty it answers one
filter: the total is a scalar subquery over the grouped rows and the top-k a
``TakeOrderedAndProject``. With ``by`` set (for example ``year, trade_type``)
it scores every group in the same job: totals are a window partitioned by
``by`` and the top-k a per-partition ``WindowGroupLimit``. The input is
always pre-aggregated first, so the partner that carries a third of all rows
is reduced by the map-side partial aggregation before any shuffle.
"""

from __future__ import annotations

from typing import Optional, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercator.constants import (
    CONCENTRATION_N,
    DIVERSIFIED,
    HIGH_RISK,
    HIGH_RISK_PCT,
    MODERATE_RISK,
    MODERATE_RISK_PCT,
    NATIONAL_PROVINCE,
)
from mercator.functions.numeric import pct_of, round_half_away
from mercator.operators.filters import TradeFilter, apply_filter
from mercator.operators.ranking import rank_within, top_n, value_order
from mercator.schemas import RESULT_MONEY

# Filter keys that the chapter summary cannot test and these queries ignore.
SUMMARY_IGNORED_KEYS = ("hs_heading", "hs_commodity")

MARKET_KEYS = ["destination", "destination_name"]
PRODUCT_KEYS = ["hs_chapter", "chapter_name", "chapter_summary", "category", "category_color"]


def ranked_shares(
    rows: DataFrame,
    group_cols: Sequence[str],
    n: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Top ``n`` groups (per ``by``) with value, rounded share of all groups, rank."""
    by, group_cols = list(by), list(group_cols)
    groups = rows.groupBy(*by, *group_cols).agg(F.sum("value").cast(RESULT_MONEY).alias("value"))
    if by:
        with_total = groups.withColumn("_total", F.sum("value").over(Window.partitionBy(*by)))
        ranked = with_total.withColumn("rank", rank_within(by, group_cols)).where(F.col("rank") <= n)
        share = pct_of(F.col("value"), F.col("_total"))
    else:
        total = groups.agg(F.sum("value")).scalar()
        ranked = top_n(groups, n, group_cols).withColumn(
            "rank", F.row_number().over(Window.orderBy(*value_order(group_cols)))
        )
        share = pct_of(F.col("value"), total)
    return ranked.withColumn("pct", round_half_away(share)).select(*by, *group_cols, "value", "pct", "rank")


def market_rows(t1: DataFrame, f: Optional[TradeFilter] = None) -> DataFrame:
    """Chapter-summary rows passing ``f`` (heading and commodity keys ignored)."""
    return apply_filter(t1, f, ignore=SUMMARY_IGNORED_KEYS)


def market_ranked(rows: DataFrame, n: int, by: Sequence[str] = ()) -> DataFrame:
    return ranked_shares(rows, MARKET_KEYS, n, by)


def market_from_ranked(ranked: DataFrame) -> DataFrame:
    return ranked.orderBy("rank").select(*MARKET_KEYS, "value", "pct")


def market_concentration(t1: DataFrame, f: Optional[TradeFilter] = None, n: int = CONCENTRATION_N) -> DataFrame:
    """Top ``n`` partners with their share of all partners' value (null partner included)."""
    return market_from_ranked(market_ranked(market_rows(t1, f), n))


def product_ranked(rows: DataFrame, n: int, by: Sequence[str] = ()) -> DataFrame:
    return ranked_shares(rows.where(F.col("hs_chapter").isNotNull()), PRODUCT_KEYS, n, by)


def product_concentration(t1: DataFrame, f: Optional[TradeFilter] = None, n: int = CONCENTRATION_N) -> DataFrame:
    """Top ``n`` chapters with their share of all chapters' value."""
    return product_from_ranked(product_ranked(market_rows(t1, f), n))


def product_from_ranked(ranked: DataFrame) -> DataFrame:
    return ranked.orderBy("rank").select(
        "hs_chapter",
        F.col("chapter_name").alias("chapter"),
        "chapter_summary",
        "category",
        "category_color",
        "value",
        "pct",
    )


def ratios_of(ranked: DataFrame, dimension: str, by: Sequence[str] = ()) -> DataFrame:
    """Top-1/3/5 ratios from ranked shares; no rows gives zeros."""

    def top(k: int):
        total = F.sum(F.when(F.col("rank") <= k, F.col("pct")))
        return round_half_away(F.coalesce(total, F.lit(0.0)))

    return ranked.groupBy(*by).agg(
        top(1).alias("top1_pct"), top(3).alias("top3_pct"), top(5).alias("top5_pct")
    ).select(*by, F.lit(dimension).alias("dimension"), "top1_pct", "top3_pct", "top5_pct")


def risk_level(top1_pct="top1_pct"):
    """Risk band of a top-1 share: >= 50 high, >= 30 moderate, else diversified."""
    share = F.col(top1_pct)
    return (
        F.when(share >= F.lit(HIGH_RISK_PCT), F.lit(HIGH_RISK))
        .when(share >= F.lit(MODERATE_RISK_PCT), F.lit(MODERATE_RISK))
        .otherwise(F.lit(DIVERSIFIED))
    )


def ratios_from_ranked(market: DataFrame, product: DataFrame) -> DataFrame:
    return ratios_of(market, "market").unionByName(ratios_of(product, "product"))


def concentration_ratios(t1: DataFrame, f: Optional[TradeFilter] = None, n: int = CONCENTRATION_N) -> DataFrame:
    """Two rows ('market', 'product'): top-1, top-3 and top-5 shares."""
    rows = market_rows(t1, f)
    return ratios_from_ranked(market_ranked(rows, n), product_ranked(rows, n))


def risk_from_ratios(ratios: DataFrame) -> DataFrame:
    return ratios.select("dimension", "top1_pct", risk_level().alias("risk_level"))


def concentration_risk(t1: DataFrame, f: Optional[TradeFilter] = None, n: int = CONCENTRATION_N) -> DataFrame:
    """Risk band per dimension from the top-1 share."""
    return risk_from_ratios(concentration_ratios(t1, f, n))


def top_five_mix(market: DataFrame) -> DataFrame:
    """First five rows of a market concentration result with the share among the five.

    ``market`` is small (at most ``n`` rows), so the window over it is too.
    """
    first = market.limit(5)
    among = F.try_divide(F.col("pct") * F.lit(100.0), F.sum("pct").over(Window.partitionBy()))
    return first.select(
        F.col("destination_name").alias("label"), "value", "pct", among.alias("slice_pct")
    )


def concentration_by(
    t1: DataFrame, by: Sequence[str], dimensions: Sequence[str] = ("market", "product"), n: int = CONCENTRATION_N
) -> DataFrame:
    """Ratios and risk band for every ``by`` group at once (one job, no driver loop)."""
    by = list(by)
    rows = t1
    for c in by:
        rows = rows.where(F.col(c).isNotNull())
    parts = []
    if "market" in dimensions:
        parts.append(ratios_of(ranked_shares(rows, MARKET_KEYS, n, by), "market", by))
    if "product" in dimensions:
        parts.append(ratios_of(product_ranked(rows, n, by), "product", by))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("risk_level", risk_level())


def concentration_by_year(t1: DataFrame, n: int = CONCENTRATION_N) -> DataFrame:
    """Market and product ratios and risk for every (year, flow) of the summary."""
    out = concentration_by(t1, ["year", "trade_type"], n=n)
    return out.select(
        F.col("year").cast("int").alias("year"),
        "trade_type", "dimension", "top1_pct", "top3_pct", "top5_pct", "risk_level",
    )


def concentration_by_province(t1: DataFrame, n: int = CONCENTRATION_N) -> DataFrame:
    """Market ratios and risk for every (province, flow), the national label included."""
    out = concentration_by(t1, ["province", "trade_type"], dimensions=("market",), n=n)
    return out.select("province", "trade_type", "top1_pct", "top3_pct", "top5_pct", "risk_level")


def concentration_trend_by_province(t1: DataFrame, n: int = CONCENTRATION_N) -> DataFrame:
    """Market ratios and risk for every (province, flow, month), the national label included."""
    rows = t1.where(F.col("date").isNotNull())
    out = concentration_by(rows, ["province", "trade_type", "date"], dimensions=("market",), n=n)
    return out.select("province", "trade_type", "date", "top1_pct", "top3_pct", "top5_pct", "risk_level")


def product_market_concentration(fact: DataFrame) -> DataFrame:
    """How far each chapter, heading and commodity depends on few partners, with and without national rows.

    Scope 'all' counts every row, 'provincial' only those of a named province.
    The fact is first reduced to one row per flow, commodity and partner and
    side (national or not); only those rows are repeated for levels and scopes.
    """
    coded = fact.where(F.col("hs_code").isNotNull())
    named = F.coalesce(F.col("province") != F.lit(NATIONAL_PROVINCE), F.lit(False))
    sums = coded.groupBy("trade_type", named.alias("named"), "hs_chapter", "hs_heading", "hs_code", "destination").agg(
        F.sum("value").alias("value")
    )
    levels = {"total": F.lit(None).cast("string"), "chapter": F.col("hs_chapter"), "heading": F.col("hs_heading"),
              "commodity": F.col("hs_code")}
    level = F.explode(F.array(*[F.struct(F.lit(n).alias("level"), c.alias("code")) for n, c in levels.items()]))
    scopes = F.when(F.col("named"), F.array(F.lit("all"), F.lit("provincial"))).otherwise(F.array(F.lit("all")))
    rows = sums.select("trade_type", "destination", "value", scopes.alias("scopes"), level.alias("l"))
    rows = rows.select(F.explode("scopes").alias("scope"), "trade_type", "l.level", "l.code", "destination", "value")

    by = ["scope", "trade_type", "level", "code"]
    partners = rows.groupBy(*by, "destination").agg(F.sum("value").cast(RESULT_MONEY).alias("value"))
    share = round_half_away(pct_of(F.col("value"), F.sum("value").over(Window.partitionBy(*by))))
    ranked = partners.withColumns({"pct": share, "rank": rank_within(by, ["destination"])})

    def top(k: int):
        return round_half_away(F.coalesce(F.sum(F.when(F.col("rank") <= k, F.col("pct"))), F.lit(0.0)))

    return ranked.groupBy(*by).agg(
        F.sum("value").cast(RESULT_MONEY).alias("total_value"), F.count(F.lit(1)).alias("partners"),
        top(1).alias("top1_pct"), top(3).alias("top3_pct"), top(5).alias("top5_pct"),
    ).withColumn("risk_level", risk_level())
