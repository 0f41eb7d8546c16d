"""Page-level bundles: the overview page and the concentration-risk page.

Each bundle is available as a dict of DataFrames (for programs) and as one
long table (for publishing). Each page stores one small pre-aggregate of the
filtered input and derives every section from it.
"""

from __future__ import annotations

from typing import Dict, Optional

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercator.operators import concentration, dependency, overview
from mercator.operators.filters import TradeFilter
from mercator.plans import routing, workspace
from mercator.schemas import RESULT_MONEY

# ---------------------------------------------------------------- overview page

def _totals(data: routing.TradeData, f: TradeFilter) -> Dict[str, DataFrame]:
    """Totals by month, partner, province, chapter and heading, from one scan and stored together.

    They have a row for each value of these columns, however large the data.
    """
    with_heading = f.hs_chapter is not None
    columns = ["date", "destination", "province", "hs_chapter"] + ["hs_heading"] * with_heading
    names = ["chapter_name"] + ["heading_name"] * with_heading
    totals = data.measures(f, with_heading).groupingSets([[c] for c in columns], *columns).agg(
        F.grouping_id().alias("left_out"),
        *[F.max(c).alias(c) for c in names],
        F.sum("value").alias("value"),
        F.sum("record_count").alias("record_count"),
    )
    totals = workspace.cut_lineage(totals)
    every = (1 << len(columns)) - 1
    return {c: totals.where(F.col("left_out") == every - (1 << i)) for i, c in enumerate(reversed(columns))}


def overview_bundle(data: routing.TradeData, f: Optional[TradeFilter] = None) -> Dict[str, DataFrame]:
    """KPIs, monthly trend and the four rankings for one filter."""
    f = f or TradeFilter()
    by = _totals(data, f)
    s = data.sources
    return {
        "kpi": overview.overview_kpis(by["date"]),
        "time_series": overview.monthly_series(by["date"]),
        "top_destinations": overview.top_destinations(by["destination"], s.partner_overrides),
        "top_provinces": overview.top_provinces(by["province"]),
        "top_hs_codes": overview.top_chapters(by["hs_chapter"], s.chapter_summaries, s.category_ranges),
        "top_hs_headings": overview.top_headings(by.get("hs_heading", by["hs_chapter"]), f),
    }


def _section(df: DataFrame, name: str, key, label, value, records=None, extra=None) -> DataFrame:
    def typed(c, t):
        return (F.lit(None) if c is None else c).cast(t)

    return df.select(
        F.lit(name).alias("section"),
        typed(key, "string").alias("key"),
        typed(label, "string").alias("label"),
        typed(value, RESULT_MONEY).alias("value"),
        typed(records, "bigint").alias("records"),
        typed(extra, "double").alias("extra"),
    )


def overview_bundle_table(data: routing.TradeData, f: Optional[TradeFilter] = None) -> DataFrame:
    """The overview bundle as one long table.

    Columns: section, key, label, value, records (KPI row only) and extra
    (the KPI row's monthly average).
    """
    b = overview_bundle(data, f)
    parts = [
        _section(b["kpi"], "kpi", None, None, F.col("total_value"), F.col("total_records"), F.col("avg_monthly")),
        _section(b["time_series"], "time_series", F.date_format("date", "yyyy-MM-dd"), None, F.col("value")),
        _section(b["top_destinations"], "top_destinations", F.col("destination"), F.col("destination_name"), F.col("value")),
        _section(b["top_provinces"], "top_provinces", F.col("province"), F.col("province"), F.col("value")),
        _section(b["top_hs_codes"], "top_hs_codes", F.col("code"), F.col("description"), F.col("value")),
        _section(b["top_hs_headings"], "top_hs_headings", F.col("code"), F.col("description"), F.col("value")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- concentration page


_CONCENTRATION_GRAIN = [
    "province", "destination", "destination_name", "hs_chapter", "chapter_name",
    "chapter_summary", "category", "category_color",
]


def concentration_report(data: routing.TradeData, f: Optional[TradeFilter] = None) -> Dict[str, DataFrame]:
    """Partner and chapter concentration, ratios, risk, matrix, pivot and alerts.

    The chapter-summary rows passing ``f`` are first reduced to one
    pre-aggregate at (province, partner, chapter) grain, bounded by the
    numbers of provinces, partners and chapters rather than by the data, and
    checkpointed to the shared folder; every section is computed from it
    (sums are additive), so the summary is scanned once.
    """
    f = f or TradeFilter()
    s = data.sources
    rows = workspace.cut_lineage(
        concentration.market_rows(data.t1, f).groupBy(*_CONCENTRATION_GRAIN).agg(F.sum("value").alias("value"))
    )
    matrix = dependency.dependency_matrix(rows)
    if f.province is not None:
        matrix = matrix.where(F.lit(False))
    alerts = dependency.dependency_alerts(matrix, s.partner_overrides)
    market = concentration.market_ranked(rows, concentration.CONCENTRATION_N)
    product = concentration.product_ranked(rows, concentration.CONCENTRATION_N)
    ratios = concentration.ratios_from_ranked(market, product)
    return {
        "market": concentration.market_from_ranked(market),
        "product": concentration.product_from_ranked(product),
        "ratios": ratios,
        "risk": concentration.risk_from_ratios(ratios),
        "matrix": matrix,
        "pivot": dependency.dependency_pivot(matrix, s.partner_overrides),
        "alerts": alerts,
        "alert_count": dependency.alert_count(alerts),
    }


def concentration_report_table(data: routing.TradeData, f: Optional[TradeFilter] = None) -> DataFrame:
    """The concentration report as one long table.

    Columns: section, province, key, label, value, pct, note. Ratios carry
    the top-1/3/5 shares as ``top1=..;top3=..;top5=..`` in ``note``.
    """
    r = concentration_report(data, f)
    null_s = F.lit(None).cast("string")

    def rows(df, name, province, key, label, value, pct, note=None):
        return df.select(
            F.lit(name).alias("section"),
            (province if province is not None else null_s).alias("province"),
            key.cast("string").alias("key"),
            (label if label is not None else null_s).alias("label"),
            (value if value is not None else F.lit(None)).cast(RESULT_MONEY).alias("value"),
            (pct if pct is not None else F.lit(None)).cast("double").alias("pct"),
            (note if note is not None else null_s).alias("note"),
        )

    ratio_note = F.format_string("top1=%s;top3=%s;top5=%s", "top1_pct", "top3_pct", "top5_pct")
    parts = [
        rows(r["market"], "market", None, F.col("destination"), F.col("destination_name"), F.col("value"), F.col("pct")),
        rows(r["product"], "product", None, F.col("hs_chapter"), F.col("chapter"), F.col("value"), F.col("pct"),
             F.col("category")),
        rows(r["ratios"], "ratios", None, F.col("dimension"), None, None, F.col("top1_pct"), ratio_note),
        rows(r["risk"], "risk", None, F.col("dimension"), None, None, F.col("top1_pct"), F.col("risk_level")),
        rows(r["matrix"], "matrix", F.col("province"), F.col("destination"), F.col("destination_name"),
             F.col("value"), F.col("pct_of_province_total")),
        rows(r["pivot"], "pivot", F.col("province"), F.col("destination"), F.col("display_name"), None,
             F.col("pct_of_province_total"), F.col("col_pos").cast("string")),
        rows(r["alerts"], "alerts", F.col("province"), F.col("destination"), F.col("display_name"), None,
             F.col("pct_of_province_total")),
        rows(r["alert_count"], "alert_count", None, F.lit("alerts"), None, None, None, F.col("alerts").cast("string")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- routing report


def summary_source_report(data: routing.TradeData) -> DataFrame:
    """Overview KPIs for several filters, each answered by routing, with the table used.

    Each question is answered from the coarsest stored table that can answer
    it exactly; the result names that table next to the answer. The chapter
    used in the drill-down questions is the largest one, the heading the
    largest in that chapter, and the commodity the largest in that heading.
    """
    def largest(rows: DataFrame, code: str):
        totals = rows.where(F.col(code).isNotNull()).groupBy(code).agg(F.sum("value").alias("v"))
        row = totals.orderBy(F.col("v").desc_nulls_last(), code).first()
        return row[code] if row else None

    chapter = largest(data.t1, "hs_chapter")
    heading = largest(data.t2.where(F.col("hs_chapter") == F.lit(chapter)), "hs_heading")
    commodity = largest(data.fact.where(F.col("hs_heading") == F.lit(heading)), "hs_code")
    bounds = data.t1.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
    questions = {
        "everything": TradeFilter(),
        "exports": TradeFilter(trade_type="Export"),
        "exports_without_us": TradeFilter(trade_type="Export", exclude_usa=True),
        "whole_months": TradeFilter(start_date=bounds["lo"], end_date=None),
        "mid_month_start": TradeFilter(
            start_date=bounds["lo"].replace(day=15) if bounds["lo"] else None
        ),
        "chapter": TradeFilter(hs_chapter=chapter),
        "heading": TradeFilter(hs_chapter=chapter, hs_heading=heading),
        "commodity": TradeFilter(hs_commodity=commodity),
    }
    parts = []
    for name, f in questions.items():
        kpi = overview.overview_kpis(data.measures(f))
        parts.append(kpi.select(F.lit(name).alias("question"), F.lit(data.route(f)).alias("source"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
