"""SQL stating what several queries return, for checking them (expected results).

The ``.sql`` files in ``mercator/operators/sql`` are written for DuckDB over
the input tables registered as views under their own names. Some of them
define shared views the others read: ``trade_fact`` (the fact),
``chapter_summary`` (T1), ``heading_summary`` (T2), ``clean_fact``,
``missing_slices`` and ``landing_rows`` (what each landing gives the fact).
:func:`standalone` inlines whichever of these a query needs as common table
expressions, giving one self-contained statement.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "operators" / "sql"

# Shared views, in dependency order.
SHARED_VIEWS = ("trade_fact", "chapter_summary", "heading_summary", "clean_fact", "missing_slices", "landing_rows")

#: Views whose SQL file has another name.
VIEW_FILES = {"clean_fact": "clean_trade_fact"}

# Job name -> expected-result SQL file (without ``.sql``) stating its result.
JOB_SQL = {
    "ingest_trade_fact": "trade_fact",
    "filtered_fact": "trade_fact",
    "incremental_refresh": "trade_fact",
    "yearly_detail": "yearly_detail",
    "ingest_audit": "ingest_audit",
    "record_count": "record_count",
    "build_chapter_summary": "chapter_summary",
    "build_heading_summary": "heading_summary",
    "build_hs_lookup": "hs_lookup",
    "expected_slices": "expected_slices",
    "missing_slices": "missing_slices",
    "national_overlap_audit": "national_overlap_audit",
    "national_vs_provincial_totals": "national_vs_provincial_totals",
    "split_coded_labels": "split_coded_labels",
    "label_partners": "label_partners",
    "label_chapters": "label_chapters",
    "categorize_chapters": "categorize_chapters",
    "enrich_records": "enrich_records",
    "chapter_options": "chapter_options",
    "trade_type_options": "trade_type_options",
    "province_options": "province_options",
    "partner_options": "partner_options",
    "heading_options": "heading_options",
    "commodity_options": "commodity_options",
    "date_bounds": "date_bounds",
    "overview_kpis": "overview_kpis",
    "monthly_series": "monthly_series",
    "top_destinations": "top_destinations",
    "top_provinces": "top_provinces",
    "top_chapters": "top_chapters",
    "contextual_breakdown": "contextual_breakdown",
    "share_of_shown": "share_of_shown",
    "category_hierarchy": "category_hierarchy",
    "top_five_mix": "top_five_mix",
    "scale_values": "scale_values",
    "report_table": "report_table",
    "market_concentration": "market_concentration",
    "product_concentration": "product_concentration",
    "concentration_ratios": "concentration_ratios",
    "concentration_risk": "concentration_risk",
    "dependency_matrix": "dependency_matrix",
    "dependency_alerts": "dependency_alerts",
    "province_diversity": "province_diversity",
    "leading_partner": "leading_partner",
    "leading_chapter": "leading_chapter",
    "province_scorecard": "province_scorecard",
    "trade_flows": "trade_flows",
    "concentration_by_year": "concentration_by_year",
    "concentration_by_province": "concentration_by_province",
    "top_destinations_by_year": "top_destinations_by_year",
    "dependency_matrix_by_year": "dependency_matrix_by_year",
    "period_comparison": "period_comparison",
    "top_headings_by_chapter": "top_headings_by_chapter",
    "partner_trend": "partner_trend",
    "partner_growth": "partner_growth",
    "dependency_pivot": "dependency_pivot",
    "tier_consistency_check": "tier_consistency_check",
    "landing_quarantine": "landing_quarantine",
    "top_headings": "top_headings",
    "heading_hierarchy": "heading_hierarchy",
    "unit_quantities": "unit_quantities",
    "heading_tree_by_chapter": "heading_tree_by_chapter",
    "trade_balance": "trade_balance",
    "us_state_breakdown": "us_state_breakdown",
    "partner_seasonality": "partner_seasonality",
    "chapter_mix_shift": "chapter_mix_shift",
    "late_landing_report": "late_landing_report",
    "partner_rank_changes": "partner_rank_changes",
    "concentration_trend_by_province": "concentration_trend_by_province",
    "clean_trade_fact": "clean_trade_fact",
    "dashboard_cube": "dashboard_cube",
    "monthly_bulletin": "monthly_bulletin",
    "chapter_price_index": "chapter_price_index",
    "unit_value_outliers": "unit_value_outliers",
    "partner_share_trend": "partner_share_trend",
    "product_market_concentration": "product_market_concentration",
    "comparative_advantage": "comparative_advantage",
    "national_provincial_matches": "national_provincial_matches",
    "partner_turnover": "partner_turnover",
    "fetch_plan": "fetch_plan",
    "payload_drift": "payload_drift",
    "stream_dependency_alerts": "dependency_onsets",
    "growth_drivers": "growth_drivers",
    "release_nowcast": "release_nowcast",
    "replacement_changes": "replacement_changes",
    "trade_forecast": "trade_forecast",
    "repair_quarantine": "repair_quarantine",
}


def sql(name: str) -> str:
    """Text of one expected-result SQL file."""
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def _needed_views(name: str, body: str) -> list:
    needed = set()
    for view in SHARED_VIEWS:
        if view != name and re.search(rf"\b{view}\b", body):
            needed.add(view)
    if needed & {"chapter_summary", "heading_summary", "clean_fact"} or name in ("chapter_summary", "heading_summary"):
        needed.add("trade_fact")
    return [v for v in SHARED_VIEWS if v in needed and v != name]


def standalone(name: str) -> str:
    """One statement over the input tables only (shared views inlined as CTEs)."""
    body = sql(name)
    views = _needed_views(name, body)
    if not views:
        return body
    ctes = ",\n".join(f"{v} AS (\n{sql(VIEW_FILES.get(v, v))}\n)" for v in views)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"
