"""Hand-worked answers on a 13-row fact table (ties, nulls, negatives, thresholds).

The partner and province names are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from mercator import schemas as S
from mercator.operators import comparison, concentration, overview, summaries
from mercator.operators.filters import TradeFilter, apply_filter
from mercator.operators.overview import measures_from_fact
from mercator.plans.routing import TradeData
from mercator.sources.tables import TradeSources

USA = "USA - United States of America"
CHN = "CHN - China"
CIV = "CIV - Côte d'Ivoire"
GNB = "GNB - Guinea-Bissau"
NATIONAL = "Canada (Total)"

ROWS = [
    ("2024-01-01", "Export", "Ontario", USA, "87032300", 600),
    ("2024-02-01", "Export", "Ontario", USA, "87089900", 100),
    ("2024-02-01", "Export", "Ontario", CHN, "27090000", 200),
    ("2024-04-01", "Export", "Ontario", CIV, "10019900", 100),
    ("2024-01-01", "Export", "Alberta", USA, "27090000", 300),
    ("2024-01-01", "Export", "Alberta", CHN, "27090000", 300),
    ("2024-02-01", "Export", "Quebec", GNB, "10019900", 150),
    ("2024-02-01", "Export", "Quebec", CHN, "10019900", -50),
    ("2024-01-01", "Export", NATIONAL, CHN, "27090000", 300),
    ("2024-04-01", "Export", "Yukon", None, "03061400", 0),
    ("2024-04-01", "Export", "Ontario", USA, None, 999),
    ("2024-01-01", "Import", "Ontario", CHN, "85171300", 400),
    ("2024-01-01", "Export", "Ontario", USA, "87032300", None),
]

EXPORTS = TradeFilter(trade_type="Export")


@pytest.fixture(scope="module")
def fact(spark):
    rows = []
    for date, flow, province, partner, code, value in ROWS:
        d = dt.date.fromisoformat(date)
        rows.append((
            d, d.year, d.month, flow, province, None, partner, partner and partner[:3], None, code,
            code and code[:2], code and code[:4], code and f"{code[:2]} - Chapter {code[:2]}",
            code and f"{code[:4]} - Heading {code[:4]}", None,
            None if value is None else Decimal(value), None, None,
        ))
    return spark.createDataFrame(rows, S.FACT)


@pytest.fixture(scope="module")
def t1(spark, fact):
    chapter_summaries = spark.createDataFrame([("27", "Fuels"), ("87", "Vehicles")], S.CHAPTER_SUMMARIES)
    category_ranges = spark.createDataFrame(
        [(1, 24, "Food", "#111111"), (25, 27, "Minerals", "#222222"), (72, 89, "Metals", "#333333")],
        S.CATEGORY_RANGES,
    )
    return summaries.chapter_summary(fact, chapter_summaries, category_ranges)


def _by_key(df, key):
    return {r[key]: r for r in df.collect()}


def test_chapter_summary_drops_null_chapters_and_counts_null_values(t1):
    exports = apply_filter(t1, EXPORTS)
    totals = exports.groupBy().sum("record_count").collect()[0][0]
    assert totals == 11


def test_kpis(spark, fact):
    kpi = overview.overview_kpis(measures_from_fact(apply_filter(fact, EXPORTS))).collect()[0]
    assert kpi.total_value == Decimal("2000.00")
    assert kpi.total_records == 11
    assert kpi.avg_monthly == pytest.approx(2000 / 3)
    without_us = overview.overview_kpis(
        measures_from_fact(apply_filter(fact, TradeFilter(trade_type="Export", exclude_usa=True)))
    ).collect()[0]
    assert (without_us.total_value, without_us.total_records) == (Decimal("1000.00"), 6)


def test_monthly_series_has_no_gap_filling(fact):
    series = overview.monthly_series(measures_from_fact(apply_filter(fact, EXPORTS))).collect()
    assert [(r.date.month, r.value) for r in series] == [(1, 1500), (2, 400), (4, 100)]


def test_market_concentration_counts_national_rows_and_null_partner(t1):
    shares = {r.destination: r.pct for r in concentration.market_concentration(t1, EXPORTS).collect()}
    assert shares == {USA: 50.0, CHN: 37.5, GNB: 7.5, CIV: 5.0, None: 0.0}


def test_product_concentration_keeps_leading_zero(t1):
    shares = {r.hs_chapter: r.pct for r in concentration.product_concentration(t1, EXPORTS).collect()}
    assert shares == {"27": 55.0, "87": 35.0, "10": 10.0, "03": 0.0}


def test_ratios_and_risk(t1):
    ratios = _by_key(concentration.concentration_ratios(t1, EXPORTS), "dimension")
    assert (ratios["market"].top1_pct, ratios["market"].top3_pct, ratios["market"].top5_pct) == (50.0, 95.0, 100.0)
    assert (ratios["product"].top1_pct, ratios["product"].top3_pct, ratios["product"].top5_pct) == (55.0, 100.0, 100.0)
    risk = _by_key(concentration.concentration_risk(t1, EXPORTS), "dimension")
    assert risk["market"].risk_level == "High Risk" and risk["product"].risk_level == "High Risk"


def test_trade_flows_only_positive_provincial_paths(t1):
    values = [r.value for r in comparison.trade_flows(t1, EXPORTS).collect()]
    assert values == [700, 300, 300, 200, 150, 100]


def test_scorecard(t1):
    card = _by_key(comparison.province_scorecard(t1, EXPORTS), "province")
    assert list(card) == ["Ontario", "Alberta", "Quebec", "Yukon"]
    ontario, alberta, quebec, yukon = (card[p] for p in ("Ontario", "Alberta", "Quebec", "Yukon"))
    assert (ontario.total_value, ontario.num_countries, ontario.num_chapters) == (1000, 3, 3)
    assert (ontario.top_destination, ontario.top_chapter) == (USA, "87 - Chapter 87")
    assert (alberta.total_value, alberta.num_countries, alberta.num_chapters, alberta.top_destination) == (
        600, 2, 1, CHN,
    )
    assert (quebec.total_value, quebec.top_destination, quebec.top_chapter) == (100, GNB, "10 - Chapter 10")
    assert (yukon.total_value, yukon.num_countries, yukon.num_chapters) == (0, 0, 1)
    assert yukon.top_destination is None and yukon.top_chapter == "03 - Chapter 03"


def test_approximate_diversity_is_within_five_percent(t1):
    exact = _by_key(comparison.province_diversity(t1, EXPORTS), "province")
    approx = _by_key(comparison.province_diversity_approx(t1, EXPORTS), "province")
    for province, row in exact.items():
        assert abs(approx[province].num_countries - row.num_countries) <= -(-0.05 * row.num_countries // 1)
        assert approx[province].total_value == row.total_value


def test_empty_input_gives_zero_ratios(t1):
    nothing = TradeFilter(trade_type="No such flow")
    ratios = concentration.concentration_ratios(t1, nothing).collect()
    assert {(r.dimension, r.top1_pct, r.top3_pct, r.top5_pct) for r in ratios} == {
        ("market", 0.0, 0.0, 0.0), ("product", 0.0, 0.0, 0.0),
    }
    risk = concentration.concentration_risk(t1, nothing).collect()
    assert {r.risk_level for r in risk} == {"Diversified"}


def test_shares_within_a_heading_or_commodity_on_request(spark, fact, small_dir):
    sources = TradeSources.load(spark, small_dir)
    s1, s2 = sources.chapter_summaries, sources.category_ranges
    data = TradeData(sources, fact, summaries.chapter_summary(fact, s1, s2), summaries.heading_summary(fact, s1, s2), materialized=True)

    def shares(f, **detail):
        return {r.destination: r.pct for r in concentration.market_concentration(data.share_rows(f, **detail), f).collect()}

    heading = TradeFilter(trade_type="Export", hs_heading="2709")
    assert shares(heading) == shares(EXPORTS)
    assert shares(heading, product_detail=True) == {CHN: 72.73, USA: 27.27}
    assert shares(TradeFilter(hs_commodity="87089900"), product_detail=True) == {USA: 100.0}
