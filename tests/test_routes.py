"""Every table route gives the same answer; filter keys are honoured or ignored as documented."""

from __future__ import annotations

import datetime as dt

import pytest

from mercator.operators import comparison, concentration, overview
from mercator.operators.filters import TradeFilter, apply_filter
from mercator.operators.overview import measures_from_fact
from mercator.plans import routing, serving
from tests.compare import assert_same_rows

FILTERS = [
    TradeFilter(),
    TradeFilter(trade_type="Export"),
    TradeFilter.for_months("2023-01", "2024-06", exclude_usa=True),
    TradeFilter(start_date=dt.date(2023, 3, 15), trade_type="Import"),
    TradeFilter(hs_chapter="87"),
    TradeFilter(hs_chapter="39", hs_heading="3991"),
    TradeFilter(province="Kata", destination="USA - United States of America"),
]


@pytest.fixture(scope="module")
def data(spark, small_dir):
    return serving.open_data(spark, small_dir)


def _answers(measures):
    return [overview.overview_kpis(measures), overview.monthly_series(measures), overview.top_provinces(measures)]


@pytest.mark.parametrize("f", FILTERS, ids=[str(i) for i in range(len(FILTERS))])
def test_routes_agree(data, f):
    routed = data.measures(f)
    from_fact = measures_from_fact(apply_filter(data.fact, f))
    for a, b in zip(_answers(routed), _answers(from_fact)):
        assert_same_rows(a.collect(), b.collect())


def test_route_choice():
    assert routing.choose_route(TradeFilter()) == routing.CHAPTER_ROUTE
    assert routing.choose_route(TradeFilter(hs_heading="0101")) == routing.HEADING_ROUTE
    assert routing.choose_route(TradeFilter(), with_heading=True) == routing.HEADING_ROUTE
    assert routing.choose_route(TradeFilter(hs_commodity="01010000")) == routing.FACT_ROUTE
    assert routing.choose_route(TradeFilter(start_date=dt.date(2024, 1, 2))) == routing.FACT_ROUTE
    assert routing.choose_route(TradeFilter(end_date=dt.date(2024, 2, 29))) == routing.CHAPTER_ROUTE


def test_summary_queries_ignore_heading_and_commodity(data):
    base = TradeFilter(trade_type="Export")
    narrowed = TradeFilter(trade_type="Export", hs_heading="3991", hs_commodity="39910000")
    for op in (concentration.market_concentration, concentration.product_concentration, comparison.trade_flows):
        assert_same_rows(op(data.t1, base).collect(), op(data.t1, narrowed).collect())


def test_province_comparisons_ignore_the_province_key(data):
    base = TradeFilter(trade_type="Export")
    province = comparison.province_diversity(data.t1, base).first().province
    with_province = TradeFilter(trade_type="Export", province=province)
    assert_same_rows(
        comparison.province_diversity(data.t1, base).collect(),
        comparison.province_diversity(data.t1, with_province).collect(),
    )
    flows = comparison.trade_flows(data.t1, with_province).collect()
    assert flows and {r.province for r in flows} == {province}


def test_unset_values(spark):
    assert TradeFilter(province="All", trade_type=None).set_keys() == []


def test_repartitioning_changes_no_result(data):
    shuffled = data.t1.repartition(7)
    assert_same_rows(
        concentration.market_concentration(shuffled).collect(),
        concentration.market_concentration(data.t1).collect(),
    )
    assert_same_rows(
        comparison.province_scorecard(shuffled).collect(),
        comparison.province_scorecard(data.t1).collect(),
    )
