"""Bundles equal their separately computed parts; the profile survives a JSON round trip."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from mercator.operators import concentration, overview
from mercator.operators.filters import TradeFilter
from mercator.operators.profile import dataset_profile
from mercator.plans import bundles, serving
from mercator.sources.store import TradeStore
from tests.compare import assert_same_rows

FILTERS = [TradeFilter(), TradeFilter(trade_type="Export", exclude_usa=True), TradeFilter(hs_chapter="39")]


@pytest.fixture(scope="module")
def data(spark, small_dir):
    return serving.open_data(spark, small_dir)


@pytest.mark.parametrize("f", FILTERS, ids=["all", "exports-no-us", "chapter"])
def test_overview_bundle_equals_its_parts(data, f):
    bundle = bundles.overview_bundle(data, f)
    measures = data.measures(f, with_heading=f.hs_chapter is not None)
    s = data.sources
    direct = {
        "kpi": overview.overview_kpis(measures),
        "time_series": overview.monthly_series(measures),
        "top_destinations": overview.top_destinations(measures, s.partner_overrides),
        "top_provinces": overview.top_provinces(measures),
        "top_hs_codes": overview.top_chapters(measures, s.chapter_summaries, s.category_ranges),
        "top_hs_headings": overview.top_headings(measures, f),
    }
    for name, expected in direct.items():
        assert_same_rows(bundle[name].collect(), expected.collect())


def test_profile_round_trip_and_brute_force(spark, data, scratch):
    fact = data.fact
    profile = dataset_profile(fact)
    store = TradeStore(spark, os.path.join(scratch, "profile-round-trip"))
    assert store.profile().count() == 0
    store.write_profile(profile)
    stored = store.profile().first()
    computed = profile.first()
    for column in ("total_records", "date_range", "years", "provinces", "trade_types", "hs_chapters"):
        assert stored[column] == computed[column], column
    assert stored.total_value_cad == pytest.approx(computed.total_value_cad)
    assert stored.files.trade_records == store.path("fact")

    rows = fact.collect()
    assert computed.total_records == len(rows)
    dates = [r.date for r in rows if r.date is not None]
    assert (computed.date_range.start, computed.date_range.end) == (min(dates), max(dates))
    assert computed.years == sorted({r.year for r in rows if r.year is not None})
    assert computed.provinces == sorted({r.province for r in rows if r.province is not None})
    assert computed.hs_chapters == sorted({r.hs_chapter for r in rows if r.hs_chapter is not None})
    assert computed.total_value_cad == pytest.approx(float(sum(r.value for r in rows if r.value is not None)))
    assert isinstance(computed.created_at, dt.datetime)


def test_store_tables_answer_spark_sql(spark, small_dir):
    store = serving.store_for(spark, small_dir)
    names = store.register_views(prefix="t_")
    assert "t_chapter_summary" in names
    by_sql = spark.sql(
        "SELECT destination, CAST(sum(value) AS DECIMAL(38,2)) AS value FROM t_chapter_summary "
        "GROUP BY destination ORDER BY value DESC NULLS LAST, destination LIMIT 3"
    ).collect()
    by_api = concentration.market_concentration(store.chapter_summary()).limit(3).collect()
    assert [(r.destination, r.value) for r in by_sql] == [(r.destination, r.value) for r in by_api]
