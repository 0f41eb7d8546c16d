"""Runnable jobs: one function per question, each taking ``(spark, source_dir)``.

``source_dir`` holds the landed data (``landed_files``, ``trade_lines``) and
the code dictionaries as Parquet tables. Each job reads them with fixed
schemas, derives what it needs with Spark, and returns a lazy DataFrame.

* Jobs that publish tables (the fact, the summaries, the lookup, the profile,
  the quarantine) write them under the session's shared checkpoint folder
  (see :mod:`mercator.plans.workspace`) and return the table read back.
* Dashboard jobs answer from the data set's serving store (see
  :mod:`mercator.plans.serving`): built once per input state, then read by
  every question, with each question routed to the coarsest stored table
  that answers it exactly.

Dashboard jobs take any :class:`~mercator.operators.filters.TradeFilter` as a
third argument; without one they answer for all data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercator import schemas as S
from mercator.operators import (
    audit,
    cleaning,
    comparison,
    concentration,
    coverage,
    cube,
    dependency,
    hierarchy,
    ingest,
    labels,
    options,
    overview,
    prices,
    profile,
    reports,
    revisions,
    trends,
)
from mercator.operators.filters import TradeFilter, filtered_fact as apply_fact_filter
from mercator.plans import bundles, published, refresh, routing, serving, workspace
from mercator.sources import landings as L
from mercator.sources.store import TradeStore
from mercator.sources.tables import TradeSources, read_in_table_order
from mercator.streaming.alerts import DependencyAlertSink
from mercator.streaming.landings import LandingStreamSink, start_landing_stream

# Filter used by the dashboard jobs when none is given: everything.
DEFAULT_FILTER = TradeFilter()

# Years read by the yearly-detail job.
DEFAULT_DETAIL_YEARS = (2024, 2025)

# Landings after this instant are applied by the incremental-refresh job.
DEFAULT_REFRESH_CUTOFF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _data(spark: SparkSession, source_dir: str) -> routing.TradeData:
    """Fact and summaries of ``source_dir``, served from its stored build."""
    return serving.open_data(spark, source_dir)


def _store(spark: SparkSession, source_dir: str, job: str) -> TradeStore:
    return TradeStore(spark, workspace.job_root(spark, source_dir, job))


# ---------------------------------------------------------------- ingest and store


def _built(spark: SparkSession, source_dir: str) -> TradeStore:
    """The data set's complete store (fact, quarantine, audit, T2, T1, lookup,
    profile) for the current input state, built now if it does not exist yet."""
    return serving.store_for(spark, source_dir)


def ingest_trade_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and publish the fact (with quarantine, audit, lookup and profile); return it."""
    return _built(spark, source_dir).fact()


def ingest_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted and rejected landings and the fact's record count (the quarantine is stored)."""
    return _built(spark, source_dir).ingest_audit()


def national_overlap_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """United States records of national files that the ingest drops, per year and flow."""
    sources = TradeSources.load(spark, source_dir)
    return ingest.national_overlap_audit(sources.landed_files, sources.trade_lines)


def yearly_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows of the requested years, read from those year partitions only."""
    return _built(spark, source_dir).fact().where(F.col("year").isin(list(DEFAULT_DETAIL_YEARS)))


def build_chapter_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored monthly chapter summary (T1)."""
    return _built(spark, source_dir).chapter_summary()


def build_heading_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored monthly heading summary (T2)."""
    return _built(spark, source_dir).heading_summary()


def build_hs_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored product lookup (chapters, headings, commodities with parents)."""
    return _built(spark, source_dir).hs_lookup()


def dataset_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """The profile stored next to the fact (without its list of table paths)."""
    return _built(spark, source_dir).profile().select(*S.PROFILE.fieldNames())


def incremental_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the store as of the cutoff, apply later landings, return the refreshed fact."""
    sources = TradeSources.load(spark, source_dir)
    store = _store(spark, source_dir, "incremental_refresh")
    refresh.build_as_of(sources, store, DEFAULT_REFRESH_CUTOFF)
    refresh.refresh(sources, store)
    return store.fact()


def tier_consistency_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the stored fact, T1 and T2 per year and flow."""
    store = _built(spark, source_dir)
    return audit.tier_consistency_check(store.fact(), store.chapter_summary(), store.heading_summary())


def summary_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which stored table answers each of several questions, and the answers."""
    return bundles.summary_source_report(_data(spark, source_dir))


# ---------------------------------------------------------------- coverage


def expected_slices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every monthly file a complete data set holds (flow, year, month, chapter, province)."""
    sources = TradeSources.load(spark, source_dir)
    return coverage.expected_slices(sources.chapter_names, sources.province_names)


def missing_slices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected monthly files with no current landing holding valid JSON (to fetch again)."""
    sources = TradeSources.load(spark, source_dir)
    expected = coverage.expected_slices(sources.chapter_names, sources.province_names)
    return coverage.missing_slices(expected, sources.landed_files)


def slice_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of expected, done and missing monthly files."""
    sources = TradeSources.load(spark, source_dir)
    expected = coverage.expected_slices(sources.chapter_names, sources.province_names)
    return coverage.slice_coverage(expected, sources.landed_files)


def landing_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected current landings with the reason, as written by the ingest."""
    return _built(spark, source_dir).quarantine()


# ---------------------------------------------------------------- dictionaries and labels


def unit_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """The unit-of-measure dictionary, one row per code (a later repeated row wins)."""
    return profile.unit_dimension(read_in_table_order(spark, source_dir, "unit_codes"))


def split_coded_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct partner and chapter labels split into code and name."""
    return labels.split_coded_labels(_data(spark, source_dir).fact)


def label_partners(spark: SparkSession, source_dir: str) -> DataFrame:
    """Display name of every partner label (override, else the name after the code)."""
    data = _data(spark, source_dir)
    return labels.label_partners(data.fact, data.sources.partner_overrides)


def label_chapters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Short name of every chapter code."""
    data = _data(spark, source_dir)
    return labels.label_chapters(data.t1, data.sources.chapter_summaries)


def categorize_chapters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product category and colour of every chapter code."""
    data = _data(spark, source_dir)
    return labels.categorize_chapters(data.t1, data.sources.category_ranges)


def enrich_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows with missing descriptions and units filled from the dictionaries."""
    data = _data(spark, source_dir)
    s = data.sources
    return ingest.enrich_records(data.fact, s.chapter_names, s.heading_names, s.commodity_names)


def filtered_fact(spark: SparkSession, source_dir: str, f: TradeFilter = DEFAULT_FILTER) -> DataFrame:
    """Fact rows passing the dashboard filter (the empty filter keeps all)."""
    return apply_fact_filter(_data(spark, source_dir).fact, f)


def record_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of fact rows."""
    return options.record_count(_data(spark, source_dir).fact)


def date_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last month and year, for the period pickers."""
    return options.date_bounds(_data(spark, source_dir).t1)


def national_vs_provincial_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """National-file totals against provincial totals, United States excluded."""
    return audit.national_vs_provincial_totals(_data(spark, source_dir).fact)


# ---------------------------------------------------------------- pickers


def chapter_options(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chapter codes and names for the chapter picker."""
    return options.chapter_options(_data(spark, source_dir).t1)


def trade_type_options(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flows present, for the flow picker."""
    return options.trade_type_options(_data(spark, source_dir).t1)


def province_options(spark: SparkSession, source_dir: str) -> DataFrame:
    """Provinces with trade, for the province picker."""
    return options.province_options(_data(spark, source_dir).t1)


def partner_options(spark: SparkSession, source_dir: str) -> DataFrame:
    """Partners by display name, each mapped to one raw label, for the partner picker."""
    data = _data(spark, source_dir)
    return options.partner_options(data.t1, data.sources.partner_overrides)


def heading_options(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headings offered for drill-down."""
    return options.heading_options(_data(spark, source_dir).t2)


def commodity_options(spark: SparkSession, source_dir: str) -> DataFrame:
    """Up to 1,000 commodity codes with descriptions, for the commodity picker."""
    return options.commodity_options(_data(spark, source_dir).fact)


# ---------------------------------------------------------------- overview


def overview_kpis(spark: SparkSession, source_dir: str, f: TradeFilter = DEFAULT_FILTER) -> DataFrame:
    """Total value, record count and mean monthly value."""
    return overview.overview_kpis(_data(spark, source_dir).measures(f))


def monthly_series(spark: SparkSession, source_dir: str, f: TradeFilter = DEFAULT_FILTER) -> DataFrame:
    """Value per month, oldest first."""
    return overview.monthly_series(_data(spark, source_dir).measures(f))


def top_destinations(spark: SparkSession, source_dir: str, f: TradeFilter = DEFAULT_FILTER) -> DataFrame:
    """The ten largest partners by value."""
    data = _data(spark, source_dir)
    return overview.top_destinations(data.measures(f), data.sources.partner_overrides)


def top_provinces(spark: SparkSession, source_dir: str, f: TradeFilter = DEFAULT_FILTER) -> DataFrame:
    """Provinces ranked by value."""
    return overview.top_provinces(_data(spark, source_dir).measures(f))


def top_chapters(spark: SparkSession, source_dir: str, f: TradeFilter = DEFAULT_FILTER) -> DataFrame:
    """The twenty largest chapters with short name and category."""
    data = _data(spark, source_dir)
    s = data.sources
    return overview.top_chapters(data.measures(f), s.chapter_summaries, s.category_ranges)


def top_headings(spark: SparkSession, source_dir: str, f: TradeFilter = DEFAULT_FILTER) -> DataFrame:
    """The largest headings of the selected chapter (none without a chapter)."""
    data = _data(spark, source_dir)
    return overview.top_headings(data.measures(f, with_heading=True), f)


def contextual_breakdown(spark: SparkSession, source_dir: str, f: TradeFilter = DEFAULT_FILTER) -> DataFrame:
    """The total broken down along what the filter leaves open."""
    data = _data(spark, source_dir)
    return overview.contextual_breakdown(
        data.measures(f), f, data.sources.partner_overrides
    )


def share_of_shown(spark: SparkSession, source_dir: str, f: TradeFilter = DEFAULT_FILTER) -> DataFrame:
    """Each listed top chapter's share of the listed chapters."""
    return overview.share_of_shown(top_chapters(spark, source_dir, f))


def category_hierarchy(spark: SparkSession, source_dir: str, f: TradeFilter = DEFAULT_FILTER) -> DataFrame:
    """Category -> chapter subtotals over the top chapters."""
    return hierarchy.category_hierarchy(top_chapters(spark, source_dir, f))


def heading_hierarchy(spark: SparkSession, source_dir: str, f: TradeFilter = DEFAULT_FILTER) -> DataFrame:
    """Category -> chapter -> heading subtotals for the selected chapter."""
    data = _data(spark, source_dir)
    return hierarchy.heading_hierarchy(
        top_headings(spark, source_dir, f), top_chapters(spark, source_dir, f), f, data.sources.category_ranges
    )


def overview_bundle(spark: SparkSession, source_dir: str, f: TradeFilter = DEFAULT_FILTER) -> DataFrame:
    """KPIs, trend and the four rankings for one filter, as one long table."""
    return bundles.overview_bundle_table(_data(spark, source_dir), f)


# ---------------------------------------------------------------- concentration
#
# Shares ignore the filter's heading and commodity unless ``product_detail`` is set.


def market_concentration(
    spark: SparkSession, source_dir: str, f: TradeFilter = DEFAULT_FILTER, product_detail: bool = False
) -> DataFrame:
    """The ten largest partners and their share of all partners' value."""
    return concentration.market_concentration(_data(spark, source_dir).share_rows(f, product_detail), f)


def product_concentration(
    spark: SparkSession, source_dir: str, f: TradeFilter = DEFAULT_FILTER, product_detail: bool = False
) -> DataFrame:
    """The ten largest chapters and their share of all chapters' value."""
    return concentration.product_concentration(_data(spark, source_dir).share_rows(f, product_detail), f)


def concentration_ratios(
    spark: SparkSession, source_dir: str, f: TradeFilter = DEFAULT_FILTER, product_detail: bool = False
) -> DataFrame:
    """Top-1, top-3 and top-5 shares for partners and chapters."""
    return concentration.concentration_ratios(_data(spark, source_dir).share_rows(f, product_detail), f)


def concentration_risk(
    spark: SparkSession, source_dir: str, f: TradeFilter = DEFAULT_FILTER, product_detail: bool = False
) -> DataFrame:
    """Risk band of the top-1 share for partners and chapters."""
    return concentration.concentration_risk(_data(spark, source_dir).share_rows(f, product_detail), f)


def top_five_mix(spark: SparkSession, source_dir: str, f: TradeFilter = DEFAULT_FILTER) -> DataFrame:
    """The five largest partners' shares and their shares among the five."""
    return concentration.top_five_mix(market_concentration(spark, source_dir, f))


def concentration_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Concentration ratios and risk for every year and flow."""
    return concentration.concentration_by_year(_data(spark, source_dir).t1)


def concentration_by_province(spark: SparkSession, source_dir: str) -> DataFrame:
    """Partner concentration ratios and risk for every province and flow."""
    return concentration.concentration_by_province(_data(spark, source_dir).t1)


def report_table(spark: SparkSession, source_dir: str, f: TradeFilter = DEFAULT_FILTER) -> DataFrame:
    """Partner concentration as formatted money and share text."""
    return reports.report_table(market_concentration(spark, source_dir, f))


def scale_values(spark: SparkSession, source_dir: str, f: TradeFilter = DEFAULT_FILTER) -> DataFrame:
    """The partner ranking in one display unit chosen from the grand total."""
    data = _data(spark, source_dir)
    measures = data.measures(f)
    ranking = overview.top_destinations(measures, data.sources.partner_overrides)
    grand_total = overview.overview_kpis(measures).select("total_value").scalar()
    return reports.scale_values(ranking, grand_total).select("destination", "value", "scaled_value", "unit_suffix")


def concentration_report(spark: SparkSession, source_dir: str, f: TradeFilter = DEFAULT_FILTER) -> DataFrame:
    """The concentration-risk page (shares, ratios, risk, matrix, pivot, alerts) as one long table."""
    return bundles.concentration_report_table(_data(spark, source_dir), f)


# ---------------------------------------------------------------- dependency


def dependency_matrix(spark: SparkSession, source_dir: str, f: TradeFilter = DEFAULT_FILTER) -> DataFrame:
    """Each partner's share of each province's value."""
    return dependency.dependency_matrix(_data(spark, source_dir).t1, f)


def dependency_pivot(spark: SparkSession, source_dir: str, f: TradeFilter = DEFAULT_FILTER) -> DataFrame:
    """Province x partner share grid for the ten largest partners (long form)."""
    data = _data(spark, source_dir)
    return dependency.dependency_pivot(
        dependency.dependency_matrix(data.t1, f), data.sources.partner_overrides
    )


def dependency_alerts(spark: SparkSession, source_dir: str, f: TradeFilter = DEFAULT_FILTER) -> DataFrame:
    """Province-partner pairs where the partner holds at least half of the province's value."""
    data = _data(spark, source_dir)
    return dependency.dependency_alerts(
        dependency.dependency_matrix(data.t1, f), data.sources.partner_overrides
    )


def dependency_matrix_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """The dependency matrix for every year and flow."""
    return dependency.dependency_matrix_by_year(_data(spark, source_dir).t1)


# ---------------------------------------------------------------- province comparison


def province_diversity(spark: SparkSession, source_dir: str, f: TradeFilter = DEFAULT_FILTER) -> DataFrame:
    """Per province: total value and distinct partner and chapter counts."""
    return comparison.province_diversity(_data(spark, source_dir).t1, f)


def province_diversity_approx(spark: SparkSession, source_dir: str, f: TradeFilter = DEFAULT_FILTER) -> DataFrame:
    """Province diversity with approximate distinct counts (HyperLogLog++)."""
    return comparison.province_diversity_approx(_data(spark, source_dir).t1, f)


def leading_partner(spark: SparkSession, source_dir: str, f: TradeFilter = DEFAULT_FILTER) -> DataFrame:
    """Each province's largest partner."""
    return comparison.leading_partner(_data(spark, source_dir).t1, f)


def leading_chapter(spark: SparkSession, source_dir: str, f: TradeFilter = DEFAULT_FILTER) -> DataFrame:
    """Each province's largest chapter, labelled code and name."""
    return comparison.leading_chapter(_data(spark, source_dir).t1, f)


def province_scorecard(spark: SparkSession, source_dir: str, f: TradeFilter = DEFAULT_FILTER) -> DataFrame:
    """Province comparison: totals, counts, leading partner and chapter."""
    return comparison.province_scorecard(_data(spark, source_dir).t1, f)


def trade_flows(spark: SparkSession, source_dir: str, f: TradeFilter = DEFAULT_FILTER) -> DataFrame:
    """The 200 largest province -> partner -> chapter paths."""
    return comparison.trade_flows(_data(spark, source_dir).t1, f)


# ---------------------------------------------------------------- multi-period


def top_destinations_by_year(spark: SparkSession, source_dir: str, f: TradeFilter = DEFAULT_FILTER) -> DataFrame:
    """The ten largest partners of every year and flow."""
    data = _data(spark, source_dir)
    return reports.top_destinations_by_year(data.measures(f), data.sources.partner_overrides)


def period_comparison(spark: SparkSession, source_dir: str, f: TradeFilter = DEFAULT_FILTER) -> DataFrame:
    """The partner ranking for 2023 and 2024, exports and imports."""
    data = _data(spark, source_dir)
    return reports.period_comparison(data.measures(f), data.sources.partner_overrides)


# ---------------------------------------------------------------- streaming


def _run_landing_stream(
    spark: SparkSession, source_dir: str, job: str, sink_type: type[LandingStreamSink] = LandingStreamSink
) -> LandingStreamSink:
    root = workspace.job_root(spark, source_dir, job)
    query = start_landing_stream(spark, source_dir, f"{root}/sink", f"{root}/checkpoint", sink_type=sink_type)
    query.awaitTermination()
    return sink_type(f"{root}/sink")


def stream_ingest_landings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the landing log and records into the fact sink; return the current fact."""
    return _run_landing_stream(spark, source_dir, "stream_ingest_landings").current_fact(spark)


def stream_monthly_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream landings into per-landing partial sums; return the published monthly totals."""
    return _run_landing_stream(spark, source_dir, "stream_monthly_totals").published_totals(spark)


def stream_dependency_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream landings and alert once when a partner first takes half of a province's trade."""
    return _run_landing_stream(spark, source_dir, "stream_dependency_alerts", DependencyAlertSink).alerts(spark)


# ---------------------------------------------------------------- drill-down and trends


def top_headings_by_chapter(spark: SparkSession, source_dir: str, f: TradeFilter = DEFAULT_FILTER) -> DataFrame:
    """The twenty largest headings of every chapter, with their share of the chapter."""
    return trends.top_headings_by_chapter(_data(spark, source_dir).measures(f, with_heading=True))


def heading_tree_by_chapter(spark: SparkSession, source_dir: str, f: TradeFilter = DEFAULT_FILTER) -> DataFrame:
    """Chapter -> heading subtotals of the twenty largest headings, for every chapter."""
    data = _data(spark, source_dir)
    top = trends.top_headings_by_chapter(data.measures(f, with_heading=True))
    return trends.heading_tree_by_chapter(top, data.sources.category_ranges)


def partner_trend(spark: SparkSession, source_dir: str, f: TradeFilter = DEFAULT_FILTER) -> DataFrame:
    """Monthly value of each of the ten largest partners."""
    data = _data(spark, source_dir)
    return trends.partner_trend(data.measures(f), data.sources.partner_overrides)


def partner_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-over-year change of every named province and partner pair."""
    return trends.partner_growth(_data(spark, source_dir).t1)


def unit_quantities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quantity, value and record totals per commodity code and unit, with the unit's names."""
    units = profile.unit_dimension(read_in_table_order(spark, source_dir, "unit_codes"))
    return trends.unit_quantities(_data(spark, source_dir).fact, units)


def trade_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exports, imports and the balance per month, province and partner."""
    return trends.trade_balance(_data(spark, source_dir).t1)


def us_state_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Value of United States rows per flow and destination state, with the share of the flow."""
    return trends.us_state_breakdown(_data(spark, source_dir).fact)


def partner_seasonality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each partner's average share of its yearly value by calendar month."""
    return trends.partner_seasonality(_data(spark, source_dir).t1)


def chapter_mix_shift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change of each chapter's share of a province's value from 2023 to 2024."""
    return trends.chapter_mix_shift(_data(spark, source_dir).t1)


def late_landing_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per trade month and flow: value landed more than three months late, and the longest delay."""
    sources = TradeSources.load(spark, source_dir)
    fact = _built(spark, source_dir).fact(with_lineage=True)
    return trends.late_landing_report(fact, sources.landed_files)


def partner_rank_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each partner's rank per flow and year and the change from its previous year."""
    return trends.partner_rank_changes(_data(spark, source_dir).t1)


def concentration_trend_by_province(spark: SparkSession, source_dir: str) -> DataFrame:
    """Market concentration ratios and risk for every province, flow and month."""
    return concentration.concentration_trend_by_province(_data(spark, source_dir).t1)


# ---------------------------------------------------------------- publication


def clean_trade_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact with repaired texts and codes, without unusable and repeated rows."""
    return published.clean_store(spark, source_dir).read("clean_fact", S.FACT)


def cleaning_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many fact rows the cleaning reads, returns, sets aside and drops as repeats."""
    return published.clean_store(spark, source_dir).read("cleaning_audit", S.CLEANING_AUDIT)


def dashboard_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline figures for every combination of filters, stored for lookup."""

    def write(store: TradeStore, built: TradeStore) -> None:
        store.write_table("dashboard_cube", cube.dashboard_cube(built.chapter_summary()))

    return published.publish(spark, source_dir, "dashboard_cube", write).read("dashboard_cube", S.DASHBOARD_CUBE)


def release_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each trade month's total changed as late and replacement files landed."""
    sources = TradeSources.load(spark, source_dir)
    return revisions.release_revisions(sources.landed_files, sources.trade_lines)


def monthly_bulletin(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly product table as printable text."""
    return reports.monthly_bulletin(_data(spark, source_dir).fact)


def chapter_price_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly price index per commodity and per chapter."""
    return prices.chapter_price_index(_data(spark, source_dir).fact)


def unit_value_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records whose price per unit is implausible for their commodity."""
    return prices.unit_value_outliers(_data(spark, source_dir).fact)


def partner_share_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each partner's share of each province's value by month, with its overall rank."""
    return dependency.partner_share_trend(_data(spark, source_dir).t1)


def product_market_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Market concentration and risk band of every chapter, heading and commodity."""
    return concentration.product_market_concentration(_data(spark, source_dir).fact)


def comparative_advantage(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each province specialises in: revealed comparative advantage in exports, per year."""
    return comparison.comparative_advantage(_data(spark, source_dir).t1)
