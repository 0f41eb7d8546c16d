"""Full build: landed data -> fact, summaries, lookup, quarantine, audit, profile.

Order of work (each step one Spark job writing one table):

1. the fact with lineage, partitioned by year (the only scan of the records);
2. the quarantine of rejected landings and the ingest audit;
3. T2 from the stored fact, then T1 re-aggregated from the stored T2 (so the
   fact is scanned once for both summaries);
4. the product lookup and the dataset profile.

Reading each step's input back from the store cuts the lineage, so a lost
executor never forces recomputation back to the raw records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercator.operators import ingest, summaries
from mercator.operators.profile import dataset_profile, hs_lookup
from mercator.sources import landings as L
from mercator.sources.store import TradeStore
from mercator.sources.tables import TradeSources


def landing_years(fact_with_lineage: DataFrame) -> DataFrame:
    """Per landing, the years of its fact rows and how many rows each holds."""
    return fact_with_lineage.groupBy("landing_id", "year").agg(F.count(F.lit(1)).alias("rows"))


def build_fact(sources: TradeSources, store: TradeStore, landed_files: DataFrame = None) -> None:
    """Write the fact, the landing-year index, the quarantine and the ingest audit."""
    landed = sources.landed_files if landed_files is None else landed_files
    store.write_fact(ingest.fact_with_lineage(landed, sources.trade_lines))
    store.write_table("applied", L.accepted_landings(L.current_landings(landed)).select("landing_id"))
    store.write_table("landing_years", landing_years(store.fact(with_lineage=True)))
    store.write_table("quarantine", L.quarantine(L.current_landings(landed)))
    store.write_table("ingest_audit", ingest.ingest_audit(landed, store.fact()))


def build_summaries(sources: TradeSources, store: TradeStore) -> None:
    """Write T2 from the stored fact and T1 from the stored T2."""
    t2 = summaries.heading_summary(store.fact(), sources.chapter_summaries, sources.category_ranges)
    store.write_summary("heading_summary", t2)
    store.write_summary("chapter_summary", summaries.chapter_summary_from_headings(store.heading_summary()))


def build_side_outputs(sources: TradeSources, store: TradeStore) -> None:
    """Write the product lookup and the dataset profile."""
    store.write_table("hs_lookup", hs_lookup(sources.chapter_names, sources.heading_names, sources.commodity_names))
    store.write_profile(dataset_profile(store.fact()))


def build_store(sources: TradeSources, store: TradeStore, landed_files: DataFrame = None,
                inputs: str = "") -> TradeStore:
    """Full rebuild of every table in ``store``, published together at the end."""
    build_fact(sources, store, landed_files)
    build_summaries(sources, store)
    build_side_outputs(sources, store)
    store.commit(inputs)
    return store
