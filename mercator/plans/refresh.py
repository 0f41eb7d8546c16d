"""Incremental refresh: bring a built store up to date with the landing log.

The result equals a full rebuild over all landings. Only the year partitions
touched by the change are rewritten. What changed follows from the store's own
list of applied landings:

* *removed landings*: applied ones that are no longer current or accepted;
  their rows leave the fact;
* *added landings*: current, accepted ones that aren't applied yet; their
  records enter the fact;
* *affected years*: every year (null included) holding a record of a removed
  or added landing. Years come from the records themselves, so a record
  whose month lies outside its directory's year, or has no date, is handled.

The new year partitions, the summaries of those years and the side tables are
written beside the old ones and published by one commit. A refresh that stops
earlier has changed nothing, and a refresh without news changes nothing.
"""

from __future__ import annotations

import datetime as dt
from typing import List, Optional

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercator.operators import ingest, summaries
from mercator.operators.profile import dataset_profile
from mercator.plans import build
from mercator.schemas import FACT_COLUMNS, LINEAGE_COLUMNS
from mercator.sources import landings as L
from mercator.sources.sizing import broadcast_if_small
from mercator.sources.store import FACT_WITH_LINEAGE, TradeStore, distinct_years, in_years
from mercator.sources.tables import TradeSources


def landed_by(landed_files: DataFrame, cutoff: dt.datetime) -> DataFrame:
    return landed_files.where(F.col("landed_at") <= F.lit(cutoff))


def build_as_of(sources: TradeSources, store: TradeStore, cutoff: dt.datetime) -> TradeStore:
    """Full build from the landings made up to ``cutoff`` (the starting state)."""
    return build.build_store(sources, store, landed_by(sources.landed_files, cutoff))


def refresh(
    sources: TradeSources, store: TradeStore, inputs: str = "", changed: Optional[DataFrame] = None
) -> List[Optional[int]]:
    """Apply every change of the landing log since the last build or refresh; returns the rewritten years.

    ``changed`` (landing_id) names landings that have got further records since;
    those already applied are taken out and put in again as a whole.

    The records are scanned once, for the added landings. The years of removed
    rows come from the store's landing-year index.
    """
    landings = L.current_landings(sources.landed_files)
    accepted = L.accepted_landings(landings)
    applied = store.applied()
    whole = applied if changed is None else applied.join(changed, "landing_id", "left_anti")
    added = accepted.join(whole, "landing_id", "left_anti")
    removed = applied.join(accepted.join(whole, "landing_id", "left_semi").select("landing_id"), "landing_id", "left_anti")

    fresh = ingest.typed_records(sources.trade_lines, added).where(~ingest.is_national_overlap())
    staged = TradeStore(store.spark, f"{store.root}/staged")
    staged.write_table("added", fresh.select(*FACT_COLUMNS, *LINEAGE_COLUMNS))
    fresh = staged.read("added", FACT_WITH_LINEAGE)
    index = store.landing_years()
    left = index.join(broadcast_if_small(removed), "landing_id", "left_semi").select("year")
    years, null_year = distinct_years(left.unionByName(fresh.select("year")))

    if years or null_year:
        scope = in_years(years, null_year)
        kept = store.fact(with_lineage=True).where(scope).join(broadcast_if_small(removed), "landing_id", "left_anti")
        kept = kept.select(*FACT_WITH_LINEAGE.fieldNames())
        store.replace_years("fact", kept.unionByName(fresh), years, null_year)
        t2 = summaries.heading_summary(store.fact().where(scope), sources.chapter_summaries, sources.category_ranges)
        store.replace_years("heading_summary", t2, years, null_year)
        t1 = summaries.chapter_summary_from_headings(store.heading_summary().where(scope))
        store.replace_years("chapter_summary", t1, years, null_year)
        index = index.join(removed, "landing_id", "left_anti").unionByName(build.landing_years(fresh))
        store.write_table("landing_years", index)

    # Rejected landings change these tables even where no fact row changes.
    store.write_table("applied", accepted.select("landing_id"))
    store.write_table("quarantine", L.quarantine(landings))
    store.write_table("ingest_audit", ingest.ingest_audit(sources.landed_files, store.fact()))
    store.write_profile(dataset_profile(store.fact()))
    store.commit(inputs)
    return years + ([None] if null_year else [])
