"""Answering from the coarsest table that can: chapter summary, heading summary, fact.

The monthly summaries answer a filter exactly when its date bounds fall on
whole months (the summaries truncate dates to the month) and it tests no
column the summary lacks: the chapter summary has no heading or commodity,
the heading summary no commodity. Anything else falls back to the fact, and
a store without the needed tables gives typed empty tables.

:class:`TradeData` binds the fact and the two summaries, either lazily
derived from the landed data (``TradeData.derive``) or read from a
:class:`~mercator.sources.store.TradeStore` (``TradeData.from_store``). All
dashboard operators take their input from it, so both give the same answers.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame, SparkSession

from mercator.operators import ingest, summaries
from mercator.operators.filters import TradeFilter, apply_filter
from mercator.operators.overview import measures_from_fact
from mercator.sources.store import TradeStore
from mercator.sources.tables import TradeSources

FACT_ROUTE = "fact"
CHAPTER_ROUTE = "chapter_summary"
HEADING_ROUTE = "heading_summary"


def choose_route(f: Optional[TradeFilter], with_heading: bool = False, has_t1: bool = True, has_t2: bool = True) -> str:
    """Coarsest table that answers ``f`` exactly."""
    f = f or TradeFilter()
    if not f.month_aligned() or f.hs_commodity is not None:
        return FACT_ROUTE
    if not with_heading and f.hs_heading is None and has_t1:
        return CHAPTER_ROUTE
    if has_t2:
        return HEADING_ROUTE
    return FACT_ROUTE


class TradeData:
    """The fact and its summaries plus the dictionaries the operators need.

    Tables are opened on first use, so a question that reads only the
    chapter summary lists and reads nothing else.
    """

    def __init__(self, sources: TradeSources, fact=None, t1=None, t2=None, materialized: bool = False,
                 store: Optional[TradeStore] = None, complete: bool = False):
        self.sources = sources
        self.materialized = materialized
        self._fact, self._t1, self._t2 = fact, t1, t2
        self._store, self._complete = store, complete

    @classmethod
    def derive(cls, sources: TradeSources) -> "TradeData":
        """Everything lazily derived from the landed data (nothing stored)."""
        fact = ingest.ingest_trade_fact(sources.landed_files, sources.trade_lines)
        t1 = summaries.chapter_summary(fact, sources.chapter_summaries, sources.category_ranges)
        t2 = summaries.heading_summary(fact, sources.chapter_summaries, sources.category_ranges)
        return cls(sources, fact, t1, t2, materialized=False)

    @classmethod
    def from_store(cls, sources: TradeSources, store: TradeStore, complete: bool = False) -> "TradeData":
        """Tables read from a built store.

        Unless the store is known to be ``complete``, a missing summary is
        derived from the stored fact, and a missing fact gives typed empty tables.
        """
        return cls(sources, materialized=True, store=store, complete=complete)

    @property
    def fact(self) -> DataFrame:
        if self._fact is None:
            self._fact = self._store.fact()
        return self._fact

    @property
    def t1(self) -> DataFrame:
        if self._t1 is None:
            if self._complete or self._store.has("chapter_summary"):
                self._t1 = self._store.chapter_summary()
            else:
                s = self.sources
                self._t1 = summaries.chapter_summary(self.fact, s.chapter_summaries, s.category_ranges)
        return self._t1

    @property
    def t2(self) -> DataFrame:
        if self._t2 is None:
            if self._complete or self._store.has("heading_summary"):
                self._t2 = self._store.heading_summary()
            else:
                s = self.sources
                self._t2 = summaries.heading_summary(self.fact, s.chapter_summaries, s.category_ranges)
        return self._t2

    @classmethod
    def load(cls, spark: SparkSession, source_dir: str) -> "TradeData":
        return cls.derive(TradeSources.load(spark, source_dir))

    def route(self, f: Optional[TradeFilter], with_heading: bool = False) -> str:
        if not self.materialized:
            # Nothing is stored: filtering the fact before aggregating is cheapest.
            return FACT_ROUTE
        return choose_route(f, with_heading)

    def share_rows(self, f: Optional[TradeFilter] = None, product_detail: bool = False) -> DataFrame:
        """Summary rows that shares are taken of; with ``product_detail`` only those of the filter's heading and commodity."""
        if not product_detail or not f or not (f.is_set("hs_heading") or f.is_set("hs_commodity")):
            return self.t1
        product = TradeFilter(hs_heading=f.hs_heading, hs_commodity=f.hs_commodity)
        if f.hs_commodity is None:
            return apply_filter(self.t2, product)
        s = self.sources
        return summaries.chapter_summary(apply_filter(self.fact, product), s.chapter_summaries, s.category_ranges)

    def measures(self, f: Optional[TradeFilter] = None, with_heading: bool = False) -> DataFrame:
        """Measure rows (fact rows with a chapter code) passing every key of ``f``."""
        route = self.route(f, with_heading)
        if route == CHAPTER_ROUTE:
            return apply_filter(self.t1, f)
        if route == HEADING_ROUTE:
            return apply_filter(self.t2, f)
        return measures_from_fact(apply_filter(self.fact, f), with_heading)
