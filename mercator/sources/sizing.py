"""Broadcast decisions.

Two kinds of small join sides occur:

* **Code dictionaries** (chapters, headings, commodities, units, overrides,
  summaries, category ranges) do not grow with the data. They are joined
  plainly and Spark's planner broadcasts them when their statistics (the
  Parquet file sizes) fall under ``spark.sql.autoBroadcastJoinThreshold``;
  adaptive execution re-checks actual sizes at run time. Above the
  threshold the same join runs as a shuffle join.
* **Tables derived from the data** (such as the accepted landings, one row
  per landed file) grow with it. They are broadcast only after an explicit
  check, ``limit(max_rows + 1).count()``, whose cost is bounded by
  ``max_rows`` however large the table is; beyond the bound the join stays
  a shuffle join (with adaptive skew handling).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default bound on rows of a broadcast side. At a few dozen bytes per row of
# the narrow key tables used here, this stays far below executor memory.
DEFAULT_BROADCAST_ROWS = 1_000_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows (reads at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``df`` is proven small, else ``df`` unchanged."""
    return F.broadcast(df) if has_at_most(df, max_rows) else df
