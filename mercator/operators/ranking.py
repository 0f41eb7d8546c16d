"""Ranking helpers: top-k overall and top-k per group.

Order is value descending with nulls last, then the group keys ascending
with nulls last, so results are deterministic under ties.

* ``top_n``: ``orderBy(...).limit(n)`` plans as ``TakeOrderedAndProject``
  (a per-task top-k, then a merge of at most ``n`` rows per task).
* ``top_n_per``: ``row_number`` over a window partitioned by the group
  columns, filtered to ``<= n``; Spark plans a ``WindowGroupLimit`` so each
  task keeps only its top-k per group before the shuffle.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_order(keys: Sequence[str] = (), value_col: str = "value") -> list:
    return [F.col(value_col).desc_nulls_last()] + [F.col(k).asc_nulls_last() for k in keys]


def top_n(df: DataFrame, n: int, keys: Sequence[str] = (), value_col: str = "value") -> DataFrame:
    """The ``n`` rows with the largest value, largest first."""
    return df.orderBy(*value_order(keys, value_col)).limit(n)


def rank_within(by: Sequence[str], keys: Sequence[str] = (), value_col: str = "value") -> Column:
    """1-based position of a row within its ``by`` group by value."""
    window = Window.partitionBy(*by).orderBy(*value_order(keys, value_col))
    return F.row_number().over(window)


def top_n_per(
    df: DataFrame,
    by: Sequence[str],
    n: int,
    keys: Sequence[str] = (),
    value_col: str = "value",
    rank_col: str = "rank",
) -> DataFrame:
    """The ``n`` largest rows of every ``by`` group, with their rank."""
    return df.withColumn(rank_col, rank_within(by, keys, value_col)).where(F.col(rank_col) <= n)
