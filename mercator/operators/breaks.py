"""Months in which trade moved to a lasting new level.

Each monthly series is cut into segments around which its logarithms vary
least, at a price for every cut. All series are searched in one job; a task
holds the monthly totals of one series at a time.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercator.constants import NATIONAL_PROVINCE

#: Fewest months between two breaks.
MIN_SEGMENT = 3
#: Price of a break, in units of the logarithm of the number of months.
BREAK_PRICE = 3.0
#: Least sum of squares, so that a series without any noise can be scored.
LEAST_SQUARES = 1e-9

BREAKS = "trade_type string, dimension string, label string, break_date date, level_before double, level_after double"


def best_cuts(x: np.ndarray) -> list[int]:
    """First places of the segments that score best, 0 included."""
    n = len(x)
    x = x - x.mean()
    sums, squares = np.append(0, np.cumsum(x)), np.append(0, np.cumsum(x * x))
    start, end = np.arange(n + 1)[:, None], np.arange(n + 1)[None]
    length = end - start
    with np.errstate(divide="ignore", invalid="ignore"):
        cost = squares[None] - squares[:, None] - (sums[None] - sums[:, None]) ** 2 / length
    cost = np.where(length >= MIN_SEGMENT, np.maximum(cost, 0), np.inf)
    # least[b][e]: smallest sum of squares of the first e points in b + 1 segments.
    least, origin = [cost[0]], []
    for _ in range(n // MIN_SEGMENT - 1):
        total = least[-1][:, None] + cost
        origin.append(total.argmin(axis=0))
        least.append(total.min(axis=0))
    scores = [n * np.log(max(row[n], LEAST_SQUARES)) + BREAK_PRICE * b * np.log(n) for b, row in enumerate(least)]
    cuts = [n]
    for b in range(int(np.argmin(scores)) - 1, -1, -1):
        cuts.append(int(origin[b][cuts[-1]]))
    return [0, *sorted(cuts[1:])]


def find_breaks(series: pd.DataFrame) -> pd.DataFrame:
    """The breaks of one series, given as months and values in any order."""
    series = series.sort_values("month")
    x = np.log(series["value"].to_numpy(float))
    rows = []
    if len(x) >= 2 * MIN_SEGMENT:
        cuts = best_cuts(x)
        levels = [float(np.exp(part.mean())) for part in np.split(x, cuts[1:])]
        name = tuple(series[["trade_type", "dimension", "label"]].iloc[0])
        rows = [(*name, series["month"].iloc[cut], *levels[i : i + 2]) for i, cut in enumerate(cuts[1:])]
    return pd.DataFrame(rows, columns=["trade_type", "dimension", "label", "break_date", "level_before", "level_after"])


def series_breaks(fact: DataFrame, national_label: str = NATIONAL_PROVINCE) -> DataFrame:
    """Breaks in the monthly value of each flow in total and of every province, partner and chapter.

    Months without a positive total are skipped. The fact is summed up before
    it is spread over the dimensions.
    """
    month = F.trunc("date", "month").cast("date").alias("month")
    sums = fact.groupBy("trade_type", month, "province", "destination", "hs_chapter").agg(F.sum("value").alias("value"))

    def line(dimension: str, label):
        return F.struct(F.lit(dimension).alias("dimension"), label.cast("string").alias("label"))

    named = F.when(F.col("province") != national_label, F.col("province"))
    lines = F.array(
        line("all", F.lit(None)), line("province", named), line("partner", F.col("destination")), line("chapter", F.col("hs_chapter"))
    )
    spread = sums.select("trade_type", "month", "value", F.explode(lines).alias("line")).select("trade_type", "line.*", "month", "value")
    totals = spread.where("dimension = 'all' OR label IS NOT NULL").groupBy("trade_type", "dimension", "label", "month")
    series = totals.agg(F.sum("value").cast("double").alias("value")).where("value > 0")
    return series.groupBy("trade_type", "dimension", "label").applyInPandas(find_breaks, BREAKS)
