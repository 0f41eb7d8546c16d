"""Small mergeable summaries that answer questions about any period without reading the fact again.

* Who trades with whom: a theta sketch of the partner labels of every flow,
  province and year. Sketches can be subtracted, which gives the partners
  gained and lost between any two years. Up to about 16,000 partners the counts
  are exact.
* How values spread: a KLL sketch of the record values of every month, flow and
  commodity. Sketches of many months merge into one. Up to about a thousand
  records the percentiles are exact, beyond that within half a percent of rank.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercator.operators.filters import provincial_rows

#: Logarithm of how many labels a partner sketch keeps.
PARTNER_SKETCH_SIZE = 14
#: Accuracy of a value sketch: about how many values each of its levels keeps.
VALUE_SKETCH_SIZE = 1000
PERCENTILES = (10, 25, 50, 75, 90, 99)


def partner_sketches(fact: DataFrame) -> DataFrame:
    """(trade_type, province, year, partners): a sketch of each province's partners in each year."""
    rows = provincial_rows(fact).where(F.col("province").isNotNull() & F.col("destination").isNotNull())
    # Sketches are built from few rows then, since a task sorts its rows if it has over a hundred of them to fill.
    rows = rows.select("trade_type", "province", "year", "destination").distinct()
    sketch = F.theta_sketch_agg("destination", PARTNER_SKETCH_SIZE).alias("partners")
    return rows.groupBy("trade_type", "province", "year").agg(sketch)


def partner_turnover(sketches: DataFrame, years_apart: int = 1) -> DataFrame:
    """Partners of each year, and those gained and lost since ``years_apart`` years before.

    Gains and losses are null if the province has no trade of that flow then.
    """
    before = sketches.select("trade_type", "province", (F.col("year") + years_apart).alias("year"), F.col("partners").alias("earlier"))
    pairs = sketches.join(before, ["trade_type", "province", "year"], "left")

    def difference(a: str, b: str):
        return F.theta_sketch_estimate(F.theta_difference(a, b))

    return pairs.select(
        "trade_type",
        "province",
        F.col("year").cast("int").alias("year"),
        F.theta_sketch_estimate("partners").alias("partners"),
        F.when(F.col("earlier").isNotNull(), difference("partners", "earlier")).alias("gained"),
        F.when(F.col("earlier").isNotNull(), difference("earlier", "partners")).alias("lost"),
    )


def value_sketches(fact: DataFrame) -> DataFrame:
    """Count, extremes and a quantile sketch of the record values of every month, flow and commodity."""
    month = F.trunc("date", "month").cast("date").alias("month")
    return fact.groupBy("year", month, "trade_type", "hs_code").agg(
        F.count("value").alias("record_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.kll_sketch_agg_double(F.col("value").cast("double"), VALUE_SKETCH_SIZE).alias("spread"),
    )


def value_distribution(sketches: DataFrame, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Spread of the record values of each flow and commodity from month ``first`` to ``last``, both included."""
    rows = sketches
    for bound, inside in ((first, F.col("month") >= F.trunc(F.lit(first), "month")), (last, F.col("month") <= F.lit(last))):
        rows = rows.where(inside) if bound else rows
    for bound, inside in ((first, ">="), (last, "<=")):  # whole years are skipped by their folders
        rows = rows.where(f"year {inside} {bound.year}") if bound else rows
    merged = rows.groupBy("trade_type", "hs_code").agg(
        F.sum("record_count").alias("record_count"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.kll_merge_agg_double("spread", VALUE_SKETCH_SIZE).alias("spread"),
    )
    at = F.kll_sketch_get_quantile_double("spread", F.array(*[F.lit(p / 100) for p in PERCENTILES]))
    found = merged.withColumn("at", at)
    return found.select(
        "trade_type",
        "hs_code",
        "record_count",
        "min_value",
        "max_value",
        *[F.get("at", F.lit(i)).alias(f"p{p}") for i, p in enumerate(PERCENTILES)],
    )
