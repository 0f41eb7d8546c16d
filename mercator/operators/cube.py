"""Headline figures for every combination of dashboard filters, computed in advance."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercator.operators.filters import UNSET
from mercator.schemas import RESULT_MONEY

CUBE_KEYS = ["year", "trade_type", "province", "destination", "hs_chapter"]


def dashboard_cube(t1: DataFrame) -> DataFrame:
    """Total value, records and average month for each filter on ``CUBE_KEYS`` that some row passes.

    An unset text key reads 'All', an unset year is null. A null, or a text
    that is itself 'All', can't be selected. The average leaves out months
    without a value. The summary is first reduced to the keys and the month;
    only those rows are multiplied by the combinations of keys.
    """
    rows = t1.withColumn("year", F.col("year").cast("int")).groupBy(*CUBE_KEYS, "date").agg(
        F.sum("value").alias("value"), F.sum("record_count").alias("records")
    )
    sets = [[*chosen, "date"] for n in range(len(CUBE_KEYS) + 1) for chosen in combinations(CUBE_KEYS, n)]
    months = rows.groupingSets([[F.col(c) for c in s] for s in sets], *CUBE_KEYS, "date").agg(
        *[F.grouping(c).alias(f"_no_{c}") for c in CUBE_KEYS],
        F.sum("value").alias("value"),
        F.sum("records").alias("records"),
    )
    for c in CUBE_KEYS:
        selectable = F.col(c).isNotNull() if c == "year" else F.col(c) != F.lit(UNSET)
        months = months.where((F.col(f"_no_{c}") == 1) | selectable)
    text_keys = {c: F.when(F.col(f"_no_{c}") == 1, F.lit(UNSET)).otherwise(F.col(c)) for c in CUBE_KEYS if c != "year"}
    dated = F.when(F.col("date").isNotNull(), F.col("value"))
    average = F.try_divide(F.sum(dated).cast("double"), F.count(dated))
    return months.withColumns(text_keys).groupBy(*CUBE_KEYS).agg(
        F.coalesce(F.sum("value"), F.lit(0)).cast(RESULT_MONEY).alias("total_value"),
        F.sum("records").alias("total_records"),
        F.coalesce(average, F.lit(0.0)).alias("avg_monthly"),
    )
