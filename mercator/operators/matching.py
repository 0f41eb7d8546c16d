"""Records that national and provincial files both hold.

National files repeat part of what the provincial files carry. Summing over all
provinces counts such trade twice, so the records are matched value by value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercator.constants import NATIONAL_PROVINCE

#: Records are the same trade if they agree in all of these, nulls included.
RECORD_KEY = ["date", "trade_type", "destination", "hs_code", "value", "quantity", "uom"]


def national_provincial_matches(fact: DataFrame, national_label: str = NATIONAL_PROVINCE) -> DataFrame:
    """Distinct national records with how often either side holds them, and how many pair up one to one.

    Spaces at the ends of texts don't count. One aggregation: each task first
    counts its own equal records, so a record copied many times costs one row
    per task, and no record is ever joined with all its copies.
    """
    text = [c for c in RECORD_KEY + ["province"] if dict(fact.dtypes)[c] == "string"]
    rows = fact.select(*[F.trim(c).alias(c) if c in text else F.col(c) for c in RECORD_KEY + ["province"]])
    national = F.col("province") == national_label
    counts = rows.where(F.col("province").isNotNull()).groupBy(*RECORD_KEY).agg(
        F.count_if(national).alias("national_count"), F.count_if(~national).alias("provincial_count")
    )
    matched = F.least("national_count", "provincial_count").alias("matched_count")
    return counts.where(F.col("national_count") > 0).select("*", matched)
