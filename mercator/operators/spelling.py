"""Suggested corrections of rare, probably misspelt partner labels."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_DISTANCE = 2
#: How many times as frequent as a label its correction must be.
MIN_FACTOR = 10


def _piece(length: Column, k: Column, pieces: int) -> tuple[Column, Column]:
    """Start (from 0) and length of the ``k``-th of equal pieces of a text."""
    start = F.floor(length * k / pieces).cast("int")
    return start, F.floor(length * (k + 1) / pieces).cast("int") - start


def label_suggestions(labels: DataFrame, distance: int = MAX_DISTANCE, factor: int = MIN_FACTOR) -> DataFrame:
    """For each label (destination, record_count) that a much more frequent one can correct, the nearest such label.

    Labels aren't compared with all others: of a label cut into one piece more
    than the edits allowed, a similar one holds at least one piece unchanged and
    at nearly the same place. Only labels that share such a piece are compared.
    The case of A-Z doesn't count. Of equally near labels the most frequent one
    is suggested, then the first by code point.
    """
    pieces = distance + 1
    text = F.translate("destination", string.ascii_uppercase, string.ascii_lowercase)
    known = labels.where(F.col("destination").isNotNull()).withColumn("text", text).withColumn("length", F.length("text"))
    numbers = F.sequence(F.lit(0), F.lit(distance))

    right = known.select("*", F.explode(numbers).alias("piece"))
    start, size = _piece(F.col("length"), F.col("piece"), pieces)
    right = right.select(
        F.col("destination").alias("suggestion"),
        F.col("record_count").alias("suggestion_count"),
        F.col("text").alias("right"),
        F.col("length").alias("of_length"),
        "piece",
        F.substring("text", start + 1, size).alias("part"),
    )
    # What the other label would hold at these places, for each length it can have and each shift of the piece.
    shifts = F.sequence(F.lit(-distance), F.lit(distance))
    wrong = known.select("*", F.explode(shifts).alias("longer")).withColumn("of_length", F.col("length") + F.col("longer"))
    wrong = wrong.where("of_length >= 0").select("*", F.explode(numbers).alias("piece")).select("*", F.explode(shifts).alias("shift"))
    start, size = _piece(F.col("of_length"), F.col("piece"), pieces)
    at = start + F.col("shift")
    wrong = wrong.where((at >= 0) & (at + size <= F.col("length")))
    wrong = wrong.select("destination", "record_count", "text", "of_length", "piece", F.substring("text", at + 1, size).alias("part"))

    met = wrong.distinct().join(right, ["of_length", "piece", "part"])
    met = met.where(F.col("suggestion_count") >= factor * F.col("record_count"))
    near = met.withColumn("distance", F.levenshtein("text", "right", distance)).where("distance >= 0")
    best = F.min(F.struct("distance", (-F.col("suggestion_count")).alias("frequency"), "suggestion")).alias("best")
    return near.groupBy("destination", "record_count").agg(best).select(
        "destination", "best.suggestion", "best.distance", "record_count", (-F.col("best.frequency")).alias("suggestion_count")
    )


def partner_label_suggestions(fact: DataFrame) -> DataFrame:
    """Corrections for the partner labels of the fact, as written there."""
    return label_suggestions(fact.groupBy("destination").agg(F.count("*").alias("record_count")))
