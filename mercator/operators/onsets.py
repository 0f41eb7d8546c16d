"""When a partner first takes a large share of a province's trade, landing by landing.

The state after a landing is the fact over all landings so far: a landing adds
its own records and takes away those of the file it replaces. Steps are
ordered by ``landed_at``, then ``landing_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercator.constants import DEPENDENCY_ALERT_PCT
from mercator.functions.numeric import pct_of, round_half_away
from mercator.operators.filters import provincial_rows
from mercator.schemas import RESULT_MONEY

PROVINCE = ["trade_type", "province"]
PAIR = [*PROVINCE, "destination"]
STEP = ["landed_at", "landing_id"]


def pair_sums(records: DataFrame) -> DataFrame:
    """Value per landing, flow, province and partner, from fact rows with their landing id."""
    counted = provincial_rows(records.where(F.col("hs_chapter").isNotNull()))
    return counted.groupBy("landing_id", *PAIR).agg(F.sum("value").cast(RESULT_MONEY).alias("value"))


def balance_changes(landings: DataFrame, sums: DataFrame) -> DataFrame:
    """What each landing adds to the pairs' values, and what it takes away by replacing a file.

    ``landings`` must hold every landing of the paths in it, rejected ones
    included: they replace a file without adding anything.
    """
    step = F.struct(*STEP)
    replaced_at = F.lead(step).over(Window.partitionBy("file_path").orderBy(*STEP))
    effects = F.array(
        F.struct(step.alias("step"), F.lit(True).alias("adds")),
        F.struct(replaced_at.alias("step"), F.lit(False).alias("adds")),
    )
    spans = landings.select("landing_id", effects.alias("_effects"))
    moved = sums.join(spans, "landing_id").select(*PAIR, "value", F.explode("_effects").alias("_e"))
    change = F.when(F.col("_e.adds"), F.col("value")).otherwise(-F.col("value"))
    return (
        moved.where(F.col("_e.step").isNotNull())
        .groupBy(*PAIR, *[F.col(f"_e.step.{c}").alias(c) for c in STEP])
        .agg(F.sum(change).cast(RESULT_MONEY).alias("change"))
    )


def dependency_onsets(changes: DataFrame, threshold: float = DEPENDENCY_ALERT_PCT) -> DataFrame:
    """The first step after which each pair holds at least ``threshold`` percent of its province.

    ``changes`` has one row per pair and step; rows without a step are opening
    values, after which nothing is reported. A pair's share can only grow when
    its own value changes or the province's total falls or turns positive, so
    all partners are looked at after those steps alone.
    """
    totals = changes.groupBy(*PROVINCE, *STEP).agg(F.sum("change").alias("change"))
    by_step = Window.partitionBy(*PROVINCE).orderBy(*STEP)
    totals = totals.withColumn("total", F.sum(F.coalesce("change", F.lit(0))).over(by_step))
    before = F.lag("total").over(by_step)
    totals = totals.withColumn("_exposes", (F.col("total") > 0) & ((before <= 0) | (F.col("total") < before)))

    exposing = totals.where("_exposes").select(*PROVINCE, *STEP)
    partners = changes.select(*PAIR).distinct()
    unchanged = exposing.join(partners, PROVINCE).withColumn("change", F.lit(0).cast(RESULT_MONEY))
    looked_at = changes.unionByName(unchanged).groupBy(*PAIR, *STEP).agg(F.sum("change").alias("change"))
    value = F.sum(F.coalesce("change", F.lit(0))).over(Window.partitionBy(*PAIR).orderBy(*STEP))
    states = looked_at.withColumn("value", value).join(totals.select(*PROVINCE, *STEP, "total"), [*PROVINCE, *STEP])
    share = round_half_away(pct_of(F.col("value"), F.col("total")))
    reached = states.where(F.col("value") > 0).withColumn("pct", share).where(F.col("pct") >= F.lit(float(threshold)))
    first = reached.groupBy(*PAIR).agg(F.min(F.struct(*STEP, "pct")).alias("_first"))
    return first.select(
        *PAIR, F.col("_first.landing_id"), F.col("_first.landed_at"), F.col("_first.pct").alias("pct_of_province_total")
    )
