"""Data-quality audits: tier consistency and national vs provincial totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercator.constants import NATIONAL_PROVINCE, US_PARTNER_PREFIX
from mercator.schemas import RESULT_MONEY


def tier_consistency_check(fact: DataFrame, t1: DataFrame, t2: DataFrame) -> DataFrame:
    """Per (year, flow): value and record totals of F, T1 and T2, and whether they agree.

    Each table is reduced to at most (years x flows) rows before the joins,
    which match keys null-safely (a null year or flow is a group).
    """
    def totals(df: DataFrame, prefix: str, count_expr) -> DataFrame:
        return df.groupBy(F.col("year").cast("int").alias(f"_{prefix}_year"), F.col("trade_type").alias(f"_{prefix}_tt")).agg(
            F.sum("value").cast(RESULT_MONEY).alias(f"{prefix}_value"),
            count_expr.cast("bigint").alias(f"{prefix}_records"),
        )

    fact_totals = totals(fact.where(F.col("hs_chapter").isNotNull()), "fact", F.count(F.lit(1)))
    t1_totals = totals(t1, "t1", F.coalesce(F.sum("record_count"), F.lit(0)))
    t2_totals = totals(t2, "t2", F.coalesce(F.sum("record_count"), F.lit(0)))

    def same_key(a: str, b: str):
        return F.col(f"_{a}_year").eqNullSafe(F.col(f"_{b}_year")) & F.col(f"_{a}_tt").eqNullSafe(F.col(f"_{b}_tt"))

    joined = fact_totals.join(t1_totals, same_key("fact", "t1"), "left").join(t2_totals, same_key("fact", "t2"), "left")
    records = {p: F.coalesce(F.col(f"{p}_records"), F.lit(0)).cast("bigint") for p in ("fact", "t1", "t2")}
    consistent = (
        F.col("fact_value").eqNullSafe(F.col("t1_value"))
        & F.col("fact_value").eqNullSafe(F.col("t2_value"))
        & (records["fact"] == records["t1"])
        & (records["fact"] == records["t2"])
    )
    return joined.select(
        F.col("_fact_year").alias("year"),
        F.col("_fact_tt").alias("trade_type"),
        "fact_value",
        "t1_value",
        "t2_value",
        records["fact"].alias("fact_records"),
        records["t1"].alias("t1_records"),
        records["t2"].alias("t2_records"),
        consistent.alias("consistent"),
    )


def national_vs_provincial_totals(fact: DataFrame, national_label: str = NATIONAL_PROVINCE) -> DataFrame:
    """National-file totals against the sum over provincial files, US excluded.

    One aggregation with conditional sums; a group appears when either side
    has a row.
    """
    rows = fact.where(
        F.col("date").isNotNull()
        & F.col("trade_type").isNotNull()
        & F.col("hs_chapter").isNotNull()
        & F.col("destination").isNotNull()
        & ~F.col("destination").startswith(US_PARTNER_PREFIX)
    )
    national = F.col("province") == F.lit(national_label)
    provincial = F.col("province").isNotNull() & (F.col("province") != F.lit(national_label))
    sides = rows.groupBy("date", "trade_type", "hs_chapter").agg(
        F.sum(F.when(national, F.col("value"))).cast(RESULT_MONEY).alias("national_value"),
        F.sum(F.when(provincial, F.col("value"))).cast(RESULT_MONEY).alias("provincial_value"),
        F.count_if(national | provincial).alias("_rows"),
    )
    return sides.where(F.col("_rows") > 0).select(
        "date",
        "trade_type",
        "hs_chapter",
        "national_value",
        "provincial_value",
        (F.col("national_value") - F.col("provincial_value")).cast(RESULT_MONEY).alias("difference"),
    )
