"""Why a partner's trade changed from one year to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercator.operators.prices import NO_UNIT
from mercator.schemas import RESULT_MONEY, SUMMARY_MONEY


def growth_drivers(clean_fact: DataFrame) -> DataFrame:
    """Yearly change of each partner's trade, split into prices, quantities, new and ended products.

    A commodity traded in both years in one and the same unit has a price in
    each; half of the joint effect of price and quantity goes to either.
    Commodities without such prices count as ``unmeasured``. The five parts
    add up to the whole change. Years without trade in the year before have no row.

    The fact is reduced to one row per partner, year, commodity and unit, then
    without the unit; each of them then meets the next year's row in a single
    grouping. Records are only summed up, since finding the first and last
    text of a group makes a task sort all its rows.
    """
    priced = (F.col("value") > 0) & (F.col("quantity") > 0) & (F.col("uom") != F.lit(NO_UNIT))
    product_year = ["trade_type", "destination", "hs_code", "year"]
    by_unit = (
        clean_fact.where(F.col("destination").isNotNull())
        .groupBy(*product_year, F.when(priced, F.col("uom")).alias("unit"))
        .agg(F.sum("value").alias("value"), F.sum(F.when(priced, F.col("quantity"))).alias("quantity"))
    )
    yearly = by_unit.groupBy(*product_year).agg(
        F.sum("value").cast(SUMMARY_MONEY).alias("value"),
        F.sum(F.when(F.col("unit").isNotNull(), F.col("value"))).cast("double").alias("priced_value"),
        F.sum("quantity").alias("quantity"),
        F.min("unit").alias("first_unit"),
        F.max("unit").alias("last_unit"),
    )
    figures = F.struct("value", "priced_value", "quantity", "first_unit", "last_unit")
    sides = F.array(
        F.struct(F.col("year").alias("year"), figures.alias("new"), F.lit(None).alias("old")),
        F.struct((F.col("year") + 1).alias("year"), F.lit(None).alias("new"), figures.alias("old")),
    )
    met = (
        yearly.select("trade_type", "destination", "hs_code", F.explode(sides).alias("_s"))
        .groupBy("trade_type", "destination", "hs_code", F.col("_s.year").alias("year"))
        .agg(F.max("_s.new").alias("new"), F.max("_s.old").alias("old"))
    )
    is_new, is_old = F.col("new").isNotNull(), F.col("old").isNotNull()
    units = [F.col(f"{side}.{end}_unit") for side in ("new", "old") for end in ("first", "last")]
    one_unit = F.coalesce((units[0] == units[1]) & (units[1] == units[2]) & (units[2] == units[3]), F.lit(False))

    value = {side: F.col(f"{side}.value").cast("double") for side in ("new", "old")}
    price = {side: F.col(f"{side}.priced_value") / F.col(f"{side}.quantity") for side in ("new", "old")}
    amount = {side: value[side] / price[side] for side in ("new", "old")}
    price_effect = (price["new"] - price["old"]) * (amount["old"] + amount["new"]) / 2
    quantity_effect = (amount["new"] - amount["old"]) * (price["old"] + price["new"]) / 2

    new_value, old_value = F.col("new.value"), F.col("old.value")
    nothing = F.lit(0).cast(RESULT_MONEY)

    def total(rows, amount_of_row):
        return F.coalesce(F.sum(F.when(rows, amount_of_row)).cast(RESULT_MONEY), nothing)

    def effect(rows, amount_of_row):
        return F.coalesce(F.sum(F.when(rows, amount_of_row)), F.lit(0.0))

    return (
        met.groupBy("trade_type", "destination", "year")
        .agg(
            (total(is_new, new_value) - total(is_old, old_value)).cast(RESULT_MONEY).alias("value_change"),
            effect(is_new & is_old & one_unit, price_effect).alias("price_effect"),
            effect(is_new & is_old & one_unit, quantity_effect).alias("quantity_effect"),
            total(is_new & ~is_old, new_value).alias("new_products"),
            total(~is_new & is_old, -old_value).alias("ended_products"),
            total(is_new & is_old & ~one_unit, new_value - old_value).alias("unmeasured"),
            F.bool_or(is_new).alias("_traded"),
            F.bool_or(is_old).alias("_traded_before"),
        )
        .where("_traded and _traded_before")
        .drop("_traded", "_traded_before")
    )
