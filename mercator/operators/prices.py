"""Prices per unit: a monthly index, and records with an implausible price.

Only records with a positive value and quantity in a stated unit have a price.
Quantities are added up within one unit of measure, never across units.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercator.plans.workspace import cut_lineage
from mercator.schemas import FACT_COLUMNS, RESULT_MONEY
from mercator.sources.sizing import broadcast_if_small

# Text that stands for "no unit of measure".
NO_UNIT = "N/A"

# A price this many times above or below the usual one is implausible.
OUTLIER_FACTOR = 10.0

# Prices are counted in classes about one percent wide to find their median.
CLASSES_PER_E_FOLD = 100


def priced_records(fact: DataFrame) -> DataFrame:
    """Records that have a price per unit."""
    return fact.where(
        F.col("hs_code").isNotNull() & (F.col("value") > 0) & (F.col("quantity") > 0) & (F.col("uom") != F.lit(NO_UNIT))
    )


def chapter_price_index(fact: DataFrame) -> DataFrame:
    """Monthly price index per commodity and per chapter; 100 is the average price over all months.

    Commodities measured in more than one unit within a flow are left out. A
    commodity's base price is its total value by its total quantity. A
    chapter's index compares its value with what the same quantities would
    have cost at base prices. The fact is reduced to one row per commodity and
    month first; both levels come from those rows.
    """
    month = F.trunc("date", "month").cast("date").alias("date")
    monthly = (
        priced_records(fact.where(F.col("date").isNotNull()))
        .groupBy(month, "trade_type", "hs_chapter", "hs_code", "uom")
        .agg(F.sum("value").alias("value"), F.sum("quantity").alias("quantity"))
    )
    commodity = Window.partitionBy("trade_type", "hs_code")
    base_price = F.sum("value").over(commodity).cast("double") / F.sum("quantity").over(commodity)
    one_unit = F.min("uom").over(commodity) == F.max("uom").over(commodity)
    based = monthly.withColumns({"_base": base_price, "_one_unit": one_unit}).where("_one_unit")
    levels = based.withColumn("level", F.explode(F.array(F.lit("commodity"), F.lit("chapter"))))
    is_commodity = F.col("level") == "commodity"
    rows = levels.groupBy(
        "level", "date", "trade_type", "hs_chapter",
        F.when(is_commodity, F.col("hs_code")).alias("hs_code"), F.when(is_commodity, F.col("uom")).alias("uom"),
    ).agg(
        F.sum("value").cast(RESULT_MONEY).alias("value"),
        F.sum(F.when(is_commodity, F.col("quantity"))).alias("quantity"),
        F.sum(F.col("quantity") * F.col("_base")).alias("_at_base"),
    )
    value = F.col("value").cast("double")
    return rows.select(
        "level", "date", "trade_type", "hs_chapter", "hs_code", "uom", "value", "quantity",
        F.try_divide(value, F.col("quantity")).alias("unit_value"),
        F.try_divide(value * F.lit(100.0), F.col("_at_base")).alias("price_index"),
    )


def median_prices(prices: DataFrame, keys: list) -> DataFrame:
    """Exact median of ``unit_value`` for every group of ``keys`` (none of them null).

    Classes of similar prices are counted first. Only prices of the class that
    holds the middle are then counted one by one and sorted, so few prices are
    moved, and a commodity with a third of all records is spread over many tasks.
    """
    prices = prices.withColumn("class", F.floor(F.log("unit_value") * F.lit(CLASSES_PER_E_FOLD)))
    classes = prices.groupBy(*keys, "class").agg(F.count(F.lit(1)).alias("_size"))
    by_class = Window.partitionBy(*keys).orderBy("class").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = classes.withColumns(
        {"_upto": F.sum("_size").over(by_class), "_total": F.sum("_size").over(Window.partitionBy(*keys))}
    )
    # First and second middle position; they are the same for an odd number of records.
    placed = placed.withColumns({"_first": F.expr("(_total + 1) div 2"), "_second": F.expr("_total div 2 + 1")})
    middle = broadcast_if_small(cut_lineage(placed.where("_upto >= _first and _upto - _size < _second")))
    counted = prices.join(middle, [*keys, "class"]).groupBy(*middle.columns, "unit_value").agg(F.count(F.lit(1)).alias("n"))
    by_price = Window.partitionBy(*keys, "class").orderBy("unit_value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = counted.withColumn("_place", F.col("_upto") - F.col("_size") + F.sum("n").over(by_price))
    first = F.min(F.when(F.col("_place") >= F.col("_first"), F.col("unit_value")))
    second = F.min(F.when(F.col("_place") >= F.col("_second"), F.col("unit_value")))
    return ranked.groupBy(*keys).agg(((first + second) / 2).alias("median_unit_value"))


def unit_value_outliers(fact: DataFrame, factor: float = OUTLIER_FACTOR) -> DataFrame:
    """Records priced over ``factor`` times above or below the median of their flow, commodity and unit.

    All fact columns stay as they are; repeated records are listed as often as they occur.
    The medians, one for each commodity and unit, go to the records, which stay where they are.
    """
    keys = ["trade_type", "hs_code", "uom"]
    prices = priced_records(fact).withColumn("unit_value", F.col("value").cast("double") / F.col("quantity"))
    medians = broadcast_if_small(cut_lineage(median_prices(prices.select(*keys, "unit_value"), keys)))
    ratio = F.col("unit_value") / F.col("median_unit_value")
    compared = prices.join(medians, keys).withColumn("ratio", ratio)
    return compared.where((F.col("ratio") > factor) | (F.col("ratio") < 1 / factor)).select(
        *FACT_COLUMNS, "unit_value", "median_unit_value", "ratio"
    )
