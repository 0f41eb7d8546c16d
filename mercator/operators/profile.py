"""Dataset profile and the product lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercator.schemas import HS_LOOKUP


def dataset_profile(fact: DataFrame) -> DataFrame:
    """One row describing the fact: size, date range, value and distinct lists.

    The distinct lists are ``collect_set`` aggregates, bounded by the number
    of distinct years, provinces, flows and chapters, not by the row count.
    """
    def sorted_set(c):
        return F.sort_array(F.collect_set(c))

    return fact.agg(
        F.current_timestamp().alias("created_at"),
        F.count(F.lit(1)).cast("bigint").alias("total_records"),
        F.struct(F.min("date").alias("start"), F.max("date").alias("end")).alias("date_range"),
        sorted_set("year").alias("years"),
        sorted_set("province").alias("provinces"),
        sorted_set("trade_type").alias("trade_types"),
        sorted_set("hs_chapter").alias("hs_chapters"),
        F.coalesce(F.sum("value").cast("double"), F.lit(0.0)).alias("total_value_cad"),
    )


def hs_lookup(chapter_names: DataFrame, heading_names: DataFrame, commodity_names: DataFrame) -> DataFrame:
    """Chapters, headings and commodities stacked with their parent codes."""
    null = F.lit(None).cast("string")
    chapters = chapter_names.select(
        F.lit("chapter").alias("hs_level"),
        F.col("hs").alias("hs_code"),
        F.col("hs").alias("hs_chapter"),
        null.alias("hs_heading"),
        F.col("en").alias("description"),
        null.alias("uom"),
    )
    headings = heading_names.select(
        F.lit("heading").alias("hs_level"),
        F.col("hs_heading").alias("hs_code"),
        F.substring("hs_heading", 1, 2).alias("hs_chapter"),
        F.col("hs_heading").alias("hs_heading"),
        F.col("en").alias("description"),
        null.alias("uom"),
    )
    commodities = commodity_names.select(
        F.lit("commodity").alias("hs_level"),
        F.col("hs_code"),
        F.substring("hs_code", 1, 2).alias("hs_chapter"),
        F.substring("hs_code", 1, 4).alias("hs_heading"),
        F.coalesce("en", "hs_code").alias("description"),
        "uom",
    )
    return chapters.unionByName(headings).unionByName(commodities).select(*[f.name for f in HS_LOOKUP.fields])


def unit_dimension(unit_codes: DataFrame, order_col: str = "_row_order") -> DataFrame:
    """One row per unit code; for a repeated code the later row in table order wins.

    ``order_col`` is an orderable column giving table order (see
    :func:`mercator.sources.tables.read_in_table_order`).
    """
    return (
        unit_codes.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max_by(F.struct("en", "fr"), F.col(order_col)).alias("_u"))
        .select("id", "_u.en", "_u.fr")
    )
