"""Ingest: landed files and their decoded records -> the typed trade fact.

The fact ``F`` has one row per record of every accepted current landing,
with repeated records kept. Records of superseded landings are ignored. US
rows of the national files are dropped, because the provincial files already
carry them (the only de-duplication the data model performs). Text fields are
parsed leniently: bad dates and numbers become null and the row stays.

Plan shape: the landing log (one row per file) is reduced to the accepted
current landings with a single aggregation on ``file_path``; that small table
is broadcast (after a size check) and joined to the records, so the large
record table is scanned once, filtered and typed in one pipelined stage with
no shuffle of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercator.constants import NATIONAL_PROV_ID, US_COUNTRY_CODE
from mercator.functions.parsing import (
    parse_date_text,
    parse_decimal_text,
    parse_double_text,
    parse_int_text,
)
from mercator.schemas import FACT_COLUMNS, FACT_MONEY, LINEAGE_COLUMNS, RESULT_MONEY
from mercator.sources import landings as L
from mercator.sources.sizing import broadcast_if_small


def typed_records(trade_lines: DataFrame, accepted: DataFrame) -> DataFrame:
    """Records of accepted landings, typed, before the national overlap drop.

    Carries ``prov_id`` and ``country_code`` (for the drop) and the lineage
    columns ``landing_id`` and ``line_no``.
    """
    keys = broadcast_if_small(accepted.select("landing_id", "prov_id", "trade_type"))
    joined = trade_lines.drop("trade_type").join(keys, "landing_id", "inner")
    date = parse_date_text(F.col("date"))
    return joined.select(
        "landing_id",
        "line_no",
        "prov_id",
        "country_code",
        date.alias("date"),
        F.year(date).alias("year"),
        F.month(date).alias("month"),
        "trade_type",
        "province",
        parse_int_text(F.col("province_code")).alias("province_code"),
        "destination",
        "destination_iso",
        "destination_state",
        "hs_code",
        F.substring("hs_code", 1, 2).alias("hs_chapter"),
        F.substring("hs_code", 1, 4).alias("hs_heading"),
        "chapter",
        "heading",
        "commodity",
        parse_decimal_text(F.col("value"), FACT_MONEY.precision, FACT_MONEY.scale).alias("value"),
        parse_double_text(F.col("quantity")).alias("quantity"),
        "uom",
    )


def is_national_overlap(prov_id="prov_id", country_code="country_code"):
    """US rows of a national file; a null on either side is not overlap."""
    return F.col(prov_id).eqNullSafe(F.lit(NATIONAL_PROV_ID)) & F.col(country_code).eqNullSafe(
        F.lit(US_COUNTRY_CODE)
    )


def fact_with_lineage(landed_files: DataFrame, trade_lines: DataFrame) -> DataFrame:
    """The fact plus ``landing_id`` and ``line_no`` (what the store keeps)."""
    accepted = L.accepted_landings(L.current_landings(landed_files))
    records = typed_records(trade_lines, accepted)
    return records.where(~is_national_overlap()).select(*FACT_COLUMNS, *LINEAGE_COLUMNS)


def ingest_trade_fact(landed_files: DataFrame, trade_lines: DataFrame) -> DataFrame:
    """The typed trade fact F (18 columns), lazily."""
    return fact_with_lineage(landed_files, trade_lines).select(*FACT_COLUMNS)


def ingest_audit(landed_files: DataFrame, fact: DataFrame) -> DataFrame:
    """One row: accepted and rejected current ``.json`` landings, and F's row count.

    The landing verdicts and the fact rows are stacked as 0/1 indicator rows
    and summed in one aggregation (partial sums per task, one tiny final).
    """
    current = L.current_landings(landed_files)
    zero, one = F.lit(0).cast("bigint"), F.lit(1).cast("bigint")
    verdicts = current.select(
        F.when(F.col("reason").isNull(), one).otherwise(zero).alias("ok"),
        F.when(F.col("reason").isNotNull(), one).otherwise(zero).alias("failed"),
        zero.alias("record"),
    )
    records = fact.select(zero.alias("ok"), zero.alias("failed"), one.alias("record"))
    return verdicts.unionByName(records).agg(
        F.coalesce(F.sum("ok"), zero).alias("files_ok"),
        F.coalesce(F.sum("failed"), zero).alias("files_failed"),
        F.coalesce(F.sum("record"), zero).alias("records"),
    )


def national_overlap_audit(landed_files: DataFrame, trade_lines: DataFrame) -> DataFrame:
    """What the overlap drop removes, per year and flow (null year is a group)."""
    accepted = L.accepted_landings(L.current_landings(landed_files))
    dropped = typed_records(trade_lines, accepted).where(is_national_overlap())
    return dropped.groupBy("year", "trade_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("dropped_records"),
        F.sum("value").cast(RESULT_MONEY).alias("dropped_value"),
    )


def enrich_records(
    fact: DataFrame,
    chapter_names: DataFrame,
    heading_names: DataFrame,
    commodity_names: DataFrame,
) -> DataFrame:
    """Fill null chapter, heading, commodity and unit texts from the dictionaries.

    Left joins on exact code text against de-duplicated dictionaries, so the
    row count of F never changes and non-null values are kept.
    """
    chapters = chapter_names.groupBy(F.col("hs").alias("_ch")).agg(F.max("en").alias("_ch_en"))
    headings = heading_names.groupBy(F.col("hs_heading").alias("_hd")).agg(F.max("en").alias("_hd_en"))
    commodities = commodity_names.groupBy(F.col("hs_code").alias("_cm")).agg(
        F.max(F.struct(F.col("en").alias("en"), F.col("uom").alias("uom"))).alias("_cm_v")
    )
    joined = (
        fact.join(chapters, F.col("hs_chapter") == F.col("_ch"), "left")
        .join(headings, F.col("hs_heading") == F.col("_hd"), "left")
        .join(commodities, F.col("hs_code") == F.col("_cm"), "left")
    )
    filled = {
        "chapter": F.coalesce("chapter", "_ch_en"),
        "heading": F.coalesce("heading", "_hd_en"),
        "commodity": F.coalesce("commodity", "_cm_v.en"),
        "uom": F.coalesce("uom", "_cm_v.uom"),
    }
    return joined.select(*[filled[c].alias(c) if c in filled else F.col(c) for c in FACT_COLUMNS])
