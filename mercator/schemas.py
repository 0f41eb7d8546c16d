"""Fixed schemas used at every table boundary; nothing is inferred."""

from pyspark.sql.types import (
    BinaryType,
    ArrayType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def nullable_struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Money as stored in the fact table, and as summed in the summaries/results.
FACT_MONEY = DecimalType(20, 2)
SUMMARY_MONEY = DecimalType(30, 2)
RESULT_MONEY = DecimalType(38, 2)

# ---------------------------------------------------------------- inputs

LANDED_FILES = nullable_struct(
    ("landing_id", LongType()),
    ("file_path", StringType()),
    ("landed_at", TimestampType()),
    ("byte_size", LongType()),
    ("body", StringType()),
)

TRADE_LINES = nullable_struct(
    ("landing_id", LongType()),
    ("line_no", IntegerType()),
    ("date", StringType()),
    ("value", StringType()),
    ("quantity", StringType()),
    ("province", StringType()),
    ("province_code", StringType()),
    ("destination", StringType()),
    ("destination_iso", StringType()),
    ("destination_state", StringType()),
    ("country_code", StringType()),
    ("hs_code", StringType()),
    ("chapter", StringType()),
    ("heading", StringType()),
    ("commodity", StringType()),
    ("uom", StringType()),
    ("trade_type", StringType()),
)

CHAPTER_NAMES = nullable_struct(("hs", StringType()), ("en", StringType()), ("fr", StringType()))
HEADING_NAMES = nullable_struct(("hs_heading", StringType()), ("en", StringType()))
COMMODITY_NAMES = nullable_struct(("hs_code", StringType()), ("en", StringType()), ("uom", StringType()))
UNIT_CODES = nullable_struct(("id", StringType()), ("en", StringType()), ("fr", StringType()))
PROVINCE_NAMES = nullable_struct(("id", IntegerType()), ("en", StringType()), ("fr", StringType()))
PARTNER_OVERRIDES = nullable_struct(("destination", StringType()), ("display_name", StringType()))
CHAPTER_SUMMARIES = nullable_struct(("hs_chapter", StringType()), ("summary", StringType()))
CATEGORY_RANGES = nullable_struct(
    ("lo", IntegerType()),
    ("hi", IntegerType()),
    ("category", StringType()),
    ("category_color", StringType()),
)

INPUT_SCHEMAS = {
    "landed_files": LANDED_FILES,
    "trade_lines": TRADE_LINES,
    "chapter_names": CHAPTER_NAMES,
    "heading_names": HEADING_NAMES,
    "commodity_names": COMMODITY_NAMES,
    "unit_codes": UNIT_CODES,
    "province_names": PROVINCE_NAMES,
    "partner_overrides": PARTNER_OVERRIDES,
    "chapter_summaries": CHAPTER_SUMMARIES,
    "category_ranges": CATEGORY_RANGES,
}

# ---------------------------------------------------------------- outputs

FACT = nullable_struct(
    ("date", DateType()),
    ("year", IntegerType()),
    ("month", IntegerType()),
    ("trade_type", StringType()),
    ("province", StringType()),
    ("province_code", IntegerType()),
    ("destination", StringType()),
    ("destination_iso", StringType()),
    ("destination_state", StringType()),
    ("hs_code", StringType()),
    ("hs_chapter", StringType()),
    ("hs_heading", StringType()),
    ("chapter", StringType()),
    ("heading", StringType()),
    ("commodity", StringType()),
    ("value", FACT_MONEY),
    ("quantity", DoubleType()),
    ("uom", StringType()),
)
FACT_COLUMNS = [f.name for f in FACT.fields]

# The stored fact keeps the record's provenance so that a replaced landing's
# rows can be found and removed without a full rebuild.
LINEAGE_COLUMNS = ["landing_id", "line_no"]

CHAPTER_SUMMARY = nullable_struct(
    ("date", DateType()),
    ("year", ShortType()),
    ("trade_type", StringType()),
    ("province", StringType()),
    ("destination", StringType()),
    ("destination_name", StringType()),
    ("destination_iso", StringType()),
    ("hs_chapter", StringType()),
    ("chapter_name", StringType()),
    ("chapter_summary", StringType()),
    ("category", StringType()),
    ("category_color", StringType()),
    ("value", SUMMARY_MONEY),
    ("record_count", LongType()),
)
CHAPTER_SUMMARY_COLUMNS = [f.name for f in CHAPTER_SUMMARY.fields]
CHAPTER_SUMMARY_KEY = [
    "date", "year", "trade_type", "province", "destination", "hs_chapter", "chapter_name",
]

HEADING_SUMMARY = StructType(
    CHAPTER_SUMMARY.fields[:12]
    + [StructField("hs_heading", StringType(), True), StructField("heading_name", StringType(), True)]
    + CHAPTER_SUMMARY.fields[12:]
)
HEADING_SUMMARY_COLUMNS = [f.name for f in HEADING_SUMMARY.fields]
HEADING_SUMMARY_KEY = CHAPTER_SUMMARY_KEY + ["hs_heading", "heading_name"]

DASHBOARD_CUBE = nullable_struct(
    ("year", IntegerType()),
    ("trade_type", StringType()),
    ("province", StringType()),
    ("destination", StringType()),
    ("hs_chapter", StringType()),
    ("total_value", RESULT_MONEY),
    ("total_records", LongType()),
    ("avg_monthly", DoubleType()),
)

CLEANING_AUDIT = nullable_struct(
    ("rows_read", LongType()),
    ("rows_returned", LongType()),
    ("rows_quarantined", LongType()),
    ("repeats_dropped", LongType()),
)

PARTNER_SKETCHES = nullable_struct(
    ("trade_type", StringType()),
    ("province", StringType()),
    ("year", IntegerType()),
    ("partners", BinaryType()),
)

VALUE_SKETCHES = nullable_struct(
    ("year", IntegerType()),
    ("month", DateType()),
    ("trade_type", StringType()),
    ("hs_code", StringType()),
    ("record_count", LongType()),
    ("min_value", FACT_MONEY),
    ("max_value", FACT_MONEY),
    ("spread", BinaryType()),
)

HS_LOOKUP = nullable_struct(
    ("hs_level", StringType()),
    ("hs_code", StringType()),
    ("hs_chapter", StringType()),
    ("hs_heading", StringType()),
    ("description", StringType()),
    ("uom", StringType()),
)

QUARANTINE = nullable_struct(
    ("landing_id", LongType()),
    ("file_path", StringType()),
    ("reason", StringType()),
)

INGEST_AUDIT = nullable_struct(
    ("files_ok", LongType()),
    ("files_failed", LongType()),
    ("records", LongType()),
)

PROFILE = StructType(
    [
        StructField("created_at", TimestampType(), True),
        StructField("total_records", LongType(), True),
        StructField(
            "date_range",
            StructType([StructField("start", DateType(), True), StructField("end", DateType(), True)]),
            True,
        ),
        StructField("years", ArrayType(IntegerType(), True), True),
        StructField("provinces", ArrayType(StringType(), True), True),
        StructField("trade_types", ArrayType(StringType(), True), True),
        StructField("hs_chapters", ArrayType(StringType(), True), True),
        StructField("total_value_cad", DoubleType(), True),
    ]
)

PROFILE_DOCUMENT = StructType(
    PROFILE.fields
    + [
        StructField(
            "files",
            StructType(
                [
                    StructField("trade_records", StringType(), True),
                    StructField("hs_lookup", StringType(), True),
                    StructField("chapter_summary", StringType(), True),
                    StructField("heading_summary", StringType(), True),
                    StructField("quarantine", StringType(), True),
                ]
            ),
            True,
        )
    ]
)

SLICES = nullable_struct(
    ("flow", StringType()),
    ("year", IntegerType()),
    ("month", IntegerType()),
    ("hs_chapter", StringType()),
    ("prov_id", IntegerType()),
    ("file_path", StringType()),
)
