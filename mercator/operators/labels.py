"""Labels and categories: partner display names, chapter short names, categories.

The dictionaries are small and do not grow with the data; Spark's planner
broadcasts them from their file statistics (see :mod:`mercator.sources.sizing`).
Every dictionary is first reduced to one row per key, so that a repeated key
can never multiply fact rows.

Labels are attached *after* aggregating wherever possible, so the joins run
over group rows rather than records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercator.constants import OTHER_CATEGORY, OTHER_CATEGORY_COLOR
from mercator.functions.labels import (
    coded_label_code,
    coded_label_name,
    partner_display_fallback,
)
from mercator.functions.parsing import parse_int_text


# ---------------------------------------------------------------- dictionaries


def override_table(partner_overrides: DataFrame) -> DataFrame:
    """One display name per raw partner label."""
    return partner_overrides.where(F.col("destination").isNotNull()).groupBy(
        F.col("destination").alias("_ov_label")
    ).agg(F.max("display_name").alias("_ov_name"))


def summary_table(chapter_summaries: DataFrame) -> DataFrame:
    """One stored short name per chapter code."""
    return chapter_summaries.where(F.col("hs_chapter").isNotNull()).groupBy(
        F.col("hs_chapter").alias("_sm_code")
    ).agg(F.max("summary").alias("_sm_summary"))


def clean_category_name(name):
    """Remove every non-ASCII character, then trim white space."""
    return F.regexp_replace(F.regexp_replace(name, r"[^\x00-\x7F]", ""), r"^\s+|\s+$", "")


def category_list(category_ranges: DataFrame) -> Column:
    """All inclusive ``[lo, hi]`` ranges with name and colour, as one array (the dictionary is small)."""
    entry = F.struct(
        "lo", "hi", clean_category_name(F.col("category")).alias("name"), F.col("category_color").alias("color")
    )
    known = category_ranges.where(F.col("lo").isNotNull() & F.col("hi").isNotNull())
    return known.agg(F.collect_list(entry)).scalar()


# ---------------------------------------------------------------- column enrichers


def with_partner_display(
    df: DataFrame, partner_overrides: DataFrame, label_col: str = "destination", out_col: str = "display_name"
) -> DataFrame:
    """Add the display name of ``label_col``: override, else name after ' - ', else label."""
    overrides = override_table(partner_overrides)
    joined = df.join(overrides, F.col(label_col) == F.col("_ov_label"), "left")
    display = F.coalesce(F.col("_ov_name"), partner_display_fallback(F.col(label_col)))
    return joined.withColumn(out_col, display).drop("_ov_label", "_ov_name")


def with_chapter_summary(
    df: DataFrame, chapter_summaries: DataFrame, code_col: str = "hs_chapter", out_col: str = "chapter_summary"
) -> DataFrame:
    """Add the stored short name of the chapter (kept even if empty), else the code."""
    summaries = summary_table(chapter_summaries)
    joined = df.join(summaries, F.col(code_col) == F.col("_sm_code"), "left")
    name = F.when(F.col("_sm_code").isNotNull(), F.col("_sm_summary")).otherwise(F.col(code_col))
    return joined.withColumn(out_col, name).drop("_sm_code", "_sm_summary")


def with_category(
    df: DataFrame,
    category_ranges: DataFrame,
    code_col: str = "hs_chapter",
    category_col: str = "category",
    color_col: str = "category_color",
) -> DataFrame:
    """Add the category and colour of the chapter number, else Other / #CCCCCC."""
    number = F.col("_cat_key")
    keyed = df.withColumn("_cat_key", parse_int_text(F.col(code_col))).withColumn(
        "_cat_ranges", category_list(category_ranges)
    )
    # Of overlapping ranges the one with the smallest lower bound wins.
    matching = F.filter("_cat_ranges", lambda r: (r.lo <= number) & (number <= r.hi))
    found = keyed.withColumn("_cat", F.array_min(matching))
    return (
        found.withColumn(category_col, F.coalesce(F.col("_cat.name"), F.lit(OTHER_CATEGORY)))
        .withColumn(color_col, F.coalesce(F.col("_cat.color"), F.lit(OTHER_CATEGORY_COLOR)))
        .drop("_cat_key", "_cat_ranges", "_cat")
    )


def with_chapter_labels(df: DataFrame, chapter_summaries: DataFrame, category_ranges: DataFrame) -> DataFrame:
    """Add chapter_summary, category and category_color for ``hs_chapter``."""
    return with_category(with_chapter_summary(df, chapter_summaries), category_ranges)


# ---------------------------------------------------------------- table operators


def split_coded_labels(fact: DataFrame) -> DataFrame:
    """Distinct partner and chapter labels of F split into code and name."""
    pairs = fact.select("destination", "chapter").distinct()
    both = F.array(*[F.struct(F.lit(c).alias("kind"), F.col(c).alias("label")) for c in ("destination", "chapter")])
    labels = pairs.select(F.inline(both)).where(F.col("label").isNotNull()).distinct()
    return labels.select(
        "kind",
        "label",
        coded_label_code(F.col("label")).alias("code"),
        coded_label_name(F.col("label")).alias("name"),
    )


def label_partners(fact: DataFrame, partner_overrides: DataFrame) -> DataFrame:
    """Display name of every distinct non-null partner label of F."""
    labels = fact.where(F.col("destination").isNotNull()).select("destination").distinct()
    return with_partner_display(labels, partner_overrides).select("destination", "display_name")


def label_chapters(fact: DataFrame, chapter_summaries: DataFrame) -> DataFrame:
    """Short name of every distinct non-null chapter code of F."""
    codes = fact.where(F.col("hs_chapter").isNotNull()).select("hs_chapter").distinct()
    return with_chapter_summary(codes, chapter_summaries).select("hs_chapter", "chapter_summary")


def categorize_chapters(fact: DataFrame, category_ranges: DataFrame) -> DataFrame:
    """Category and colour of every distinct non-null chapter code of F."""
    codes = fact.where(F.col("hs_chapter").isNotNull()).select("hs_chapter").distinct()
    return with_category(codes, category_ranges).select("hs_chapter", "category", "category_color")
