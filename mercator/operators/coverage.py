"""Coverage of the landing tree: which monthly files should exist, which are missing.

A complete data set holds one file per flow, year, month, chapter and
province, national file (province 0) included, at
``{flow}/{year}/{chapter}/{MM}_{prov_id}.json``.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercator.constants import EXPORT_ROOT, IMPORT_ROOT, NATIONAL_PROV_ID
from mercator.sources import landings as L

DEFAULT_YEARS = (2022, 2023, 2024, 2025)
FLOWS = (EXPORT_ROOT, IMPORT_ROOT)


def expected_slices(
    chapter_names: DataFrame, province_names: DataFrame, years: Iterable[int] = DEFAULT_YEARS
) -> DataFrame:
    """Every expected slice: one row per flow, year, month, chapter and province.

    The grid is generated from the chapter dictionary: each chapter row is
    expanded by generators over the flows, years and months and over the
    province ids, which a scalar subquery gathers from the (fixed-size)
    province dictionary. No join is involved.
    """
    years = [int(y) for y in years]
    province_ids = (
        province_names.select(F.col("id").cast("int").alias("id"))
        .where(F.col("id").isNotNull())
        .unionByName(province_names.sparkSession.range(1).select(F.lit(NATIONAL_PROV_ID).cast("int").alias("id")))
        .agg(F.sort_array(F.collect_set("id")).alias("ids"))
        .scalar()
    )
    chapters = chapter_names.where(F.col("hs").isNotNull()).select(F.col("hs").alias("hs_chapter")).distinct()
    grid = (
        chapters.select(
            "hs_chapter",
            F.explode(F.array(*[F.lit(f) for f in FLOWS])).alias("flow"),
        )
        .select("*", F.explode(F.array(*[F.lit(y) for y in years])).alias("year"))
        .select("*", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
        .select("*", F.explode(province_ids).alias("prov_id"))
    )
    return grid.select(
        "flow",
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        "hs_chapter",
        F.col("prov_id").cast("int").alias("prov_id"),
        F.format_string("%s/%d/%s/%02d_%d.json", "flow", "year", "hs_chapter", "month", "prov_id").alias("file_path"),
    )


def done_paths(landed_files: DataFrame) -> DataFrame:
    """Paths whose current landing holds valid JSON (records, ``[]`` or any JSON body)."""
    return L.current_landings(landed_files).where(F.col("holds_json")).select(
        F.col("file_path").alias("_done_path")
    )


def missing_slices(expected: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Expected slices without a current, valid landing.

    The query that runs this also reports ``expected_slices`` and
    ``done_slices`` as its observed metrics ``slice_coverage``.
    """
    done = done_paths(landed_files)
    marked = expected.join(done, F.col("file_path") == F.col("_done_path"), "left").observe(
        "slice_coverage",
        F.count(F.lit(1)).alias("expected_slices"),
        F.count("_done_path").alias("done_slices"),
    )
    return marked.where(F.col("_done_path").isNull()).select(*expected.columns)


def slice_coverage(expected: DataFrame, landed_files: DataFrame) -> DataFrame:
    """One row: expected, done and missing slice counts."""
    done = done_paths(landed_files)
    marked = expected.join(done, F.col("file_path") == F.col("_done_path"), "left")
    return marked.agg(
        F.count(F.lit(1)).cast("bigint").alias("expected_slices"),
        F.count("_done_path").cast("bigint").alias("done_slices"),
        F.count_if(F.col("_done_path").isNull()).cast("bigint").alias("missing_slices"),
    )


def fetch_plan(missing: DataFrame) -> DataFrame:
    """Missing monthly files joined into the fewest unbroken ranges, one request each.

    Within a flow, chapter and province, months of one range are as far from
    the range's first month as they are places behind it.
    """
    number = F.col("year") * 12 + F.col("month")
    place = F.row_number().over(Window.partitionBy("flow", "hs_chapter", "prov_id").orderBy("year", "month"))
    day = F.make_date("year", "month", F.lit(1))
    ranges = missing.withColumn("range", number - place).groupBy("flow", "hs_chapter", "prov_id", "range")
    plan = ranges.agg(F.min(day).alias("start_date"), F.max(day).alias("end_date"), F.count("*").cast("int").alias("slices"))
    return plan.drop("range")
