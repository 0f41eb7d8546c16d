"""Dictionary loads and coverage grids checked against brute-force answers."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from mercator.operators import coverage
from mercator.plans import jobs
from mercator.sources.tables import TradeSources


def test_unit_dimension_later_row_wins(spark, odd_dir):
    table = pq.read_table(os.path.join(odd_dir, "unit_codes.parquet")).to_pylist()
    expected = {}
    for row in table:
        if row["id"] is not None:
            expected[row["id"]] = (row["en"], row["fr"])
    got = {r.id: (r.en, r.fr) for r in jobs.unit_dimension(spark, odd_dir).collect()}
    assert got == expected
    assert len(table) > len(expected), "the odd data repeats some unit codes"


def test_expected_slices_grid(spark, small_dir):
    sources = TradeSources.load(spark, small_dir)
    chapters = sources.chapter_names.select("hs").distinct().count()
    provinces = sources.province_names.select("id").distinct().count() + 1
    grid = coverage.expected_slices(sources.chapter_names, sources.province_names)
    assert grid.count() == 2 * 4 * 12 * chapters * provinces
    assert grid.select("file_path").distinct().count() == grid.count()
    sample = grid.where("flow = 'raw_imports' AND year = 2023 AND month = 4 AND prov_id = 0").first()
    assert sample.file_path == f"raw_imports/2023/{sample.hs_chapter}/04_0.json"


def test_missing_and_done_add_up(spark, small_dir):
    counts = jobs.slice_coverage(spark, small_dir).first()
    missing = jobs.missing_slices(spark, small_dir).count()
    assert counts.missing_slices == missing
    assert counts.expected_slices == counts.done_slices + counts.missing_slices
    assert counts.done_slices > 0
