"""Reading a landing tree of JSON files into the fact, and JSON dictionaries.

Every file, partner and value here is made up for the test; some files are
deliberately broken.
"""

from __future__ import annotations

import json
import os

from pyspark.sql.types import StringType, StructField, StructType

from mercator.operators import ingest
from mercator.sources import landings as L
from mercator.sources.raw_tree import load_json_dictionary, read_landing_tree


def _record(value, country="101", partner="AAA - Alpha", trade_type="Export"):
    return {
        "Date": "2024-01-01", "Value": value, "Quantity": 3, "Province": "Prov", "ProvinceCode": "35",
        "Destination": partner, "DestinationISO": partner[:3], "DestinationState": None,
        "CountryCode": country, "HSCode": "87032300", "Chapter": "87 - Vehicles",
        "Heading": "8703 - Cars", "Commodity": "Small cars", "UOM": "NMB", "TradeType": trade_type,
    }


def _write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_landing_tree_to_fact(spark, scratch):
    root = os.path.join(scratch, "tree")
    _write(root, "raw/2024/87/01_35.json", json.dumps([_record("100.00"), _record(250.5)]))
    _write(root, "raw/2024/87/01_0.json", json.dumps([_record("7", country="9", partner="USA - U"), _record("8")]))
    _write(root, "raw_imports/2024/87/02_35.json", json.dumps([_record("5")]))
    _write(root, "raw/2024/87/03_35.json", '[{"Date": "2024-03-01", "Val')
    _write(root, "raw/2024/87/04_x.json", json.dumps([_record("9")]))
    _write(root, "raw/2024/87/05_35.json.part", json.dumps([_record("9")]))
    _write(root, "raw/2024/87/06_35.json", "[]")
    # Spark's file sources skip zero-byte files; such a file counts as missing.
    _write(root, "raw/2024/87/07_35.json", "")

    landed, lines = read_landing_tree(spark, root)
    paths = {r.file_path for r in landed.collect()}
    assert "raw/2024/87/05_35.json.part" not in paths and "raw/2024/87/07_35.json" not in paths
    assert len(paths) == 6

    fact = ingest.ingest_trade_fact(landed, lines).collect()
    assert sorted(float(r.value) for r in fact) == [5.0, 8.0, 100.0, 250.5]
    assert {r.trade_type for r in fact if float(r.value) == 5.0} == {"Import"}
    reasons = {r.file_path: r.reason for r in L.quarantine(L.current_landings(landed)).collect()}
    assert reasons == {"raw/2024/87/03_35.json": "unparseable", "raw/2024/87/04_x.json": "bad_name"}


def test_missing_root_is_skipped(spark, scratch):
    root = os.path.join(scratch, "tree-exports-only")
    _write(root, "raw/2024/01/01_35.json", json.dumps([_record("1")]))
    landed, lines = read_landing_tree(spark, root)
    assert landed.count() == 1 and lines.count() == 1


def test_json_dictionary_later_entry_wins(spark, scratch):
    path = os.path.join(scratch, "units.json")
    _write(scratch, "units.json", json.dumps([
        {"id": "KGM", "en": "Kilogram", "fr": "Kilogramme"},
        {"id": "CCI", "en": "Old", "fr": "Ancien"},
        {"id": "CCI", "en": "New", "fr": "Nouveau"},
    ]))
    schema = StructType([StructField(c, StringType(), True) for c in ("id", "en", "fr")])
    rows = {r.id: (r.en, r.fr) for r in load_json_dictionary(spark, path, schema, "id").collect()}
    assert rows == {"KGM": ("Kilogram", "Kilogramme"), "CCI": ("New", "Nouveau")}


def test_white_space_before_the_records_loses_none(spark, tmp_path):
    records = '[{"Date": "2024-01-01", "Value": "5"}]'
    folder = tmp_path / "raw" / "2024" / "01"
    folder.mkdir(parents=True)
    for i, start in enumerate(["", "\n", "\r\n\t ", "﻿", " \n"]):
        (folder / f"01_{i}.json").write_text(start + records, encoding="utf-8")
    landed, lines = read_landing_tree(spark, str(tmp_path))
    assert lines.count() == 5 and landed.where("body IS NOT NULL").count() == 0
