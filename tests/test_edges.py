"""Edge inputs of the parsers, label rules, landing verdicts and formatting.

All file paths, bodies and labels here are made up for the test; some bodies
are deliberately broken JSON.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mercator import schemas as S
from mercator.constants import DIVERSIFIED, HIGH_RISK, MODERATE_RISK
from mercator.functions.labels import coded_label_code, coded_label_name, partner_display_fallback
from mercator.functions.parsing import parse_date_text, parse_decimal_text, parse_int_text
from mercator.operators import ingest, labels
from mercator.operators.concentration import risk_level
from mercator.operators.reports import money_text, share_text
from mercator.sources import landings as L


def _values(spark, texts, fn, dtype="string"):
    df = spark.createDataFrame([(t,) for t in texts], f"x {dtype}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_parse_date(spark):
    texts = ["2024-03-01", "2024-03-01T00:00:00", "2024-13-01", "01/03/2024", "", None, "2024-02-30", "n.d."]
    assert _values(spark, texts, parse_date_text) == [
        dt.date(2024, 3, 1), dt.date(2024, 3, 1), None, None, None, None, None, None,
    ]


def test_parse_decimal(spark):
    texts = ["1,200", "1e3", "-5.5", "", "n/a", None, "12", "1.234e+04", ".5"]
    assert _values(spark, texts, parse_decimal_text) == [
        None, Decimal("1000.00"), Decimal("-5.50"), None, None, None, Decimal("12.00"),
        Decimal("12340.00"), Decimal("0.50"),
    ]


def test_parse_int(spark):
    assert _values(spark, ["10", " 7 ", "43 (1)", "x", None, "10.0"], parse_int_text) == [10, 7, None, None, None, None]


def test_coded_label_rules(spark):
    texts = ["ABC - Name", "X-K - Name", "Unspecified", " - Lead", "A - B - C", "CIV - Côte d'Ivoire", None]
    assert _values(spark, texts, coded_label_code) == ["ABC", "X-K", None, "", "A", "CIV", None]
    assert _values(spark, texts, coded_label_name) == [
        "Name", "X-K - Name", "Unspecified", " - Lead", "B - C", "Côte d'Ivoire", None,
    ]
    assert _values(spark, texts, partner_display_fallback) == [
        "Name", "Name", "Unspecified", "Lead", "B - C", "Côte d'Ivoire", None,
    ]


def _landings(spark, rows):
    return spark.createDataFrame(
        [(i, path, dt.datetime(2024, 1, 1) + dt.timedelta(hours=h), 10, body) for i, (path, h, body) in enumerate(rows)],
        S.LANDED_FILES,
    )


def test_landing_verdicts(spark):
    rows = [
        ("raw/2024/01/01_0.json", 0, None),
        ("raw/2024/01/02_5.json", 0, "[]"),
        ("raw/2024/01/03_5.json", 0, ""),
        ("raw/2024/01/04_5.json", 0, '[{"Date": "2024-'),
        ("raw/2024/01/05_5.json", 0, "<html><body>busy</body></html>"),
        ("raw/2024/01/06_5.json", 0, '{"a": 1}'),
        ("raw/2024/01/07_5 (1).json", 0, None),
        ("raw/2024/01/08-5.json", 0, None),
        ("raw_imports/2024/01/09_5_v2.json", 0, None),
        ("raw/2024/01/10_x.json", 0, "<html>"),
        ("raw/2024/01/11_5.json.part", 0, "[]"),
        ("raw/2024/01/12_5.json", 0, "<html>"),
        ("raw/2024/01/12_5.json", 1, None),
    ]
    current = {r.file_path: r for r in L.current_landings(_landings(spark, rows)).collect()}
    assert "raw/2024/01/11_5.json.part" not in current
    reasons = {p: r.reason for p, r in current.items()}
    assert reasons == {
        "raw/2024/01/01_0.json": None,
        "raw/2024/01/02_5.json": None,
        "raw/2024/01/03_5.json": "unparseable",
        "raw/2024/01/04_5.json": "unparseable",
        "raw/2024/01/05_5.json": "unparseable",
        "raw/2024/01/06_5.json": "unparseable",
        "raw/2024/01/07_5 (1).json": "bad_name",
        "raw/2024/01/08-5.json": None,
        "raw_imports/2024/01/09_5_v2.json": None,
        "raw/2024/01/10_x.json": "bad_name",
        "raw/2024/01/12_5.json": None,
    }
    assert current["raw/2024/01/01_0.json"].prov_id == 0
    assert current["raw/2024/01/08-5.json"].prov_id is None
    assert current["raw_imports/2024/01/09_5_v2.json"].trade_type == "Import"
    assert current["raw/2024/01/12_5.json"].landing_id == 12


def test_national_overlap_drop_keeps_nulls(spark):
    landed = _landings(spark, [("raw/2024/01/01_0.json", 0, None), ("raw/2024/01/01_4.json", 0, None)])
    lines = spark.createDataFrame(
        [(0, i, "2024-01-01", "1", None, "Canada (Total)", "0", "X - Y", "X", None, code, "01010000",
          "01 - A", "0101 - B", "C", None, "Export") for i, code in enumerate(["9", "09", None, "101"])]
        + [(1, 0, "2024-01-01", "1", None, "P", "4", "USA - U", "USA", None, "9", "01010000",
            "01 - A", "0101 - B", "C", None, "Export")],
        S.TRADE_LINES,
    )
    fact = ingest.ingest_trade_fact(landed, lines)
    assert fact.count() == 4
    dropped = ingest.national_overlap_audit(landed, lines).collect()
    assert [(r.year, r.trade_type, r.dropped_records) for r in dropped] == [(2024, "Export", 1)]


def test_categories(spark):
    codes = spark.createDataFrame([(c,) for c in ["24", "25", "77", "00", "XX", " 7 ", "7A"]], "hs_chapter string")
    ranges = spark.createDataFrame(
        [(1, 24, "\U0001F33E Food", "#000001"), (25, 27, "Minerals", "#000002"), (72, 83, "Metals", "#000003")],
        S.CATEGORY_RANGES,
    )
    got = {r.hs_chapter: (r.category, r.category_color) for r in labels.categorize_chapters(codes, ranges).collect()}
    assert got == {
        "24": ("Food", "#000001"), "25": ("Minerals", "#000002"), "77": ("Metals", "#000003"),
        "00": ("Other", "#CCCCCC"), "XX": ("Other", "#CCCCCC"), " 7 ": ("Food", "#000001"), "7A": ("Other", "#CCCCCC"),
    }


def test_risk_bands(spark):
    df = spark.createDataFrame([(x,) for x in [29.99, 30.0, 49.99, 50.0, 0.0]], "top1_pct double")
    assert [r[0] for r in df.select(risk_level()).collect()] == [
        DIVERSIFIED, MODERATE_RISK, MODERATE_RISK, HIGH_RISK, DIVERSIFIED,
    ]


@pytest.mark.parametrize(
    "value,text",
    [(1.5e9, "$1.5B CAD"), (1e8, "$100M CAD"), (12345, "$12,345 CAD"), (999_960_000, "$1,000M CAD"),
     (-1234, "$-1,234 CAD"), (2.5e12, "$2.5T CAD"), (None, None)],
)
def test_money_text(spark, value, text):
    df = spark.createDataFrame([(None if value is None else float(value),)], "v double")
    assert df.select(money_text(F.col("v"))).collect()[0][0] == text


def test_share_text(spark):
    df = spark.createDataFrame([(42.25,), (7.0,), (None,)], "p double")
    assert [r[0] for r in df.select(share_text(F.col("p"))).collect()] == ["42.2%", "7.0%", None]
