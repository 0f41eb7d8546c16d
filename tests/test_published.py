"""Published tables against brute force and hand-worked answers; all records here are made up for the test."""

from __future__ import annotations

import calendar
import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mercator import schemas as S
from mercator.operators import ingest, prices, reports, revisions
from mercator.sources.tables import TradeSources
from tests.compare import normalized


def fact_of(spark, rows):
    """A fact from dictionaries; columns that are not given are null."""
    return spark.createDataFrame([tuple(row.get(c) for c in S.FACT_COLUMNS) for row in rows], S.FACT)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_revisions_equal_a_rebuild_for_every_month(spark, request, which):
    sources = TradeSources.load(spark, request.getfixturevalue(which))
    landed, lines = sources.landed_files.cache(), sources.trade_lines.cache()
    months = sorted({r[0].replace(day=1) for r in landed.select(F.to_date("landed_at")).distinct().collect()})
    expected, before = [], {}
    for month in months:
        as_of = month.replace(day=calendar.monthrange(month.year, month.month)[1])
        state = ingest.ingest_trade_fact(landed.where(F.to_date("landed_at") <= F.lit(as_of)), lines)
        totals = state.where("date is not null").groupBy(F.trunc("date", "month").cast("date"), "trade_type")
        now = {(d, t): (v, n) for d, t, v, n in totals.agg(F.sum("value"), F.count("*")).collect()}
        for key, (value, n) in now.items():
            earlier = before.get(key, (None, 0))[0]
            expected.append((as_of, *key, value, n, None if None in (value, earlier) else value - earlier))
        before = now
    assert normalized(revisions.release_revisions(landed, lines).collect()) == normalized(expected)


def test_price_outliers_use_the_exact_median(spark):
    def sold(value, code="01012100"):
        return {"trade_type": "Export", "hs_code": code, "uom": "KGM", "value": Decimal(value), "quantity": 1.0}

    fact = fact_of(spark, [sold(v) for v in (1, 2, 4, 100, 100, 1)] + [sold(7, "02012100")])
    found = prices.unit_value_outliers(fact).collect()
    assert [(r.value, r.median_unit_value) for r in found] == [(Decimal(100), 3.0)] * 2


def test_shares_round_halves_away_from_zero(spark):
    rows = [("1", "8"), ("0.35", "100"), ("-0.35", "100"), ("-0.04", "100"), ("1", "0"), (None, "5"), ("3", "-2")]
    df = spark.createDataFrame([(a and Decimal(a), Decimal(b)) for a, b in rows], "a decimal(38,2), b decimal(38,2)")
    texts = [r[0] for r in df.select(reports.exact_share_text("a", "b")).collect()]
    assert texts == ["12.5%", "0.4%", "-0.4%", "0.0%", None, None, "-150.0%"]
