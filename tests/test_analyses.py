"""Analyses beyond the dashboard, against brute force; all labels and records here are made up for the test."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercator import schemas as S
from mercator.operators import advice, breaks, matching, sketches, spelling
from mercator.plans import analyses, jobs
from tests.test_published import fact_of


def test_national_records_pair_with_provincial_ones_one_to_one(spark):
    row = {"date": dt.date(2024, 1, 1), "trade_type": "Export", "hs_code": "01012100", "value": Decimal(5)}
    national, yukon = {"province": " Canada (Total)"}, {"province": "Yukon"}
    rows = [{**row, **national}] * 3 + [{**row, **yukon}] * 2 + [{**row, "province": None}]
    rows += [{**row, **national, "uom": "KGM"}, {**row, **yukon, "uom": "KGM "}, {**row, **yukon, "quantity": 1.0}]
    rows += [{**row, **national, "destination": "A"}, {**row, **yukon, "destination": "a"}]
    got = matching.national_provincial_matches(fact_of(spark, rows)).collect()
    assert sorted((r.uom or "", r.destination or "", r.national_count, r.provincial_count, r.matched_count) for r in got) == [
        ("", "", 3, 2, 2), ("", "A", 1, 0, 0), ("KGM", "", 1, 1, 1),
    ]


def test_turnover_of_many_partners_is_close(spark):
    def sold(year, partners):
        return spark.range(*partners).select(F.lit(year).alias("year"), F.concat(F.lit("P"), "id").alias("destination"))

    rows = sold(2023, (0, 60_000)).union(sold(2024, (20_000, 90_000))).union(sold(2026, (0, 3)))
    fact = rows.select("*", F.lit("Export").alias("trade_type"), F.lit("Yukon").alias("province"))
    got = {r.year: r[3:] for r in sketches.partner_turnover(sketches.partner_sketches(fact)).collect()}
    assert got[2026] == (3, None, None) and got[2023][1:] == (None, None)
    for found, exact in zip(got[2024], (70_000, 30_000, 20_000)):
        assert abs(found - exact) <= 0.05 * exact


def _rank_bounds(values, percent, found):
    return (
        sum(v < found for v in values) <= (percent + 1) / 100 * len(values) + 1e-9
        and sum(v <= found for v in values) >= (percent - 1) / 100 * len(values) - 1e-9
    )


def test_value_percentiles_of_any_period(spark, odd_dir):
    clean = jobs.clean_trade_fact(spark, odd_dir).select("date", "trade_type", "hs_code", "value").collect()
    for first, last in ((None, None), (dt.date(2023, 11, 1), dt.date(2024, 2, 1)), (dt.date(2024, 5, 1), None)):
        values = {}
        for r in clean:
            if (first is None or r.date >= first) and (last is None or r.date < last + dt.timedelta(days=31)):
                if last is None or (r.date.year, r.date.month) <= (last.year, last.month):
                    values.setdefault((r.trade_type, r.hs_code), []).append(r.value)
        got = analyses.value_distribution(spark, odd_dir, first, last).collect()
        assert {(r.trade_type, r.hs_code) for r in got} == set(values)
        for r in got:
            own = values[r.trade_type, r.hs_code]
            assert (r.record_count, r.min_value, r.max_value) == (len(own), min(own), max(own))
            found = [r[f"p{p}"] for p in sketches.PERCENTILES]
            assert found == sorted(found)
            assert all(_rank_bounds([float(v) for v in own], p, x) for p, x in zip(sketches.PERCENTILES, found))


def test_percentiles_of_a_large_commodity_stay_within_a_percent(spark):
    spread = F.round(F.exp(F.randn(4) * 3), 2).cast("decimal(20,2)").alias("value")
    rows = spark.range(0, 200_000, 1, 6).select(spread, F.expr("date_add(DATE'2023-01-15', CAST(id % 700 AS INT))").alias("date"))
    fact = rows.select("*", F.year("date").alias("year"), F.lit("Export").alias("trade_type"), F.lit("01012100").alias("hs_code")).cache()
    values = np.array([float(r.value) for r in fact.select("value").collect()])
    found = sketches.value_distribution(sketches.value_sketches(fact)).first()
    assert all(_rank_bounds(values, p, found[f"p{p}"]) for p in sketches.PERCENTILES)


def _score(x, cuts):
    parts = np.split(x, cuts)
    squares = max(sum(((p - p.mean()) ** 2).sum() for p in parts), 1e-9)
    return len(x) * math.log(squares) + 3 * len(cuts) * math.log(len(x))


@pytest.mark.parametrize("seed", range(12))
def test_cuts_score_as_well_as_any_other(seed):
    rng = np.random.default_rng(seed)
    n = int(rng.integers(6, 15))
    x = rng.normal(size=n) * 0.3 + 2.0 * (np.arange(n) >= n // 2) * (seed % 3)
    if seed == 7:
        x = np.full(n, 4.0)
    options = [c for k in range(n // 3) for c in itertools.combinations(range(3, n - 2), k)]
    options = [c for c in options if all(b - a >= 3 for a, b in zip((0, *c), (*c, n)))]
    cuts = breaks.best_cuts(x)[1:]
    assert tuple(cuts) in options
    assert _score(x, cuts) <= min(_score(x, c) for c in options) + 1e-6


def test_a_planted_level_shift_is_found_in_every_series(spark):
    months = [dt.date(2022 + m // 12, m % 12 + 1, 1) for m in range(24)]
    wave = [1.0, 1.02, 0.99, 1.01]
    rows = [
        {"date": day, "trade_type": "Export", "province": "Yukon", "destination": "A", "hs_chapter": "01",
         "value": Decimal(round((1000 if m < 10 else 3000) * wave[m % 4]))}
        for m, day in enumerate(months)
    ]
    rows.append({**rows[0], "date": dt.date(2021, 1, 1), "value": Decimal(-5), "province": "Canada (Total)"})
    got = breaks.series_breaks(fact_of(spark, rows)).collect()
    assert sorted((r.dimension, r.label or "", r.break_date) for r in got) == [
        ("all", "", months[10]), ("chapter", "01", months[10]), ("partner", "A", months[10]), ("province", "Yukon", months[10]),
    ]
    assert all(r.level_before == pytest.approx(1000, rel=0.02) and r.level_after == pytest.approx(3000, rel=0.02) for r in got)


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_suggestions_equal_a_comparison_of_all_labels(spark):
    rng = random.Random(1)
    base = ["CIV - Côte d'Ivoire", "USA - United States", "AB", "a", "", "XK – Kosovo", "CHN - China", "CHE - Chine"]
    labels = {b: rng.choice([100, 500, 500]) for b in base}
    for b in base * 12:
        text = list(b)
        for _ in range(rng.randrange(1, 4)):
            at = rng.randrange(len(text) + 1)
            text[at : at + rng.randrange(2)] = rng.choice(["", "x", "é", "S", "𝒳"])
        labels.setdefault("".join(text), rng.choice([1, 5, 40, 50]))
    labels["usa - UNITED states"] = 3
    fold = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    expected = {}
    for wrong, n in labels.items():
        near = [(_distance(wrong.translate(fold), k.translate(fold)), -m, k) for k, m in labels.items() if m >= 10 * n]
        near = [x for x in near if x[0] <= 2]
        if near:
            distance, m, suggestion = min(near)
            expected[wrong] = (suggestion, distance, n, -m)
    rows = spark.createDataFrame([*labels.items(), (None, 1)], "destination string, record_count long")
    got = {r.destination: tuple(r[1:]) for r in spelling.label_suggestions(rows).collect()}
    assert got == expected and len(got) > 30


def test_scores_of_provinces_and_chapters_balance(spark, odd_dir):
    scores = analyses.economic_complexity(spark, odd_dir).collect()
    clean = jobs.clean_trade_fact(spark, odd_dir)
    value = {}
    for y, p, c, v in clean.where("trade_type = 'Export' AND province <> 'Canada (Total)'").groupBy("year", "province", "hs_chapter").agg(F.sum("value")).collect():
        value[y, p, c] = float(v)
    total = lambda **k: sum(v for key, v in value.items() if all(key["ypc".index(n)] == x for n, x in k.items()))
    links = {
        k for k, v in value.items()
        if v > 0 and v / total(y=k[0], p=k[1]) / (total(y=k[0], c=k[2]) / total(y=k[0])) >= 1 - 1e-9
    }
    score = {(r.year, r.kind, r.code): r.score for r in scores}
    assert set(score) == {(y, "province", p) for y, p, _ in links} | {(y, "chapter", c) for y, _, c in links}
    for r in scores:
        own = [k for k in links if k[0] == r.year and k[1 if r.kind == "province" else 2] == r.code]
        assert r.links == len(own)
        if r.kind == "chapter":
            expected = 1 / sum(1 / score[y, "province", p] for y, p, _ in own)
        else:
            expected = 0.1 + sum(c / (1 + c) for c in (score[y, "chapter", k] for y, _, k in own))
        assert r.score == pytest.approx(expected, rel=1e-6)


def test_advice_saves_most_rows_first(spark, odd_dir):
    fact = jobs.ingest_trade_fact(spark, odd_dir).withColumn("month", F.trunc("date", "month"))
    rows = [tuple(r) for r in fact.select(*advice.COLUMNS).collect()]
    sets = [c for k in range(7) for c in itertools.combinations(range(6), k)]
    size = {s: len({tuple(r[i] for i in s) for r in rows}) or 1 for s in sets}
    cost = {s: len(rows) for s in sets}
    expected, used = [], 0
    while True:
        options = []
        for s in sets:
            if used + size[s] <= 0.25 * len(rows):
                after = sum(min(cost[q], size[s]) if set(q) <= set(s) else cost[q] for q in sets)
                options.append((after, size[s], ",".join(advice.COLUMNS[i] for i in s), s))
        if not options or min(options)[0] >= sum(cost.values()):
            break
        after, n, name, chosen = min(options)
        expected.append((len(expected) + 1, name, n, sum(cost.values()) - after))
        used += n
        cost = {q: min(c, n) if set(q) <= set(chosen) else c for q, c in cost.items()}
    assert [tuple(r) for r in analyses.summary_advice(spark, odd_dir).collect()] == expected
    assert advice.summary_advice(fact.limit(0)).count() == 0


def test_set_aside_records_are_repaired_from_path_number_and_names(spark, odd_dir):
    """Every kind of repair occurs, and no repaired record lacks anything."""
    rows = analyses.repair_quarantine(spark, odd_dir).collect()
    assert {part for r in rows for part in r.repairs.split(",")} == {"date", "value", "hs_code"}
    assert all(r.date and r.value is not None and len(r.hs_code) == 8 for r in rows)
    assert len({(r.landing_id, r.line_no) for r in rows}) == len(rows)
