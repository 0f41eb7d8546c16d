"""Dependency alerts of the landing stream against a plain recount; all landings here are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from mercator.streaming.alerts import DependencyAlertSink
from tests.test_streaming import _batch


def _landings(seed, n=14):
    """Random landings of a few paths, some of them unreadable, with small and negative values."""
    rng = random.Random(seed)
    landings, lines = [], []
    for i in range(1, n + 1):
        path = f"raw/2023/87/0{rng.randint(1, 4)}_{rng.choice([35, 35, 0])}.json"
        bad = rng.random() < 0.15
        at = dt.datetime(2023, 2, 1 + i // 2, tzinfo=dt.timezone.utc)
        landings.append((i, path, at, 10, "<html>" if bad else None))
        for k in range(0 if bad else rng.randint(1, 5)):
            partner = rng.choice(["AAA - Alpha", "BBB - Beta", "CCC - Gamma", None])
            province = rng.choice(["Yukon", "Yukon", "Nunavut", "Canada (Total)", None])
            value = rng.choice(["5", "10", "20", "-15", "-30", "n/a"])
            lines.append((i, k, "2023-01-01", value, None, province, "35", partner, None, None, "101",
                          rng.choice(["87032300", "87032300", None]), None, None, None, "NMB", "Export"))
    return landings, lines


def _expected(landings, lines):
    current, found = {}, {}
    for landing_id, path, *_ in sorted(landings, key=lambda x: (x[2], x[0])):
        current[path] = [r for r in lines if r[0] == landing_id and r[11] and r[5] not in (None, "Canada (Total)")]
        values = {}
        for r in (r for rows in current.values() for r in rows):
            values[r[5], r[7]] = values.get((r[5], r[7]), 0) + (0 if r[3] == "n/a" else int(r[3]))
        for (province, partner), value in values.items():
            total = sum(v for (p, _), v in values.items() if p == province)
            if value > 0 and total > 0 and value / total >= 0.5:
                found.setdefault((province, partner), (landing_id, round(100 * value / total + 1e-9, 2)))
    return found


def _found(sink, spark):
    rows = sink.alerts(spark).collect()
    found = {(r.province, r.destination): (r.landing_id, r.pct_of_province_total) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("seed", range(2))
def test_alerts_do_not_depend_on_the_batches(spark, scratch, seed):
    landings, lines = _landings(seed)
    expected = _expected(landings, lines)
    assert expected
    for name, cuts in {"whole": [14], "halves": [8, 14]}.items():
        sink, start = DependencyAlertSink(os.path.join(scratch, f"alerts-{seed}-{name}")), 0
        for epoch, end in enumerate(cuts):
            part = landings[start:end]
            ids = {x[0] for x in part}
            batch = _batch(spark, part, [r for r in lines if r[0] in ids])
            sink(batch, epoch)
            start = end
            assert _found(sink, spark) == _expected(landings[:end], lines)
        sink(batch, epoch)  # the last batch runs again after a failure
        assert _found(sink, spark) == expected


def test_late_records_and_earlier_landings_are_settled_in_their_place(spark, scratch):
    landings, lines = _landings(7)
    sink = DependencyAlertSink(os.path.join(scratch, "alerts-late"))
    early, late = landings[:4] + landings[9:], landings[4:9]
    sink(_batch(spark, early, lines[: len(lines) // 2]), 0)
    sink(_batch(spark, late, lines[len(lines) // 2 :]), 1)
    assert _found(sink, spark) == _expected(landings, lines)
    sink(_batch(spark, []), 2)
    assert _found(sink, spark) == _expected(landings, lines)
