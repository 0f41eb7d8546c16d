"""The dashboard filter as one Spark predicate.

A :class:`TradeFilter` has ten optional keys. A key that is ``None`` or the
text ``'All'`` is unset; the empty filter keeps every row. Values are bound as
typed literals, so labels containing quotes, accents or trailing spaces match
exactly. A null in a tested column fails that test.

Date bounds also add the implied ``year`` bounds, which are redundant for the
result but let Spark prune the year partitions of a stored fact or summary.
"""

from __future__ import annotations

import calendar
import datetime as dt
from dataclasses import dataclass, fields, replace
from functools import reduce
from typing import Iterable, Optional, Union

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercator.constants import NATIONAL_PROVINCE, US_PARTNER_PREFIX

DateLike = Union[dt.date, str, None]

UNSET = "All"

# Keys that are switches; the others hold a value or nothing.
_SWITCHES = ("exclude_usa", "exclude_national")

# Filter key -> column it tests.
_EQUALITY_COLUMNS = {
    "trade_type": "trade_type",
    "province": "province",
    "destination": "destination",
    "hs_chapter": "hs_chapter",
    "hs_heading": "hs_heading",
    "hs_commodity": "hs_code",
}


def _as_date(value: DateLike) -> Optional[dt.date]:
    if value is None or value == UNSET:
        return None
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def month_start(month: str) -> dt.date:
    """First day of a ``YYYY-MM`` month."""
    year, mon = (int(p) for p in month.split("-")[:2])
    return dt.date(year, mon, 1)


def month_end(month: str) -> dt.date:
    """Last day of a ``YYYY-MM`` month."""
    year, mon = (int(p) for p in month.split("-")[:2])
    return dt.date(year, mon, calendar.monthrange(year, mon)[1])


def _is_set(value) -> bool:
    return value is not None and value != UNSET


@dataclass(frozen=True)
class TradeFilter:
    """Optional tests on period, flow, province, partner and product."""

    start_date: DateLike = None
    end_date: DateLike = None
    trade_type: Optional[str] = None
    province: Optional[str] = None
    destination: Optional[str] = None
    hs_chapter: Optional[str] = None
    hs_heading: Optional[str] = None
    hs_commodity: Optional[str] = None
    exclude_usa: bool = False
    exclude_national: bool = False

    def __post_init__(self) -> None:
        object.__setattr__(self, "start_date", _as_date(self.start_date))
        object.__setattr__(self, "end_date", _as_date(self.end_date))
        for key in _EQUALITY_COLUMNS:
            if not _is_set(getattr(self, key)):
                object.__setattr__(self, key, None)
        for key in _SWITCHES:
            object.__setattr__(self, key, bool(getattr(self, key)))

    @classmethod
    def for_months(cls, first_month: Optional[str], last_month: Optional[str], **keys) -> "TradeFilter":
        """Filter from a month picker: first day of the first month to last day of the last."""
        return cls(
            start_date=month_start(first_month) if first_month else None,
            end_date=month_end(last_month) if last_month else None,
            **keys,
        )

    @classmethod
    def from_texts(cls, settings: Iterable[str]) -> "TradeFilter":
        """Filter from texts such as ``hs_chapter=87`` and ``exclude_usa=true``."""
        keys = {}
        for setting in settings:
            key, separator, value = setting.partition("=")
            if not separator or key not in {f.name for f in fields(cls)}:
                raise ValueError(f"not a filter setting: {setting!r}")
            if key in _SWITCHES:
                if value not in ("true", "false"):
                    raise ValueError(f"{key} takes true or false, not {value!r}")
                keys[key] = value == "true"
            else:
                keys[key] = value
        return cls(**keys)

    @classmethod
    def for_year(cls, year: int, **keys) -> "TradeFilter":
        """Calendar-year filter (1 January to 31 December)."""
        return cls(start_date=dt.date(year, 1, 1), end_date=dt.date(year, 12, 31), **keys)

    def without(self, *keys: str) -> "TradeFilter":
        """A copy with ``keys`` unset (queries that ignore some keys)."""
        return replace(self, **{k: (False if k in _SWITCHES else None) for k in keys})

    def is_set(self, key: str) -> bool:
        value = getattr(self, key)
        return value if key in _SWITCHES else value is not None

    def set_keys(self) -> list:
        return [f.name for f in fields(self) if self.is_set(f.name)]

    def month_aligned(self) -> bool:
        """True when the date bounds cut on whole months, so monthly summaries answer exactly."""
        start_ok = self.start_date is None or self.start_date.day == 1
        end_ok = self.end_date is None or (
            self.end_date.day == calendar.monthrange(self.end_date.year, self.end_date.month)[1]
        )
        return start_ok and end_ok

    def predicate(self, ignore: Iterable[str] = ()) -> Column:
        """Conjunction of the set tests, skipping the keys in ``ignore``."""
        ignore = set(ignore)
        tests = []
        if self.start_date is not None and "start_date" not in ignore:
            tests.append(F.col("date") >= F.lit(self.start_date))
            tests.append(F.col("year") >= F.lit(self.start_date.year))
        if self.end_date is not None and "end_date" not in ignore:
            tests.append(F.col("date") <= F.lit(self.end_date))
            tests.append(F.col("year") <= F.lit(self.end_date.year))
        for key, column in _EQUALITY_COLUMNS.items():
            value = getattr(self, key)
            if value is not None and key not in ignore:
                tests.append(F.col(column) == F.lit(value))
        if self.exclude_usa and "exclude_usa" not in ignore:
            tests.append(F.col("destination").isNotNull())
            tests.append(~F.col("destination").startswith(US_PARTNER_PREFIX))
        if self.exclude_national and "exclude_national" not in ignore:
            tests.append(F.col("province") != F.lit(NATIONAL_PROVINCE))
        return reduce(lambda a, b: a & b, tests, F.lit(True))


EMPTY_FILTER = TradeFilter()


def apply_filter(df: DataFrame, f: Optional[TradeFilter] = None, ignore: Iterable[str] = ()) -> DataFrame:
    """Rows of ``df`` passing ``f`` (the empty filter keeps every row)."""
    f = f or EMPTY_FILTER
    return df.where(f.predicate(ignore))


def filtered_fact(fact: DataFrame, f: Optional[TradeFilter] = None) -> DataFrame:
    """Fact rows passing every set test of ``f``, unchanged, repeats kept."""
    return apply_filter(fact, f)


def provincial_rows(df: DataFrame, national_label: str = NATIONAL_PROVINCE) -> DataFrame:
    """Rows of a named province: national rows and null provinces removed."""
    return df.where(F.col("province").isNotNull() & (F.col("province") != F.lit(national_label)))
