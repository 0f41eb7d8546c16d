"""Report-ready tables: display units, formatted money, period and year rankings."""

from __future__ import annotations

import datetime as dt
from typing import Optional, Sequence, Tuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercator.constants import CODE_SEPARATOR, TOP_DESTINATIONS_N
from mercator.functions.labels import coded_label_name
from mercator.operators.filters import month_end, month_start
from mercator.operators.labels import with_partner_display
from mercator.operators.ranking import rank_within
from mercator.schemas import RESULT_MONEY

# Display units: suffix and divisor, largest first.
UNITS = [("T", 1e12), ("B", 1e9), ("M", 1e6), ("k", 1e3)]


def _unit_for_total(total: Column) -> Column:
    """Largest unit not above the total; totals under 1,000 (negatives too) stay raw."""
    g = total.cast("double")
    out = F.lit("1")
    for suffix, divisor in reversed(UNITS):
        out = F.when(g >= F.lit(divisor), F.lit(suffix)).otherwise(out)
    return out


def _divisor(unit: Column) -> Column:
    out = F.lit(1.0)
    for suffix, divisor in UNITS:
        out = F.when(unit == F.lit(suffix), F.lit(divisor)).otherwise(out)
    return out


def scale_values(rows: DataFrame, grand_total: Optional[Column] = None, unit: str = "auto") -> DataFrame:
    """Add ``scaled_value`` and ``unit_suffix``; one unit for all rows.

    With ``unit='auto'`` the unit comes from ``grand_total`` (a scalar Column,
    such as a scalar subquery over the filtered total), not from the rows.
    """
    if unit == "auto":
        if grand_total is None:
            raise ValueError("unit='auto' needs the grand total")
        chosen = _unit_for_total(grand_total)
    elif unit in {"T", "B", "M", "k", "1"}:
        chosen = F.lit(unit)
    else:
        raise ValueError(f"unknown unit {unit!r}")
    return rows.withColumn("_unit", chosen).select(
        *rows.columns,
        (F.col("value").cast("double") / _divisor(F.col("_unit"))).alias("scaled_value"),
        F.when(F.col("_unit") == F.lit("1"), F.lit("")).otherwise(F.col("_unit")).alias("unit_suffix"),
    )


def _trim_decimals(text: Column) -> Column:
    """Drop trailing zeros of the fraction, then a bare point."""
    return F.regexp_replace(F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")


def money_text(value: Column) -> Column:
    """Compact money: ``$1.5B CAD``, ``$100M CAD``, ``$12,345 CAD``; null stays null."""
    v = value.cast("double")

    def compact(divisor: float, decimals: int, suffix: str) -> Column:
        return F.concat(F.lit("$"), _trim_decimals(F.format_number(v / F.lit(divisor), decimals)), F.lit(f"{suffix} CAD"))

    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(v >= F.lit(1e12), compact(1e12, 2, "T"))
        .when(v >= F.lit(1e9), compact(1e9, 2, "B"))
        .when(v >= F.lit(1e6), compact(1e6, 1, "M"))
        .otherwise(F.concat(F.lit("$"), F.format_number(v, 0), F.lit(" CAD")))
    )


def share_text(pct: Column) -> Column:
    """Share with one decimal and a percent sign (``42.3%``)."""
    return F.when(pct.isNotNull(), F.concat(F.call_function("format_number", pct, F.lit("0.0")), F.lit("%")))


def report_table(market: DataFrame) -> DataFrame:
    """Market concentration rows as label, money text and share text."""
    return market.select(
        F.col("destination_name").alias("label"),
        money_text(F.col("value")).alias("value_text"),
        share_text(F.col("pct")).alias("share_text"),
    )


def _tagged_periods(measures: DataFrame, periods: Sequence[Tuple[str, dt.date, dt.date]]) -> DataFrame:
    """Measure rows tagged with every period holding their date (periods may overlap)."""
    parts = [
        measures.where(
            (F.col("date") >= F.lit(start)) & (F.col("date") <= F.lit(end))
            & (F.col("year") >= F.lit(start.year)) & (F.col("year") <= F.lit(end.year))
        ).withColumn("period", F.lit(tag))
        for tag, start, end in periods
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ranked_destinations(
    measures: DataFrame, by: Sequence[str], partner_overrides: DataFrame, n: int = TOP_DESTINATIONS_N
) -> DataFrame:
    """Top ``n`` partners of every ``by`` group, with display names."""
    groups = measures.groupBy(*by, "destination").agg(F.sum("value").cast(RESULT_MONEY).alias("value"))
    top = groups.withColumn("_rank", rank_within(by, ["destination"])).where(F.col("_rank") <= n)
    named = with_partner_display(top, partner_overrides, out_col="destination_name")
    return named.orderBy(*by, "_rank").select(*by, "destination", "destination_name", "value")


def period_comparison(
    measures: DataFrame,
    partner_overrides: DataFrame,
    period_a: Tuple[str, str] = ("2023-01", "2023-12"),
    period_b: Tuple[str, str] = ("2024-01", "2024-12"),
    n: int = TOP_DESTINATIONS_N,
    flows: Sequence[str] = ("Export", "Import"),
) -> DataFrame:
    """The partner ranking for two periods and both flows, in one job.

    ``measures`` must be measure rows filtered on nothing else (the periods
    are whole months, so the chapter summary answers exactly).
    """
    periods = [
        ("A", month_start(period_a[0]), month_end(period_a[1])),
        ("B", month_start(period_b[0]), month_end(period_b[1])),
    ]
    rows = _tagged_periods(measures.where(F.col("trade_type").isin(list(flows))), periods)
    return ranked_destinations(rows, ["period", "trade_type"], partner_overrides, n)


def top_destinations_by_year(measures: DataFrame, partner_overrides: DataFrame, n: int = TOP_DESTINATIONS_N) -> DataFrame:
    """The ``n`` largest partners of every (year, flow), in one job."""
    rows = measures.where(F.col("year").isNotNull() & F.col("trade_type").isNotNull()).withColumn(
        "year", F.col("year").cast("int")
    )
    return ranked_destinations(rows, ["year", "trade_type"], partner_overrides, n)



# Longest names that the printed product table shows in full.
HEADING_NAME_CHARS = 40
COMMODITY_NAME_CHARS = 30


def _code_and_name(code: str, name: Column, longest: int) -> Column:
    short = F.when(F.length(name) > longest, F.concat(F.substring(name, 1, longest), F.lit("..."))).otherwise(name)
    return F.concat(F.col(code), F.coalesce(F.concat(F.lit(CODE_SEPARATOR), short), F.lit("")))


def exact_share_text(part: str, whole: str) -> Column:
    """Share of one money column in another with one decimal, halves away from zero (``12.3%``).

    Worked out on whole numbers, so no half is lost to binary fractions. Null if the whole is zero.
    """
    cents = "cast({} * 100 as decimal(38,0))"
    a, b = cents.format(f"abs({part})"), cents.format(f"abs({whole})")
    tenths = F.expr(f"case when {whole} <> 0 then (2000 * {a} + {b}) div (2 * {b}) end")
    sign = F.when((F.signum(part) * F.signum(whole) < 0) & (tenths > 0), "-").otherwise("")
    return F.concat(sign, F.floor(tenths / 10).cast("string"), F.lit("."), (tenths % 10).cast("string"), F.lit("%"))


def monthly_bulletin(fact: DataFrame) -> DataFrame:
    """Every commodity's month and flow as printable text: month, names, money and share.

    Of several names for one code the last by code point is printed; a code without a name stands alone.
    """
    rows = fact.where(F.col("date").isNotNull() & F.col("hs_code").isNotNull())
    sums = rows.groupBy(F.trunc("date", "month").cast("date").alias("date"), "trade_type", "hs_code", "hs_heading").agg(
        F.max(coded_label_name(F.col("heading"))).alias("heading"),
        F.max("commodity").alias("commodity"),
        F.sum("value").cast(RESULT_MONEY).alias("value"),
    )
    month_total = F.sum("value").over(Window.partitionBy("date", "trade_type")).cast(RESULT_MONEY)
    return sums.withColumn("_total", month_total).select(
        "date", "trade_type", "hs_code",
        F.date_format("date", "MMM yyyy").alias("month_label"),
        _code_and_name("hs_heading", F.col("heading"), HEADING_NAME_CHARS).alias("heading_label"),
        _code_and_name("hs_code", F.col("commodity"), COMMODITY_NAME_CHARS).alias("commodity_label"),
        "value",
        F.concat(F.lit("$"), F.format_number("value", 2)).alias("value_text"),
        exact_share_text("value", "_total").alias("share_text"),
    )
