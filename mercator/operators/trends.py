"""Drill-down, trend and revision tables computed for every group in one job.

* :func:`top_headings_by_chapter` and :func:`heading_tree_by_chapter`: the
  largest headings of every chapter with their share of the chapter, so a
  drill-down needs no chapter filter;
* :func:`partner_trend`: the monthly series of each of the top partners;
* :func:`partner_growth`: year-over-year change of every province-partner
  pair (``lag`` over the years of the pair);
* :func:`partner_seasonality`: each partner's average monthly share of its year;
* :func:`chapter_mix_shift`: change of chapter shares within each province
  between two periods;
* :func:`trade_balance`: exports against imports per month, province, partner;
* :func:`us_state_breakdown`: United States value by destination state;
* :func:`unit_quantities`: quantities per commodity and unit, with unit names;
* :func:`late_landing_report`: how much of each month's value landed late;
* :func:`partner_rank_changes`: each partner's yearly rank and its change.

Windows are partitioned by chapter, by (province, partner), by (partner,
year) or by province, so no window partition holds more rows than there are
headings in a chapter, years, months or chapters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercator.constants import NATIONAL_PROVINCE, TOP_DESTINATIONS_N, TOP_HEADINGS_N
from mercator.functions.numeric import pct_of, round_half_away
from mercator.operators.filters import provincial_rows
from mercator.operators.labels import with_category, with_partner_display
from mercator.operators.ranking import rank_within, top_n
from mercator.schemas import RESULT_MONEY
from mercator.sources.sizing import broadcast_if_small


def top_headings_by_chapter(measures: DataFrame, n: int = TOP_HEADINGS_N) -> DataFrame:
    """The ``n`` largest headings of every chapter, with their share of the chapter's value."""
    headings = (
        measures.where(F.col("hs_chapter").isNotNull() & F.col("hs_heading").isNotNull())
        .groupBy("hs_chapter", "hs_heading")
        .agg(F.max("heading_name").alias("description"), F.sum("value").cast(RESULT_MONEY).alias("value"))
    )
    chapter_total = F.sum("value").over(Window.partitionBy("hs_chapter"))
    ranked = headings.withColumn("_chapter_value", chapter_total).withColumn(
        "rank", rank_within(["hs_chapter"], ["hs_heading"])
    )
    return ranked.where(F.col("rank") <= n).select(
        "hs_chapter",
        F.col("rank").cast("int").alias("rank"),
        F.col("hs_heading").alias("code"),
        "description",
        "value",
        round_half_away(pct_of(F.col("value"), F.col("_chapter_value"))).alias("pct_of_chapter"),
    )


def partner_trend(measures: DataFrame, partner_overrides: DataFrame, n: int = TOP_DESTINATIONS_N) -> DataFrame:
    """Value per month of each of the ``n`` largest partners (months without rows absent)."""
    totals = measures.groupBy("destination").agg(F.sum("value").alias("value"))
    top = top_n(totals, n, ["destination"]).select(F.col("destination").alias("_top_destination"))
    rows = measures.where(F.col("date").isNotNull()).join(
        top, F.col("destination").eqNullSafe(F.col("_top_destination")), "left_semi"
    )
    series = rows.groupBy("destination", "date").agg(F.sum("value").cast(RESULT_MONEY).alias("value"))
    named = with_partner_display(series, partner_overrides, out_col="destination_name")
    return named.select("destination", "destination_name", "date", "value").orderBy("destination", "date")


def partner_growth(t1: DataFrame, national_label: str = NATIONAL_PROVINCE) -> DataFrame:
    """Per named province, partner and year: value, previous year's value and the change in percent.

    The previous year is the pair's previous year with rows (null for its
    first year); the change is null when the previous value is zero or null.
    """
    yearly = (
        provincial_rows(t1, national_label)
        .where(F.col("year").isNotNull())
        .groupBy("province", "destination", F.col("year").cast("int").alias("year"))
        .agg(F.sum("value").cast(RESULT_MONEY).alias("value"))
    )
    window = Window.partitionBy("province", "destination").orderBy("year")
    with_previous = yearly.withColumn("previous_year", F.lag("year").over(window)).withColumn(
        "previous_value", F.lag("value").over(window)
    )
    change = F.try_divide(
        (F.col("value") - F.col("previous_value")).cast("double") * F.lit(100.0),
        F.abs(F.col("previous_value").cast("double")),
    )
    return with_previous.select(
        "province", "destination", "year", "value", "previous_year", "previous_value",
        round_half_away(change).alias("change_pct"),
    )


def unit_quantities(fact: DataFrame, units: DataFrame) -> DataFrame:
    """Quantity, value and record totals per commodity code and unit, with the unit's names.

    ``units`` is the unit dimension (one row per code), so the left join adds
    names without changing the number of groups; quantities are only summed
    within one unit, never across units.
    """
    groups = (
        fact.where(F.col("hs_code").isNotNull())
        .groupBy("hs_code", "uom")
        .agg(
            F.sum("quantity").alias("quantity"),
            F.sum("value").cast(RESULT_MONEY).alias("value"),
            F.count(F.lit(1)).alias("records"),
        )
    )
    names = units.select(F.col("id").alias("_unit_id"), F.col("en").alias("unit_en"), F.col("fr").alias("unit_fr"))
    return groups.join(names, F.col("uom") == F.col("_unit_id"), "left").select(
        "hs_code", "uom", "unit_en", "unit_fr", "quantity", "value", "records"
    )


def heading_tree_by_chapter(top_headings: DataFrame, category_ranges: DataFrame) -> DataFrame:
    """Chapter -> heading subtotals for every chapter at once.

    ``top_headings`` is the result of :func:`top_headings_by_chapter`. Rows:
    level 'heading' (one per listed heading) and level 'chapter' (the sum of
    its listed headings); each carries the chapter's category, and ``pct`` is
    the share of the chapter's listed value (unrounded; null when that is
    zero or null).
    """
    headings = top_headings.select("hs_chapter", F.col("code").alias("hs_heading"), "value")
    chapters = headings.groupBy("hs_chapter").agg(F.sum("value").cast(RESULT_MONEY).alias("value")).select(
        "hs_chapter", F.lit(None).cast("string").alias("hs_heading"), "value"
    )
    tree = headings.withColumn("level", F.lit("heading")).unionByName(chapters.withColumn("level", F.lit("chapter")))
    chapter_value = F.max(F.when(F.col("level") == "chapter", F.col("value"))).over(Window.partitionBy("hs_chapter"))
    share = F.try_divide(F.col("value").cast("double") * F.lit(100.0), chapter_value.cast("double"))
    return with_category(tree.withColumn("pct", share), category_ranges).select(
        "level", "category", "hs_chapter", "hs_heading", "value", "pct"
    )


def trade_balance(t1: DataFrame) -> DataFrame:
    """Exports, imports and their difference per month, province and partner.

    One aggregation with conditional sums over both flows; a side with no
    value is null and counts as zero in the balance.
    """
    is_export = F.col("trade_type") == F.lit("Export")
    is_import = F.col("trade_type") == F.lit("Import")
    sides = t1.groupBy("date", "province", "destination").agg(
        F.sum(F.when(is_export, F.col("value"))).cast(RESULT_MONEY).alias("export_value"),
        F.sum(F.when(is_import, F.col("value"))).cast(RESULT_MONEY).alias("import_value"),
    )
    balance = F.coalesce(F.col("export_value"), F.lit(0)) - F.coalesce(F.col("import_value"), F.lit(0))
    return sides.select(
        "date", "province", "destination", "export_value", "import_value", balance.cast(RESULT_MONEY).alias("balance")
    )


def us_state_breakdown(fact: DataFrame, us_prefix: str = "USA - ") -> DataFrame:
    """Value of United States rows per flow and destination state, with the state's share of the flow."""
    groups = (
        fact.where(F.col("destination").startswith(us_prefix))
        .groupBy("trade_type", "destination_state")
        .agg(F.sum("value").cast(RESULT_MONEY).alias("value"), F.count(F.lit(1)).alias("records"))
    )
    flow_total = F.sum("value").over(Window.partitionBy("trade_type"))
    return groups.select(
        "trade_type", "destination_state", "value", "records",
        round_half_away(pct_of(F.col("value"), flow_total)).alias("pct_of_flow"),
    )


def partner_seasonality(t1: DataFrame) -> DataFrame:
    """Each partner's average share of its yearly value by calendar month.

    Per partner and year, each month's share of the year's value; then the
    mean of those shares per partner and calendar month over the partner's
    years with a non-zero yearly value (unrounded shares, mean rounded to 2
    decimals). A month without trade counts as a share of zero in its year.
    Windows are partitioned by partner and year (at most twelve rows each).
    """
    monthly = (
        t1.where(F.col("date").isNotNull())
        .groupBy("destination", F.col("year").cast("int").alias("year"), F.month("date").alias("month"))
        .agg(F.sum("value").alias("value"))
    )
    year_value = F.sum("value").over(Window.partitionBy("destination", "year"))
    shares = monthly.withColumn("_share", pct_of(F.col("value"), year_value)).where(F.col("_share").isNotNull())
    years = F.size(F.collect_set("year").over(Window.partitionBy("destination"))).cast("bigint")
    return shares.withColumn("_years", years).groupBy("destination", "month", "_years").agg(
        F.sum("_share").alias("_total")
    ).select(
        "destination", "month", round_half_away(F.col("_total") / F.col("_years")).alias("avg_share_pct"),
        F.col("_years").alias("years"),
    )


def chapter_mix_shift(t1: DataFrame, period_a=("2023-01-01", "2023-12-31"), period_b=("2024-01-01", "2024-12-31"),
                      national_label: str = NATIONAL_PROVINCE) -> DataFrame:
    """Change of each chapter's share of a province's value between two periods.

    Both periods come from one aggregation with conditional sums; province
    totals per period are windows partitioned by province. Shares are in
    percent (rounded to 2 decimals); the change is in percentage points.
    """
    def within(period):
        return (F.col("date") >= F.lit(period[0]).cast("date")) & (F.col("date") <= F.lit(period[1]).cast("date"))

    rows = provincial_rows(t1, national_label).where(F.col("hs_chapter").isNotNull())
    sums = rows.groupBy("province", "hs_chapter").agg(
        F.sum(F.when(within(period_a), F.col("value"))).alias("value_a"),
        F.sum(F.when(within(period_b), F.col("value"))).alias("value_b"),
    ).where(F.col("value_a").isNotNull() | F.col("value_b").isNotNull())
    by_province = Window.partitionBy("province")
    share_a = pct_of(F.coalesce(F.col("value_a"), F.lit(0)), F.sum("value_a").over(by_province))
    share_b = pct_of(F.coalesce(F.col("value_b"), F.lit(0)), F.sum("value_b").over(by_province))
    return sums.select(
        "province", "hs_chapter",
        F.col("value_a").cast(RESULT_MONEY).alias("value_a"),
        F.col("value_b").cast(RESULT_MONEY).alias("value_b"),
        round_half_away(share_a).alias("share_a_pct"),
        round_half_away(share_b).alias("share_b_pct"),
        round_half_away(share_b - share_a).alias("change_pp"),
    )


# Landings made more than this many months after their trade month are late.
LATE_AFTER_MONTHS = 3


def late_landing_report(fact_with_lineage: DataFrame, landed_files: DataFrame,
                        late_after_months: int = LATE_AFTER_MONTHS) -> DataFrame:
    """Per trade month and flow: how much of the value arrived late, and the longest delay.

    A record's delay is the number of calendar months from its trade month
    to the month its landing was made. The landing times come from the
    landing log (one row per file), broadcast after a size check.
    """
    landings = broadcast_if_small(landed_files.select("landing_id", "landed_at"))
    rows = fact_with_lineage.where(F.col("date").isNotNull()).join(landings, "landing_id", "inner")
    delay = (F.year("landed_at") * 12 + F.month("landed_at")) - (F.year("date") * 12 + F.month("date"))
    late = delay > F.lit(late_after_months)
    grouped = rows.groupBy(F.trunc("date", "month").cast("date").alias("date"), "trade_type").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("value").cast(RESULT_MONEY).alias("value"),
        F.count_if(late).alias("late_records"),
        F.sum(F.when(late, F.col("value"))).cast(RESULT_MONEY).alias("late_value"),
        F.max(delay).cast("int").alias("max_delay_months"),
    )
    return grouped.withColumn(
        "late_share_pct", round_half_away(pct_of(F.coalesce(F.col("late_value"), F.lit(0)), F.col("value")))
    )


def partner_rank_changes(t1: DataFrame) -> DataFrame:
    """Each partner's rank by value per flow and year, and its change from the partner's previous year.

    Ranks are taken within (flow, year) (value descending, nulls last, then
    label); the previous rank is that of the partner's previous year with
    rows; ``rank_change`` is previous rank minus rank (positive: moved up).
    """
    yearly = (
        t1.where(F.col("year").isNotNull() & F.col("trade_type").isNotNull())
        .groupBy("trade_type", F.col("year").cast("int").alias("year"), "destination")
        .agg(F.sum("value").cast(RESULT_MONEY).alias("value"))
    )
    ranked = yearly.withColumn("rank", rank_within(["trade_type", "year"], ["destination"]).cast("int"))
    history = Window.partitionBy("trade_type", "destination").orderBy("year")
    with_previous = ranked.withColumn("previous_year", F.lag("year").over(history)).withColumn(
        "previous_rank", F.lag("rank").over(history)
    )
    return with_previous.select(
        "trade_type", "year", "destination", "value", "rank", "previous_year", "previous_rank",
        (F.col("previous_rank") - F.col("rank")).alias("rank_change"),
    )
