"""How published data changed, and may still change, as late and replacement files land."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercator.operators.ingest import is_national_overlap, typed_records
from mercator.schemas import FACT_COLUMNS, RESULT_MONEY
from mercator.sources import landings as L
from mercator.sources.sizing import broadcast_if_small


def _utc_month(timestamp: Column) -> Column:
    return F.trunc(F.to_utc_timestamp(timestamp, F.current_timezone()), "month").cast("date")


def landing_periods(landed_files: DataFrame) -> DataFrame:
    """Accepted landings with the months in which they counted: from ``since`` up to before ``until``.

    A landing counts from its own month until the next landing of its path;
    the last one has no ``until``. Months are those at whose end the data is looked at.
    """
    landings = L.landing_attributes(landed_files.where(F.col("file_path").endswith(".json")))
    month = _utc_month(F.col("landed_at"))
    replaced = F.lead(month).over(Window.partitionBy("file_path").orderBy("landed_at", "landing_id"))
    periods = landings.withColumns({"since": month, "until": replaced})
    return periods.where(F.col("reason").isNull() & (F.col("until").isNull() | (F.col("since") < F.col("until"))))


def period_sums(landed_files: DataFrame, trade_lines: DataFrame) -> DataFrame:
    """Value and records per trade month and flow, by the months in which they counted.

    The records are scanned once and summed up per landing.
    """
    periods = landing_periods(landed_files)
    records = typed_records(trade_lines, periods).where(~is_national_overlap() & F.col("date").isNotNull())
    sums = records.groupBy("landing_id", F.trunc("date", "month").cast("date").alias("date"), "trade_type").agg(
        F.sum("value").alias("value"), F.count(F.lit(1)).alias("record_count")
    )
    counted = sums.join(periods.select("landing_id", "since", "until"), "landing_id")
    return counted.groupBy("since", "until", "date", "trade_type").agg(
        F.sum("value").alias("value"), F.sum("record_count").alias("record_count")
    )


def release_revisions(landed_files: DataFrame, trade_lines: DataFrame) -> DataFrame:
    """Totals per trade month and flow as known at the end of each month with landings, and their change."""
    counted = period_sums(landed_files, trade_lines)
    # One entry per month with landings, so the list stays short.
    months = landed_files.agg(F.sort_array(F.collect_set(_utc_month(F.col("landed_at"))))).scalar()
    states = counted.select("*", F.posexplode(months).alias("_place", "_month")).where(
        "_month >= since and (until is null or _month < until)"
    )
    totals = states.groupBy("_place", "_month", "date", "trade_type").agg(
        F.sum("value").cast(RESULT_MONEY).alias("value"), F.sum("record_count").alias("record_count")
    )
    history = Window.partitionBy("date", "trade_type").orderBy("_place")
    before = F.when(F.lag("_place").over(history) == F.col("_place") - 1, F.lag("value").over(history))
    return totals.select(
        F.last_day("_month").alias("as_of"), "date", "trade_type", "value", "record_count",
        (F.col("value") - before).cast(RESULT_MONEY).alias("revision"),
    )


def release_nowcast(landed_files: DataFrame, trade_lines: DataFrame) -> DataFrame:
    """The published total of each trade month and flow, and what it should come to once late files are in.

    A total's age is the number of months since its trade month. From one age
    to the next, totals grow by the ratio that the months known at both ages
    had together; a month's expected total has all the growth still to come.
    """
    latest = landed_files.agg(_utc_month(F.max("landed_at"))).scalar()

    def age(month: Column) -> Column:
        return F.months_between(month, "date").cast("int")

    ages = F.sequence(F.greatest(age(F.col("since")), F.lit(0)), F.coalesce(age(F.col("until")) - 1, age(latest)))
    shown = F.coalesce(F.add_months("until", -1), latest) >= F.greatest("since", "date")
    counted = period_sums(landed_files, trade_lines).where(F.col("value").isNotNull() & shown)
    totals = counted.select("date", "trade_type", "value", F.explode(ages).alias("age"))
    totals = totals.groupBy("date", "trade_type", "age").agg(F.sum("value").cast(RESULT_MONEY).alias("value"))

    later = Window.partitionBy("date", "trade_type").orderBy("age")
    grown = F.when(F.lead("age").over(later) == F.col("age") + 1, F.lead("value").over(later))
    pairs = totals.withColumn("_grown", grown)
    before, after = F.sum(F.when(F.col("_grown").isNotNull(), F.col("value"))), F.sum("_grown")
    growth = pairs.groupBy("trade_type", "age").agg(
        F.when((before > 0) & (after > 0), after.cast("double") / before.cast("double")).otherwise(1.0).alias("growth")
    )
    still_to_come = F.product("growth").over(Window.partitionBy("trade_type").orderBy(F.col("age").desc()))
    growth = growth.select("trade_type", "age", still_to_come.alias("_growth"))

    published = totals.where(F.col("age") == age(latest)).join(growth, ["trade_type", "age"])
    expected = F.col("value").cast("double") * F.col("_growth")
    return published.select(
        "date", "trade_type", F.col("value").alias("published_value"), expected.alias("expected_value"),
        F.try_divide(F.col("value").cast("double"), expected).alias("completeness"),
    )


def replacement_changes(landed_files: DataFrame, trade_lines: DataFrame) -> DataFrame:
    """Fact rows that each landing added to or removed from the file it replaced.

    ``change`` is the number of copies of the row after the replacement less
    those before. A rejected landing has no rows, so it removes all of the
    file's rows, and the next good one adds them again. Only records of
    files that landed more than once are read into the comparison.
    """
    landings = L.landing_attributes(landed_files.where(F.col("file_path").endswith(".json")))
    history = Window.partitionBy("file_path").orderBy("landed_at", "landing_id")
    landings = landings.withColumns(
        {"_before": F.lag("landing_id").over(history), "_after": F.lead("landing_id").over(history)}
    )
    replacing = landings.where(F.col("reason").isNull() & F.coalesce("_before", "_after").isNotNull())
    rows = typed_records(trade_lines, replacing).where(~is_national_overlap())
    copies = rows.groupBy("landing_id", *FACT_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    sides = F.array(
        F.struct(F.col("landing_id").alias("new"), F.col("_before").alias("old"), F.lit(1).alias("sign")),
        F.struct(F.col("_after").alias("new"), F.col("landing_id").alias("old"), F.lit(-1).alias("sign")),
    )
    compared = replacing.select("landing_id", F.explode(sides).alias("_s")).where("_s.new is not null and _s.old is not null")
    return (
        copies.join(broadcast_if_small(compared), "landing_id")
        .groupBy(F.col("_s.new").alias("landing_id"), F.col("_s.old").alias("replaced_landing_id"), *FACT_COLUMNS)
        .agg(F.sum(F.col("_copies") * F.col("_s.sign")).alias("change"))
        .where("change <> 0")
    )
