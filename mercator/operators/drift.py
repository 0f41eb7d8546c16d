"""When raw fields of the landed records appear, vanish or change their type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercator.functions.parsing import parse_double_text
from mercator.sources.raw_tree import RAW_FIELDS
from mercator.sources.sizing import broadcast_if_small


def kind_of(text: Column) -> Column:
    """What a raw value looks like; only its form counts."""
    day = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}"
    return (
        F.when(text.isNull(), "absent")
        .when(text == "", "empty")
        .when(text.rlike(r"\A-?[0-9]+\z"), "integer")
        .when(parse_double_text(text).isNotNull(), "number")
        .when(text.rlike(day + r"\z"), "date")
        .when(text.rlike(r"(?s)" + day + r"[T ].+\z"), "timestamp")
        .otherwise("text")
    )


def payload_drift(landed_files: DataFrame, trade_lines: DataFrame) -> DataFrame:
    """Per month of landing: which kinds of values each raw field held, and whether a kind is new or gone next month.

    Records are counted per landing first, so only those counts are shuffled
    and joined with the landing log.
    """
    names = [name for _, name in RAW_FIELDS]
    kinds = F.explode(F.array(*[F.struct(F.lit(c).alias("field"), kind_of(F.col(c)).alias("kind")) for c in names]))
    counts = trade_lines.select("landing_id", kinds.alias("v")).groupBy("landing_id", "v.field", "v.kind").agg(F.count("*").alias("n"))
    landed = F.to_utc_timestamp("landed_at", F.current_timezone())
    months = landed_files.select("landing_id", F.trunc(landed, "month").cast("date").alias("landed_month"))
    found = counts.join(broadcast_if_small(months), "landing_id").groupBy("landed_month", "field", "kind")
    found = found.agg(F.sum("n").alias("record_count"))

    # Every record has one value of each field, so the months of any field are those with records.
    of_field, of_kind = Window.partitionBy("field"), Window.partitionBy("field", "kind").orderBy("landed_month")
    numbered = found.withColumn("number", F.dense_rank().over(of_field.orderBy("landed_month")))
    last = F.max("number").over(of_field)
    before, after = F.lag("number").over(of_kind), F.lead("number").over(of_kind)
    return numbered.select(
        "landed_month",
        "field",
        "kind",
        "record_count",
        (F.col("record_count") / F.sum("record_count").over(Window.partitionBy("landed_month", "field"))).alias("share"),
        F.when(F.col("number") > 1, F.coalesce(before != F.col("number") - 1, F.lit(True))).alias("appeared"),
        F.when(F.col("number") < last, F.coalesce(after != F.col("number") + 1, F.lit(True))).alias("vanished"),
    )
