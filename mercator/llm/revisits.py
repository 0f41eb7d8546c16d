"""Web captures that only say "not modified", resolved to the page they stand for.

A revisit record holds headers but no body. It is joined to the latest earlier
full response of the same canonical URL. If their validators agree, the revisit
takes that response's body and headers, updated by the headers that a
304 response may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercator.llm.frames import cut_lineage

#: Headers of a 304 response that replace those of the stored response.
UPDATED_HEADERS = ["cache-control", "content-location", "date", "etag", "expires", "vary"]


def canonical_url(url: Column) -> Column:
    """URL with scheme and host in lower case, without default port, fragment or user info, and with its query sorted.

    http and https count as the same page.
    """
    url = F.regexp_replace(F.trim(url), "#.*$", "")
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?@]*@)?([^/?]*)", 1))
    host = F.regexp_replace(host, ":(80|443)$", "")
    path = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?]*([^?]*)", 1)
    query = F.regexp_extract(url, r"\?(.*)$", 1)
    query = F.array_join(F.array_sort(F.filter(F.split(query, "&"), lambda p: p != "")), "&")
    full = F.concat(host, F.when(path == "", "/").otherwise(path), F.when(query == "", "").otherwise(F.concat(F.lit("?"), query)))
    return F.when(host == "", url).otherwise(full)


def _lower_names(headers: Column) -> Column:
    """Headers with names in lower case; of names that differ only in case the last one counts."""
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e.key).alias("key"), e.value.alias("value")))
    names = F.array_distinct(F.transform(entries, lambda e: e.key))
    values = F.transform(names, lambda n: F.element_at(F.filter(entries, lambda e: e.key == n), -1).value)
    return F.coalesce(F.map_from_arrays(names, values), F.create_map().cast("map<string,string>"))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """(record_id, url, captured_at, record_type, outcome, source_id, headers, body) for every capture.

    ``captures`` has ``record_id`` (unique), ``url``, ``captured_at``,
    ``record_type`` (``response`` or ``revisit``), ``headers`` (map of strings)
    and ``body``; other columns are ignored. ``outcome`` is ``full`` for a response,
    ``resolved`` for a revisit that found its page, ``changed`` if the latest
    earlier response has another ETag (or, without one on both sides, another
    Last-Modified), ``unverified`` if no validator is on both sides, and
    ``orphan`` if there is no earlier response. Only ``resolved`` rows take
    over a body. ETags are compared weakly: ``W/"a"`` and ``"a"`` are the same.
    Captures of the same time are ordered by ``record_id``, and one without a
    time comes before all others of its page; null URLs match nothing.
    """
    records = captures.select(
        "record_id", "url", "captured_at", "record_type", _lower_names(F.col("headers")).alias("headers"), "body"
    )
    is_response = F.col("record_type") == "response"
    known = F.struct(
        F.col("record_id").alias("id"),
        F.regexp_replace(F.trim(F.col("headers")["etag"]), "^W/", "").alias("etag"),
        F.col("headers")["last-modified"].alias("modified"),
    )
    keys = records.select(
        "record_id",
        canonical_url(F.col("url")).alias("page"),
        "captured_at",
        F.date_trunc("hour", "captured_at").alias("hour"),
        F.when(is_response, known).alias("response"),
        F.when(F.col("record_type") == "revisit", known).alias("revisit"),
    )
    # Captures of a page are searched hour by hour, so that a page with very many is split among tasks;
    # the last response of each hour is then carried forward over the hours.
    keys = cut_lineage(keys.where("page is not null"))
    so_far = Window.partitionBy("page", "hour").orderBy("captured_at", "record_id").rowsBetween(Window.unboundedPreceding, -1)
    within = keys.withColumn("near", F.last("response", ignorenulls=True).over(so_far)).where("revisit is not null")
    hours = keys.groupBy("page", "hour").agg(
        F.max_by("response", F.when(F.col("response").isNotNull(), F.struct("captured_at", "record_id"))).alias("response")
    )
    before = Window.partitionBy("page").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("page", "hour", F.last("response", ignorenulls=True).over(before).alias("far"))
    matched = within.join(carried, ["page", "hour"]).withColumn("found", F.coalesce("near", "far"))
    same = F.coalesce(F.col("revisit.etag") == F.col("found.etag"), F.col("revisit.modified") == F.col("found.modified"))
    outcome = (
        F.when(F.col("found").isNull(), "orphan").when(same, "resolved").when(~same, "changed").otherwise("unverified")
    )
    matched = matched.select("record_id", outcome.alias("outcome"), F.col("found.id").alias("source_id"))

    full = records.where(is_response)
    revisits = records.where(~is_response | F.col("record_type").isNull()).join(matched, "record_id", "left")
    source = full.select(
        F.col("record_id").alias("source"), F.col("headers").alias("stored"), F.col("body").alias("stored_body")
    )
    resolved = revisits.join(source, (F.col("source_id") == F.col("source")) & (F.col("outcome") == "resolved"), "left")
    updates = F.map_filter("headers", lambda name, _: name.isin(UPDATED_HEADERS))
    merged = F.map_concat(F.map_filter("stored", lambda name, _: ~F.coalesce(F.map_contains_key(updates, name), F.lit(False))), updates)
    found = F.col("outcome") == "resolved"
    columns = ["record_id", "url", "captured_at", "record_type"]
    return full.select(
        *columns, F.lit("full").alias("outcome"), F.col("record_id").alias("source_id"), "headers", "body"
    ).union(
        resolved.select(
            *columns,
            F.coalesce("outcome", F.lit("orphan")),
            "source_id",
            F.when(found, merged).otherwise(F.col("headers")),
            F.when(found, F.col("stored_body")).otherwise(F.col("body")),
        )
    )
