"""The landing log: which landed file is current, and which are rejected.

A path can land several times (a corrupt or early version, then a
replacement). Only the latest landing of a ``.json`` path is current; its
records are the file's records. A current landing is rejected when

* ``bad_name``: its file name, without ``.json`` and split on ``_``, has a
  second token that is not an integer (``08_40 (1).json``), or
* ``unparseable``: its body is present and is not a JSON array (empty text,
  cut-off JSON, an HTML error page).

A landing failing both is ``bad_name``. The second name token is the
province id; ``0`` marks the national file. Files under ``raw_imports/`` are
imports, all others exports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercator.constants import IMPORT_ROOT
from mercator.functions.parsing import parse_int_text

BAD_NAME = "bad_name"
UNPARSEABLE = "unparseable"


def file_name(path: Column) -> Column:
    """Last path component."""
    return F.regexp_extract(path, r"[^/]*$", 0)


def name_token(path: Column) -> Column:
    """Second ``_``-separated token of the file name without ``.json``, or null."""
    stem = F.regexp_replace(file_name(path), r"[.]json$", "")
    return F.get(F.split(stem, "_"), 1)


def flow_of(path: Column) -> Column:
    """``Import`` under the import root, ``Export`` otherwise."""
    return F.when(path.startswith(f"{IMPORT_ROOT}/"), F.lit("Import")).otherwise(F.lit("Export"))


def body_is_json(body: Column) -> Column:
    """True when ``body`` parses as any JSON document."""
    return F.try_parse_json(body).isNotNull()


def body_is_json_array(body: Column) -> Column:
    """True when ``body`` parses as a JSON array (``[]`` included)."""
    parsed = F.try_parse_json(body)
    return parsed.isNotNull() & F.schema_of_variant(parsed).startswith("ARRAY")


def landing_attributes(landed_files: DataFrame) -> DataFrame:
    """Per landing: path-derived province id, flow and rejection reason.

    Narrow: one output row per input row, no shuffle.
    """
    token = name_token(F.col("file_path"))
    prov_id = parse_int_text(token)
    bad_name = token.isNotNull() & prov_id.isNull()
    unparseable = F.col("body").isNotNull() & ~body_is_json_array(F.col("body"))
    return landed_files.select(
        "landing_id",
        "file_path",
        "landed_at",
        prov_id.alias("prov_id"),
        flow_of(F.col("file_path")).alias("trade_type"),
        F.when(bad_name, F.lit(BAD_NAME)).when(unparseable, F.lit(UNPARSEABLE)).alias("reason"),
        (F.col("body").isNull() | body_is_json(F.col("body"))).alias("holds_json"),
    )


def latest_per_path(landings: DataFrame) -> DataFrame:
    """Keep the latest landing of every path (ties: the larger landing id).

    One hash aggregation on ``file_path`` with a partial (map-side) stage; the
    winner is chosen with ``max_by`` on ``(landed_at, landing_id)``.
    """
    others = [c for c in landings.columns if c != "file_path"]
    return (
        landings.groupBy("file_path")
        .agg(F.max_by(F.struct(*others), F.struct("landed_at", "landing_id")).alias("_w"))
        .select("file_path", *[F.col(f"_w.{c}").alias(c) for c in others])
    )


def current_landings(landed_files: DataFrame) -> DataFrame:
    """Current landing of every ``.json`` path with its attributes and verdict.

    Columns: file_path, landing_id, landed_at, prov_id, trade_type, reason,
    holds_json. ``reason`` is null for accepted landings.
    """
    json_files = landed_files.where(F.col("file_path").endswith(".json"))
    return latest_per_path(landing_attributes(json_files))


def accepted_landings(current: DataFrame) -> DataFrame:
    """Current landings whose records enter the fact."""
    return current.where(F.col("reason").isNull()).select("landing_id", "prov_id", "trade_type")


def quarantine(current: DataFrame) -> DataFrame:
    """Rejected current landings, each once, with the reason."""
    return current.where(F.col("reason").isNotNull()).select("landing_id", "file_path", "reason")
