"""The persistent table store: fact, summaries, lookup, quarantine and profile.

====================  =====================================================
``fact``              the trade fact, Parquet partitioned by ``year``, with
                      the lineage columns ``landing_id`` and ``line_no``
``chapter_summary``   T1, partitioned by ``year``
``heading_summary``   T2, partitioned by ``year``
``hs_lookup``         product lookup
``quarantine``        rejected landings with the reason
``ingest_audit``      accepted / rejected file counts and record count
``profile``           the dataset profile as a JSON document
``applied``           ids of the landings whose records the fact holds
``landing_years``     per landing, the years its fact rows fall in (small;
                      lets a refresh find the years a replaced file touched
                      without scanning the fact or the records)
====================  =====================================================

Every write goes to a new folder under ``data/``; nothing is overwritten. The
store object that wrote a table reads it at once, everyone else after
:meth:`TradeStore.commit`, which switches all tables together (see
:mod:`mercator.sources.commits`). A table partitioned by year may consist of
several folders, each counting for some of the years. Superseded folders stay
until an operator removes them; :meth:`TradeStore.unused_folders` lists them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from typing import List, Tuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from mercator import schemas as S
from mercator.sources import commits
from mercator.sources.partitions import in_small_pieces, open_side_by_side

FACT_WITH_LINEAGE = StructType(
    S.FACT.fields
    + [StructField("landing_id", S.LANDED_FILES["landing_id"].dataType, True),
       StructField("line_no", S.TRADE_LINES["line_no"].dataType, True)]
)

LANDING_YEARS = StructType(
    [
        StructField("landing_id", S.LANDED_FILES["landing_id"].dataType, True),
        StructField("year", S.FACT["year"].dataType, True),
        StructField("rows", S.INGEST_AUDIT["records"].dataType, True),
    ]
)

APPLIED = StructType([StructField("landing_id", S.LANDED_FILES["landing_id"].dataType, True)])


def in_years(years: List[int], with_null: bool):
    """Condition on the column ``year``."""
    test = F.col("year").isin(years) if years else F.lit(False)
    return test | F.col("year").isNull() if with_null else test


def distinct_years(rows: DataFrame) -> Tuple[List[int], bool]:
    """Distinct years of the given rows: (non-null years, whether null occurs)."""
    years = [r["year"] for r in rows.select("year").distinct().collect()]
    return sorted(y for y in years if y is not None), None in years


class TradeStore:
    """Named tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._number, self._state = commits.last_commit(spark, self.root)

    def path(self, table: str) -> str:
        """Newest folder of ``table``."""
        parts = self._state.get(table)
        return parts[-1]["folder"] if parts else f"{self.root}/{table}"

    def has(self, table: str) -> bool:
        return table in self._state

    @property
    def inputs(self) -> str:
        """What the tables were built from, as given to :meth:`commit`."""
        return self._state.get("inputs", "")

    # ------------------------------------------------------------ writers

    def commit(self, inputs: str = "") -> None:
        """Publish the tables as this object has written them, all at once."""
        state = {**self._state, "inputs": inputs}
        commits.commit(self.spark, self.root, self._number + 1, state, uuid.uuid4().hex)
        self._number, self._state = self._number + 1, state

    def unused_folders(self) -> List[str]:
        """Table folders that no longer count, each with its files; readers of an earlier commit may still use them."""
        used = {part["folder"].rsplit("/", 2)[1] for parts in self._state.values() if isinstance(parts, list) for part in parts}
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{self.root}/data")
        folder = F.regexp_extract("path", r"^(.*/data/([^/]+))/", 1)
        name = F.regexp_extract("path", r"^.*/data/([^/]+)/", 1)
        return sorted(r[0] for r in files.where(~name.isin(list(used))).select(folder).distinct().collect())

    def _new_folder(self, table: str) -> str:
        return f"{self.root}/data/{uuid.uuid4().hex}/{table}"

    def write_fact(self, fact_with_lineage: DataFrame) -> None:
        """Write the fact partitioned by year."""
        self._state["fact"] = []
        self._add_years("fact", fact_with_lineage)

    def write_records(self, table: str, parts: Iterable[DataFrame]) -> None:
        """Write single records partitioned by year, one part after the other."""
        self._state[table] = []
        self._add_records(table, parts)

    def write_summary(self, table: str, summary: DataFrame) -> None:
        """Write T1, T2 or another table with their keys, partitioned by year."""
        self._state[table] = []
        self._add_years(table, summary)

    def replace_years(self, table: str, rows: DataFrame, years: List[int], with_null: bool) -> None:
        """Put ``rows`` in the place of the given years; a year without rows is left empty."""
        kept = []
        for part in self._state[table]:
            part = {
                **part,
                "years": [y for y in part["years"] if y not in years],
                "with_null": part["with_null"] and not with_null,
            }
            if part["years"] or part["with_null"]:
                kept.append(part)
        self._state[table] = kept
        self._add_years(table, rows)

    def _add_years(self, table: str, rows: DataFrame) -> None:
        if table == "fact":
            self._add_records(table, [rows.select(*FACT_WITH_LINEAGE.fieldNames())])
            return
        # Each year goes to as many tasks as its size needs, so it has few files and none is too large.
        rows = rows.hint("rebalance", F.col("year"))
        rows = rows.sortWithinPartitions(*[c for c in ("year", "trade_type", "hs_chapter", "hs_code") if c in rows.columns])
        folder = self._new_folder(table)
        with in_small_pieces(self.spark):
            rows.write.option("compression", "snappy").partitionBy("year").parquet(folder)
        self._add_folder(table, folder)

    def _add_records(self, table: str, parts: Iterable[DataFrame]) -> None:
        # Whole records stay in the tasks and the order they come in; for the fact that is the order of the monthly
        # files, each of one flow, province and chapter. Moving and sorting them costs many times what is written.
        folder = self._new_folder(table)
        with open_side_by_side(self.spark):
            for rows in parts:
                rows.write.mode("append").option("compression", "snappy").partitionBy("year").parquet(folder)
        self._add_folder(table, folder)

    def _add_folder(self, table: str, folder: str) -> None:
        years, with_null = distinct_years(self.spark.read.schema("year int").parquet(folder))
        if years or with_null:
            self._state[table].append({"folder": folder, "years": years, "with_null": with_null})

    def write_table(self, table: str, df: DataFrame) -> None:
        folder = self._new_folder(table)
        df.write.option("compression", "snappy").parquet(folder)
        self._state[table] = [{"folder": folder}]

    def write_profile(self, profile: DataFrame) -> None:
        """Write the one-row profile as a JSON document, with the table paths."""
        files = F.struct(
            F.lit(self.path("fact")).alias("trade_records"),
            F.lit(self.path("hs_lookup")).alias("hs_lookup"),
            F.lit(self.path("chapter_summary")).alias("chapter_summary"),
            F.lit(self.path("heading_summary")).alias("heading_summary"),
            F.lit(self.path("quarantine")).alias("quarantine"),
        )
        doc = profile.withColumn("files", files).coalesce(1)
        folder = self._new_folder("profile")
        doc.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(folder)
        self._state["profile"] = [{"folder": folder}]

    # ------------------------------------------------------------ readers

    def read(self, table: str, schema: StructType) -> DataFrame:
        """Table ``table`` read with ``schema``; a table never written gives a typed empty table."""
        rows = self.spark.createDataFrame([], schema)
        parts = self._state.get(table, [])
        for i, part in enumerate(parts):
            own = self.spark.read.schema(schema).parquet(part["folder"]).select(*schema.fieldNames())
            if len(parts) > 1 or "years" in part:
                own = own.where(in_years(part["years"], part["with_null"]))
            rows = rows.unionByName(own) if i else own
        return rows

    def fact(self, with_lineage: bool = False) -> DataFrame:
        df = self.read("fact", FACT_WITH_LINEAGE)
        return df if with_lineage else df.select(*S.FACT_COLUMNS)

    def chapter_summary(self) -> DataFrame:
        return self.read("chapter_summary", S.CHAPTER_SUMMARY)

    def heading_summary(self) -> DataFrame:
        return self.read("heading_summary", S.HEADING_SUMMARY)

    def hs_lookup(self) -> DataFrame:
        return self.read("hs_lookup", S.HS_LOOKUP)

    def quarantine(self) -> DataFrame:
        return self.read("quarantine", S.QUARANTINE)

    def ingest_audit(self) -> DataFrame:
        return self.read("ingest_audit", S.INGEST_AUDIT)

    def register_views(self, prefix: str = "") -> list:
        """Expose the stored tables to ``spark.sql`` as temporary views; returns their names."""
        tables = {
            "trade_records": self.fact(),
            "chapter_summary": self.chapter_summary(),
            "heading_summary": self.heading_summary(),
            "hs_lookup": self.hs_lookup(),
            "quarantine": self.quarantine(),
        }
        names = []
        for name, df in tables.items():
            df.createOrReplaceTempView(prefix + name)
            names.append(prefix + name)
        return names

    def applied(self) -> DataFrame:
        return self.read("applied", APPLIED)

    def landing_years(self) -> DataFrame:
        return self.read("landing_years", LANDING_YEARS)

    def profile(self) -> DataFrame:
        """The stored profile; an absent profile gives no rows."""
        if not self.has("profile"):
            return self.spark.createDataFrame([], S.PROFILE_DOCUMENT)
        return self.spark.read.schema(S.PROFILE_DOCUMENT).json(self.path("profile"))
