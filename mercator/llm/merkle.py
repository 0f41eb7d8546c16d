"""Merkle manifest of a data set: one digest that vouches for every document.

Documents are the leaves of one tree per group, in the order of their ids; the
groups' subroots are the leaves of a last tree. Every two neighbours are hashed
together until one digest remains. Only every eighth level is stored. A proof
regenerates the levels between two stored ones, aligned subtree by aligned
subtree, and keeps nothing but the siblings on the way up.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercator.llm.frames import column, read_table
from mercator.plans.workspace import shared_root
from mercator.sources.sizing import broadcast_if_small

#: Levels from one stored level to the next; a subtree between them has at most 2 to this power leaves.
STORED_EVERY = 8


def digest(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of the joined texts; a null one counts as empty."""
    return F.sha2(F.concat(*[F.coalesce(p, F.lit("")) for p in parts]), 256)


def leaf(*fields: Column) -> Column:
    """Digest of a document's fields, each written as its length in bytes and its text, or ``-`` for null."""
    texts = [f.cast("string") for f in fields]
    return digest(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts])


def fold(leaf_digest: Column, siblings: Column) -> Column:
    """The root that follows from a leaf and its siblings."""
    return F.aggregate(siblings, leaf_digest, lambda node, beside: digest(beside["left"], node, beside["right"]))


def _levels(nodes: Column, count: Column) -> Column:
    """``nodes`` and the ``count`` levels above them, lowest first."""

    def parents(level: Column) -> Column:
        pairs = F.sequence(F.lit(0), ((F.size(level) - 1) / 2).cast("int"))
        return F.transform(pairs, lambda i: digest(F.get(level, 2 * i), F.get(level, 2 * i + 1)))

    steps = F.array_repeat(F.lit(0), count)
    return F.aggregate(steps, F.array(nodes), lambda levels, _: F.concat(levels, F.array(parents(F.element_at(levels, -1)))))


def _siblings(levels: Column, place: Column) -> Column:
    """What stands beside the way from ``place`` in the lowest level up to the highest one."""

    def beside(level: Column, height: Column) -> Column:
        at = F.call_function("shiftright", place, height)
        return F.struct(
            F.when(at % 2 == 1, F.get(level, at - 1)).alias("left"), F.when(at % 2 == 0, F.get(level, at + 1)).alias("right")
        )

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), beside)


class Forest:
    """Trees over the rows of each ``tree`` in the order of ``key``, with every eighth level stored under ``folder``.

    ``nodes`` has ``tree`` (not null), ``key``, ``digest`` and any other columns, which
    stay with the leaves. Null keys come first; rows with equal keys are ordered by digest.
    """

    def __init__(self, nodes: DataFrame, folder: str):
        self.spark, self.folder = nodes.sparkSession, folder
        order = ["tree", "key", "digest"]
        ranged = nodes.repartitionByRange(*order).sortWithinPartitions(*order)
        ranged.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/leaves")
        rows = self.spark.read.parquet(f"{folder}/leaves").withColumn("part", F.shiftright("row", 33))
        # Rows are numbered within each range; a table with a row per range and tree says where it starts.
        ranges = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
        before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        total = F.sum("n").over(Window.partitionBy("tree"))
        height = F.when(total > 1, F.length(F.bin(total - 1))).otherwise(0)
        starts = ranges.select("tree", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"), height.alias("height"))
        starts.write.parquet(f"{folder}/starts")
        starts = self.spark.read.parquet(f"{folder}/starts")
        numbered = rows.join(broadcast_if_small(starts), ["tree", "part"])
        self.stored = [numbered.withColumn("place", F.col("row") + F.col("shift")).drop("row", "part", "shift")]
        highest = starts.agg(F.max("height")).first()[0] or 0
        while len(self.stored) == 1 or len(self.stored) * STORED_EVERY < highest + STORED_EVERY:
            path = f"{folder}/level-{len(self.stored) * STORED_EVERY}"
            top = F.element_at(F.element_at("levels", -1), 1)
            self._subtrees(len(self.stored) - 1).select("tree", "place", "height", top.alias("digest")).write.parquet(path)
            self.stored.append(self.spark.read.parquet(path))

    def _subtrees(self, stored: int) -> DataFrame:
        """Aligned subtrees on a stored level: their members in order, and their levels up to the next stored one."""
        nodes = self.stored[stored]
        own = [c for c in nodes.columns if c not in ("tree", "height")]
        member = F.struct("place", *[c for c in own if c != "place"])
        grouped = nodes.groupBy("tree", F.shiftright("place", STORED_EVERY).alias("subtree")).agg(
            F.array_sort(F.collect_list(member)).alias("members"), F.first("height").alias("height")
        )
        count = F.greatest(F.lit(0), F.least(F.lit(STORED_EVERY), F.col("height") - stored * STORED_EVERY))
        levels = _levels(F.transform("members", lambda m: m["digest"]), count)
        return grouped.select("tree", F.col("subtree").alias("place"), "height", "members", levels.alias("levels"))

    def roots(self) -> DataFrame:
        """(tree, digest)"""
        return self.stored[-1].select("tree", "digest")

    def proofs(self, above: DataFrame | None = None) -> DataFrame:
        """The leaves with ``siblings``: what stands beside the way up to the root, lowest first.

        ``above`` (tree, siblings) continues the way beyond the roots.
        """
        way = self.stored[-1].select("tree", "place")
        none = F.array().cast("array<struct<left: string, right: string>>")
        way = way.withColumn("siblings", none) if above is None else way.join(above, "tree")
        for stored in reversed(range(len(self.stored) - 1)):
            subtrees = self._subtrees(stored).join(way, ["tree", "place"])
            # The one-element array computes the levels once for all members.
            found = F.transform(
                F.array("levels"),
                lambda levels: F.transform(
                    "members", lambda m, i: F.struct(m.alias("m"), F.concat(_siblings(levels, i), "siblings").alias("siblings"))
                ),
            )
            way = subtrees.select("tree", F.explode(found[0]).alias("f")).select("tree", "f.m.*", "f.siblings")
        return way


@dataclass
class Manifest:
    """Root digest of a data set and the stored levels of its trees."""

    root: str | None
    documents: Forest
    groups: Forest

    def proofs(self) -> DataFrame:
        """The columns given to :func:`build_manifest` with ``subroot`` and ``siblings``, the way to the root."""
        above = self.groups.proofs().select(F.col("key").alias("tree"), "siblings", F.col("digest").alias("subroot"))
        proofs = self.documents.proofs(above.select("tree", "siblings"))
        return proofs.join(broadcast_if_small(above.select("tree", "subroot")), "tree").drop("tree", "place")


def build_manifest(leaves: DataFrame, group_col: str, folder: str) -> Manifest:
    """Store the trees over ``leaves`` (``key``, ``digest``, the group and any other columns) in a new folder.

    Null groups form a tree of their own, which comes first. Repeated keys and
    rows each have a leaf. Without leaves the root is null.
    """
    # A mark before the name tells null from an empty name and keeps the order.
    tree = F.coalesce(F.concat(F.lit("="), column(group_col).cast("string")), F.lit(""))
    documents = Forest(leaves.withColumn("tree", tree).drop(group_col), f"{folder}/documents")
    subroots = documents.roots().select(F.lit("all").alias("tree"), F.col("tree").alias("key"), "digest")
    groups = Forest(subroots, f"{folder}/groups")
    root = groups.roots().first()
    return Manifest(root and root.digest, documents, groups)


def verified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Prove every document against the manifest; in a seventh of them one count was changed after it was built."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "lang", "n_chars", "text")
    first, last = [F.col(c) for c in ("doc_id", "source", "lang")], F.col("text")
    own = leaf(*first, F.col("n_chars"), last)
    changed = (F.crc32(F.col("doc_id").cast("string")) % 7 == 0) & F.col("n_chars").isNotNull()
    found = F.when(changed, leaf(*first, F.col("n_chars") + 1, last))
    leaves = docs.select("lang", F.col("doc_id").alias("key"), own.alias("digest"), found.alias("found"))
    manifest = build_manifest(leaves, "lang", f"{shared_root(spark)}/manifests/{uuid.uuid4().hex}")
    root = F.lit(manifest.root).cast("string")
    beside = F.transform("siblings", lambda s: F.coalesce(s["left"], s["right"], F.lit("")))
    return manifest.proofs().select(
        F.col("key").alias("doc_id"),
        F.col("digest").alias("leaf"),
        "subroot",
        root.alias("root"),
        digest(F.array_join(beside, "")).alias("proof_sha256"),
        fold(F.coalesce("found", "digest"), F.col("siblings")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == root)
