"""Near-duplicate documents by SimHash, searched with BK-trees.

A document's 64-bit fingerprint takes the majority of each bit over the hashes
of its word shingles. Two fingerprints at most ``max_bits`` apart agree in at
least two of ``max_bits + 2`` bit blocks, so each pair of blocks is a key under
which they meet. The fingerprints of a key form a BK-tree, whose children are
keyed by their distance to the parent; a search follows only the edges within
the radius. A key with many fingerprints is split into several trees, each
searched by all fingerprints of the key.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercator.llm.components import connected_components
from mercator.llm.frames import column, cut_lineage, read_table, text_function, with_outputs

SHINGLE_WORDS = 3
MAX_BITS = 2
#: Fingerprints in one tree; keys with more are split.
TREE_SIZE = 4096

_LOWER = bytes(c + 32 if 0x41 <= c <= 0x5A else c for c in range(256))


def fingerprint_of(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint as a signed 64-bit integer; 0 for a text without words."""
    words = text.encode().translate(_LOWER).split() if text else []
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*[words[i:] for i in range(shingle_words)]))
    n = max(1, len(words) - shingle_words + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, 42) for s in shingles), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, 1 << 16):
        bits = np.unpackbits(hashes[start : start + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(ones * 2 > n).view(">i8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """:func:`fingerprint_of` as a column function."""

    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, shingle_words) for t in texts], dtype=np.int64)

    return text_function(fingerprints, "long")(text)


class BkTree:
    """Fingerprints in a tree whose edges carry the distance between child and parent."""

    def __init__(self) -> None:
        self.root: tuple[int, int, dict] | None = None

    def add(self, value: int, node: int) -> None:
        if self.root is None:
            self.root = (value, node, {})
            return
        at = self.root
        while True:
            distance = (at[0] ^ value).bit_count()
            child = at[2].get(distance)
            if child is None:
                at[2][distance] = (value, node, {})
                return
            at = child

    def within(self, value: int, radius: int) -> Iterator[int]:
        """Nodes whose fingerprint is at most ``radius`` bits from ``value``."""
        open_nodes = [self.root] if self.root else []
        while open_nodes:
            at, node, children = open_nodes.pop()
            distance = (at ^ value).bit_count()
            if distance <= radius:
                yield node
            for edge, child in children.items():
                if distance - radius <= edge <= distance + radius:
                    open_nodes.append(child)


def _links(values: list[int], nodes: list[int], in_tree: list[bool], searching: list[bool], radius: int) -> Iterator[tuple[int, int]]:
    """Links that connect the same nodes as all close pairs do, at most one for each node."""
    tree = BkTree()
    for value, node, member in zip(values, nodes, in_tree):
        if member:
            tree.add(value, node)
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while (up := root.get(x, x)) != x:
            root[x] = x = root.get(up, up)
        return x

    for value, node, active in zip(values, nodes, searching):
        if active:
            for other in tree.within(value, radius):
                if (x := find(node)) != (y := find(other)):
                    root[max(x, y)] = min(x, y)
                    yield max(x, y), min(x, y)


def similar_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between the nodes of distinct fingerprints that connect every pair within ``max_bits``.

    ``fingerprints`` has ``fingerprint`` and ``node`` (long), each fingerprint once.
    """
    blocks = max_bits + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    keys = []
    for pair, (x, y) in enumerate(combinations(masks, 2)):
        mask = (x | y) - (1 << 64) if (x | y) >> 63 else x | y  # as a signed long
        bits = F.col("fingerprint").bitwiseAND(F.lit(mask).cast("long"))
        keys.append(F.struct(F.lit(pair).alias("pair"), bits.alias("bits")))
    keyed = fingerprints.select("fingerprint", "node", F.explode(F.array(*keys)).alias("key"))
    # Keys of a single fingerprint have nothing to compare; large ones are split into several trees.
    sizes = keyed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    shards = F.ceil(F.col("size") / TREE_SIZE).cast("int")
    keyed = keyed.join(sizes, "key").withColumn("shards", shards)
    own = F.pmod(F.xxhash64("fingerprint"), F.col("shards")).cast("int")
    placed = keyed.withColumn("own", own).withColumn("tree", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
    placed = placed.select(
        F.col("key.pair").alias("pair"),
        F.col("key.bits").alias("bits"),
        "tree",
        "fingerprint",
        "node",
        (F.col("own") == F.col("tree")).alias("in_tree"),
        (F.col("own") >= F.col("tree")).alias("searching"),
    ).where("in_tree or searching")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            key = rest[["pair", "bits", "tree"]].to_numpy()
            starts = np.flatnonzero(np.append(True, (key[1:] != key[:-1]).any(axis=1)))
            yield links(rest.iloc[: starts[-1]], starts[:-1])
            rest = rest.iloc[starts[-1] :].reset_index(drop=True)
        if rest is not None:
            yield links(rest, np.zeros(min(1, len(rest)), int))

    def links(rows: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
        rows = rows.assign(fingerprint=rows["fingerprint"].astype(np.uint64))  # bits are counted on unsigned numbers
        columns = [rows[c].tolist() for c in ("fingerprint", "node", "in_tree", "searching")]
        found = []
        for lo, hi in zip(starts, [*starts[1:], len(rows)]):
            found += _links(*[c[lo:hi] for c in columns], max_bits)
        return pd.DataFrame(found, columns=["a", "b"])

    grouped = placed.repartition("pair", "bits", "tree").sortWithinPartitions("pair", "bits", "tree")
    return grouped.mapInPandas(search, "a long, b long")


def group_documents(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id reachable over fingerprints at most
    ``max_bits`` apart. Null, empty and blank texts have fingerprint 0. Rows
    without an id link nothing and have no component. An empty table gives an
    empty result.
    """
    prints = docs.select(column(id_col).alias("id"), fingerprint(column(text_col), shingle_words).alias("fingerprint"))
    prints = cut_lineage(prints)
    classes = cut_lineage(prints.dropna().groupBy("fingerprint").agg(F.min("id").alias("node")))
    components = connected_components(similar_links(classes, max_bits))
    roots = classes.join(components, "node", "left").select(
        F.col("fingerprint").alias("print"), F.coalesce("component", "node").alias("component")
    )
    # Written first, so that the many documents of one fingerprint can be split among tasks in the join.
    roots = cut_lineage(roots)
    joined = prints.join(roots, F.col("fingerprint") == F.col("print"), "left")
    return joined.select(
        F.col("id").alias(id_col), "fingerprint", F.when(F.col("id").isNotNull(), F.col("component")).alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest ``doc_id``.

    Rows that repeat a kept ``doc_id`` count as that document and stay, as do
    rows without one.
    """
    groups = group_documents(docs, shingle_words, max_bits)
    dropped = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*[column(c) for c in docs.columns])


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and group of every document."""
    groups = group_documents(read_table(spark, folder, "documents"))
    return with_outputs(groups, {"fingerprint": F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))}).select(
        "doc_id", "fingerprint", "component_id"
    )
