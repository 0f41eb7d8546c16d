"""MinHash fingerprints of documents.

A text's word shingles are hashed, and each of many universal hash functions
keeps its smallest value over them. The share of equal values in two
fingerprints estimates the Jaccard similarity of the texts' shingles.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercator.llm.frames import column, cut_lineage, text_function
from mercator.llm.hashing import run_hashes, word_hashes

SHINGLE_WORDS = 5
PERMUTATIONS = 128
SIMILARITY = 0.8
#: Rows of a band: two texts are compared if all values of one band are equal.
BAND_ROWS = 4

_RANDOM = np.random.default_rng(20240229)
_FACTORS = _RANDOM.integers(1, 1 << 63, (PERMUTATIONS, 1), np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _RANDOM.integers(0, 1 << 63, (PERMUTATIONS, 1), np.uint64)
_AT_ONCE = 1024


def shingles(text: str | None) -> np.ndarray:
    """Hashes of the text's word shingles; a shorter text is one shingle, one without words has none."""
    words = text.encode().split() if text else []
    return run_hashes(word_hashes(words), min(len(words), SHINGLE_WORDS)) if words else np.zeros(0, np.uint64)


def signature(text: str | None) -> bytes:
    """The low 16 bits of each permutation's smallest value; all bits set for a text without words."""
    values = shingles(text) >> np.uint64(32)
    least = np.full(PERMUTATIONS, np.iinfo(np.uint64).max)
    for start in range(0, len(values), _AT_ONCE):
        permuted = values[start : start + _AT_ONCE] * _FACTORS
        permuted += _OFFSETS
        np.minimum(least, permuted.min(axis=1), out=least)
    return (least >> np.uint64(32)).astype("<u2").tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """Estimated Jaccard similarity of two texts by their signatures."""
    return float(np.mean(np.frombuffer(a, "<u2") == np.frombuffer(b, "<u2")))


def fingerprint(text: Column) -> Column:
    """:func:`signature` as a column function (binary)."""

    def signatures(texts: pd.Series) -> pd.Series:
        return pd.Series([signature(t) for t in texts], dtype=object)

    return text_function(signatures, "binary")(text)


def similar_documents(
    docs: DataFrame, similarity: float = SIMILARITY, id_col: str = "doc_id", text_col: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """Pairs of similar texts, and which document has which text.

    Returns ``(pairs, members)``. ``members`` has ``doc_id`` and ``text_id``, the
    smallest id with the same text, so copies are never paired. ``pairs`` has
    ``a`` < ``b`` (text ids) and ``jaccard``, the exact share of common
    shingles, of at least ``similarity``. Texts meet if a band of their
    signatures is equal. Null texts count as empty; rows without an id are
    left out; texts without words are similar to no other text.
    """
    rows = docs.select(column(id_col).cast("long").alias("doc_id"), F.coalesce(column(text_col), F.lit("")).alias("text"))
    rows = rows.where("doc_id is not null").withColumn("digest", F.sha2("text", 256))
    texts = rows.groupBy("digest").agg(F.min("doc_id").alias("text_id"))
    members = rows.select("doc_id", "digest").join(texts, "digest").select("doc_id", "text_id")

    def hashed(batch: pd.Series) -> pd.Series:
        return pd.Series([np.unique(shingles(t).view(np.int64)) for t in batch])

    chosen = rows.join(texts.select(F.col("text_id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    chosen = cut_lineage(
        chosen.select(
            F.col("doc_id").alias("id"),
            fingerprint(F.col("text")).alias("signature"),
            text_function(hashed, "array<long>")("text").alias("shingles"),
        ).where(F.size("shingles") > 0)
    )
    width = 2 * BAND_ROWS
    bands = F.array(*[F.substring("signature", 1 + i * width, width) for i in range(PERMUTATIONS // BAND_ROWS)])
    banded = chosen.select("id", F.posexplode(bands).alias("band", "value"))
    other = banded.select(F.col("id").alias("b"), "band", "value")
    met = banded.withColumnRenamed("id", "a").join(other, ["band", "value"]).where("a < b").select("a", "b").distinct()
    left = chosen.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
    right = chosen.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    jaccard = common / (F.size("of_a") + F.size("of_b") - common)
    pairs = met.join(left, "a").join(right, "b").select("a", "b", jaccard.alias("jaccard"))
    return pairs.where(F.col("jaccard") >= similarity), members
