"""Removal of passages that repeat across documents.

Every window of consecutive words is counted twice over. The first pass builds
a count-min sketch of how many documents hold a window: each task sketches its
own documents and the sketches are added up. A sketch never counts too low, so
windows it finds in one document only are settled. The second pass groups the
rest exactly, by 128-bit hashes, and finds the first document of each. Words
inside a window that an earlier document (one with a smaller id) holds too are
removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercator.llm.frames import column, read_table, small_batches, text_function, with_fields
from mercator.llm.hashing import run_hashes, word_hashes

WINDOW = 13
#: Rows of the sketch, and cells per row as a power of two. A cell counts to two and takes one bit
#: once it is shared out, so the sketch never takes more than 2 x 64 MB, however large the corpus is.
SKETCH_ROWS = 2
CELL_BITS = 29
#: The sketch is merged in parts of so many cells, as a power of two.
PART_BITS = 23
#: Words handled at once, unless a single text is longer.
BLOCK_WORDS = 4_000_000

_SECOND_BASE = 0xD6E8FEB86659FD93
_MIXERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_WORD_AND_SPACE = re.compile(rb"([^\x20\x09-\x0D]+)([\x20\x09-\x0D]*)")


def _cells(windows: np.ndarray, row: int) -> np.ndarray:
    mixed = (windows ^ (windows >> np.uint64(31))) * np.uint64(_MIXERS[row])
    return (mixed >> np.uint64(64 - CELL_BITS)).astype(np.uint32)


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[list[tuple[int, np.ndarray]]]:
    """Ids and word hashes of the documents, in blocks of bounded size."""
    block, size = [], 0
    for batch in batches:
        for doc, text in zip(batch["id"], batch["text"]):
            hashes = word_hashes(text.encode().split())
            block.append((doc, hashes))
            size += len(hashes)
            if size >= BLOCK_WORDS:
                yield block
                block, size = [], 0
    if block:
        yield block


def _pack(cells: np.ndarray) -> bytes:
    """Sorted cells as compressed differences, high bytes apart from low ones."""
    steps = np.diff(cells, prepend=np.uint32(0)).astype("<u4")
    return zstandard.compress(steps.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    steps = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()
    return np.cumsum(steps, dtype=np.int64)


def _sketch_blocks(window: int):
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in _blocks(batches):
            # A window counts once for each document that holds it.
            windows = np.concatenate([np.unique(run_hashes(hashes, window)) for _, hashes in block])
            parts, packed = [], []
            for row in range(SKETCH_ROWS):
                cells = np.sort(_cells(windows, row))
                third = np.zeros(len(cells), bool)
                third[2:] = cells[2:] == cells[:-2]
                cells = cells[~third]
                bounds = np.searchsorted(cells, np.arange(1 << (CELL_BITS - PART_BITS), dtype=np.int64) << PART_BITS)
                for part, own in enumerate(np.split(cells, bounds[1:])):
                    if len(own):
                        parts.append((row << (CELL_BITS - PART_BITS)) + part)
                        packed.append(_pack(own & np.uint32((1 << PART_BITS) - 1)))
            yield pd.DataFrame({"part": parts, "cells": packed})

    return sketch


def _merge_sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add up the sketches of each part (rows come sorted by part); keep which cells reach two."""
    part, counts = None, None

    def done() -> pd.DataFrame:
        return pd.DataFrame({"part": [part], "repeated": [zstandard.compress(np.packbits(counts > 1).tobytes(), 1)]})

    for batch in batches:
        for own, packed in zip(batch["part"], batch["cells"]):
            if own != part:
                if part is not None:
                    yield done()
                part, counts = own, np.zeros(1 << PART_BITS, np.uint8)
            cells = _unpack(packed)
            again = cells[1:][cells[1:] == cells[:-1]]
            counts[cells] = np.minimum(counts[cells] + 1, 2)
            counts[again] = 2
    if part is not None:
        yield done()


class RepeatedWindows:
    """The merged sketch: whether a window may occur in two documents."""

    def __init__(self, parts: dict[int, bytes]):
        self.parts = parts
        self._bits = None

    def __getstate__(self) -> dict[int, bytes]:
        return self.parts

    def __setstate__(self, parts: dict[int, bytes]) -> None:
        self.__init__(parts)

    def __call__(self, windows: np.ndarray) -> np.ndarray:
        if self._bits is None:
            self._bits = np.zeros((SKETCH_ROWS << CELL_BITS) // 8, np.uint8)
            size = (1 << PART_BITS) // 8
            for part, packed in self.parts.items():
                self._bits[part * size : (part + 1) * size] = np.frombuffer(zstandard.decompress(packed), np.uint8)
        found = np.ones(len(windows), bool)
        for row in range(SKETCH_ROWS):
            cells = _cells(windows, row).astype(np.int64) + (row << CELL_BITS)
            found &= (self._bits[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8) & 1).astype(bool)
        return found


def _candidates(shared, window: int):
    """Rows (a, b, id, starts) for the windows that the sketch finds repeated.

    Within a block the first document of a window is known, so its later
    documents are settled at once and sent as one row each, with a null ``b``.
    Only the first document's windows go on to be compared with other blocks,
    which bounds the rows of a window by the number of blocks.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in _blocks(batches):
            columns = []
            for doc, hashes in block:
                a = run_hashes(hashes, window)
                at = np.flatnonzero(shared.value(a)) if len(a) else np.zeros(0, np.int64)
                if len(at):
                    b = run_hashes(hashes, window, _SECOND_BASE)
                    columns.append((a[at].view(np.int64), b[at].view(np.int64), np.full(len(at), doc), at.astype("<i4")))
            if not columns:
                continue
            a, b, doc, at = map(np.concatenate, zip(*columns))
            order = np.lexsort((at, doc, b, a))
            a, b, doc, at = a[order], b[order], doc[order], at[order]
            new = np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]))
            first = doc[np.flatnonzero(new)][np.cumsum(new) - 1]
            later = doc != first
            # One row for each window of the first document, with all the places where it starts there.
            own = ~later
            starts = np.flatnonzero(new[own])
            places = at[own].tobytes()
            ends = np.append(starts[1:], own.sum())[: len(starts)]
            yield pd.DataFrame(
                {
                    "a": a[own][starts],
                    "b": pd.array(b[own][starts], "Int64"),
                    "id": doc[own][starts],
                    "starts": [places[4 * i : 4 * j] for i, j in zip(starts.tolist(), ends.tolist())],
                }
            )
            order = np.argsort(doc[later], kind="stable")
            docs, at = doc[later][order], at[later][order]
            found, bounds = np.unique(docs, return_index=True)
            if len(found):
                places = [np.sort(x).tobytes() for x in np.split(at, bounds[1:])]
                none = pd.array([None] * len(found), "Int64")
                yield pd.DataFrame({"a": found, "b": none, "id": found, "starts": places})

    return search


def _remove(window: int):
    def remove(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, places in batches:
            rows = []
            for text, starts in zip(texts, places):
                if text is None or starts is None or not len(starts):
                    rows.append((text, len(text.encode().split()) if text else 0, 0))
                    continue
                data = text.encode()
                words = _WORD_AND_SPACE.findall(data)
                edge = np.zeros(len(words) + window + 1, np.int64)
                at = np.unique(np.frombuffer(b"".join(starts), "<i4"))
                at = at[at < len(words)]
                edge[at] += 1
                edge[at + window] -= 1
                gone = np.cumsum(edge)[: len(words)] > 0
                lead = data[: len(data) - sum(len(w) + len(s) for w, s in words)]
                kept = lead + b"".join(w + s for (w, s), out in zip(words, gone.tolist()) if not out)
                rows.append((kept.decode(), len(words), int(gone.sum())))
            yield pd.DataFrame(rows, columns=["clean_text", "n_words", "n_removed"])

    return remove


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with ``clean_text``, ``n_words`` and ``n_removed``.

    A word goes if some window of ``window`` consecutive words that covers it
    also occurs in a document with a smaller id; windows are judged on the texts
    as given. White space between the kept words stays as it was. A null text
    stays null and has no words. Rows without an id are left whole and remove
    nothing. Rows that share an id count as one document: they remove nothing
    from each other, and what goes from one goes from all at the same places.
    Existing columns of the three names are replaced; an empty table stays empty.
    """
    spark = docs.sparkSession
    small_batches(spark)
    texts = docs.select(column(id_col).cast("long").alias("id"), column(text_col).alias("text")).dropna()
    sketches = texts.mapInPandas(_sketch_blocks(window), "part int, cells binary")
    merged = sketches.repartition("part").sortWithinPartitions("part")
    parts = {r.part: bytes(r.repeated) for r in merged.mapInPandas(_merge_sketches, "part int, repeated binary").collect()}
    shared = spark.sparkContext.broadcast(RepeatedWindows(parts))

    found = texts.mapInPandas(_candidates(shared, window), "a long, b long, id long, starts binary")
    first = F.min("id").over(Window.partitionBy("a", "b"))
    repeated = found.withColumn("first", first).where("b is null or id > first")
    places = repeated.groupBy("id").agg(F.collect_list("starts").alias("starts"))

    packed = docs.select(
        F.struct(*[column(c) for c in docs.columns]).alias("row"),
        column(id_col).cast("long").alias("id"),
    )
    joined = packed.join(places, "id", "left").withColumn("text", F.col("row").getField(text_col))
    cleaned = text_function(_remove(window), "clean_text string, n_words long, n_removed long")("text", "starts")
    fields = ["clean_text", "n_words", "n_removed"]
    cleaned = with_fields(joined.select("row", "text", "starts"), cleaned, fields)
    kept = [F.col("row").getField(c).alias(c) for c in docs.columns if c.lower() not in fields]
    return cleaned.select(*kept, *fields)


def passage_removal_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words removed, and a digest of the kept words joined by single spaces."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    cleaned = remove_repeated_passages(docs)
    words = F.trim(F.regexp_replace(F.coalesce("clean_text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
