"""Benchmark decontamination with suffix arrays.

Documents are indexed in shards. Each shard gets a suffix array over its words,
every suffix of every benchmark item is searched in it by bisection, and
adjoining hits are joined into the longest verbatim matches with their places.
Affected documents can then be removed.

Words are runs of digits, letters and non-ASCII characters; A-Z count as a-z.
A benchmark item counts as found where ``window`` of its words occur in a row,
or all of its words if it has fewer.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercator.llm.frames import column, cut_lineage, read_table, text_function, with_fields, with_outputs

WINDOW = 10
#: Benchmark text searched in one pass over the documents; a larger benchmark takes several passes.
MAX_BENCHMARK_BYTES = 32_000_000
#: Words of a shard, unless a single text is longer.
SHARD_WORDS = 2_000_000

MATCHES = "array<struct<item_id: string, item_word: int, doc_word: int, n_words: int>>"

_LETTERS = bytes(
    c + 32 if 0x41 <= c <= 0x5A else c if 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A or c >= 0x80 else 0x20
    for c in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    return text.encode().translate(_LETTERS).split() if text else []


class BenchmarkSuffixes:
    """Every suffix of every item, cut after ``window`` words, as sortable keys."""

    def __init__(self, items: list[tuple[str | None, str]], window: int = WINDOW):
        self.window = window
        self.codes: dict[bytes, int] = {}
        self.ids, self.item, self.start, self.length = [], [], [], []
        keys = []
        for item_id, text in items:
            words = [self.codes.setdefault(w, len(self.codes) + 1) for w in words_of(text)]
            size = min(window, len(words))
            for start in range(len(words) - size + 1 if words else 0):
                keys.append(words[start : start + size] + [0] * (window - size))
                self.item.append(len(self.ids))
                self.start.append(start)
                self.length.append(size)
            self.ids.append(item_id)
        self.keys = np.array(keys, ">u4").reshape(len(keys), window)
        self.shortest = min(self.length, default=window)

    def find(self, docs: list[list[bytes]]) -> list[list[tuple[str | None, int, int, int]]]:
        """For each document of one shard its matches: item id, place in the item, place in the document, words."""
        found: list[list[tuple[str | None, int, int, int]]] = [[] for _ in docs]
        if not self.length:
            return found
        sizes = np.array([len(d) + self.window for d in docs])  # zeros after each document keep matches inside it
        first = np.concatenate([[0], np.cumsum(sizes)])
        words = np.zeros(first[-1] + self.window, ">u4")
        for doc, at in zip(docs, first):
            words[at : at + len(doc)] = np.fromiter(map(self.codes.get, doc, repeat(0)), np.int64, len(doc))
        # A suffix that meets a word of no item within the shortest search can't match, so it isn't indexed.
        unknown = np.concatenate([[0], np.cumsum(words == 0)])
        places = np.flatnonzero(unknown[self.shortest :] == unknown[: len(unknown) - self.shortest])
        places = places[places < first[-1]]
        if not len(places):
            return found
        keys = words[places[:, None] + np.arange(self.window)]
        keys = keys.view(f"S{4 * self.window}").ravel()
        order = np.argsort(keys, kind="stable")
        suffixes, keys = places[order], keys[order]
        low_key = self.keys.view(f"S{4 * self.window}").ravel()
        past_end = np.arange(self.window) >= np.array(self.length)[:, None]
        high_key = np.where(past_end, np.uint32(0xFFFFFFFF), self.keys).astype(">u4").view(f"S{4 * self.window}").ravel()
        low, high = np.searchsorted(keys, low_key, "left"), np.searchsorted(keys, high_key, "right")
        hits = high - low
        query = np.repeat(np.arange(len(hits)), hits)
        within = np.arange(len(query)) - np.repeat(np.cumsum(hits) - hits, hits)
        place = suffixes[low[query] + within]
        item, start, length = (np.array(x)[query] for x in (self.item, self.start, self.length))
        # Hits that follow each other in both texts are one longer match.
        order = np.lexsort((place, place - start, item))
        item, start, length, place = item[order], start[order], length[order], place[order]
        new = np.ones(len(place), bool)
        new[1:] = (np.diff(item) != 0) | (np.diff(place - start) != 0) | (np.diff(place) != 1)
        begin = np.flatnonzero(new)
        last = np.append(begin[1:], len(place))[: len(begin)] - 1
        doc = np.searchsorted(first, place[begin], "right") - 1
        longest = place[last] + length[last] - place[begin]
        for d, i, s, p, n in zip(doc, item[begin], start[begin], place[begin] - first[doc], longest):
            found[d].append((self.ids[i], int(s), int(p), int(n)))
        return found


def _blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[str | None, str]]]:
    """The items that have a text, in blocks of bounded size."""
    items = benchmark.select(column(id_col).cast("string").alias("id"), column(text_col).alias("text"))
    items = items.dropna(subset=["text"])
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / MAX_BENCHMARK_BYTES))
    for block in range(blocks):
        part = items if blocks == 1 else items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block)
        yield [tuple(row) for row in part.distinct().collect()]


def _search(suffixes: Broadcast) -> Callable:
    """Function that counts the words of each text and finds its matches, one shard at a time."""

    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            counts, found, shard, size = [], [], [], 0
            for text in texts:
                shard.append(words_of(text))
                counts.append(len(shard[-1]))
                size += counts[-1]
                if size >= SHARD_WORDS:
                    found += suffixes.value.find(shard)
                    shard, size = [], 0
            found += suffixes.value.find(shard)
            rows = [[dict(zip(("item_id", "item_word", "doc_word", "n_words"), m)) for m in ms] for ms in found]
            yield pd.DataFrame({"block_words": counts, "block_matches": rows})

    return search


def find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` and ``matches``.

    ``matches`` lists the longest verbatim matches: item id (as text), first
    word in the item, first word in the document, and number of words.
    ``n_hit`` counts the document's words inside any match. Null and empty
    texts have no words; items without a text are ignored, repeated items count
    once, and matches of items without an id have a null ``item_id``. Existing
    columns of these names are replaced.
    """
    spark = docs.sparkSession
    result = with_outputs(docs, {"matches": F.array().cast(MATCHES), "n_words": F.lit(0).cast("long")})
    for i, items in enumerate(_blocks(benchmark, item_id_col, item_text_col)):
        suffixes = spark.sparkContext.broadcast(BenchmarkSuffixes(items, window))
        if i:
            result = cut_lineage(result)
        searched = text_function(_search(suffixes), f"block_words long, block_matches {MATCHES}")(column(text_col))
        result = with_fields(result, searched, ["block_words", "block_matches"])
        merged = F.concat("matches", "block_matches")
        result = with_outputs(result, {"matches": merged, "n_words": F.col("block_words")}).drop(
            "block_words", "block_matches"
        )
    # Words covered by overlapping matches count once: go through them in order and add what is new.
    spans = F.array_sort(F.transform("matches", lambda m: F.struct(m.doc_word.alias("a"), (m.doc_word + m.n_words).alias("b"))))
    covered = F.aggregate(
        spans,
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
        lambda s, m: F.struct(
            (s.n + F.greatest(F.lit(0), m.b - F.greatest(m.a, s.upto))).alias("n"), F.greatest(s.upto, m.b).alias("upto")
        ),
        lambda s: s.n.cast("long"),
    )
    return with_outputs(result, {"n_hit": covered})


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` whose text holds no part of a benchmark item, columns unchanged."""
    packed = docs.select(F.struct(*[column(c) for c in docs.columns]).alias("row"), column("text").alias("text"))
    return find_matches(packed, benchmark, window).where(F.size("matches") == 0).select("row.*")


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, and the items found.

    All items without an id count as one in ``n_items``.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_matches(docs, read_table(spark, folder, "benchmark"))
    items = F.array_sort(F.array_distinct(F.col("matches.item_id")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "matches",
    )
