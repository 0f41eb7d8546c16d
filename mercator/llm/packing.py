"""Packing of tokenised documents into rows of fixed length.

Texts longer than a row are split without loss. The pieces of a block of
documents go, longest first, into the fullest row that still has room (best
fit decreasing). A segment tree over the free space of the open rows finds it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercator.llm.bpe import RANK_FILE, SPLIT_PATTERN, read_ranks
from mercator.llm.frames import column, read_table, small_batches, text_function

ROW_TOKENS = 2048
#: Tokens packed together, unless a single document is longer.
BLOCK_TOKENS = 4_000_000

PACKED = (
    "row_id string, ids binary, position_ids binary, cu_seqlens array<int>, "
    "segments array<struct<doc_id: long, piece: int, n_tokens: int>>"
)


class FreeSpace:
    """Open rows by free space, in a segment tree that counts the rows below each node."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(self.leaves)]

    def _change(self, space: int, by: int) -> None:
        node = space + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def put(self, row: int, space: int) -> None:
        if space:
            self.rows[space].append(row)
            self._change(space, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return (row, free space) of the row with the least space of at least ``size``."""
        node = size + self.leaves
        while not self.count[node]:
            while node & 1:  # a right child: what follows it hangs on a higher node
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        space = node - self.leaves
        self._change(space, -1)
        return self.rows[space].pop(), space


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[list[int]]:
    """Rows of piece numbers; every size is between 1 and ``capacity``."""
    rows: list[list[int]] = []
    free = FreeSpace(capacity)
    for piece in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        row, space = free.take(sizes[piece]) or (len(rows), capacity)
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        free.put(row, space - sizes[piece])
    return rows


def pack_block(docs: list[tuple[int, np.ndarray]], row_tokens: int, padding: int) -> Iterator[tuple]:
    """(ids, positions, cumulative lengths, segments) of each packed row."""
    pieces = [
        (doc, n, ids[start : start + row_tokens])
        for doc, ids in docs
        for n, start in enumerate(range(0, len(ids), row_tokens))
    ]
    for row in best_fit_decreasing([len(ids) for _, _, ids in pieces], row_tokens):
        ids = np.full(row_tokens, padding, "<u4")
        positions = np.zeros(row_tokens, "<u4")
        bounds = [0]
        for piece in row:
            own = pieces[piece][2]
            ids[bounds[-1] : bounds[-1] + len(own)] = own
            positions[bounds[-1] : bounds[-1] + len(own)] = np.arange(len(own))
            bounds.append(bounds[-1] + len(own))
        segments = [{"doc_id": pieces[p][0], "piece": pieces[p][1], "n_tokens": len(pieces[p][2])} for p in row]
        yield ids.tobytes(), positions.tobytes(), bounds, segments


def pack(
    docs: DataFrame, row_tokens: int = ROW_TOKENS, padding: int = 0, id_col: str = "doc_id", ids_col: str = "token_ids"
) -> DataFrame:
    """Rows of exactly ``row_tokens`` ids: the matrix that a model is trained on.

    ``token_ids`` holds little-endian unsigned 32-bit integers. Each result row
    has ``ids`` and ``position_ids`` in the same form, with positions starting
    anew in each segment; ``cu_seqlens``, where the segments begin and end,
    beyond which the row is padding; and ``segments``, which document and which
    piece of it each one is. Null and empty documents take no room, so a table
    of only those gives no rows. A repeated id is packed each time it occurs;
    other columns are ignored. ``row_id`` is the partition and the row's number
    in it.
    """

    def pack_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        done, block, size = 0, [], 0

        def packed() -> pd.DataFrame:
            rows = list(pack_block(block, row_tokens, padding))
            frame = pd.DataFrame(rows, columns=["ids", "position_ids", "cu_seqlens", "segments"])
            frame.insert(0, "row_id", [f"{TaskContext.get().partitionId()}-{done + i}" for i in range(len(rows))])
            return frame

        for batch in batches:
            for doc, ids in zip(batch["id"], batch["ids"]):
                block.append((doc, np.frombuffer(ids, "<u4")))
                size += len(ids) // 4
                if size >= BLOCK_TOKENS:
                    frame = packed()
                    yield frame
                    done, block, size = done + len(frame), [], 0
        if block:
            yield packed()

    small_batches(docs.sparkSession)
    rows = docs.select(column(id_col).cast("long").alias("id"), column(ids_col).alias("ids"))
    return rows.where(F.octet_length("ids") > 0).mapInPandas(pack_partition, PACKED)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenise all documents and pack them, each ended by the free id after the vocabulary."""
    ranks = spark.sparkContext.broadcast(read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)))

    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks.value, special_tokens={})
        end = len(ranks.value)
        for texts in batches:
            yield pd.Series([np.array([*encoding.encode_ordinary(t or ""), end], "<u4").tobytes() for t in texts], dtype=object)

    docs = read_table(spark, folder, "documents")
    return pack(docs.select("doc_id", text_function(encode, "binary")("text").alias("token_ids")), padding=len(ranks.value))
