"""Byte-level BPE encoding and decoding.

Each match of the split pattern (a pre-token) is encoded on its own. A minimal
perfect hash over the vocabulary resolves pre-tokens that are tokens
themselves; the others are merged from single bytes, always taking the pair of
lowest rank next, with a heap over a linked list of byte spans.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercator.llm.frames import column, text_function, with_outputs

#: How texts are split into pre-tokens: contractions, letters, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"

_WORD = (1 << 64) - 1


class MinimalPerfectHash:
    """Maps each of n distinct byte strings to its own slot in 0..n-1.

    Keys fall into small buckets. From the largest bucket on, each bucket gets
    the first displacement that sends all of its keys to free slots. Strings
    that are not keys also get a slot, so a caller compares the key stored there.
    """

    def __init__(self, keys: list[bytes]):
        self.size = len(keys)
        self.n_buckets = max(1, self.size // 3)
        buckets: dict[int, list[int]] = {}
        for key in keys:
            digest = xxhash.xxh3_64_intdigest(key)
            buckets.setdefault(digest % self.n_buckets, []).append(digest)
        self.displacement = [0] * self.n_buckets
        free = bytearray(b"\1") * self.size
        singles = []
        for bucket, digests in sorted(buckets.items(), key=lambda item: -len(item[1])):
            if len(digests) == 1:
                singles.append(bucket)
                continue
            displacement = 0
            while True:
                slots = {self._slot(d, displacement) for d in digests}
                if len(slots) == len(digests) and all(free[s] for s in slots):
                    break
                displacement += 1
            self.displacement[bucket] = displacement
            for s in slots:
                free[s] = 0
        # A lone key needs no search: its bucket names the free slot itself, as a negative number.
        for bucket, slot in zip(singles, (s for s in range(self.size) if free[s])):
            self.displacement[bucket] = -slot - 1

    def _slot(self, digest: int, displacement: int) -> int:
        mixed = ((digest ^ (displacement * 0x9E3779B97F4A7C15)) * 0xD6E8FEB86659FD93) & _WORD
        return (mixed >> 32) % self.size

    def __call__(self, key: bytes) -> int:
        digest = xxhash.xxh3_64_intdigest(key)
        displacement = self.displacement[digest % self.n_buckets]
        return -displacement - 1 if displacement < 0 else self._slot(digest, displacement)


class ByteBpe:
    """Encoder and decoder for one table of token ranks."""

    #: Encoded pre-tokens remembered between texts; the memory is emptied when full.
    REMEMBERED = 300_000
    #: Longer pre-tokens hardly ever return and are not remembered, so that they can't fill the memory.
    LONGEST_REMEMBERED = 64

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.find = MinimalPerfectHash(list(ranks))
        self.slots: list[tuple[bytes, int]] = [(b"", 0)] * len(ranks)
        for token, rank in ranks.items():
            self.slots[self.find(token)] = (token, rank)
        self.pattern = regex.compile(SPLIT_PATTERN)
        self.seen = _Remembered(self)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("seen", "pattern")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__ = state
        self.pattern = regex.compile(SPLIT_PATTERN)
        self.seen = _Remembered(self)

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        if len(self.seen) > self.REMEMBERED:
            self.seen.clear()
        return b"".join(map(self.seen.__getitem__, self.pattern.findall(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one pre-token."""
        token, rank = self.slots[self.find(piece)]
        return [rank] if token == piece else self._merge(piece)

    def _merge(self, piece: bytes) -> list[int]:
        n, rank_of = len(piece), self.ranks.get
        end = list(range(1, n + 1))  # end[i]: where the span that starts at i ends; 0 once it is merged away
        before = list(range(-1, n))  # before[i]: start of the span that ends at i
        heap = []
        for i in range(n - 1):
            if (rank := rank_of(piece[i : i + 2])) is not None:
                heap.append((rank, i, i + 2))
        heapq.heapify(heap)
        while heap:
            _, start, stop = heapq.heappop(heap)
            middle = end[start]
            if not middle or middle >= n or end[middle] != stop:
                continue
            end[start], end[middle] = stop, 0
            before[stop] = start
            if stop < n and (rank := rank_of(piece[start : end[stop]])) is not None:
                heapq.heappush(heap, (rank, start, end[stop]))
            if start and (rank := rank_of(piece[before[start] : stop])) is not None:
                heapq.heappush(heap, (rank, before[start], stop))
        ids, i = [], 0
        while i < n:
            ids.append(self.ranks[piece[i : end[i]]])
            i = end[i]
        return ids


class _Remembered(dict):
    def __init__(self, bpe: ByteBpe):
        self.bpe = bpe

    def __missing__(self, piece: str) -> bytes:
        value = np.array(self.bpe.encode_piece(piece.encode()), "<u4").tobytes()
        if len(piece) <= self.bpe.LONGEST_REMEMBERED:
            self[piece] = value
        return value


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks from a file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines) if token}


class Tokenizer:
    """A :class:`ByteBpe` shipped once to every executor, as column functions.

    ``path`` is a rank file that the driver can read; it defaults to
    ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names. The
    vocabulary has a fixed size, so its broadcast doesn't grow with the data.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        ranks = read_ranks(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
        self._shared = spark.sparkContext.broadcast(ByteBpe(ranks))

    def encode(self, text: Column) -> Column:
        """Ids of a text as binary, 4 bytes each, little-endian; a null text counts as empty."""
        shared = self._shared

        def encode_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                yield pd.Series([shared.value.encode(t) if t else b"" for t in texts], dtype=object)

        return text_function(encode_batches, "binary")(text)

    def decode(self, ids: Column) -> Column:
        """UTF-8 bytes of ids made by :meth:`encode`; null ids count as none."""
        shared = self._shared

        def decode_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for rows in batches:
                yield pd.Series([shared.value.decode(ids) if ids else b"" for ids in rows], dtype=object)

        return text_function(decode_batches, "binary")(ids)


def encode_documents(docs: DataFrame, path: str | None = None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` (binary, see :meth:`Tokenizer.encode`) and ``n_tokens``.

    Null and empty texts have no tokens. Existing columns of these two names
    are replaced; an empty table stays empty.
    """
    tokenizer = Tokenizer(docs.sparkSession, path)
    encoded = with_outputs(docs, {"token_ids": tokenizer.encode(column(text_col))})
    return with_outputs(encoded, {"n_tokens": (F.octet_length("token_ids") / 4).cast("long")})


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded bytes for every document."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet").select("doc_id", "text")
    encoded = encode_documents(docs).select("doc_id", "n_tokens", "token_ids")
    decoded = Tokenizer(spark).decode(F.col("token_ids"))
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(decoded, 256).alias("decoded_sha256"),
    )
