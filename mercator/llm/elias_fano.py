"""Ascending whole numbers in little space (Elias-Fano), and n-gram tries made of them, in numpy."""

from __future__ import annotations

import tempfile
from collections.abc import Callable

import numpy as np

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
_ONES = _BITS.sum(axis=1, dtype=np.int64)
#: By byte and k: the place of the byte's k-th set bit.
_SELECT = np.argsort(1 - _BITS, axis=1, kind="stable")


def search(value_at: Callable[[np.ndarray], np.ndarray], x: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Place of the first value of at least ``x`` in each range from ``low`` up to ``high``, or ``high``."""
    low, high = low.copy(), high.copy()
    todo = np.flatnonzero(low < high)
    while len(todo):
        middle = (low[todo] + high[todo]) // 2
        below = value_at(middle) < x[todo]
        low[todo[below]] = middle[below] + 1
        high[todo[~below]] = middle[~below]
        todo = todo[low[todo] < high[todo]]
    return low


def mapped(values: np.ndarray) -> np.ndarray:
    """The same values in a memory-mapped file, which goes when they are no longer used."""
    if not values.size:
        return values
    with tempfile.TemporaryFile() as file:
        kept = np.memmap(file, values.dtype, "w+", shape=values.shape)
    kept[:] = values
    return kept


class EliasFano:
    """Ascending numbers, split into low bytes and unary steps of what is above them."""

    def __init__(self, values: np.ndarray):
        bits = int(values[-1]).bit_length() - len(values).bit_length() if len(values) else 0
        self.width = max(0, -(-(bits - 2) // 8))
        values = np.ascontiguousarray(values, "<u8")
        self.low = values.view(np.uint8).reshape(-1, 8)[:, : self.width].copy()
        high = values >> np.uint64(8 * self.width) if self.width < 8 else np.zeros_like(values)
        steps = np.zeros((int(high[-1]) if len(high) else 0) + len(high) + 1, np.uint8)
        steps[high.astype(np.int64) + np.arange(len(high))] = 1
        self.high = np.packbits(steps, bitorder="little")

    def __len__(self) -> int:
        return len(self.low)

    def to_bytes(self) -> bytes:
        return np.array([len(self.low), self.width], "<u4").tobytes() + self.low.tobytes() + self.high.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        self = cls.__new__(cls)
        n, self.width = map(int, np.frombuffer(data, "<u4", 2))
        self.low = np.frombuffer(data, np.uint8, n * self.width, 8).reshape(n, self.width)
        self.high = np.frombuffer(data, np.uint8, offset=8 + n * self.width)
        return self

    def values(self) -> np.ndarray:
        """All numbers."""
        high = np.flatnonzero(np.unpackbits(self.high, bitorder="little")) - np.arange(len(self.low))
        return self._joined(high, slice(None))

    def _low_part(self, places: np.ndarray | slice) -> np.ndarray:
        low = self.low[places]
        out = np.zeros((len(low), 8), np.uint8)
        out[:, : self.width] = low
        return out.view("<u8").ravel()

    def _joined(self, high: np.ndarray, places: np.ndarray | slice) -> np.ndarray:
        low = self._low_part(places)
        return low | high.astype(np.uint64) << np.uint64(8 * self.width) if self.width < 8 else low

    def index(self) -> EliasFano:
        """Prepare :meth:`at` and :meth:`find`; the numbers move to memory-mapped files."""
        self.low, self.high = mapped(self.low), mapped(self.high)
        self.ones = np.cumsum(_ONES[self.high])
        self.zeros = np.arange(8, 8 * len(self.high) + 8, 8) - self.ones
        return self

    def at(self, places: np.ndarray) -> np.ndarray:
        """The numbers at these places."""
        byte = np.searchsorted(self.ones, places, "right")
        bit = _SELECT[self.high[byte], places - self.ones[byte] + _ONES[self.high[byte]]]
        return self._joined(byte * 8 + bit - places, places)

    def _before(self, high: np.ndarray) -> np.ndarray:
        """How many numbers have a smaller high part."""
        known = np.minimum(high, self.zeros[-1])
        byte = np.searchsorted(self.zeros, known, "left")
        inverse = self.high[byte] ^ np.uint8(255)
        bit = _SELECT[inverse, np.maximum(known - self.zeros[byte] + _ONES[inverse] - 1, 0)]
        return np.where(known == 0, 0, np.minimum(byte * 8 + bit - known + 1, len(self.low)))

    def find(self, x: np.ndarray) -> np.ndarray:
        """Place of each ``x``, or -1."""
        shift = np.uint64(8 * self.width)
        high = (x >> shift).astype(np.int64) if self.width < 8 else np.zeros(len(x), np.int64)
        rest = x & ((np.uint64(1) << shift) - np.uint64(1)) if self.width < 8 else x
        end = self._before(high + 1)
        places = search(self._low_part, rest, self._before(high), end)
        found = places < end
        found[found] = self._low_part(places[found]) == rest[found]
        return np.where(found, places, -1)


class Trie:
    """Contexts, where the words that follow each one begin, those words, and a value for each.

    A node is a number whose lowest ``word_bits`` bits stand for the word and whose others stand for
    its context.
    """

    def __init__(self, nodes: np.ndarray, values: np.ndarray, word_bits: int):
        """``nodes``: ascending and distinct."""
        self.word_bits = np.uint64(word_bits)
        contexts, starts = np.unique(nodes >> self.word_bits, return_index=True)
        self.contexts = EliasFano(contexts).index()
        self.pointers = EliasFano(np.append(starts, len(nodes))).index()
        self.words = mapped((nodes & np.uint64((1 << word_bits) - 1)).astype(np.uint32))
        self.values = mapped(values)

    def look_up(self, nodes: np.ndarray) -> np.ndarray:
        """The value of each node; 0 for unknown ones."""
        out = np.zeros(len(nodes), self.values.dtype)
        contexts, place = np.unique(nodes >> self.word_bits, return_inverse=True)
        context = self.contexts.find(contexts)[place]
        known = np.flatnonzero(context >= 0)
        if len(known):
            words = (nodes[known] & np.uint64((1 << int(self.word_bits)) - 1)).astype(np.uint32)
            start, end = [self.pointers.at(context[known] + i).astype(np.int64) for i in (0, 1)]
            places = search(self.words.__getitem__, words, start, end)
            found = places < end
            found[found] = self.words[places[found]] == words[found]
            out[known[found]] = self.values[places[found]]
        return out
