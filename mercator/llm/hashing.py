"""Hashes of words and of runs of consecutive words, in numpy."""

from __future__ import annotations

import numpy as np
import xxhash

_BASE = 0x9E3779B97F4A7C15


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def run_hashes(hashes: np.ndarray, size: int, base: int = _BASE) -> np.ndarray:
    """Hash of every ``size`` consecutive words: a polynomial in ``base`` (odd) over their hashes.

    Runs are built by doubling, so the work grows with the logarithm of ``size``.
    """
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total, covered = None, 0
    block, width = hashes, 1
    while True:
        if size & width:
            if total is None:
                total = block[:n].copy()
            else:
                total = total * np.uint64(pow(base, width, 1 << 64)) + block[covered : covered + n]
            covered += width
        if covered == size:
            return total
        block = block[: len(block) - width] * np.uint64(pow(base, width, 1 << 64)) + block[width:]
        width *= 2
