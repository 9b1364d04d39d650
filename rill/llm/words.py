"""Words of UTF-8 text as 64-bit hashes, and hashes of word sequences, in numpy."""

from __future__ import annotations

import os
import re

import numpy as np

_SPACE = re.compile(rb"[\x20\x09-\x0d]")
_BLOCK = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective scrambling of 64-bit values, so that close inputs give unrelated outputs."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def pieces(data: bytes, size: int):
    """``data`` in pieces of about ``size`` bytes, cut at white space, so no word is split."""
    start = 0
    while len(data) - start > size:
        cut = _SPACE.search(data, start + size)
        if cut is None:
            break
        yield data[start : cut.start()]
        start = cut.end()
    yield data[start:] if start else data


def word_hashes(data: bytes) -> np.ndarray:
    """One hash per word; words are the runs between spaces, tabs and line breaks.

    Python's own bytes hash is used, which is the same in every worker only while
    ``PYTHONHASHSEED`` is fixed; Spark fixes it for its workers.
    """
    if os.environ.get("PYTHONHASHSEED", "random") == "random":
        raise RuntimeError("PYTHONHASHSEED must be the same number on all workers")
    parts = []
    for block in pieces(data, _BLOCK):
        words = block.split()
        parts.append(np.fromiter(map(hash, words), np.int64, len(words)))
    return (parts[0] if len(parts) == 1 else np.concatenate(parts)).view(np.uint64)


def sequence_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """The hash of every ``k`` consecutive words, by start position.

    Sequences of 1, 2, 4, ... words are hashed from two halves each, and those that make
    up ``k`` are joined, so the cost grows with the logarithm of ``k``.
    """
    n = len(words) - k + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out, offset, size, level = None, 0, 1, words
    while True:
        if k & size:
            part = level[offset : offset + n]
            out = part if out is None else mix(out * _ODD + part)
            offset += size
        if 2 * size > k:
            return out
        level = mix(level[:-size] * _ODD + level[size:])
        size *= 2
