"""Document fingerprints by consistent weighted sampling of word counts.

For every sample each word draws gamma-distributed numbers that depend only on the word and
the sample. With them its count becomes a level and a rank, and the word of lowest rank is
the sample. Two documents draw the same word at the same level with a probability equal to
the generalised Jaccard similarity of their word counts: the sum of the smaller counts
divided by the sum of the larger ones (Ioffe, 2010).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from rill.llm.words import mix, word_hashes

SAMPLES = 128
_CHARACTERS = 300_000  # texts of about this length together are handled together; their words draw once
_WORDS = 256  # words that draw together, few enough for the processor's cache


def _draws(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per word and sample: a gamma number, the logarithm of another, and a uniform shift."""
    at = words[:, None] + mix(np.arange(1, SAMPLES + 1, dtype=np.uint64))[None, :]
    halves = [mix(at + np.uint64(i)).view(np.uint32) for i in (1, 2, 3)]
    part = lambda i, half: (halves[i][:, half::2].astype(np.float32) + np.float32(0.5)) * np.float32(2**-32)
    gamma, other = (np.maximum(-np.log(part(i, 0) * part(i, 1)), np.float32(1e-6)) for i in (0, 1))
    return gamma, np.log(other), np.minimum(part(2, 0), np.float32(0.9999999))


def fingerprints(texts: list[str | None]) -> list[str]:
    """The fingerprint of each text: four hexadecimal digits per sample.

    Texts with the same words, each as often, have equal fingerprints. A text without words
    has zeros throughout.
    """
    different = {t or "": "" for t in texts}
    counted = [np.unique(word_hashes(t.encode("utf-8", "replace")), return_counts=True) for t in different]
    vocabulary, at = np.unique(np.concatenate([w for w, _ in counted] or [np.empty(0, np.uint64)]), return_inverse=True)
    draws = [_draws(vocabulary[i : i + _WORDS]) for i in range(0, len(vocabulary), _WORDS)]
    gamma, other, shift = (np.concatenate(d) for d in zip(*draws)) if draws else (None, None, None)
    rank_of_one = other + gamma * shift - gamma if draws else None
    samples, end = np.arange(SAMPLES), 0
    for text, (words, counts) in zip(different, counted):
        start, end = end, end + len(words)
        if not len(words):
            different[text] = "0" * 4 * SAMPLES
            continue
        rows = at[start:end]
        rank, often = rank_of_one[rows], np.flatnonzero(counts > 1)
        weights = np.log(counts[often]).astype(np.float32)[:, None]
        many = rows[often]
        levels = np.floor(weights / gamma[many] + shift[many])
        rank[often] = other[many] - gamma[many] * (levels - shift[many]) - gamma[many]
        best = rank.argmin(0)
        level = np.zeros(SAMPLES)
        where = np.searchsorted(often, best)
        repeated = (where < len(often)) & (often[np.minimum(where, len(often) - 1)] == best) if len(often) else np.zeros(SAMPLES, bool)
        level[repeated] = levels[where[repeated], samples[repeated]]
        drawn = mix(words[best] + mix(level.astype(np.int64).view(np.uint64) + np.uint64(1)))
        different[text] = (drawn >> np.uint64(48)).astype(">u2").tobytes().hex()
    return [different[t or ""] for t in texts]


def stretches(columns: Sequence[Sequence[str | None]]) -> Iterator[tuple[int, int]]:
    """Start and end of consecutive rows whose texts have few characters together, or of one row with more.

    What the words of some rows draw takes far more memory than their texts.
    """
    start = size = 0
    for at, row in enumerate(zip(*columns)):
        more = sum(len(t or "") for t in row)
        if at > start and size + more > _CHARACTERS:
            yield start, at
            start, size = at, 0
        size += more
    if len(columns[0]) > start:
        yield start, len(columns[0])


def with_fingerprints(*texts: Column) -> Column:
    """A struct of the fingerprints ``f0``, ``f1``, ... of several texts of a row.

    A null text counts as an empty one. Words that several texts share draw only once.
    """
    names = [f"f{i}" for i in range(len(texts))]

    @F.pandas_udf(", ".join(f"{n} string" for n in names))
    def sampled(*columns: pd.Series) -> pd.DataFrame:
        out: list[list[str]] = []
        for start, end in stretches(columns):
            part = [t for c in columns for t in c.iloc[start:end]]
            marks, n = fingerprints(part), len(part) // len(columns)
            out += zip(*(marks[j * n : (j + 1) * n] for j in range(len(columns))))
        return pd.DataFrame(out, columns=names)

    return sampled.asNondeterministic()(*texts)  # evaluated once per row


def likeness(a: Column, b: Column) -> Column:
    """The share of equal samples of two fingerprints, an estimate of their texts' similarity."""

    @F.pandas_udf("double")
    def share(x: pd.Series, y: pd.Series) -> pd.Series:
        pairs = ((np.frombuffer(bytes.fromhex(p), "u2"), np.frombuffer(bytes.fromhex(q), "u2")) for p, q in zip(x, y))
        return pd.Series([float((p == q).mean()) for p, q in pairs], dtype="float64")

    return share(a, b)
