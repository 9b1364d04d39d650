"""Fingerprints of many and of long texts."""

import pandas as pd

from rill.llm import fingerprints


def test_long_texts_draw_in_small_groups():
    short, long = ["a b"] * 5, ["word " * 30_000] * 4  # 150,000 characters each
    texts = pd.Series([*short, *long, None, "x" * 400_000, "end"])
    groups = list(fingerprints.stretches([texts, texts]))
    assert [i for start, end in groups for i in range(start, end)] == list(range(len(texts)))
    sizes = [2 * sum(len(t or "") for t in texts[start:end]) for start, end in groups]
    assert all(size <= 300_000 or end == start + 1 for size, (start, end) in zip(sizes, groups))
    assert list(fingerprints.stretches([pd.Series([], dtype=str)])) == []
