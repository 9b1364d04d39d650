"""Spelling variants against comparing all pairs of words."""

import random
import re
from collections import Counter

import pytest

from rill.llm.spelling import near_words, spelling_forms


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = (a, b) if len(a) > len(b) else (b, a)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_variants_equal_comparing_all_pairs(spark):
    rng = random.Random(2)
    # Made-up words: variants of variants, anagrams, repeated letters and letters beyond ASCII.
    words = ["letters", "tetlers", "aaaaaaa", "straße", "ÉTUDIER", "short"]
    for _ in range(250):
        w = list(rng.choice(words))
        at = rng.randrange(len(w))
        w[at : at + rng.randrange(2)] = rng.choice(["", "a", "é", "t", "zz"])
        words.append("".join(w))
    texts = [" ".join([w] * rng.choice([1, 4, 5, 30, 150, 900])) for w in words] + [None, "", "one-two, 3", words[0].upper() + "!" + "x" * 5000]
    texts += [texts[7]] * 2
    n = Counter(w.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in n.items() if len(w) >= 6 and c >= 5}
    near = {w: [v for v in n if one_letter_apart(v, w)] for w in n}
    form = {w: min(v, key=lambda x: (-n[x], x), default=None) for w, v in near.items()}
    form = {w: f if f and n[f] >= 5 * n[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    want = {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}
    assert any(form[w] and root(w) != form[w] for w in n)
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int").repartition(4)
    rows = spelling_forms(docs).collect()
    assert {tuple(r) for r in rows} == want and len(rows) == len(want)


def test_no_words(spark):
    assert spelling_forms(spark.createDataFrame([], "text string")).count() == 0
    with pytest.raises(ValueError):
        spelling_forms(spark.createDataFrame([], "text string"), factor=1)


def test_vocabulary_is_never_broadcast(spark):
    words = spark.createDataFrame([("letters", 30), ("lettters", 5)], "word string, n long")
    docs = spark.createDataFrame([("letters " * 30 + "lettters " * 5,)], "text string")
    for rows in (near_words(words), spelling_forms(docs)):
        assert rows.count() > 0
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
