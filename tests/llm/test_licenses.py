"""Licence phrases against a search for consecutive words, and licence expressions."""

import random
import re

from pyspark.sql import functions as F

from rill.llm.licenses import PHRASES, evaluate, find_licenses, license_finds


def test_expressions():
    assert evaluate("MIT OR Apache-2.0") == (["apache", "mit"], 0.2)
    assert evaluate("GPL-3.0+ AND (MIT OR LicenseRef-own)") == (["gpl", "mit", "other"], 0.8)
    assert evaluate("MIT OR GPL-2.0-only AND CC-BY-NC-4.0") == (["cc-by-nc", "gpl", "mit"], 0.2)  # "and" binds first
    assert evaluate("(MIT OR GPL-2.0-only) AND CC-BY-NC-4.0") == (["cc-by-nc", "gpl", "mit"], 0.9)
    assert evaluate("GPL-2.0-only WITH Classpath-exception-2.0 OR AGPL-3.0") == (["agpl", "gpl"], 0.5)
    assert evaluate("MIT and so on") == (["mit"], 0.2)
    assert [evaluate(t) for t in ("", "(MIT", "OR MIT", "some words", ") MIT")] == [None] * 5


def test_tags_and_phrases_have_word_positions():
    text = '/* é SPDX-License-Identifier: ISC OR GPL-2.0 */ "license": "MIT", a license: see below'  # made up
    assert find_licenses(text)[1] == [("gpl", "spdx license identifier", 1, 0.2), ("isc", "spdx license identifier", 1, 0.2), ("mit", "license", 9, 0.2)]


def test_phrases_equal_a_search_for_consecutive_words(spark):
    rng = random.Random(4)
    words = ["MIT", "license", "License", "cc", "CC", "by", "NC", "gnu", "general", "public", "apache", "é", "licenseé"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", "-", ", ", "\n", "/"]) for _ in range(rng.randrange(40))) for _ in range(400)]
    texts += [None, "", texts[0], texts[0], "filler words " * 100_000 + "MIT License"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    rows = {r[0]: r[1] for r in docs.select("doc_id", license_finds(F.col("text"))).collect()}
    for i, text in enumerate(texts):
        low = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
        want = sorted((k, p) for p in PHRASES for k in range(len(low)) if low[k : k + p.count(" ") + 1] == p.split())
        assert (rows[i].n_words, sorted((f.start, f.phrase) for f in rows[i].finds)) == (len(low), want)
    assert docs.limit(0).select(license_finds(F.col("text"))).count() == 0
