"""Token alignment against a plain walk over both token sequences."""

import os
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from rill.llm.alignment import align_tokens, shared_ends
from rill.llm.tokens import byte_characters

FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
# Made up: odd spacing, other scripts, strings of special tokens, and a text that one side can't spell.
TEXTS = [
    None, "", " ", "a", "a  b ", " lead", "if (x) {\r\n\ty;\r\n}\r\n", "don't  stop", "中文 и 😀😀 é", "<s> <|endoftext|> </s>", "under▁score",
    "the same row", "the same row", "=" * 300 + " " * 70 + "x", "unbelievable reports " * 4000,
]


@pytest.fixture(scope="module")
def plain():
    """The specified result, link by link."""
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in FILES]
    first, second = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True
    byte_of, names = byte_characters(), {i: t for t, i in first.get_vocab().items()}

    def groups(text):
        text = text or ""
        a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
        a_bytes = [bytes(byte_of[c] for c in names[i]) for i in a]
        pieces = [second.id_to_piece(i) for i in b]
        b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
        if not text or b"".join(a_bytes) != (" " + text).encode() or b"".join(b_bytes) != (" " + text).encode():
            return []
        a_ends, b_ends = list(accumulate(map(len, a_bytes))), list(accumulate(map(len, b_bytes)))
        out = defaultdict(lambda: ([], []))
        cuts = sorted({*a_ends} & {*b_ends})
        for side, ids, ends in ((0, a, a_ends), (1, b, b_ends)):
            for i, end in zip(ids, ends):
                out[np.searchsorted(cuts, end)][side].append(i)
        return [out[k] for k in sorted(out)]

    found = [groups(t) for t in TEXTS]
    links = [[(x, y) for a, b in g for x in a for y in b] for g in found]
    count = Counter(pair for one in links for pair in set(one))
    best = Counter()
    for (x, _), n in count.items():
        best[x] = max(best[x], n)
    return [
        (sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(l), sum(count[p] == best[p[0]] for p in l), sum(count[p] for p in l),
         ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in g))
        for g, l in zip(found, links)
    ]


def test_alignment_equals_a_plain_walk(spark, plain):
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in FILES]
    # The other columns have names that the operation uses itself.
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, groups string, block int")
    rows = {r[0]: tuple(r)[1:] for r in align_tokens(docs.repartition(3), *paths).collect()}
    assert [rows[i] for i in range(len(TEXTS))] == plain
    assert align_tokens(docs.limit(0), *paths).count() == 0


def test_shared_ends_of_random_lists():
    rng = np.random.default_rng(1)
    for n in [0, 1, 2, 5, 50, 3000] * 5:
        a, b = (np.unique(np.append(rng.integers(0, 3 * n + 1, n), 3 * n + 1)) for _ in range(2))
        assert a[shared_ends(a, b)].tolist() == np.intersect1d(a, b).tolist()
    assert shared_ends(np.empty(0, int), np.empty(0, int)).tolist() == []
