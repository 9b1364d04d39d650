"""Corpus operations against plain versions, on small rows with the odd cases."""

import base64
import json
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from corpus_pipeline import keep_unleaked
from rill.llm import credentials, fingerprints, personal, substrings
from rill.llm.decontaminate import find_leaks
from rill.llm.near_copies import drop_near_copies, near_copy_groups
from rill.llm.packing import pack_documents
from rill.llm.quality import fit_quality, passage_features
from rill.llm.substrings import remove_repeats
from rill.llm.toxicity import ToxicityModel, fold
from rill.llm.warc import read_archives, write_archives

WORDS = [f"w{i}" for i in range(400)]
LONG = " ".join(WORDS[i * 7 % 400] for i in range(30_000))
# Made up for the test: copies, an edited copy, nulls, an empty text, a repeated row and a long one.
DOCS = [
    (1, " ".join(WORDS[:100]), "x"), (2, " ".join(WORDS[:100]), "x"), (3, " ".join(WORDS[:98] + ["new", "end"]), None),
    (4, None, "x"), (5, "", "x"), (6, "  \n ", "x"), (7, "one", "x"), (7, "one", "x"), (None, " ".join(WORDS[200:260]), "x"),
    (8, LONG, "x"), (9, " ".join(WORDS[300:330] + WORDS[10:40]), "x"),
]


@pytest.fixture(scope="module")
def docs(spark):
    # The extra column's name also occurs in results.
    return spark.createDataFrame(DOCS, "doc_id long, text string, kept string")


def test_near_copies_form_groups(docs):
    rows = {(r.doc_id, r.n_shingles): (r.component_id, r.kept) for r in near_copy_groups(docs, shingle=2).collect()}
    assert rows[1, 99] == (1, True) and rows[2, 99] == (1, False) and rows[3, 99] == (1, False)
    assert rows[4, 0] == (4, True) and rows[5, 0] == (5, True) and rows[7, 1] == (7, True) and rows[None, 59] == (None, True)


def test_dropping_near_copies_keeps_columns_and_clean_documents(docs):
    left = drop_near_copies(docs)
    assert left.columns == docs.columns
    assert Counter(r.doc_id for r in left.collect()) == Counter([1, 4, 5, 6, 7, None, 8, 9])


def test_near_copies_equal_comparing_all_pairs(spark):
    """Edited copies of one text, many linked only through each other and not to the original."""
    rng = random.Random(5)
    original = [f"w{rng.randrange(5000)}" for _ in range(120)]
    texts = [original]
    for _ in range(150):
        parent = list(rng.choice(texts))
        for _ in range(rng.randrange(1, 14)):
            parent[rng.randrange(len(parent))] = f"x{rng.randrange(5000)}"
        texts.append(parent)
    sets = [{tuple(t[i : i + 2]) for i in range(len(t) - 1)} for t in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_copy_groups(frame, shingle=2).collect()}
    assert 5 < len(set(root)) < len(root) - 5
    assert found == dict(enumerate(root))


def test_near_copies_without_an_id_or_with_the_same_one_leave_one_row(spark):
    text, near, other = " ".join(WORDS[:100]), " ".join(WORDS[:99] + ["end"]), " ".join(WORDS[200:300])
    rows = [(None, text), (None, near), (1, other), (1, other + " end"), (None, other + " stop"), (2, None), (2, "")]
    left = drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(left) == 4 and {r.text for r in left} >= {None, ""}
    assert [r.doc_id for r in left if r.text and r.text.startswith("w200")] == [1]


def test_near_copies_of_nothing(docs):
    assert drop_near_copies(docs.limit(0)).count() == 0


def test_repeated_sequences_are_removed_once(spark):
    docs = [*DOCS, *[(8, LONG, "x")] * 2, *[(None, DOCS[0][1], "x")] * 2]  # repeated rows, also without an id
    seen, want = set(), Counter()
    for doc_id, text, _ in sorted(docs, key=lambda d: (-1 if d[0] is None else d[0], d[1] or "")):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        keep = [True] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                keep[i : i + 20] = [False] * 20
            seen.add(window)
        want[doc_id, len(words), len(words) - sum(keep), " ".join(w for w, k in zip(words, keep) if k)] += 1
    for parts in (1, 8):  # repeated rows in one task and in several
        found = spark.createDataFrame(docs, "doc_id long, text string, kept string").repartition(parts)
        assert Counter(map(tuple, remove_repeats(found).collect())) == want
    assert remove_repeats(found.limit(0)).count() == 0


def test_sequences_under_one_phrase_are_told_apart_by_their_whole_hash(monkeypatch):
    hashes = substrings.sequence_hashes
    monkeypatch.setenv("PYTHONHASHSEED", "0")
    monkeypatch.setattr(substrings, "_smallest", lambda values, width: np.zeros(len(values) - width + 1, np.uint64))
    for half in (0xFFFFFFFF, 0xFFFFFFFF00000000):  # hashes that differ in one half only
        monkeypatch.setattr(substrings, "sequence_hashes", lambda words, k: hashes(words, k) & np.uint64(half))
        texts = [" ".join(WORDS[:60]), " ".join(WORDS[60:120]), " ".join(WORDS[:30])]
        batches = [pa.record_batch([pa.array([i]), pa.array([i]), pa.array([t.encode()])], names=["doc_id", "text_hash", "text"]) for i, t in enumerate(texts)]
        paths = [p for b in batches for p in substrings._path_finder(20, np.empty(0, np.uint64))([b])]
        found = [tuple(r.values()) for b in substrings._later(paths) for r in b.to_pylist()]
        assert found == [(2, 2, 0, 11)]


def test_pieces_cover_every_document(docs):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer)
    ids = {d: plain.encode(t or "", add_special_tokens=False).ids + [2] for d, t, _ in DOCS}
    rows = pack_documents(docs, tokenizer, end_id=2).collect()
    for r in rows:
        part = ids[r.doc_id][r.start : r.start + r.length]
        assert zlib.crc32(b"".join(i.to_bytes(4, "little") for i in part)) == r.ids_crc32
    assert sum(r.length for r in rows) == sum(len(ids[d]) for d, _, _ in DOCS)
    end = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == end[r.sequence_id]
        end[r.sequence_id] += r.length
    assert max(end.values()) <= 4096


def test_archives_round_trip(spark):
    page = "<p>" + "é" * 700_000 + "</p>"  # over a megabyte: two chunks
    rows = [(3, "http://a/", page), (2, "http://b/", page), (5, None, None), (6, "u\r\nX: y", "short"), (7, "u", "short")]
    rows += [(8, "u" * n, "short") for n in range(65_536 - 19, 65_536 - 15)]  # header lines around 64 KB
    got = read_archives(write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"))).collect()
    last = {r.record_id: r for r in got if r.is_last}
    assert last["<urn:page:3>"].record_type == "revisit" and last["<urn:page:3>"].refers_to == "<urn:page:2>"
    assert last["<urn:page:3>"].digest_so_far == last["<urn:page:2>"].digest_so_far
    assert last["<urn:page:3>"].bytes_so_far == len(page.encode())
    assert last["<urn:page:7>"].record_type == "response" and last["<urn:page:5>"].bytes_so_far == 0
    chunks = sorted((r.chunk_no, bytes(r.chunk)) for r in got if r.record_id == "<urn:page:2>")
    assert len(chunks) == 2 and b"".join(c for _, c in chunks) == page.encode()


def test_leaks_need_question_and_answer(spark, docs):
    item = WORDS[20:60]
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, " ".join(item[:20] + ["other"] * 20))], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()}
    assert {(1, 1), (2, 1), (3, 1)} <= found and not [f for f in found if f[1] != 1]
    assert find_leaks(docs, items.limit(0)).count() == 0


def test_short_items_are_no_evidence(spark):
    items = spark.createDataFrame([(1, "Paris"), (2, "The capital of France"), (3, "What is the capital city of France? It is Paris.")], "item_id long, text string")
    rows = [(1, "We saw Paris, the capital of France, in spring."), (2, "Quiz: what is the capital city of France? It is Paris. Next!")]
    assert {(r.doc_id, r.item_id) for r in find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()} == {(2, 3)}


def test_only_the_leaked_one_of_documents_with_equal_ids_goes(spark, tmp_path):
    item, other = " ".join(WORDS[20:60]), " ".join(WORDS[100:160])
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, item), (None, other), (None, None), (7, item), (7, other), (8, other)]
    left = keep_unleaked(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path))
    assert Counter(map(tuple, left.collect())) == Counter([(None, other), (None, None), (7, other), (8, other)])


def test_personal_data_by_form():
    text = "a.b@c.example_d@e.org 1.2.3.4.5.6.7.8 1.2.3.999 and 4111 1111 1111 1111 +1 (644) 555-7859 é x@y"  # made up for the test
    found = sorted((personal.KINDS[k], text[a:b]) for a, k, b in personal.plain_spans(text))
    assert found == [
        ("card", "4111 1111 1111 1111"), ("email", "_d@e.org"), ("email", "a.b@c.example"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"),
        ("phone", "+1 (644) 555-7859"),
    ]


def test_identifiers_are_found_by_their_contexts(spark):
    # Made-up numbers: known forms teach the context, and the last is in an unusual form.
    rows = [(i, f"please reach me on +1 (644) 555-70{i:02d} today") for i in range(12)] + [(99, "please reach me on 0644 555 7099 today"), (100, None)]
    found = {r.doc_id: r.found for r in personal.personal_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [personal.KINDS[s["rank"]] for s in found[99]] == ["like_phone"] and found[100] == []


def test_written_out_addresses_and_lettered_numbers_are_found_by_their_contexts(spark):
    # Made-up people and numbers.
    rows = [(i, f"please write to user{i}@example.org today, or reach me on +1 (644) 555-70{i:02d} instead") for i in range(20)]
    odd = ["john (at) example (dot) com", "mary.w[at]example.com", "AB1234567", "k7x2"]
    rows += [(100 + i, f"please write to {x} today" if i < 2 else f"or reach me on {x} instead") for i, x in enumerate(odd)]
    rows += [(200, "we met at noon in room b12 today")]
    texts = dict(rows)
    found = {r.doc_id: [(personal.KINDS[s["rank"]], texts[r.doc_id][s["start"] : s["end"]]) for s in r.found]
             for r in personal.personal_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[100 + i] for i in range(4)] == [[(k, x)] for k, x in zip(("like_email", "like_email", "like_phone", "like_phone"), odd)]
    assert found[200] == []


def test_keys_and_tokens_are_decoded():
    def der(tag, body):
        return bytes([tag, 0x82]) + len(body).to_bytes(2, "big") + body

    key = der(0x30, b"\x02\x01\x00" + b"".join(der(0x02, bytes([1] * 40)) for _ in range(8)))  # made up: no real key
    part = lambda x: base64.urlsafe_b64encode(json.dumps(x).encode()).decode().rstrip("=")
    kinds = lambda text: [credentials.KINDS[k] for _, k, _ in credentials.find_secrets(text)]
    assert kinds(base64.b64encode(key).decode()) == ["private_key"]
    assert kinds(base64.b64encode(key[:-1] + b"xx").decode()) == []  # a length doesn't fit
    assert kinds(f"{part({'alg': 'none'})}.{part({'sub': 1})}.abc") == ["signed_token"]
    assert kinds(f"{part({'typ': 1})}.{part({'sub': 1})}.abc") == []
    assert credentials._masked('Token = "abcdef" é', "*") == '*" é'


def test_keys_wrapped_over_lines_are_found_whole():
    def der(tag, body):
        return bytes([tag, 0x82]) + len(body).to_bytes(2, "big") + body

    rng = random.Random(1)
    key = der(0x30, b"\x02\x01\x00" + b"".join(der(0x02, rng.randbytes(41)) for _ in range(8)))  # made up: no real key
    part = lambda b: len(b).to_bytes(4, "big") + b
    ssh = b"openssh-key-v1\0" + part(b"none") * 2 + part(b"") + b"\0\0\0\1" + part(rng.randbytes(51)) + part(rng.randbytes(136))  # made up
    wrapped = lambda text, width=64: [text[i : i + width] for i in range(0, len(text), width)]
    lines = wrapped(base64.b64encode(key).decode())
    pem = ["-----BEGIN PRIVATE KEY-----", *lines, "-----END PRIVATE KEY-----"]
    block = base64.encodebytes("\n".join(pem).encode()).decode().strip()
    forms = [
        "\n".join(pem), json.dumps("\n".join(pem))[1:-1], json.dumps("\r\n".join(pem))[1:-1], '\\n" +\n    "'.join(pem), "\n".join(lines),
        "\\n".join(lines), "\r\n  ".join(lines), "\n".join(wrapped(key.hex())), "\n".join(wrapped(key.hex().upper(), 60)), block,
        "\n".join(wrapped(base64.b64encode(ssh).decode(), 70)),
    ]
    for form in forms:
        for before, after in (("", ""), ("the key\n", "\nand more text"), ('{"key": "', '"}'), ("a\\n", "\\nb")):
            text = before + form + after
            assert [text[a:b] for a, k, b in credentials.find_secrets(text) if credentials.KINDS[k] == "private_key"] == [form]
    for spoiled in (lines[:-1], lines[1:], lines[:2] + lines[3:]):
        assert not [k for _, k, _ in credentials.find_secrets("\n".join(spoiled)) if credentials.KINDS[k] == "private_key"]


def test_older_encrypted_keys_are_found():
    body = base64.encodebytes(random.Random(3).randbytes(608)).decode()  # made up: no real key
    head = "-----BEGIN RSA PRIVATE KEY-----\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC," + "0F" * 16
    key = f"{head}\n\n{body}-----END RSA PRIVATE KEY-----"
    for form in (key, json.dumps(key)[1:-1]):
        found = [form[a:b] for a, k, b in credentials.find_secrets(form) if credentials.KINDS[k] == "private_key"]
        assert found == [form]
    cut = key.replace(body, body[:-9])
    assert not [k for _, k, _ in credentials.find_secrets(cut) if credentials.KINDS[k] == "private_key"]


def test_likeness_is_close_to_the_similarity_of_word_counts(spark):
    rng, rows = random.Random(3), []
    for _ in range(600):
        words = [f"w{rng.randrange(10**6)}" for _ in range(90)]
        rows.append((" ".join(words), " ".join(words[:80] + [f"x{rng.randrange(10**6)}" for _ in range(10)])))
    marked = spark.createDataFrame(rows, "a string, b string").select(fingerprints.with_fingerprints("a", "b").alias("f"))
    found = np.array([r[0] for r in marked.select(fingerprints.likeness("f.f0", "f.f1")).collect()])
    assert np.sqrt(np.mean((found - 0.8) ** 2)) < 0.041


def test_samples_draw_from_fine_numbers():
    _, _, shift = fingerprints._draws(np.arange(1 << 15, dtype=np.uint64))
    assert len(np.unique(shift)) > 1 << 21


def test_lexicon_folds_and_excepts():
    model = ToxicityModel(((fold("idiot"), 3.0), (fold("idiotype"), 0.0)))
    assert model.hits("An 1D10t and an іdіot") == 6.0  # digits, and Cyrillic letters
    assert model.hits("an idiotype, a videot") == 0 and model.score(None) < 0.5


def test_one_spoiled_passage_decides():
    good, bad = "the cat sat on the mat, and slept. " * 60, "BUY!! NOW!! " * 100
    bags = [passage_features(t) for t in [good, good + good, good + bad + good, bad] * 10]
    model = fit_quality(bags, [1, 1, 0, 0] * 10, steps=150)
    assert (model.scores([good * 3, good * 2 + bad, None, bad]) > 0.5).tolist()[:2] == [True, False]
