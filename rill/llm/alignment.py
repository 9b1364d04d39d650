"""Which tokens of two tokenizers stand for the same stretch of text.

Both tokenizers split the same bytes. Where tokens of both end at the same byte the text can be
cut, and what lies between two neighbouring cuts is a group: the fewest tokens of one tokenizer
that equal a number of tokens of the other. Cuts are found by divide and conquer: a shared end
near the middle of an interval is looked up by bisection, and both halves are treated alike;
an interval without one is a group.

Every token of a group is linked to all tokens of the other side. How many documents hold a link
tells which pairs of ids belong together and which met by chance.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rill.llm.tokens import byte_characters
from rill.session import materialize, prepare_workers

#: The split of byte-level vocabularies: contractions, words, numbers, signs and white space.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Neither tokenizer has a token that holds a space after another character, so a text can be cut
# before each space that follows a printed one. Such units repeat, and are aligned once.
_UNIT = re.compile(r"\s*(?:\S++(?:[^\S ]\s*+| \Z)?)*")
_UNITS_KEPT = 250_000
_LARGE = 1 << 12  # pairs of tokens in a group, above which equal ones are counted together
_BLOCK_LINKS = 4_000_000  # different links of documents that are looked up together
_ROWS = 200


def shared_ends(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Positions in ``a`` of the values that two rising arrays share, by divide and conquer.

    All intervals of one depth are searched together: from the middle of each outwards, until an
    end is found in ``b`` by bisection or the interval is exhausted.
    """
    found, low, high = [np.empty(0, np.int64)], np.array([0]), np.array([len(a)])
    while len(low):
        middle, cut = (low + high) // 2, np.full(len(low), -1)
        open_, step = np.flatnonzero(low < high), 0
        while len(open_):
            for i in (middle[open_] + step, middle[open_] - step)[: 1 + (step > 0)]:
                inside = (i >= low[open_]) & (i < high[open_])
                value = a[np.where(inside, i, 0)]
                shared = inside & (b[np.minimum(np.searchsorted(b, value), len(b) - 1)] == value)
                cut[open_[shared]] = i[shared]
            step += 1
            open_ = open_[(cut[open_] < 0) & ((middle[open_] + step < high[open_]) | (middle[open_] - step >= low[open_]))]
        split = np.flatnonzero(cut >= 0)
        found.append(cut[split])
        low, high = (np.stack(x, 1).ravel() for x in ((low[split], cut[split] + 1), (cut[split], high[split])))
    return np.sort(np.concatenate(found))


class Aligner:
    """Aligns texts as tokenized by a byte-level BPE file and by a piece model.

    The piece model puts a space before every text, so the byte-level tokenizer gets one too.
    Strings of special tokens are plain text.
    """

    def __init__(self, byte_file: str, piece_file: str):
        with open(byte_file, encoding="utf-8") as file:
            spec = json.load(file)
        if spec["model"]["type"] != "BPE" or spec["normalizer"] or not (spec["pre_tokenizer"] or {}).get("use_regex"):
            raise ValueError(f"{byte_file} is no byte-level BPE with the usual split")
        byte_of = byte_characters()
        raw = lambda token: bytes(byte_of[c] for c in token)
        vocab, special = spec["model"]["vocab"], {t["content"] for t in spec["added_tokens"]}
        merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in spec["model"]["merges"]]
        order = dict.fromkeys([*(t for t in vocab if len(t) == 1), *merged])
        self._ids = [vocab[t] for t in order]
        self._a_bytes = [raw(t) for t in order]
        ranks = {t: i for i, t in enumerate(self._a_bytes)}
        self._bytes = tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.a_size = max(vocab.values(), default=0) + len(special) + 1

        self._pieces = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        self.b_size = self._pieces.get_piece_size()
        names = [self._pieces.id_to_piece(i) for i in range(self.b_size)]
        self._b_bytes = [
            bytes([int(n[3:5], 16)]) if self._pieces.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)
        ]
        #: Links are numbered by both ids; they are stored in four bytes if the vocabularies allow it.
        self.stored = "<u4" if self.a_size * self.b_size <= 1 << 32 else "<u8"
        self._in_units = not any(re.search("[^▁]▁", n) for n in names)
        self._a_sizes, self._b_sizes = (np.array(list(map(len, x)) or [0]) for x in (self._a_bytes, self._b_bytes))
        self._a_ids = np.array(self._ids)
        self._names = max(self.a_size, self.b_size)
        self._written = pa.array([f"{i}{mark}" for mark in (",", "|", ";", "") for i in range(self._names)], pa.large_string())
        self._known: dict[str, tuple[bytes, bytes] | None] = {}

    def _tokens(self, text: str) -> tuple[bytes, bytes] | None:
        """Both sides' tokens of a text that starts with a space; None if they don't spell it."""
        data, a, b = text.encode(), self._bytes.encode_ordinary(text), self._pieces.Encode(text[1:])
        if b"".join([self._a_bytes[i] for i in a]) != data or b"".join([self._b_bytes[i] for i in b]) != data:
            return None
        return array("I", a).tobytes(), array("I", b).tobytes()

    def _of_text(self, text: str | None) -> tuple[bytes, bytes]:
        text = " " + text if text else ""
        units = list(filter(None, _UNIT.findall(text))) if self._in_units or not text else [text]
        try:
            found = list(map(self._known.__getitem__, units))
        except KeyError:
            if len(self._known) > _UNITS_KEPT:
                self._known.clear()
            new = {u: self._tokens(u) for u in set(units).difference(self._known)}
            found = [self._known[u] if u in self._known else new[u] for u in units]
            self._known |= {u: one for u, one in new.items() if len(u) <= 64}
        if not found or None in found:
            return b"", b""
        a, b = zip(*found)
        return b"".join(a), b"".join(b)

    def __call__(self, texts: list[str | None]) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Groups as text and four counts of every text; then, by text, its different links and their numbers."""
        tokens = [self._of_text(t) for t in texts]
        a, b = (np.frombuffer(b"".join(side), np.uint32).astype(np.int64) for side in zip(*tokens))
        a_stop, b_stop = (np.cumsum([len(t[side]) // 4 for t in tokens]) for side in (0, 1))
        a_ends, b_ends = np.cumsum(self._a_sizes[a]), np.cumsum(self._b_sizes[b])
        a = self._a_ids[a]
        last_a = shared_ends(a_ends, b_ends)
        last_b = np.searchsorted(b_ends, a_ends[last_a])
        n_a, n_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        owner = np.searchsorted(a_stop, last_a, "right")

        # A group's ids of both sides stand side by side; the mark behind an id depends on its place.
        order, mark = np.empty(len(a) + len(b), np.int64), np.zeros(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.repeat(last_b + 1 - n_b, n_a)] = a
        order[np.arange(len(b)) + np.repeat(last_a + 1, n_b)] = b
        mark[last_a + last_b + 1 - n_b] = 1
        mark[last_a + last_b + 1] = 2
        stops = a_stop + b_stop
        mark[stops[np.diff(stops, prepend=0) > 0] - 1] = 3
        written = self._written.take(pa.array(mark * self._names + order))
        offsets = np.frombuffer(written.buffers()[1], np.int64, len(written) + 1) if len(written) else np.zeros(1, np.int64)
        bounds = pa.py_buffer(offsets[np.append(0, stops)].tobytes())
        groups = pa.Array.from_buffers(pa.large_string(), len(texts), [None, bounds, written.buffers()[2] or pa.py_buffer(b"")])

        pairs = n_a * n_b
        few = np.flatnonzero(pairs <= _LARGE)
        start = np.cumsum(pairs[few]) - pairs[few]
        at, width = np.arange(pairs[few].sum()) - np.repeat(start, pairs[few]), np.repeat(n_b[few], pairs[few])
        first = np.repeat((last_a + 1 - n_a)[few], pairs[few]), np.repeat((last_b + 1 - n_b)[few], pairs[few])
        span = self.a_size * self.b_size
        links = np.repeat(owner[few] * span, pairs[few]) + a[first[0] + at // width] * self.b_size + b[first[1] + at % width]
        links, times = np.unique(links, return_counts=True)
        for g in np.flatnonzero(pairs > _LARGE):  # equal pairs of large groups are counted by id, not listed
            ours, m = np.unique(a[last_a[g] + 1 - n_a[g] : last_a[g] + 1], return_counts=True)
            theirs, n = np.unique(b[last_b[g] + 1 - n_b[g] : last_b[g] + 1], return_counts=True)
            more = (owner[g] * span + ours[:, None] * self.b_size + theirs).ravel()
            links, where = np.unique(np.concatenate([links, more]), return_inverse=True)
            times = np.bincount(where, np.concatenate([times, np.outer(m, n).ravel()])).astype(np.int64)
        numbers = np.arange(len(texts))
        by_text = np.searchsorted(links, np.append(numbers, len(texts)) * span)
        n_links = np.bincount(owner, pairs, len(texts)).astype(np.int64)
        counts = np.stack([np.diff(a_stop, prepend=0), np.diff(b_stop, prepend=0), np.bincount(owner, minlength=len(texts)), n_links])
        return groups, counts, by_text, links % span, times


@lru_cache(maxsize=1)
def _aligner(byte_file: str, piece_file: str) -> Aligner:
    return Aligner(byte_file, piece_file)


_ALIGNED = (
    "block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, links binary, times binary,"
    " block_links array<long>, block_docs array<long>"
)


def align_tokens(
    docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text",
    keep: Callable[[Column], Column] = lambda groups: groups,
) -> DataFrame:
    """``(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups)``, one row per document.

    ``groups`` lists the ids of each group in order, as ``a1,a2|b1;a3|b2,b3``; ``keep`` says what to
    store of it, for example a digest. ``n_links`` counts linked pairs of tokens. The count of a pair
    of ids is the number of documents that hold it linked: ``count_sum`` adds it up over the links,
    and ``n_best`` counts those links whose count is the highest of their first id.

    A text that is null or empty, or that the tokens of one side don't spell exactly, has no tokens:
    zeros and empty groups. Rows are documents of their own, also if they share an id or text. An
    empty table gives an empty result. Very long texts are treated whole.

    Documents are looked up in blocks: a block asks once for the count of every link that it holds, so
    a link that all documents have costs a row per block.
    """
    prepare_workers(docs.sparkSession)
    here = _aligner(byte_file, piece_file)
    b_size, stored = here.b_size, here.stored
    names = [column.split()[0] for column in _ALIGNED.split(", ")]
    types = [*[pa.int64()] * 6, pa.string(), pa.binary(), pa.binary(), *[pa.list_(pa.int64())] * 2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = _aligner(byte_file, piece_file)
        block, held, total = TaskContext.get().partitionId() << 32, [], 0

        def block_row() -> pa.RecordBatch:
            links, n = np.unique(np.concatenate(held), return_counts=True)
            lists = [pa.array([x], pa.list_(pa.int64())) for x in (links, n)]
            return pa.record_batch([pa.array([block]), *(pa.nulls(1, t) for t in types[1:9]), *lists], names=names)

        def slices(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
            offsets = (bounds * values.itemsize).astype(np.int32)
            return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(values.tobytes())])

        for batch in batches:
            for low in range(0, batch.num_rows, _ROWS):
                ids, texts = batch.slice(low, _ROWS).select(["doc_id", "text"]).columns
                groups, counts, bounds, links, times = align(texts.to_pylist())
                rows = [pa.array(np.full(len(ids), block)), ids, *map(pa.array, counts), groups.cast(pa.string())]
                rows += [slices(links.astype(stored), bounds), slices(times.astype("<u4"), bounds)]
                yield pa.record_batch([*rows, *[pa.nulls(len(ids), types[-1])] * 2], names=names)
                held.append(links)
                total += len(links)
                if total >= _BLOCK_LINKS:
                    yield block_row()
                    block, held, total = block + 1, [], 0
        if held:
            yield block_row()

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    aligned = materialize(source.mapInArrow(run, _ALIGNED).withColumn("groups", keep(F.col("groups"))), "alignment")

    asked = aligned.where("block_links is not null").select("block", F.inline(F.arrays_zip("block_links", "block_docs")))
    asked = asked.withColumnsRenamed({"block_links": "link", "block_docs": "docs"})
    counts = asked.groupBy("link").agg(F.sum("docs").alias("count"))
    counts = counts.withColumn("first", F.expr(f"link div {b_size}"))
    best = counts.groupBy("first").agg(F.max("count").alias("most"))  # as many rows as the vocabulary, at most
    counts = counts.join(best, "first").select("link", "count", (F.col("count") == F.col("most")).alias("best"))
    answers = asked.select(F.col("block").alias("asked_by"), "link").join(counts, "link")

    def look_up(documents: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("link")
        known, count, best = (answers[c].to_numpy() for c in ("link", "count", "best"))
        n_best, count_sum = [], []
        for links, times in zip(documents["links"].to_pylist(), documents["times"].to_pylist()):
            at, times = np.searchsorted(known, np.frombuffer(links, stored)), np.frombuffer(times, "<u4").astype(np.int64)
            n_best.append(int(times[best[at]].sum()))
            count_sum.append(int((times * count[at]).sum()))
        out = documents.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"])
        out = out.append_column("n_best", pa.array(n_best, pa.int64())).append_column("count_sum", pa.array(count_sum, pa.int64()))
        return out.append_column("groups", documents["groups"])

    documents = aligned.where("block_links is null").drop("block_links", "block_docs")
    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
    return documents.groupBy("block").cogroup(answers.groupBy("asked_by")).applyInArrow(look_up, schema)

