"""Benchmark items found in training text, by BM25 over an inverted index of the items.

Every passage of every document is a query. The index keeps, for each word and block of
neighbouring items, the largest score that the word can add there. A passage's words are
looked up rare ones first; a block is scored in full only if its bound, with all that common
words could add, reaches the threshold (block-max WAND). So nearly all passages end at the
bounds, and no item above the threshold is missed. Items that are retrieved count as leaked
if their question and their answer both occur in the text around the passage.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rill.session import prepare_workers

#: Letters, digits and bytes above ASCII as they are; everything else separates words.
_LETTERS = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256))
_K1, _B = 1.2, 0.75
_SEGMENT = 64  # words of an item that are indexed together
_PASSAGE = 128  # words of a query; the next one starts half-way
_BLOCK = 2  # segments whose scores share a bound
_TEXTS = 200  # texts looked up together


def words_of(text: str | None) -> list[bytes]:
    """The words of a text in lower case, without punctuation, in UTF-8."""
    return (text or "").lower().encode("utf-8", "replace").translate(_LETTERS).split()


@dataclass
class ItemIndex:
    """Inverted index over segments of items, with block bounds."""

    items: list[tuple[int, list[bytes]]]
    threshold: float

    def __post_init__(self) -> None:
        self.segments = [(i, words[at : at + _SEGMENT]) for i, (_, words) in enumerate(self.items) for at in range(0, len(words), _SEGMENT)]
        counts = [Counter(words) for _, words in self.segments]
        spread = Counter(w for c in counts for w in c)
        mean = sum(len(w) for _, w in self.segments) / max(len(counts), 1)
        self.word_ids = {w: i for i, w in enumerate(spread)}
        self.scores: list[dict[bytes, float]] = []
        for (_, words), c in zip(self.segments, counts):
            norm = _K1 * (1 - _B + _B * len(words) / mean)
            idf = {w: np.log(1 + (len(counts) - spread[w] + 0.5) / (spread[w] + 0.5)) for w in c}
            self.scores.append({w: idf[w] * (_K1 + 1) * n / (n + norm) for w, n in c.items()})
        self.needed = np.array([self.threshold * sum(s.values()) for s in self.scores])

        blocks = (len(counts) + _BLOCK - 1) // _BLOCK
        common = {w for w, n in spread.items() if n > max(4, len(counts) // 10)}
        by_word: dict[bytes, dict[int, float]] = defaultdict(dict)
        bound = np.full(blocks, np.inf)  # what rare words must add before a segment can pass
        for i, scores in enumerate(self.scores):
            b = i // _BLOCK
            bound[b] = min(bound[b], self.needed[i] - sum(s for w, s in scores.items() if w in common))
            for w, s in scores.items():
                if w not in common:
                    by_word[w][b] = max(by_word[w].get(b, 0.0), s)
        self.bound = bound
        self.always = np.flatnonzero(self.bound <= 0)  # blocks that common words alone can reach
        sizes = [len(by_word.get(w, ())) for w in spread]
        self.first = np.cumsum([0, *sizes])
        self.blocks = np.array([b for w in spread for b in by_word.get(w, ())], np.int64)
        self.most = np.array([s for w in spread for s in by_word.get(w, {}).values()], np.float64)
        self.n_blocks = blocks

    def retrieve(self, texts: list[list[bytes]]) -> Iterator[tuple[int, int, int, float]]:
        """``(text, passage, item, score)`` of every segment above its threshold."""
        get, half = self.word_ids.get, _PASSAGE // 2
        sizes = np.array([len(t) for t in texts])
        ids = np.fromiter((get(w, -1) for t in texts for w in t), np.int64, sizes.sum())
        last = np.maximum(0, -(-sizes // half) - 2)  # each text's last passage
        first = np.cumsum(last + 1) - (last + 1)
        at = np.flatnonzero(ids >= 0)
        owner = np.repeat(np.arange(len(texts)), sizes)[at]
        step = (at - (np.cumsum(sizes) - sizes)[owner]) // half
        low, high = first[owner], (first + last)[owner]
        passages = np.concatenate([np.minimum(low + step, high), np.clip(low + step - 1, low, high)])
        passage, word = np.divmod(np.unique(passages * len(self.word_ids) + np.tile(ids[at], 2)), len(self.word_ids))
        n = self.first[word + 1] - self.first[word]
        entry = np.repeat(self.first[word] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        cells, where = np.unique(np.repeat(passage, n) * self.n_blocks + self.blocks[entry], return_inverse=True)
        reached = np.bincount(where, self.most[entry], len(cells)) >= self.bound[cells % self.n_blocks] - 1e-9
        alone = (np.unique(passage)[:, None] * self.n_blocks + self.always).ravel()
        held_at, held = -1, frozenset()
        for cell in np.union1d(cells[reached], alone).tolist():
            p, block = divmod(cell, self.n_blocks)
            if p != held_at:
                text = int(np.searchsorted(first, p, "right")) - 1
                number = p - int(first[text])
                held_at, held = p, frozenset(texts[text][number * half : number * half + _PASSAGE])
            for i in range(block * _BLOCK, min((block + 1) * _BLOCK, len(self.scores))):
                score = sum([s for w, s in self.scores[i].items() if w in held])
                if score >= self.needed[i]:
                    yield text, number, self.segments[i][0], score


def _shares(item: list[bytes], text: list[bytes], answer_share: float) -> tuple[float, float, int]:
    """How much of an item's question and answer, and how many words, lie in three-word runs of the text."""
    n = min(3, len(item))
    runs = set(zip(*(text[i:] for i in range(n))))
    held = np.zeros(len(item), bool)
    for i, run in enumerate(zip(*(item[i:] for i in range(n)))):
        if run in runs:
            held[i : i + n] = True
    cut = len(item) - max(1, round(answer_share * len(item)))
    return float(held[:cut].mean()) if cut else 1.0, float(held[cut:].mean()), int(held.sum())


def find_leaks(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
    threshold: float = 0.4, overlap: float = 0.6, answer_share: float = 0.25, index_bytes: int = 32 << 20,
    least_words: int = 8,
) -> DataFrame:
    """``(doc_id, text_hash, item_id, score, question_overlap, answer_overlap)`` of every leaked item.

    A passage retrieves an item whose BM25 score reaches ``threshold`` of the score that the
    item's own text has. The last ``answer_share`` of an item's words is its answer. Fewer than
    ``least_words`` words in common are no evidence, as clean texts hold short phrases by chance: so
    shorter items, items without words, and null texts have no leaks. ``text_hash`` is the text's ``xxhash64`` and
    tells apart rows that share an id or have none. Items are indexed in parts of at most
    ``index_bytes`` of text, each of which is sent to all workers and meets all documents.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    parts: list[list[tuple[int, list[bytes]]]] = [[]]
    size = 0
    for row in items.select(item_id_col, item_text_col).distinct().orderBy(item_id_col, item_text_col).toLocalIterator():
        words = words_of(row[1])
        if len(words) >= max(1, least_words):
            if size > index_bytes:
                parts.append([])
                size = 0
            parts[-1].append((row[0], words))
            size += len(row[1])

    def search(part: list[tuple[int, list[bytes]]]) -> DataFrame:
        sent = spark.sparkContext.broadcast(part)
        indexes: list[ItemIndex] = []

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if not indexes:
                indexes.append(ItemIndex(sent.value, threshold))
            index = indexes[0]
            for batch in batches:
                ids, rows = list(zip(batch.column("doc_id").to_pylist(), batch.column("text_hash").to_pylist())), []
                for low in range(0, len(ids) if index.items else 0, _TEXTS):
                    texts = [words_of(t.as_py()) for t in batch.column("text").slice(low, _TEXTS)]
                    best: dict[tuple[int, int], tuple] = {}
                    for text, passage, i, score in index.retrieve(texts):
                        item, at = index.items[i][1], passage * _PASSAGE // 2
                        near = texts[text][max(0, at - len(item)) : at + _PASSAGE + len(item)]
                        question, answer, common = _shares(item, near, answer_share)
                        if min(question, answer) >= overlap and common >= least_words:
                            best[text, i] = max(best.get((text, i), (0.0,)), (score, question, answer))
                    rows += [(*ids[low + text], index.items[i][0], *found) for (text, i), found in best.items()]
                types = (pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64())
                columns = list(zip(*rows)) or [()] * 6
                names = ["doc_id", "text_hash", "item_id", "score", "question_overlap", "answer_overlap"]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=names)

        return source.mapInArrow(run, "doc_id long, text_hash long, item_id long, score double, question_overlap double, answer_overlap double")

    return reduce(DataFrame.union, map(search, parts))
