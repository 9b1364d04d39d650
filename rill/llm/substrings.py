"""Long word sequences that repeat across documents, found under k-mers that they share.

Every window of ``span`` words is called an edge. Neighbouring edges of a document that share
their smallest inner k-mer form a path; such a path is one row, filed under that k-mer, so equal edges of all documents meet in one place. There the
source coordinates tell which edge came first. The later ones are joined back, as compact
spans, to their documents, where the words that they cover are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rill.llm.words import mix, sequence_hashes, word_hashes
from rill.session import prepare_workers

_INNER = 6  # words of the k-mer that paths are filed under
_BLOCK = 1 << 21  # words handled at a time
_PATHS = "key long, doc_id long, text_hash long, start int, n int, edges binary"
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :]) if width > size else values


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]:
    """Ids, text hashes and word hashes of documents in order, about ``_BLOCK`` words at a time."""
    rows, total = [], 0

    def block():
        rows.sort(key=lambda r: r[:2])
        rows[:] = [r for i, r in enumerate(rows) if not i or r[:2] != rows[i - 1][:2]]  # repeated rows are one source
        return np.array([r[0] for r in rows], np.int64), np.array([r[1] for r in rows], np.int64), [r[2] for r in rows]

    for batch in batches:
        for doc_id, text_hash, text in zip(batch.column("doc_id").to_pylist(), batch.column("text_hash").to_pylist(), batch.column("text")):
            words = word_hashes(text.as_py() or b"")
            rows.append((doc_id, text_hash, words))
            total += len(words)
            if total >= _BLOCK:
                yield block()
                rows, total = [], 0
    if rows:
        yield block()


def _edges(documents: list[np.ndarray], span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document index, start, hash and inner k-mer of every edge of a block."""
    sizes = np.array([len(d) for d in documents])
    ends = np.cumsum(sizes)
    words = np.concatenate(documents)
    if len(words) < span:
        return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64),) * 2
    owner = np.repeat(np.arange(len(documents)), sizes)[: len(words) - span + 1]
    at = np.flatnonzero(np.arange(len(owner)) + span <= ends[owner])
    inner = _smallest(mix(sequence_hashes(words, _INNER) + _ODD), span - _INNER + 1)
    owner = owner[at]
    return owner, at - (ends - sizes)[owner], sequence_hashes(words, span)[at], inner[at]


def _path_starts(*columns: np.ndarray) -> np.ndarray:
    """Where a new path begins: a column changes, or the last column doesn't rise by one."""
    new = np.ones(len(columns[0]), bool)
    if len(new):
        new[1:] = columns[-1][1:] != columns[-1][:-1] + 1
        for c in columns[:-1]:
            new[1:] |= c[1:] != c[:-1]
    return np.flatnonzero(new)


def _path_finder(span: int, common: np.ndarray):
    """Paths of edges not seen before in their block, and spans of those that were."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, hashes, documents in _blocks(batches):
            owner, start, edge, inner = _edges(documents, span)
            order = np.argsort(edge, kind="stable")
            first = np.ones(len(edge), bool)
            first[order[1:]] = edge[order[1:]] != edge[order[:-1]]
            again = np.flatnonzero(~first)
            begins = _path_starts(owner[again], start[again])
            yield _spans(ids, hashes, owner[again], start[again], begins)

            owner, start, edge, inner = owner[first], start[first], edge[first], inner[first]
            # Edges through a very common k-mer are filed one by one, so that they spread.
            key = np.where(np.isin(inner, common), edge, inner) if len(common) else inner
            begins = _path_starts(owner, key, start)
            stops = np.append(begins[1:], len(edge))[: len(begins)]
            data = pa.py_buffer(edge.astype("<u8").tobytes())
            offsets = pa.py_buffer(np.append(8 * begins, 8 * len(edge)).astype("<i4").tobytes())
            yield pa.record_batch(
                [pa.array(key[begins].view(np.int64)), pa.array(ids[owner[begins]]), pa.array(hashes[owner[begins]]),
                 pa.array(start[begins].astype(np.int32)), pa.array((stops - begins).astype(np.int32)),
                 pa.Array.from_buffers(pa.binary(), len(begins), [None, offsets, data])],
                names=["key", "doc_id", "text_hash", "start", "n", "edges"],
            )

    return run


def _spans(ids: np.ndarray, hashes: np.ndarray, owner: np.ndarray, start: np.ndarray, begins: np.ndarray) -> pa.RecordBatch:
    """Spans of repeated edges; they need no partner, so they are filed anywhere."""
    stops = np.append(begins[1:], len(owner))[: len(begins)]
    rows = owner[begins]
    return pa.record_batch(
        [pa.array(mix(start[begins].view(np.uint64) + ids[rows].view(np.uint64) * _ODD).view(np.int64)), pa.array(ids[rows]),
         pa.array(hashes[rows]), pa.array(start[begins].astype(np.int32)), pa.array((stops - begins).astype(np.int32)),
         pa.nulls(len(begins), pa.binary())],
        names=["key", "doc_id", "text_hash", "start", "n", "edges"],
    )


def _later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From paths in the order of their keys, the spans whose edges start earlier elsewhere."""
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        known = batch.column("edges").is_null()
        yield batch.filter(known).select(["doc_id", "text_hash", "start", "n"])
        held.append(batch.filter(pc.invert(known)))
        rows += held[-1].num_rows
        if rows >= 1 << 18:
            table = pa.Table.from_batches(held).combine_chunks()
            keys = table["key"].to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))  # the last key may go on
            if cut:
                yield from _repeated(table.slice(0, cut))
                held = table.slice(cut).to_batches()
                rows = table.num_rows - cut
    if rows:
        yield from _repeated(pa.Table.from_batches(held).combine_chunks())


def _repeated(paths: pa.Table) -> Iterator[pa.RecordBatch]:
    keys = paths["key"].to_numpy()
    alone = np.ones(len(keys), bool)
    alone[1:] &= keys[1:] != keys[:-1]
    alone[:-1] &= keys[1:] != keys[:-1]
    paths = paths.filter(pa.array(~alone))
    if not paths.num_rows:
        return
    keys, ids, hashes, start, n = (paths[c].to_numpy() for c in ("key", "doc_id", "text_hash", "start", "n"))
    edge = np.frombuffer(b"".join(paths["edges"].to_pylist()), "<u8")
    row = np.repeat(np.arange(len(n)), n)
    at = start[row].astype(np.int64) + np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
    full = mix(keys.view(np.uint64)[row] + edge * _ODD)
    path = np.lexsort((hashes, ids))
    new = np.ones(len(n), bool)
    new[1:] = (ids[path[1:]] != ids[path[:-1]]) | (hashes[path[1:]] != hashes[path[:-1]])
    source = np.empty(len(n), np.int64)
    source[path] = np.cumsum(new)
    source = source[row]
    order = np.lexsort((at, source, full))
    head = np.ones(len(full), bool)
    head[1:] = full[order[1:]] != full[order[:-1]]
    first = order[np.maximum.accumulate(np.where(head, np.arange(len(full)), 0))]
    later = np.zeros(len(full), bool)
    later[order] = (source[order] != source[first]) | (at[order] != at[first])  # repeated rows have the first edge too
    found = np.flatnonzero(later)
    begins = _path_starts(row[found], at[found])
    stops = np.append(begins[1:], len(found))[: len(begins)]
    rows = row[found[begins]] if len(found) else np.empty(0, np.int64)
    yield pa.record_batch(
        [pa.array(ids[rows]), pa.array(hashes[rows]), pa.array(at[found[begins]].astype(np.int32)), pa.array((stops - begins).astype(np.int32))],
        names=["doc_id", "text_hash", "start", "n"],
    )


def _common(span: int):
    """Inner k-mers that at least a hundredth of a block's documents share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, documents in _blocks(batches):
            owner, _, _, inner = _edges(documents, span)
            pairs = np.unique(np.stack([inner, owner.astype(np.uint64)]), axis=1) if len(inner) else np.empty((2, 0), np.uint64)
            keys, counts = np.unique(pairs[0], return_counts=True)
            yield pa.record_batch([pa.array(keys[counts >= max(4, len(documents) / 100)].view(np.int64))], names=["key"])

    return run


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", span: int = 20) -> DataFrame:
    """One row per document, without the words of sequences that occur earlier.

    A word is removed if a sequence of ``span`` consecutive words that covers it also starts
    earlier: in a document with a smaller id, or before it in the same one. Sequences are
    compared in the input, not in what is left. Returns ``(doc_id, n_words, n_removed,
    text)``, the kept words joined by one space. Words are the runs between spaces, tabs and
    line breaks. A null text is empty; documents without an id count as the first, and rows
    that share an id follow the hash of their text. Of rows that repeat both id and text, one keeps
    its words; the others count as later. An empty table gives an empty result.
    """
    prepare_workers(docs.sparkSession)
    source = docs.select(
        F.col(id_col).cast("long").alias("__id"),
        F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63))).alias("doc_id"),
        F.coalesce(F.xxhash64(text_col), F.lit(0)).alias("text_hash"),
        F.col(text_col).cast("binary").alias("text"),
    )
    texts = source.select("doc_id", "text_hash", "text")
    # Only a hint for spreading the work; results don't depend on it.
    hint = texts.sample(0.02, seed=1).mapInArrow(_common(span), "key long").groupBy("key").count().orderBy(F.desc("count")).limit(100_000)
    common = np.array([r.key for r in hint.select("key").collect()], np.int64).view(np.uint64)

    paths = texts.mapInArrow(_path_finder(span, common), _PATHS)
    later = paths.repartition("key").sortWithinPartitions("key").mapInArrow(_later, "doc_id long, text_hash long, start int, n int")
    spans = later.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("start", "n")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, removed, kept = [], [], []
            for text, repeats, copy in zip(batch.column("text"), batch.column("spans").to_pylist(), batch.column("copy").to_pylist()):
                words = (text.as_py() or b"").split()
                keep = np.full(len(words), copy == 1 or len(words) < span)
                for r in repeats or ():
                    keep[r["start"] : r["start"] + r["n"] + span - 1] = False
                totals.append(len(words))
                removed.append(int(len(words) - keep.sum()))
                kept.append(b" ".join([words[i] for i in np.flatnonzero(keep)] if removed[-1] else words))
            yield pa.record_batch(
                [batch.column("__id"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary())],
                names=["doc_id", "n_words", "n_removed", "text"],
            )

    copies = Window.partitionBy("doc_id", "text_hash").orderBy("doc_id")  # has the partitioning of the join
    joined = source.join(spans, ["doc_id", "text_hash"], "left").withColumn("copy", F.row_number().over(copies))
    joined = joined.select("__id", "text", "spans", "copy")
    return joined.mapInArrow(cut, "doc_id long, n_words long, n_removed long, text binary").withColumn("text", F.col("text").cast("string"))
