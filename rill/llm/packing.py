"""Documents packed into token sequences of bounded length, with little padding.

Every partition keeps a fixed number of open windows. A document goes to the window where it
fits best; if it fits nowhere, the fullest window is closed and a new one opened. Documents
longer than a window fill whole windows first. What is left in open windows at the end of
each partition is merged across partitions, where pieces are cut to fill every window.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rill.llm.tokens import word_encoder
from rill.session import materialize, prepare_workers

_PIECE = {
    "doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(), "doc_tokens": pa.int64(),
    "sequence_id": pa.int64(), "offset": pa.int64(), "ids": pa.binary(),
}
_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"
#: Partitions whose left-over windows are merged in one task.
_MERGED = 16


class OpenWindows:
    """At most ``count`` windows of ``size`` tokens that still take pieces."""

    def __init__(self, size: int, count: int, first_id: int):
        self.size, self.count, self.next_id = size, count, first_id
        self._free: list[tuple[int, int]] = []  # (free tokens, sequence), in rising order
        self._held: dict[int, list[tuple]] = {}

    def place(self, piece: tuple, length: int) -> list[tuple]:
        """Places a piece; returns the pieces of a window that had to be closed, if any."""
        if length == self.size:
            self.next_id += 1
            return [(*piece, self.next_id - 1, 0)]
        closed: list[tuple] = []
        at = bisect_left(self._free, (length, -1))
        if at == len(self._free):
            if len(self._free) == self.count:
                closed = self._held.pop(self._free.pop(0)[1])
            free, sequence = self.size, self.next_id
            self.next_id += 1
            self._held[sequence] = []
        else:
            free, sequence = self._free.pop(at)
        self._held[sequence].append((*piece, sequence, self.size - free))
        if free > length:
            insort(self._free, (free - length, sequence))
        else:
            closed = closed + self._held.pop(sequence)
        return closed

    def rest(self) -> Iterable[tuple]:
        """The pieces in windows that are still open."""
        return (piece for pieces in self._held.values() for piece in pieces)


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text", size: int = 4096, open_windows: int = 64
) -> DataFrame:
    """One row per piece: where it begins in its document, and its place in a sequence.

    ``tokenizer`` is a file that every worker can read. A document's tokens are those of its
    text, then ``end_id``; a null text has only the latter. ``ids_crc32`` is the checksum of
    the piece's ids as little-endian unsigned 32-bit integers.
    """
    prepare_workers(docs.sparkSession)
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        windows = OpenWindows(size, open_windows, TaskContext.get().partitionId() << 36)
        for batch in batches:
            done: list[tuple] = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encoder.encode(text.as_py() or "") + end
                total = len(ids) // 4
                for start in range(0, total, size):
                    part = ids[4 * start : 4 * (start + size)]
                    length = len(part) // 4
                    done += windows.place((doc_id, start, length, zlib.crc32(part), total, part), length)
            yield _rows(done, with_ids=False)
        yield _rows(windows.rest(), with_ids=True)

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    pieces = materialize(source.mapInArrow(run, _SCHEMA), "packing")
    left = pieces.where("ids is not null")
    left = left.groupBy(F.expr(f"(sequence_id >> 36) div {_MERGED}").alias("task")).applyInArrow(_merger(size), _SCHEMA)
    return pieces.where("ids is null").union(left).drop("ids")


def _rows(pieces: Iterable[tuple], with_ids: bool) -> pa.RecordBatch:
    rows = [(*p[:5], p[6], p[7], p[5] if with_ids else None) for p in pieces]
    columns = list(zip(*rows)) or [()] * len(_PIECE)
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, _PIECE.values())], names=list(_PIECE))


def _merger(size: int):
    """Joins the pieces of left-over windows end to end, cut wherever a window is full."""

    def merge(left: pa.Table) -> pa.Table:
        left = left.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
        sequences = iter(sorted(set(left["sequence_id"].to_pylist())))  # merging needs no more than there were
        rows, sequence, offset = [], next(sequences), 0
        for doc_id, start, total, ids in zip(*(left[c].to_pylist() for c in ("doc_id", "start", "doc_tokens", "ids"))):
            while ids:
                if offset == size:
                    sequence, offset = next(sequences), 0
                part, ids = ids[: 4 * (size - offset)], ids[4 * (size - offset) :]
                length = len(part) // 4
                rows.append((doc_id, start, length, zlib.crc32(part), total, None, sequence, offset))
                start, offset = start + length, offset + length
        return pa.Table.from_batches([_rows(rows, with_ids=False)])

    return merge
