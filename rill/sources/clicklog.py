"""A replayable stream source over a click log stored as Parquet, ordered by ``seq``.

The offset is the last ``seq`` served. Each micro-batch serves the range
``(last served, newest available]``, cut into seq ranges that executors read in
parallel (one input partition each, opening only the files whose seq range overlaps
and filtering row groups by their statistics). The
offset is committed with the query's checkpoint, so a restarted query resumes right
after the last committed batch, and a replayed batch reads exactly the same range.

Register once per session with :func:`register`, then::

    spark.readStream.format("clicklog").option("path", ...).load()

Options:

* ``path``               -- Parquet file or folder holding the click log (required).
* ``seq_per_partition``  -- width of the seq range of one input partition.
* ``until_seq``          -- serve nothing above this seq (a backfill in steps); unset
  serves everything present.

As a batch source (``spark.read.format("clicklog")``) it reads the whole log with the
same partitioning, and skips files and row groups outside of filters on ``seq`` if
``spark.sql.python.filterPushdown.enabled`` is set. With the option ``readers`` = n it is read by n
parallel readers instead, one input partition each: reader i takes the clicks at positions i, i + n,
i + 2n, ... in order of ``seq`` and tells its number in an additional column ``source_shard``.
"""

from __future__ import annotations

import re
from functools import lru_cache

from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    EqualTo,
    GreaterThan,
    GreaterThanOrEqual,
    InputPartition,
    LessThan,
    LessThanOrEqual,
)

from rill.session import ship_package

CLICK_SCHEMA = "seq bigint, user_name string, url string, ts_ms bigint, reader int"
_COLUMNS = ["seq", "user_name", "url", "ts_ms", "reader"]
_NOTHING = -(1 << 63)
_BATCH_ROWS = 20_000
_REMOTE = re.compile(r"(?!file:)[A-Za-z][A-Za-z0-9+.-]*://")


def _files(path: str) -> list[str]:
    import pyarrow.dataset as ds

    if _REMOTE.match(path):
        raise ValueError(f"{path}: mount the folder that holds the click log; this source reads mounted files only")
    return list(ds.dataset(path, format="parquet").files)


@lru_cache(maxsize=1 << 20)
def _bounds_of(file: str, size: int, changed_ns: int) -> tuple[int, int] | None:
    """Smallest and largest ``seq`` of one file, from its footer; read once per state of the file."""
    import pyarrow.parquet as pq

    meta = pq.ParquetFile(file).metadata
    column = meta.schema.names.index("seq")
    groups = [meta.row_group(g).column(column).statistics for g in range(meta.num_row_groups)]
    if any(stats is None or not stats.has_min_max for stats in groups):
        raise ValueError(f"{file}: seq has no statistics")
    return (min(s.min for s in groups), max(s.max for s in groups)) if groups else None


def file_bounds(path: str) -> list[tuple[str, int, int]]:
    """``(file, smallest seq, largest seq)`` of every Parquet file, from footers only."""
    import os

    found = [(f, _bounds_of(f, (state := os.stat(f)).st_size, state.st_mtime_ns)) for f in _files(path)]
    return [(f, *bounds) for f, bounds in found if bounds is not None]


def seq_bounds(path: str) -> tuple[int | None, int | None]:
    """Smallest and largest ``seq`` in the log, from Parquet footers only."""
    bounds = file_bounds(path)
    if not bounds:
        return None, None
    return min(b[1] for b in bounds), max(b[2] for b in bounds)


class SeqRange(InputPartition):
    def __init__(self, files: list[str], lo: int, hi: int):
        self.files, self.lo, self.hi = files, lo, hi


def _ranges(path: str, start: int, end: int, width: int) -> list[SeqRange]:
    """Seq ranges covering ``(start, end]``, each with only the files that overlap it."""
    waiting = sorted((f for f in file_bounds(path) if f[2] > start and f[1] <= end), key=lambda f: f[1], reverse=True)
    out, current, lo = [], [], start + 1
    while current or waiting:
        if not current:
            lo = max(lo, waiting[-1][1])  # skip what no file holds
        hi = min(lo + width - 1, end)
        while waiting and waiting[-1][1] <= hi:
            current.append(waiting.pop())
        out.append(SeqRange([f for f, _, _ in current], lo, hi))
        lo = hi + 1
        current = [f for f in current if f[2] >= lo and lo <= end]
    return out


def _read_range(part: SeqRange):
    """The clicks of a range in small batches, so that memory doesn't grow with files or their row groups."""
    import pyarrow as pa
    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    target = pa.schema([
        ("seq", pa.int64()), ("user_name", pa.string()), ("url", pa.string()), ("ts_ms", pa.int64()),
        ("reader", pa.int32()),
    ])
    for file in part.files:
        with pq.ParquetFile(file, buffer_size=1 << 20, pre_buffer=False) as log:
            column = log.metadata.schema.names.index("seq")
            seqs = [log.metadata.row_group(g).column(column).statistics for g in range(log.num_row_groups)]
            groups = [g for g, s in enumerate(seqs) if s.max >= part.lo and s.min <= part.hi]
            for batch in log.iter_batches(_BATCH_ROWS, groups, target.names, use_threads=False) if groups else ():
                seq = batch.column("seq")
                batch = batch.filter(pc.and_(pc.greater_equal(seq, part.lo), pc.less_equal(seq, part.hi)))
                if batch.num_rows:
                    yield pa.RecordBatch.from_arrays([batch.column(f.name).cast(f.type) for f in target], schema=target)


class _StreamReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.path = options["path"]
        self.width = int(options.get("seq_per_partition", 1 << 20))
        self.until = int(options["until_seq"]) if options.get("until_seq") not in (None, "") else None

    def initialOffset(self) -> dict:
        return {"seq": _NOTHING}

    def latestOffset(self) -> dict:
        _, hi = seq_bounds(self.path)
        if hi is None:
            return {"seq": _NOTHING}
        return {"seq": hi if self.until is None else min(hi, self.until)}

    def partitions(self, start: dict, end: dict):
        return _ranges(self.path, int(start["seq"]), int(end["seq"]), self.width)

    def read(self, partition: SeqRange):
        return _read_range(partition)

    def commit(self, end: dict) -> None:
        return None


class _BatchReader(DataSourceReader):
    def __init__(self, options: dict):
        self.path = options["path"]
        self.width = int(options.get("seq_per_partition", 1 << 20))
        self.after, self.until = _NOTHING, None

    def pushFilters(self, filters):
        """Narrow the range by the filters on ``seq``; Spark applies those that are handed back."""
        for f in filters:
            if getattr(f, "attribute", None) == ("seq",) and isinstance(f, (EqualTo, GreaterThan, GreaterThanOrEqual)):
                self.after = max(self.after, f.value - (not isinstance(f, GreaterThan)))
            if getattr(f, "attribute", None) == ("seq",) and isinstance(f, (EqualTo, LessThan, LessThanOrEqual)):
                last = f.value - isinstance(f, LessThan)
                self.until = last if self.until is None else min(self.until, last)
            yield f

    def partitions(self):
        _, hi = seq_bounds(self.path)
        hi = hi if None in (hi, self.until) else min(hi, self.until)
        return [] if hi is None else _ranges(self.path, self.after, hi, self.width)

    def read(self, partition: SeqRange):
        return _read_range(partition)


class Share(InputPartition):
    def __init__(self, reader: int):
        self.reader = reader


def _stretches(path: str) -> list[list[tuple[str, int]]]:
    """Row groups as ``(file, number)`` in order of ``seq``; those that overlap come together."""
    import pyarrow.parquet as pq

    groups = []
    for file in _files(path):
        meta = pq.ParquetFile(file).metadata
        column = meta.schema.names.index("seq")
        for g in range(meta.num_row_groups):
            if meta.row_group(g).num_rows:
                stats = meta.row_group(g).column(column).statistics
                groups.append((stats.min, stats.max, file, g))
    out, last = [], None
    for low, high, file, g in sorted(groups):
        if last is None or low > last:
            out.append([])
        out[-1].append((file, g))
        last = high if last is None else max(last, high)
    return out


class _SharedReader(DataSourceReader):
    """Deals the clicks to a given number of readers in turn.

    A log is written in order, so its row groups hardly overlap, and a reader needs the memory of
    few. Positions follow from the numbers of rows before, so no rows are exchanged.
    """

    def __init__(self, options: dict):
        self.path, self.readers = options["path"], int(options["readers"])

    def partitions(self):
        return [Share(i) for i in range(self.readers)]

    def read(self, partition: Share):
        import pyarrow as pa
        import pyarrow.parquet as pq

        position = 0
        for groups in _stretches(self.path):
            rows = pa.concat_tables(pq.ParquetFile(file).read_row_group(g, _COLUMNS) for file, g in groups).sort_by("seq")
            first = (partition.reader - position) % self.readers
            position += rows.num_rows
            own = rows.take(pa.array(range(first, rows.num_rows, self.readers), pa.int64()))
            own = own.select(_COLUMNS).cast(pa.schema(zip(_COLUMNS, (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int32()))))
            own = own.append_column("source_shard", pa.array([partition.reader] * own.num_rows, pa.int32()))
            yield from own.to_batches(max_chunksize=10_000)


class ClickLogSource(DataSource):
    """Click log by seq range, as a batch or a replayable stream."""

    @classmethod
    def name(cls) -> str:
        return "clicklog"

    def schema(self) -> str:
        return f"{CLICK_SCHEMA}, source_shard int" if "readers" in self.options else CLICK_SCHEMA

    def reader(self, schema):
        return _SharedReader(self.options) if "readers" in self.options else _BatchReader(self.options)

    def streamReader(self, schema):
        return _StreamReader(self.options)


def register(spark: SparkSession) -> None:
    """Make ``format("clicklog")`` available in this session."""
    ship_package(spark)
    spark.dataSource.register(ClickLogSource)


def click_stream(spark: SparkSession, path: str, until_seq: int | None = None, seq_per_partition: int = 1 << 20):
    """The click log at ``path`` as a stream in ascending seq."""
    register(spark)
    reader = spark.readStream.format("clicklog").option("path", path).option("seq_per_partition", seq_per_partition)
    if until_seq is not None:
        reader = reader.option("until_seq", until_seq)
    return reader.load()
