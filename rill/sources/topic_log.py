"""A replayable stream over a message log stored as Parquet, with Kafka's semantics.

Rows are ``(topic, partition, offset, msg_key, value, msg_ts)``, as a consumer
receives them. The source subscribes to a list of topics; its offset is, per topic
and partition, the next offset to read (Kafka's convention), committed with the
query's checkpoint. Every micro-batch reads one input partition per topic partition.

Output columns follow Spark's Kafka source (``key, value, topic, partition, offset,
timestamp``), so the jobs downstream run unchanged on ``format("kafka")``.

Options:

* ``path``             -- Parquet file or folder of the log (required).
* ``subscribe``        -- comma-separated topics (required).
* ``startingOffsets``  -- ``earliest`` (default) or ``latest``; used only on a first
  start without a checkpoint.
* ``until_ts_ms``      -- serve only messages appended at or before this time (epoch
  ms); unset serves everything present.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from rill.session import ship_package

KAFKA_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"


def _file_ends(path: str, topics: list[str], until_ms: int | None) -> dict[tuple[str, int], list[int]]:
    """Per (topic, partition) in one file: [first offset, last offset + 1] of the served
    messages, folded batch by batch so memory stays bounded by the partition count."""
    import pyarrow as pa
    import pyarrow.compute as pc
    import pyarrow.dataset as ds

    cond = pc.field("topic").isin(topics)
    if until_ms is not None:
        cond = cond & (pc.field("msg_ts") <= pc.scalar(pa.scalar(until_ms, type=pa.timestamp("ms", tz="UTC"))))
    out: dict[tuple[str, int], list[int]] = {}
    scanner = ds.dataset(path, format="parquet").scanner(columns=["topic", "partition", "offset"], filter=cond)
    for batch in scanner.to_batches():
        if batch.num_rows == 0:
            continue
        grouped = pa.Table.from_batches([batch]).group_by(["topic", "partition"]).aggregate(
            [("offset", "min"), ("offset", "max")]
        )
        for row in grouped.to_pylist():
            key = (row["topic"], row["partition"])
            lo, hi = row["offset_min"], row["offset_max"] + 1
            if key in out:
                out[key] = [min(out[key][0], lo), max(out[key][1], hi)]
            else:
                out[key] = [lo, hi]
    return out


def _ends(path: str, topics: list[str], until_ms: int | None, cache: dict | None = None) -> dict[str, dict[str, list[int]]]:
    """Per topic and partition: [first offset, last offset + 1] of the served messages.

    Log files are immutable, so per-file results are kept in ``cache`` (when no time
    cut-off applies) and each call reads only files it has not seen.
    """
    import pyarrow.dataset as ds

    merged: dict[tuple[str, int], list[int]] = {}
    for f in ds.dataset(path, format="parquet").files:
        if cache is not None and until_ms is None:
            if f not in cache:
                cache[f] = _file_ends(f, topics, None)
            ends = cache[f]
        else:
            ends = _file_ends(f, topics, until_ms)
        for key, (lo, hi) in ends.items():
            merged[key] = [min(merged[key][0], lo), max(merged[key][1], hi)] if key in merged else [lo, hi]
    out: dict[str, dict[str, list[int]]] = {}
    for (topic, partition), v in merged.items():
        out.setdefault(topic, {})[str(partition)] = v
    return out


class OffsetRange(InputPartition):
    def __init__(self, path: str, topic: str, partition: int, start: int, end: int):
        self.path, self.topic, self.partition, self.start, self.end = path, topic, partition, start, end


class _Reader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.path = options["path"]
        self.topics = [t.strip() for t in options["subscribe"].split(",") if t.strip()]
        self.starting = options.get("startingOffsets", "earliest")
        until = options.get("until_ts_ms")
        self.until = int(until) if until not in (None, "") else None
        self._seen: dict = {}

    def initialOffset(self) -> dict:
        ends = _ends(self.path, self.topics, self.until, self._seen)
        pick = 0 if self.starting == "earliest" else 1
        return {t: {p: v[pick] for p, v in parts.items()} for t, parts in ends.items()}

    def latestOffset(self) -> dict:
        ends = _ends(self.path, self.topics, self.until, self._seen)
        return {t: {p: v[1] for p, v in parts.items()} for t, parts in ends.items()}

    def partitions(self, start: dict, end: dict):
        out = []
        for topic, parts in end.items():
            for p, stop in parts.items():
                begin = start.get(topic, {}).get(p, 0)
                if stop > begin:
                    out.append(OffsetRange(self.path, topic, int(p), int(begin), int(stop)))
        return out

    def read(self, part: OffsetRange):
        import pyarrow as pa
        import pyarrow.compute as pc
        import pyarrow.dataset as ds

        cond = (
            (pc.field("topic") == part.topic)
            & (pc.field("partition") == part.partition)
            & (pc.field("offset") >= part.start)
            & (pc.field("offset") < part.end)
        )
        cols = ["msg_key", "value", "topic", "partition", "offset", "msg_ts"]
        target = pa.schema([
            ("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()),
            ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC")),
        ])
        for batch in ds.dataset(part.path, format="parquet").scanner(columns=cols, filter=cond).to_batches():
            arrays = [col.cast(field.type) for col, field in zip(batch.columns, target)]
            yield pa.RecordBatch.from_arrays(arrays, schema=target)

    def commit(self, end: dict) -> None:
        return None


class TopicLogSource(DataSource):
    """A Parquet message log read as a subscribed, replayable stream."""

    @classmethod
    def name(cls) -> str:
        return "topiclog"

    def schema(self) -> str:
        return KAFKA_SCHEMA

    def streamReader(self, schema):
        return _Reader(self.options)


def topic_stream(spark: SparkSession, path: str, topics: list[str], starting: str = "earliest",
                 until_ts_ms: int | None = None) -> DataFrame:
    """Subscribe to ``topics`` of the log at ``path``."""
    ship_package(spark)
    spark.dataSource.register(TopicLogSource)
    reader = (
        spark.readStream.format("topiclog")
        .option("path", path)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting)
    )
    if until_ts_ms is not None:
        reader = reader.option("until_ts_ms", until_ts_ms)
    return reader.load()
