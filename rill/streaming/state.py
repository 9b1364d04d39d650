"""Exactly-once micro-batch state kept as tables on the shared file system.

A streaming job that runs batch operators inside ``foreachBatch`` keeps what later
batches need (per-key totals, a running maximum, the current leader) in a
:class:`CarryTable`: one folder per batch id. Batch ``b`` reads the newest version
written by a batch before ``b`` and writes version ``b``. A replayed batch (after a
failure, or a restart that re-runs the last uncommitted batch) therefore reads the
same carry and rewrites the same outputs, so results never depend on where the job
stopped.

:class:`BatchOutputTable` holds an append-only result with one folder per batch id,
overwritten on replay. :class:`VersionedTable` holds a keyed result that is upserted
every batch.

Listing uses the Hadoop file system of the session, so the folders may live on HDFS
or an object store.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_BATCH_DIR = re.compile(r"^batch=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def committed_batches(spark: SparkSession, root: str) -> list[int]:
    """Batch ids under ``root`` whose write finished (a ``_SUCCESS`` marker exists)."""
    fs, jroot = _fs(spark, root)
    if not fs.exists(jroot):
        return []
    out = []
    for status in fs.listStatus(jroot):
        name = status.getPath().getName()
        m = _BATCH_DIR.match(name)
        if m and status.isDirectory() and fs.exists(status.getPath().suffix("/_SUCCESS")):
            out.append(int(m.group(1)))
    return sorted(out)


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id:020d}"


class CarryTable:
    """State carried from one micro-batch to the next, versioned by batch id."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark, self.root, self.schema = spark, root, schema

    def before(self, batch_id: int) -> DataFrame | None:
        """The newest carry written by a batch before ``batch_id``, or None at the start."""
        earlier = [b for b in committed_batches(self.spark, self.root) if b < batch_id]
        if not earlier:
            return None
        return self.spark.read.schema(self.schema).parquet(_batch_path(self.root, earlier[-1]))

    def write(self, batch_id: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(_batch_path(self.root, batch_id))

    def latest(self) -> DataFrame | None:
        return self.before(1 << 62)


class BatchOutputTable:
    """Append-only output with one folder per batch id; a replay overwrites its folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def write(self, batch_id: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(_batch_path(self.root, batch_id))

    def read(self, schema: str, since: int = 0, before: int = 1 << 62) -> DataFrame:
        """The rows of every committed batch (from ``since`` on, and before ``before``)."""
        batches = [b for b in committed_batches(self.spark, self.root) if since <= b < before]
        if not batches:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[_batch_path(self.root, b) for b in batches])


class VersionedTable:
    """A keyed table to which every batch writes only the rows that changed.

    Reading takes the newest row of each key (null keys match each other). Every
    ``compact_every`` batches the whole table is written once, so that a read never looks
    at more than that many batches of changes.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str], schema: str, compact_every: int = 32):
        self.spark, self.keys, self.schema, self.compact_every = spark, keys, schema, compact_every
        self.columns = spark.createDataFrame([], schema).columns
        self._changes = BatchOutputTable(spark, f"{root}/changes")
        self._whole = BatchOutputTable(spark, f"{root}/whole")

    def upsert(self, batch_id: int, changes: DataFrame) -> None:
        self._changes.write(batch_id, changes.select(*self.columns, F.lit(batch_id).cast("long").alias("__batch")))
        if batch_id % self.compact_every == self.compact_every - 1:
            self._whole.write(batch_id, self._newest(batch_id + 1))

    def changed_in(self, batch_id: int) -> DataFrame:
        """The rows that batch ``batch_id`` wrote."""
        return self._changes.read(self.schema, batch_id, batch_id + 1)

    def _newest(self, before: int) -> DataFrame:
        schema = f"{self.schema}, __batch bigint"
        whole = [b for b in committed_batches(self.spark, self._whole.root) if b < before - 1]
        since = whole[-1] if whole else -1
        rows = self._changes.read(schema, since + 1, before)
        if whole:
            rows = rows.unionByName(self._whole.read(schema, since, since + 1))
        rest = [c for c in self.columns if c not in self.keys] + ["__batch"]
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*rest), "__batch").alias("__row"))
        return newest.select(*self.keys, "__row.*").select(*self.columns, "__batch")

    def read(self, before: int = 1 << 62) -> DataFrame:
        """The table as the batches before ``before`` left it."""
        return self._newest(before).drop("__batch")
