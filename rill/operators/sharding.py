"""Table sharding: add a ``shard`` column and place every row in partition ``shard``.

Each function returns rows whose ``spark_partition_id()`` equals their ``shard``, so
``write.partitionBy("shard")`` or a per-partition delivery sees exactly one shard per
task. Placement uses ``repartitionById``, which sends a row to the partition its
integer id names; hashing the id again (``repartition(n, col)``) would not.

A shard is one task, however large the table is. Rows therefore travel as blocks of
compressed columns, a fraction of their size as rows, and are unpacked in small batches.

Positions ("the k-th row in arrival order") come from a global prefix count, not from
a single-partition ``row_number``.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from rill.operators.scan import ROWS_PER_BLOCK, count_so_far, global_running, keyed_running
from rill.session import ship_package

_BLOCK_ROWS, _BLOCK_BYTES, _BATCH_ROWS = 400_000, 64 << 20, 10_000


def _compressed(table) -> bytes:
    import pyarrow as pa
    import pyarrow.parquet as pq

    whole = [f.name for f in table.schema if pa.types.is_integer(f.type) or pa.types.is_timestamp(f.type)]
    others = [name for name in table.column_names if name not in whole]
    out = pa.BufferOutputStream()
    pq.write_table(table, out, compression="zstd", use_dictionary=others or False,
                   column_encoding={name: "DELTA_BINARY_PACKED" for name in whole} or None)
    return out.getvalue().to_pybytes()


def _pack(df: DataFrame, shard: str | None = None) -> DataFrame:
    """``df`` as blocks of compressed columns, each with rows of one ``shard``; without it, of any."""

    def blocks(batches: list):
        import pyarrow as pa
        import pyarrow.compute as pc

        table = pa.Table.from_batches(batches)
        if shard is None:
            return pa.RecordBatch.from_arrays([pa.array([_compressed(table)], pa.binary())], ["block"])
        table = table.take(pc.sort_indices(table[shard]))
        counts = sorted((c["values"], c["counts"]) for c in pc.value_counts(table[shard]).to_pylist())
        table, packed, start = table.drop_columns([shard]), [], 0
        for _, count in counts:
            packed.append(_compressed(table.slice(start, count)))
            start += count
        ids = pa.array([value for value, _ in counts], pa.int32())
        return pa.RecordBatch.from_arrays([pa.array(packed, pa.binary()), ids], ["block", shard])

    def pack(batches: Iterator) -> Iterator:
        waiting, rows, size = [], 0, 0
        for batch in batches:
            waiting.append(batch)
            rows, size = rows + batch.num_rows, size + batch.nbytes
            if rows >= _BLOCK_ROWS or size >= _BLOCK_BYTES:
                yield blocks(waiting)
                waiting, rows, size = [], 0, 0
        if rows:
            yield blocks(waiting)

    ship_package(df.sparkSession)
    return df.mapInArrow(pack, "block binary" if shard is None else f"block binary, `{shard}` int")


def _unpack(blocks: DataFrame, schema: StructType, shard: str) -> DataFrame:
    """The rows of ``blocks``, with the columns of ``schema``, in the partitions that the blocks are in."""

    def unpack(batches: Iterator) -> Iterator:
        import pyarrow as pa
        import pyarrow.parquet as pq

        for batch in batches:
            for block, to in zip(batch.column("block"), batch.column(shard)):
                for rows in pq.ParquetFile(pa.BufferReader(block.as_buffer())).iter_batches(_BATCH_ROWS, use_threads=False):
                    yield rows.append_column(shard, pa.repeat(to, rows.num_rows))

    sent = [f for f in schema if f.name != shard]
    rows = blocks.mapInArrow(unpack, StructType([*sent, StructField(shard, IntegerType(), False)]))
    return rows.select(*schema.names)


def place_by_shard(df: DataFrame, n: int, shard: Column, name: str = "shard", drop: str = "") -> DataFrame:
    """Add ``name`` = ``shard`` (an integer in ``0..n-1``; null means 0) and put each row
    in that partition, without the column ``drop``, which ``shard`` may be made from."""
    tagged = df.withColumn(name, F.coalesce(shard.cast("int"), F.lit(0))).drop(drop)
    return _unpack(_pack(tagged, name).repartitionById(n, F.col(name)), tagged.schema, name)


def arrival_position(df: DataFrame, order: str = "seq", name: str = "position") -> DataFrame:
    """Add ``name``: the zero-based rank of each row in ``order`` (gaps in ``order`` ignored)."""
    counted = global_running(df, [order], [count_so_far("__pos")])
    return counted.withColumn(name, F.col("__pos") - 1).drop("__pos")


def shard_random(df: DataFrame, n: int = 4, seed: int = 42, order: str = "seq") -> DataFrame:
    """Pseudo-random but repeatable shard from ``order`` and ``seed`` only.

    A hash, unlike ``rand()``, gives a retried task the same shards.
    """
    return place_by_shard(df, n, F.pmod(F.xxhash64(F.col(order), F.lit(seed)), F.lit(n)))


def shard_round_robin(df: DataFrame, n: int = 4, order: str = "seq") -> DataFrame:
    """Deal rows in ``order`` over ``n`` shards in turn: shard = position mod n."""
    positioned = arrival_position(df, order, "__position")
    return place_by_shard(positioned, n, F.pmod(F.col("__position"), F.lit(n)), drop="__position")


def shard_rescale(
    df: DataFrame, k: int = 2, source: str = "reader", n_sources: int = 4, order: str = "seq",
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Scale ``n_sources`` source shards up to ``n_sources * k`` targets.

    Source ``r`` deals its rows, in ``order``, over its own targets ``r*k .. r*k+k-1``
    only. The per-source position is a keyed prefix count; sources are few and large,
    so they are split into blocks like any hot key.
    """
    counted = keyed_running(df, [source], [order], [count_so_far("__pos")], rows_per_block=rows_per_block)
    shard = F.col(source) * F.lit(k) + F.pmod(F.col("__pos") - 1, F.lit(k))
    return place_by_shard(counted, n_sources * k, shard, drop="__pos").select(*df.columns, "shard")


def shard_broadcast(df: DataFrame, n: int = 4) -> DataFrame:
    """Copy every row to each of ``n`` shards (row count times ``n``)."""
    copies = _pack(df.drop("shard")).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    return _unpack(copies.repartitionById(n, F.col("shard")), df.withColumn("shard", F.lit(0)).schema, "shard")


def shard_custom(df: DataFrame, n: int, shard_of_key: Column) -> DataFrame:
    """Shard picked by a user expression of a user key, e.g. ``pmod(ts_ms, 2)``."""
    return place_by_shard(df, n, shard_of_key)


def key_by(df: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """Bring all rows with equal ``key`` (null is one key) into the same partition.

    Rows are unchanged; a partition may hold several keys.
    """
    return df.repartition(partitions, key) if partitions else df.repartition(key)
