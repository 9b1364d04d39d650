"""User code over rows: map, filter, flat-map and a per-key running reduce.

Prefer the built-in column operators elsewhere in this package; these exist for
logic that cannot be written as a ``Column``. All of them move data to Python in
Arrow batches (``pandas_udf``, ``mapInArrow``), never one row per call across the
JVM boundary.

:func:`running_reduce` is a left fold per key in arrival order: the key's first row is
the seed and every step is emitted. Given a function that merges two accumulators, a key with
very many rows is folded by many tasks; without one its rows go to one task, streamed in batches
with only the current accumulator in memory. When the fold is a sum, min or max, use
:func:`rill.operators.scan.keyed_running`, which needs no Python.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rill.operators.scan import ROWS_PER_BLOCK, with_blocks
from rill.session import materialize, ship_package


def map_column(df: DataFrame, fn: Callable[..., pd.Series], columns: list[str], return_type: str, name: str) -> DataFrame:
    """Add ``name`` = ``fn(*series)``, a vectorized function of the ``columns`` as pandas Series."""
    ship_package(df.sparkSession)
    udf = F.pandas_udf(fn, return_type)
    return df.withColumn(name, udf(*[F.col(c) for c in columns]))


def filter_rows(df: DataFrame, predicate: Callable[..., pd.Series], columns: list[str]) -> DataFrame:
    """Rows for which ``predicate(*series)`` is true (null counts as false)."""
    ship_package(df.sparkSession)
    udf = F.pandas_udf(predicate, "boolean")
    return df.where(F.coalesce(udf(*[F.col(c) for c in columns]), F.lit(False)))


def _arrow_schema(df: DataFrame, schema: str):
    from pyspark.sql.pandas.types import to_arrow_schema

    struct = df.sparkSession.createDataFrame([], schema).schema
    return to_arrow_schema(struct)


def flat_map(df: DataFrame, fn: Callable[[dict], Iterable[tuple]], schema: str) -> DataFrame:
    """Rows produced by ``fn(row_as_dict)``, any number per input row, in ``schema``."""
    ship_package(df.sparkSession)
    target = _arrow_schema(df, schema)

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            out = [r for rec in batch.to_pylist() for r in fn(rec)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in out], f.type) for i, f in enumerate(target)], schema=target
            )

    return df.mapInArrow(run, schema)


def _fold(df: DataFrame, keys: list[str], order: str, fn: Callable[[dict, dict], dict], schema: str, emit: str) -> DataFrame:
    """Fold the rows of each combination of ``keys`` in ``order``, starting from a row without ``__is_row``.

    Emits the accumulator after ``each`` row, the one that the ``last`` row leaves, or the one
    that each row finds ``before`` it.
    """
    target = _arrow_schema(df, schema)
    names = target.names
    ordered = df.repartition(*keys).sortWithinPartitions(*[F.col(k).asc_nulls_first() for k in keys], "__is_row", F.col(order).asc())

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        def rows_of(out: list[dict]):
            return pa.RecordBatch.from_arrays([pa.array([a.get(n) for a in out], f.type) for n, f in zip(names, target)], schema=target)

        current, acc = None, None
        for batch in batches:
            out = []
            for rec in batch.to_pylist():
                group, is_row = tuple(rec[k] for k in keys), rec.pop("__is_row")
                first = group != current
                if first and acc is not None and emit == "last":
                    out.append(acc)
                if not first and emit == "before":
                    out.append(acc | {"__block": rec["__block"]})
                acc = {n: rec.get(n) for n in names} if first else fn(acc, rec)
                if emit == "last":
                    acc = acc | {"__block": rec["__block"]}
                current = group
                if is_row and emit == "each":
                    out.append(acc)
            yield rows_of(out)
        if acc is not None and emit == "last":
            yield rows_of([acc])

    return ordered.mapInArrow(run, schema)


def running_reduce(
    df: DataFrame,
    key: str,
    order: str,
    fn: Callable[[dict, dict], dict],
    schema: str,
    carry: DataFrame | None = None,
    merge: Callable[[dict, dict], dict] | None = None,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Fold ``fn(accumulator, row) -> accumulator`` over each key's rows in ``order``.

    The first row of a key (as a dict of ``schema``'s fields) is its seed; every
    accumulator is emitted, one output row per input row, in ``schema``. ``carry`` holds, in
    ``schema``, the accumulators that earlier input left, at most one per key.

    ``merge(a, b)`` returns the accumulator of two stretches of rows, ``b`` right after ``a``. With
    it, keys of more than ``rows_per_block`` rows are cut into blocks by ``order``, which must then be
    an integer. Each block is folded on its own, the results are merged to what every block starts
    from, and a second fold emits the rows. Accumulators must keep the key.
    """
    ship_package(df.sparkSession)
    if merge is None:
        df, carry = (None if d is None else d.withColumn("__block", F.lit(None).cast("long")) for d in (df, carry))
    else:
        df, carry = with_blocks(df, key, order, rows_per_block, carry)
    rows = df.withColumn("__is_row", F.lit(True))
    if carry is not None:
        carry = carry.withColumn("__is_row", F.lit(False))
        rows = rows.unionByName(carry.where("__block is null"), allowMissingColumns=True)
    if merge is not None:
        blocks = f"{schema}, __block long"
        ends = _fold(rows.where("__block is not null"), [key, "__block"], order, fn, blocks, "last")
        if carry is not None:
            ends = ends.unionByName(carry.where("__block = -1").drop("__is_row"))
        starts = _fold(ends.withColumn("__is_row", F.lit(True)), [key], "__block", merge, blocks, "before")
        starts = materialize(starts, "folds").withColumn("__is_row", F.lit(False))
        rows = rows.unionByName(starts, allowMissingColumns=True)
    return _fold(rows, [key, "__block"], order, fn, schema, "each")

