"""Prefix scans: running aggregates in arrival order without a single-task window.

A running aggregate emits one value per row: the fold of every earlier row of the
same key (or of the whole table) up to this one. Written naively as
``Window.partitionBy(key).orderBy(seq)`` a hot key lands in one task, and a global
running value (no key) lands the whole table in one task.

Both scans here cut the order into *blocks* of about ``rows_per_block`` rows, so the number
of blocks follows the number of rows. A partial aggregation gives every block its total; a
prefix over the totals gives what each block starts from. These starting values join the
rows as one more row at the head of their block, and an ordinary window per block gives the
result (Blelloch's two-level prefix sum). Every aggregate is a monoid: ``sum``, ``min`` or
``max`` over a column, which may be a struct (lexicographic order), so "first url",
"click with the latest timestamp" and "leader so far" are all expressible.

* :func:`keyed_running` cuts every key with more than ``rows_per_block`` rows. The table of
  these keys is written once, so Spark knows its size and broadcasts it only if it is small.
* :func:`global_running` cuts the whole table.

Blocks are spread over as many partitions as the number of rows asks for, so that a task's
memory doesn't grow with the table.

Both accept an optional *carry-in* (the state left by earlier micro-batches) so that
streaming jobs produce exactly the batch result.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rill.session import materialize

ROWS_PER_BLOCK = 200_000
_FOLDS = {"sum": F.sum, "min": F.min, "max": F.max}


@dataclass(frozen=True)
class Running:
    """One running aggregate: fold ``value`` with ``how`` and name the result ``name``."""

    name: str
    value: Column
    how: str

    def __post_init__(self) -> None:
        if self.how not in _FOLDS:
            raise ValueError(f"how must be one of {tuple(_FOLDS)}, got {self.how!r}")


def count_so_far(name: str) -> Running:
    """Number of rows so far, this one included."""
    return Running(name, F.lit(1).cast("long"), "sum")


def combine(how: str, carry: Column, local: Column) -> Column:
    """Fold an earlier partial result ``carry`` into ``local``; nulls mean 'nothing yet'."""
    if how == "sum":
        return F.coalesce(carry + local, carry, local)
    if how == "min":
        return F.least(carry, local)
    return F.greatest(carry, local)


def _with_values(df: DataFrame, order: list[str], aggs: list[Running], block_by: Column | None) -> DataFrame:
    at = (block_by if block_by is not None else F.col(order[0])).cast("long")
    return df.select("*", at.alias("__at"), *[a.value.alias(f"__v{i}") for i, a in enumerate(aggs)])


def _folded(aggs: list[Running], window=None) -> list[Column]:
    folds = [_FOLDS[a.how](f"__v{i}") for i, a in enumerate(aggs)]
    return [(f if window is None else f.over(window)).alias(f"__v{i}") for i, f in enumerate(folds)]


def _width(extent: str, rows_per_block: int) -> str:
    """SQL: how much of the order one block covers, given the struct or prefix ``extent``.

    Positions are divided by four everywhere, so that their differences can't overflow.
    """
    return f"({extent}hi div 4 - {extent}lo div 4) div ceil({extent}n / {rows_per_block}) + 1"


def partitions_for(df: DataFrame, rows: int, rows_per_task: int = ROWS_PER_BLOCK) -> int:
    """Spark's usual number of shuffle partitions, or more if ``rows`` rows would be too many for them."""
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows // rows_per_task))


def _run_blocks(
    rows: DataFrame, starts: DataFrame, block: list[str], order: list[str], aggs: list[Running], inclusive: bool,
    columns: list[str], n: int,
) -> DataFrame:
    """Fold every block from its starting value, a row that sorts before all others; ``n`` is the number of rows."""
    both = rows.withColumn("__is_row", F.lit(True)).unionByName(
        starts.withColumn("__is_row", F.lit(False)), allowMissingColumns=True
    )
    if n > ROWS_PER_BLOCK * partitions_for(both, 0):
        both = both.repartition(partitions_for(both, n), *block)
    so_far = Window.partitionBy(*block).orderBy("__is_row", *order)
    so_far = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    folded = [_FOLDS[a.how](f"__v{i}").over(so_far).alias(f"__r{i}") for i, a in enumerate(aggs)]
    return both.select("*", *folded).where("__is_row").select(
        *columns, *[F.col(f"__r{i}").alias(a.name) for i, a in enumerate(aggs)]
    )


def _same_key(rows: DataFrame, cuts: DataFrame, keys: list[str]) -> Column:
    same = [rows[k].eqNullSafe(cuts[f"__k{i}"]) for i, k in enumerate(keys)]
    return reduce(lambda a, b: a & b, same, rows["__block"] == cuts["__b"])


def _place(rows: DataFrame, keys: list[str], cuts: list[tuple[DataFrame, int]]) -> DataFrame:
    """``rows`` with ``__block``, which rises along ``__at``, and ``__cut``: whether their key has several blocks."""
    kept = rows.columns
    rows = rows.withColumn("__block", F.lit(0).cast("long")).withColumn("__cut", F.lit(False))
    for table, parts in cuts:
        part = F.expr(f"__block * {parts} + coalesce((__at div 4 - __lo div 4) div __width, 0)").alias("__block")
        is_cut = (F.col("__cut") | F.col("__width").isNotNull()).alias("__cut")
        rows = rows.join(table, _same_key(rows, table, keys), "left").select(*kept, part, is_cut)
    return rows


def _cut_keys(vals: DataFrame, keys: list[str], rows_per_block: int) -> tuple[list[tuple[DataFrame, int]], int]:
    """How to cut keys with more than ``rows_per_block`` rows into blocks, for :func:`_place`, and the number of rows.

    A key is cut into ranges of equal width. Where rows lie unevenly, say because one click is dated 1970,
    a range may still hold most of them: ranges with over four times the rows are cut again, by their own
    smallest and largest position, until none is left. Each table holds what one such step cuts, with the
    largest number of parts.
    """
    cuts, limit, blocks, n = [], rows_per_block, 1, None
    rows = _place(vals, keys, [])
    block = [*[f"__k{i}" for i in range(len(keys))], "__b"]
    while True:
        sizes = rows.groupBy(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)], F.col("__block").alias("__b")).agg(
            F.count("*").alias("__n"), F.min("__at").alias("__lo"), F.max("__at").alias("__hi")
        )
        is_large = F.coalesce((F.col("__n") > limit) & F.expr("__hi div 4 > __lo div 4"), F.lit(False))
        # All others become one row, for the number of rows.
        sizes = sizes.withColumn("__large", is_large).groupBy("__large", *[F.when(F.col("__large"), F.col(c)).alias(c) for c in block])
        sizes = sizes.agg(F.sum("__n").alias("__n"), F.min("__lo").alias("__lo"), F.max("__hi").alias("__hi"))
        sizes = materialize(sizes.withColumn("__width", F.expr(_width("__", rows_per_block))).drop("__hi"), "large_keys")
        most, counted = sizes.agg(F.max(F.when(F.col("__large"), F.col("__n"))), F.sum("__n")).first()
        n = (counted or 0) if n is None else n
        if most is None:
            return cuts, n
        large = sizes.where("__large").drop("__large")
        parts = -(-most // rows_per_block)
        blocks *= parts
        if blocks >= 1 << 62:  # block numbers would overflow
            return cuts, n
        cuts.append((large.drop("__n"), parts))
        rows, limit = _place(vals, keys, cuts).where("__cut"), 4 * rows_per_block


def with_blocks(
    df: DataFrame, key: str, order: str, rows_per_block: int = ROWS_PER_BLOCK, carry: DataFrame | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """``df`` with ``__block``: null for keys of at most ``rows_per_block`` rows, else rising along ``order``.

    ``carry``, with a row per key, gets the block before all others (-1) for the keys that are cut.
    """
    vals = df.withColumn("__at", F.col(order).cast("long"))
    cuts, _ = _cut_keys(vals, [key], rows_per_block)
    block = F.when(F.col("__cut"), F.col("__block")).alias("__block")
    rows = _place(vals, [key], cuts).select(*df.columns, block)
    if carry is None:
        return rows, None
    before = F.when(F.col("__cut"), F.lit(-1).cast("long")).alias("__block")
    return rows, _place_carry(carry, [key], cuts).select(*carry.columns, before)


def _place_carry(carry: DataFrame, keys: list[str], cuts: list[tuple[DataFrame, int]]) -> DataFrame:
    """``carry`` with ``__cut``; which keys are cut shows in the first step."""
    return _place(carry.withColumn("__at", F.lit(None).cast("long")), keys, cuts[:1])


def keyed_running(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    aggs: list[Running],
    block_by: Column | None = None,
    inclusive: bool = True,
    carry: DataFrame | None = None,
    rows_per_block: int = ROWS_PER_BLOCK,
    keep_block: bool = False,
) -> DataFrame:
    """Add one column per aggregate: its fold over the key's rows in ``order``.

    ``order`` columns must be unique within a key. ``block_by`` is a numeric column,
    non-decreasing along ``order``, used to cut large keys into ranges (default: the
    first order column). With ``inclusive=False`` the current row is left out.
    ``carry`` holds one row per key with a column per aggregate name: the totals of
    earlier input (for example earlier micro-batches) that every row starts from.
    Null keys form one key of their own. With ``keep_block`` the column ``__block``, which
    rises along ``order``, stays: rows of equal key and block are in one partition.
    """
    vals = _with_values(df, order, aggs, block_by)
    cuts, n = _cut_keys(vals, keys, rows_per_block)
    numbers = [f"__v{i}" for i in range(len(aggs))]
    placed = _place(vals, keys, cuts)
    rows = placed.select(*df.columns, *numbers, "__block")
    totals = placed.where("__cut").groupBy(*keys, "__block").agg(*_folded(aggs))
    if carry is not None:
        given = carry.select(*keys, *[F.col(a.name).alias(n) for a, n in zip(aggs, numbers)])
        given = _place_carry(given, keys, cuts).select(
            *keys, F.when(F.col("__cut"), -1).otherwise(0).cast("long").alias("__block"), *numbers, "__cut"
        )
        totals = totals.unionByName(given.where("__cut").drop("__cut"))
    earlier = Window.partitionBy(*keys).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*keys, "__block", *_folded(aggs, earlier)).where("__block >= 0")
    if carry is not None:
        starts = starts.unionByName(given.where("not __cut").drop("__cut"))
    columns = [*df.columns, "__block"] if keep_block else df.columns
    return _run_blocks(rows, starts, [*keys, "__block"], order, aggs, inclusive, columns, n)


def extent_of(df: DataFrame, column: str | Column) -> tuple[int | None, int | None, int]:
    """Smallest and largest value of ``column`` and the number of rows (a scan of that column only)."""
    column = (F.col(column) if isinstance(column, str) else column).cast("long")
    return tuple(df.agg(F.min(column), F.max(column), F.count("*")).first())


def global_running(
    df: DataFrame,
    order: list[str],
    aggs: list[Running],
    block_by: Column | None = None,
    inclusive: bool = True,
    carry: dict[str, Column] | None = None,
    rows_per_block: int = ROWS_PER_BLOCK,
    extent: tuple[int | None, int | None, int] | None = None,
) -> DataFrame:
    """Add one column per aggregate: its fold over all rows up to this one in ``order``.

    ``block_by`` (numeric, non-decreasing along ``order``; default the first order
    column) is cut into equal ranges of about ``rows_per_block`` rows. Only the totals of
    these ranges meet in one window. ``carry`` maps aggregate names to scalar columns
    (for example scalar subqueries over a state table) that every row starts from.
    ``extent`` is :func:`extent_of` ``block_by`` over a table that is cheaper to read than
    ``df``; by default it is computed from ``df``.
    """
    vals = _with_values(df, order, aggs, block_by)
    extent = extent_of(vals, "__at") if extent is None else extent
    bounds = [F.lit(value).cast("long").alias(name) for name, value in zip(("lo", "hi", "n"), extent)]
    placed = vals.withColumn("__extent", F.struct(*bounds)).withColumn(
        "__block", F.expr(f"(__at div 4 - __extent.lo div 4) div ({_width('__extent.', rows_per_block)})")
    )
    rows = placed.drop("__at", "__extent")
    totals = rows.groupBy("__block").agg(*_folded(aggs))
    starts = totals.select("__block", *_folded(aggs, Window.orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)))
    for i, a in enumerate(aggs):
        if carry and a.name in carry:
            starts = starts.withColumn(f"__v{i}", combine(a.how, carry[a.name], F.col(f"__v{i}")))
    return _run_blocks(rows, starts, ["__block"], order, aggs, inclusive, df.columns, extent[2])
