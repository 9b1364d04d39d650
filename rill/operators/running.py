"""Per-record running aggregates over clicks, and their final (one row per key) forms.

Each running operator emits one row per input row, computed over the key's rows up to
and including that one in arrival order (``order``). Keys are exact strings; a null key
is a key of its own. Timestamps that are null are skipped by every aggregate.

The running forms go through :mod:`rill.operators.scan`, so hot keys are split across
tasks. The final forms are plain ``groupBy().agg()`` and get map-side partial
aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rill.operators.scan import ROWS_PER_BLOCK, Running, count_so_far, extent_of, global_running, keyed_running


def _first_value(order: str, field: str) -> Column:
    return F.struct(F.col(order).alias("o"), F.col(field).alias("v"))


def latest_click(ts: str, order: str, *fields: str) -> Column:
    """Orderable struct whose maximum is the click with the largest ts, earliest on ties.

    It holds the time ``t``, the place in ``order`` ``o`` and, if one is given, a field ``v``.
    """
    values = [F.col(f).alias("v") for f in fields]
    return F.when(
        F.col(ts).isNotNull(),
        F.struct(F.col(ts).alias("t"), (-F.col(order)).alias("neg"), F.col(order).alias("o"), *values),
    )


def earliest_click(ts: str, order: str, *fields: str) -> Column:
    """Orderable struct whose minimum is the click with the smallest ts, earliest on ties."""
    values = [F.col(f).alias("v") for f in fields]
    return F.when(F.col(ts).isNotNull(), F.struct(F.col(ts).alias("t"), F.col(order).alias("o"), *values))


def _exact_sum_input(ts: str) -> Column:
    return F.col(ts).cast("decimal(38,0)")


def running_page_views(
    clicks: DataFrame,
    key: str = "user_name",
    order: str = "seq",
    carry: DataFrame | None = None,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """``(seq, user_name, page_views)``: the key's number of clicks so far, this one included.

    ``carry`` (key, page_views) holds totals from earlier input.
    """
    out = keyed_running(
        clicks.select(order, key), [key], [order], [count_so_far("page_views")], carry=carry, rows_per_block=rows_per_block
    )
    return out.select(order, key, "page_views")


def running_extreme(
    clicks: DataFrame,
    how: str,
    field: str = "ts_ms",
    key: str = "user_name",
    order: str = "seq",
    url: str = "url",
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Running ``min``, ``max`` or ``sum`` of ``field`` per key.

    The other fields stay those of the key's first click, as a keyed stream's built-in
    ``min``/``max``/``sum`` leave them: ``(seq, user_name, url, <field or sum_ts>)``. Sums
    are exact ``decimal(38,0)`` and cannot overflow.
    """
    value = _exact_sum_input(field) if how == "sum" else F.col(field)
    name = "sum_ts" if how == "sum" else field
    out = keyed_running(
        clicks.select(order, key, url, field),
        [key],
        [order],
        [Running("__first", _first_value(order, url), "min"), Running("__agg", value, how)],
        rows_per_block=rows_per_block,
    )
    return out.select(order, key, F.col("__first.v").alias(url), F.col("__agg").alias(name))


def running_extreme_click(
    clicks: DataFrame,
    how: str,
    field: str = "ts_ms",
    key: str = "user_name",
    order: str = "seq",
    url: str = "url",
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Per key, after each click, the whole click holding the ``max`` or ``min`` of ``field`` so far.

    The earlier click wins ties; clicks with a null ``field`` are never chosen. Returns
    ``(seq, user_name, best_seq, best_url, best_ts_ms)``, null until a click qualifies.
    """
    if how == "max":
        agg = Running("__best", latest_click(field, order, url), "max")
    elif how == "min":
        agg = Running("__best", earliest_click(field, order, url), "min")
    else:
        raise ValueError("how must be 'max' or 'min'")
    out = keyed_running(clicks.select(order, key, url, field), [key], [order], [agg], rows_per_block=rows_per_block)
    return out.select(
        order,
        key,
        F.col("__best.o").alias("best_seq"),
        F.col("__best.v").alias("best_url"),
        F.col("__best.t").alias("best_ts_ms"),
    )


def ts_summary_aggregates(field: str = "ts_ms", order: str = "seq", url: str = "url") -> list[Running]:
    """The five aggregates of a per-user timestamp summary, as one shared fold."""
    return [
        Running("__first_click", _first_value(order, url), "min"),
        Running("min_ts", F.col(field), "min"),
        Running("max_ts", F.col(field), "max"),
        Running("sum_ts", _exact_sum_input(field), "sum"),
        Running("__maxby", latest_click(field, order), "max"),
        Running("__minby", earliest_click(field, order), "min"),
    ]


def ts_summary_columns(order: str = "seq", key: str = "user_name") -> list[Column]:
    return [
        F.col(order),
        F.col(key),
        F.col("__first_click.v").alias("first_url"),
        F.col("min_ts"),
        F.col("max_ts"),
        F.col("sum_ts"),
        F.col("__maxby.o").alias("max_by_seq"),
        F.col("__minby.o").alias("min_by_seq"),
    ]


def running_ts_summary(
    clicks: DataFrame,
    field: str = "ts_ms",
    key: str = "user_name",
    order: str = "seq",
    url: str = "url",
    carry: DataFrame | None = None,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Per user after each click: first URL, min, max and exact sum of ``field``, and
    the seqs of the clicks holding the extremes (earlier click wins ties).

    All aggregates share one exchange, one sort and one window.
    ``carry`` holds, per key, the struct totals of earlier input (see
    :func:`ts_summary_carry`).
    """
    out = keyed_running(
        clicks.select(order, key, url, field),
        [key],
        [order],
        ts_summary_aggregates(field, order, url),
        carry=carry,
        rows_per_block=rows_per_block,
    )
    return out.select(*ts_summary_columns(order, key))


def running_top_user(
    clicks: DataFrame,
    key: str = "user_name",
    order: str = "seq",
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """After each click, the most active key so far and its count.

    The leader is the key with the largest count; on a tie, the key that reached that
    count at the larger ``order`` (the newer record) wins. That is the maximum of
    ``(page_views, seq)`` over all rows so far, computed as a global prefix scan.
    Returns ``(seq, user_name, page_views)``.
    """
    views = running_page_views(clicks, key, order, rows_per_block=rows_per_block)
    return leader_so_far(views, key, order, rows_per_block=rows_per_block, extent=extent_of(clicks, order))


def leader_so_far(
    views: DataFrame,
    key: str = "user_name",
    order: str = "seq",
    count: str = "page_views",
    carry: Column | None = None,
    rows_per_block: int = ROWS_PER_BLOCK,
    extent: tuple[int | None, int | None, int] | None = None,
) -> DataFrame:
    """Global running leader over rows carrying a per-key running ``count``.

    ``extent`` is that of ``order`` (see :func:`rill.operators.scan.global_running`).
    """
    best = F.struct(F.col(count).alias("n"), F.col(order).alias("o"), F.col(key).alias("k"))
    out = global_running(
        views,
        [order],
        [Running("__lead", best, "max")],
        carry={"__lead": carry} if carry is not None else None,
        rows_per_block=rows_per_block,
        extent=extent,
    )
    return out.select(order, F.col("__lead.k").alias(key), F.col("__lead.n").alias(count))


# ---------------------------------------------------------------- final forms


def user_click_summary(
    clicks: DataFrame, key: str = "user_name", order: str = "seq", url: str = "url", field: str = "ts_ms"
) -> DataFrame:
    """One row per key: clicks, first_url (lowest seq), min/max/exact sum of ``field``."""
    return clicks.groupBy(key).agg(
        F.count(F.lit(1)).alias("clicks"),
        F.min_by(url, order).alias("first_url"),
        F.min(field).alias("min_ts"),
        F.max(field).alias("max_ts"),
        F.sum(_exact_sum_input(field)).cast("decimal(38,0)").alias("sum_ts"),
    )


def extreme_click_by_user(
    clicks: DataFrame, how: str, key: str = "user_name", order: str = "seq", url: str = "url", field: str = "ts_ms"
) -> DataFrame:
    """One row per key: the whole click with the ``max`` or ``min`` non-null ``field``.

    Among equal values the smallest ``order`` wins; a key with no non-null value gets
    nulls. Returns ``(user_name, seq, url, ts_ms)``.
    """
    if how == "max":
        best = F.max(latest_click(field, order, url))
    elif how == "min":
        best = F.min(earliest_click(field, order, url))
    else:
        raise ValueError("how must be 'max' or 'min'")
    return clicks.groupBy(key).agg(best.alias("b")).select(
        key, F.col("b.o").alias(order), F.col("b.v").alias(url), F.col("b.t").alias(field)
    )


def top_user(clicks: DataFrame, key: str = "user_name", order: str = "seq") -> DataFrame:
    """The single key with the most clicks, ties going to the key whose last click is later.

    A partial aggregate per key, then a bounded top-1; equals the last row of
    :func:`running_top_user`.
    """
    counts = clicks.groupBy(key).agg(F.count(F.lit(1)).alias("page_views"), F.max(order).alias("__last"))
    return counts.orderBy(F.col("page_views").desc(), F.col("__last").desc()).limit(1).select(key, "page_views")
