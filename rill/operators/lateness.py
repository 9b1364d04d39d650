"""Event time and lateness audits.

A watermark ``w`` says "every event with time <= w has arrived". Each audit keeps every
row and adds the watermark in force just before the row arrived, computed from
strictly earlier rows only, and whether the row is late (``ts_ms <= watermark_ms``).
Nothing is dropped; a null timestamp never moves a watermark and is never late.

Policies:

* bounded     -- ``max(ts so far) - delay - 1``; tolerates ``delay`` ms of disorder.
* monotonic   -- bounded with no delay; any row below an earlier maximum is late.
* periodic    -- bounded, but published once per period of arrivals, so rows of one
  period never move each other's watermark.
* punctuated  -- only marker rows move it, to ``their ts - 1``; it never moves back.

The running maxima are global prefix scans (:func:`rill.operators.scan.global_running`),
so no single task sees the whole input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rill.functions.text import timestamp_range
from rill.operators.scan import ROWS_PER_BLOCK, Running, global_running

AUDIT_COLUMNS = ["seq", "user_name", "ts_ms", "watermark_ms", "is_late"]


def with_event_time(df: DataFrame, ts_ms: str = "ts_ms", name: str = "event_time") -> DataFrame:
    """Add ``name``: the instant ``ts_ms`` milliseconds after the epoch (null stays null).

    Times that timestamps can't hold become null too, see :func:`rill.functions.text.timestamp_range`.

    On a stream, follow with :func:`declare_watermark` to make it the event-time column.
    """
    return df.withColumn(name, F.timestamp_millis(timestamp_range(F.col(ts_ms))))


def declare_watermark(df: DataFrame, delay_ms: int, event_time: str = "event_time") -> DataFrame:
    """Declare ``event_time`` the stream's event-time column with ``delay_ms`` allowed delay.

    The engine's watermark is ``max(event_time) - threshold``, and a row at exactly the
    watermark is kept, so the threshold is ``delay_ms + 1`` to flag a row at
    ``max - delay - 1`` as late, matching the audits here.
    """
    return df.withWatermark(event_time, f"{delay_ms + 1} milliseconds")


def _flag(df: DataFrame, ts_ms: str, watermark: Column) -> DataFrame:
    return df.withColumn("watermark_ms", watermark).withColumn(
        "is_late", F.coalesce(F.col(ts_ms) <= F.col("watermark_ms"), F.lit(False))
    )


def earlier_max(
    df: DataFrame, value: Column, name: str, order: str = "seq", carry: Column | None = None,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Add ``name``: the maximum of ``value`` over rows strictly before this one in ``order``."""
    return global_running(
        df,
        [order],
        [Running(name, value, "max")],
        inclusive=False,
        carry={name: carry} if carry is not None else None,
        rows_per_block=rows_per_block,
    )


def audit_bounded(
    clicks: DataFrame,
    delay_ms: int = 5000,
    ts_ms: str = "ts_ms",
    order: str = "seq",
    carry_max: Column | None = None,
) -> DataFrame:
    """Bounded-disorder audit: watermark = largest earlier ts - ``delay_ms`` - 1.

    ``carry_max`` is the largest ts of input before this DataFrame (streams).
    """
    seen = earlier_max(clicks, F.col(ts_ms), "__max", order, carry_max)
    return _flag(seen, ts_ms, F.col("__max") - F.lit(delay_ms + 1)).drop("__max")


def audit_monotonic(clicks: DataFrame, ts_ms: str = "ts_ms", order: str = "seq") -> DataFrame:
    """In-order audit: a row is late when its ts is below the largest earlier ts."""
    return audit_bounded(clicks, 0, ts_ms, order)


def audit_periodic(
    clicks: DataFrame, delay_ms: int = 5000, period: int = 100_000, ts_ms: str = "ts_ms", order: str = "seq"
) -> DataFrame:
    """Periodic audit: watermark = largest ts of strictly earlier periods - ``delay_ms`` - 1.

    A row's period is ``floor(order / period)``. Per-period maxima are one partial
    aggregate; the prefix over periods is itself a scan, and its result is joined back
    by period (broadcast or shuffled as adaptive execution sees its size).
    """
    with_period = clicks.withColumn("__period", F.floor(F.col(order) / F.lit(period)).cast("long"))
    per_period = with_period.groupBy("__period").agg(F.max(ts_ms).alias("__pmax"))
    earlier = earlier_max(per_period, F.col("__pmax"), "__emax", order="__period").select(
        F.col("__period").alias("__p"), "__emax"
    )
    joined = with_period.join(earlier, with_period["__period"] == earlier["__p"], "left")
    return _flag(joined, ts_ms, F.col("__emax") - F.lit(delay_ms + 1)).drop("__period", "__p", "__emax")


def audit_punctuated(
    clicks: DataFrame,
    marker_user: str = "spider_ops",
    user: str = "user_name",
    ts_ms: str = "ts_ms",
    order: str = "seq",
    carry_max: Column | None = None,
) -> DataFrame:
    """Marker audit: only rows whose ``user`` equals ``marker_user`` exactly move the
    watermark, to their ts - 1; markers are judged like every other row.

    ``carry_max`` is the largest marker ``ts - 1`` of input before this DataFrame.
    """
    marker_mark = F.when(F.col(user) == F.lit(marker_user), F.col(ts_ms) - F.lit(1))
    seen = earlier_max(clicks, marker_mark, "__wm", order, carry_max)
    return _flag(seen, ts_ms, F.col("__wm")).drop("__wm")


def late_clicks_by_user(audited: DataFrame, user: str = "user_name") -> DataFrame:
    """Per user: clicks and how many of them were late in an audit."""
    return audited.groupBy(user).agg(
        F.count(F.lit(1)).alias("clicks"), F.sum(F.col("is_late").cast("long")).alias("late_clicks")
    )
