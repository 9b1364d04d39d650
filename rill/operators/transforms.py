"""Row transforms over clicks: projection, exact filter, flattening and rendering.

All are narrow (no shuffle) and made of built-in expressions, so Parquet scans get
column pruning and pushed-down filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rill.functions.text import digits_or_null_text, event_line


def project_url(clicks: DataFrame, order: str = "seq", url: str = "url") -> DataFrame:
    """One row per click with its URL only (nulls and duplicates kept)."""
    return clicks.select(order, url)


def filter_equals(df: DataFrame, column: str, value: str) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly; null never matches.

    A plain comparison, so Parquet receives it as a pushed filter.
    """
    return df.where(F.col(column) == F.lit(value))


def flatten_fields(
    clicks: DataFrame, fields: tuple[str, ...] = ("user_name", "url", "ts_ms"), order: str = "seq"
) -> DataFrame:
    """Each click as one text row per field, in order: ``(seq, pos, value)``.

    Numbers become decimal digits and null fields the text ``null``.
    """
    texts = F.array(*[digits_or_null_text(F.col(f)) for f in fields])
    return clicks.select(order, F.posexplode(texts).alias("pos", "value"))


def render_events(
    clicks: DataFrame, order: str = "seq", user: str = "user_name", url: str = "url", ts_ms: str = "ts_ms"
) -> DataFrame:
    """Each click as one display line ``Event{user='U', url='L', timeStamp=T}``: ``(seq, line)``."""
    return clicks.select(order, event_line(F.col(user), F.col(url), F.col(ts_ms)).alias("line"))
