"""Columns made from a click's URL and time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def page_of(click_url: Column) -> Column:
    """The URL before its first question mark."""
    return F.substring_index(click_url, "?", 1)


def whole_periods(time_ms: str, period_ms: int) -> Column:
    """Column ``time_ms`` divided by ``period_ms`` and rounded down, exact for every 64-bit time."""
    return F.expr(f"{time_ms} div {period_ms} - if({time_ms} % {period_ms} < 0, 1, 0)")
