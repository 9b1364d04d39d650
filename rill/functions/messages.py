"""Column expressions for message bodies: UTF-8 decoding and click parsing.

A click body is the text ``user, url, ts_ms``. Parsing is built-in expressions only,
and each message gets exactly one of a parsed click or a quarantine reason.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quarantine reasons, in the order they are tested.
REASON_TOMBSTONE = "tombstone"
REASON_NOT_UTF8 = "invalid_utf8"
REASON_FIELD_COUNT = "field_count"
REASON_EMPTY_USER = "empty_user"
REASON_EMPTY_URL = "empty_url"
REASON_BAD_TS = "bad_ts"


def utf8_text(body: Column) -> Column:
    """The body decoded as UTF-8, untrimmed; null when null or not valid UTF-8."""
    text = body.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def click_fields(text: Column) -> tuple[Column, Column, Column, Column]:
    """Parse ``user, url, ts_ms``: (user, url, ts_ms, field count).

    Fields are split on ',' and stripped of leading and trailing ASCII spaces; ts_ms
    is an optional '-' and ASCII digits within the 64-bit range, else null.
    """
    parts = F.split(text, ",", -1)
    user = F.trim(F.get(parts, 0))
    url = F.trim(F.get(parts, 1))
    ts_text = F.trim(F.get(parts, 2))
    ts = F.when(ts_text.rlike(r"\A-?[0-9]+\z"), ts_text.try_cast("bigint"))
    return user, url, ts, F.size(parts)


def quarantine_reason(body: Column) -> Column:
    """Why a body is not a valid click, or null when it is one."""
    text = utf8_text(body)
    user, url, ts, n = click_fields(text)
    return (
        F.when(body.isNull(), F.lit(REASON_TOMBSTONE))
        .when(text.isNull(), F.lit(REASON_NOT_UTF8))
        .when(n != 3, F.lit(REASON_FIELD_COUNT))
        .when(user == "", F.lit(REASON_EMPTY_USER))
        .when(url == "", F.lit(REASON_EMPTY_URL))
        .when(ts.isNull(), F.lit(REASON_BAD_TS))
    )
