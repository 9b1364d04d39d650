"""Seeded synthetic clicks, as a table or as a stream, of any size.

Every drawn value is ``pmod(xxhash64(id, seed, field), size)``: it depends only on the
seed, the row id and the field, so one seed gives identical rows under any
partitioning or micro-batch size, and a retried task redraws the same values. Times
are one second apart from ``start_ms``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Users and URLs of the shop's demo click generator.
SHOP_USERS = ["Mary", "Alice", "Bob", "Cary"]
SHOP_URLS = ["./home", "./cart", "./fav", "./prod?id=1", "./prod?id=2"]

# Users and URLs of the demo generator that stamps event time and watermark at the source.
STAMPED_USERS = ["Mary", "Bob", "Alice"]
STAMPED_URLS = ["./home", "./cart", "./prod?id=1"]

START_MS = 1_777_852_800_000


def pick(values: list[str], row_id: Column, seed: int, field: str) -> Column:
    """A uniform, repeatable draw from ``values`` for each row."""
    index = F.pmod(F.xxhash64(row_id, F.lit(seed), F.lit(field)), F.lit(len(values)))
    return F.element_at(F.array(*[F.lit(v) for v in values]), (index + 1).cast("int"))


def _clicks(ids: DataFrame, id_col: str, seed: int, users: list[str], urls: list[str], start_ms: int) -> DataFrame:
    row_id = F.col(id_col)
    return ids.select(
        row_id.cast("long").alias("id"),
        pick(users, row_id, seed, "user").alias("user_name"),
        pick(urls, row_id, seed, "url").alias("url"),
        (F.lit(start_ms) + F.lit(1000) * row_id).cast("long").alias("ts_ms"),
    )


def generate_clicks(spark: SparkSession, n: int, seed: int = 42, users: list[str] = SHOP_USERS,
                    urls: list[str] = SHOP_URLS, start_ms: int = START_MS, partitions: int | None = None) -> DataFrame:
    """``(id, user_name, url, ts_ms)`` for ids ``0 .. n-1``."""
    return _clicks(spark.range(0, n, 1, partitions), "id", seed, users, urls, start_ms)


def generate_click_stream(spark: SparkSession, rows_per_batch: int, seed: int = 42, users: list[str] = SHOP_USERS,
                          urls: list[str] = SHOP_URLS, start_ms: int = START_MS) -> DataFrame:
    """The same rows as :func:`generate_clicks`, as a stream in id order."""
    ids = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", rows_per_batch).load()
    return _clicks(ids, "value", seed, users, urls, start_ms)


def with_source_watermark(clicks: DataFrame) -> DataFrame:
    """Add ``event_time`` and ``watermark_ms = ts_ms - 1`` (the watermark after each row);
    on a stream, declare ``event_time`` with 1 ms allowed delay so no row is late."""
    stamped = clicks.withColumn("event_time", F.timestamp_millis(F.col("ts_ms"))).withColumn(
        "watermark_ms", F.col("ts_ms") - F.lit(1)
    )
    return stamped.withWatermark("event_time", "1 millisecond") if stamped.isStreaming else stamped
