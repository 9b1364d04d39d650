"""Streaming jobs over click topics: decode, validate and count.

Input is any stream with Spark's Kafka source columns (``key, value, topic,
partition, offset, timestamp``): ``format("kafka")`` on a cluster, or the
``topiclog`` source over a Parquet log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rill.functions.messages import click_fields, quarantine_reason, utf8_text
from rill.sinks.delivery import deliver, store_content
from rill.streaming.clicks import AVAILABLE_NOW, PageViewTotals, _ForeachBatchJob
from rill.streaming.state import BatchOutputTable, VersionedTable

MESSAGE_TEXT_SCHEMA = "topic string, partition int, offset bigint, msg_ts timestamp, value_text string"
CLICK_SCHEMA = (
    "topic string, partition int, offset bigint, user_name string, url string, ts_ms bigint, msg_ts timestamp"
)
QUARANTINE_SCHEMA = "topic string, partition int, offset bigint, value binary, reason string, msg_ts timestamp"


def message_text(messages: DataFrame) -> DataFrame:
    """``(topic, partition, offset, msg_ts, value_text)``: each body as UTF-8 text or null."""
    return messages.select(
        "topic", "partition", "offset", F.col("timestamp").alias("msg_ts"), utf8_text(F.col("value")).alias("value_text")
    )


def parse_clicks(messages: DataFrame) -> DataFrame:
    """Valid click messages as a clean click table (:data:`CLICK_SCHEMA`)."""
    user, url, ts, _ = click_fields(utf8_text(F.col("value")))
    return messages.where(quarantine_reason(F.col("value")).isNull()).select(
        "topic", "partition", "offset", user.alias("user_name"), url.alias("url"), ts.alias("ts_ms"),
        F.col("timestamp").alias("msg_ts"),
    )


def quarantine(messages: DataFrame) -> DataFrame:
    """Invalid messages, tombstones included, with the raw body and a reason."""
    reason = quarantine_reason(F.col("value"))
    return messages.where(reason.isNotNull()).select(
        "topic", "partition", "offset", "value", reason.alias("reason"), F.col("timestamp").alias("msg_ts")
    )


class MessageText(_ForeachBatchJob):
    """Every message of the subscribed topics as text, appended once per batch id."""

    output_schema = MESSAGE_TEXT_SCHEMA

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.output.write(batch_id, message_text(batch))


class ClickIngest(_ForeachBatchJob):
    """Valid clicks to one table and invalid messages with a reason to a quarantine.

    Both are written per batch id, so every message lands in exactly one of them once.
    """

    output_schema = CLICK_SCHEMA

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.rejects = BatchOutputTable(spark, f"{self.root}/quarantine")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.output.write(batch_id, parse_clicks(batch))
        self.rejects.write(batch_id, quarantine(batch))

    def quarantined(self) -> DataFrame:
        return self.rejects.read(QUARANTINE_SCHEMA)


class TopicPageViews(PageViewTotals):
    """Valid clicks per trimmed user name, as a continuously updated table."""

    def start(self, stream: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        return super().start(parse_clicks(stream), trigger or AVAILABLE_NOW)


class LatestUrlFromTopics(ClickIngest):
    """Each user's last-arriving URL kept up to date in a key-value hash.

    Messages arrive in order of broker time, then topic, partition and offset. The place of
    the last message of each user is kept, so an older one never replaces a newer one.
    Invalid messages go to the quarantine.
    """

    def __init__(self, spark: SparkSession, root: str, factory, hash_key: str = "last_url"):
        super().__init__(spark, root)
        self.factory, self.hash_key = factory, hash_key
        self.newest = VersionedTable(
            spark, f"{self.root}/newest", ["field"],
            "field string, at struct<msg_ts:timestamp,topic:string,partition:int,offset:bigint>, value string",
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.rejects.write(batch_id, quarantine(batch))
        at = F.struct("msg_ts", "topic", "partition", "offset")
        clicks = parse_clicks(batch).groupBy(F.col("user_name").alias("field"))
        latest = clicks.agg(F.max(at).alias("at"), F.max_by("url", at).alias("value"))
        earlier = self.newest.read(before=batch_id).select("field", F.col("at").alias("__at"))
        changed = self.hold(latest.join(earlier, "field", "left").where("__at is null or at > __at").drop("__at"))
        self.newest.upsert(batch_id, changed)
        rows = changed.select(F.lit(self.hash_key).alias("hash_key"), "field", "value")
        deliver(rows, self.factory, f"{batch_id + 1:020d}")

    def result(self) -> DataFrame | None:
        return store_content(self.spark, self.factory, "hash_key string, field string, value string", ["hash_key", "field"])
