"""Readers for the Parquet tables the jobs consume.

Every reader declares the schema up front (no inference) and returns only what the
table holds; callers select columns so that Parquet scans prune to what they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CLICKS_SCHEMA = "seq bigint, user_name string, url string, ts_ms bigint, reader int"
TEXT_LINES_SCHEMA = "path string, line_no int, line string, landed_at timestamp"
MESSAGES_SCHEMA = (
    "topic string, partition int, offset bigint, msg_key binary, value binary, msg_ts timestamp"
)
HASH_SCHEMA = "field string, value string, hash_key string"


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The click log: one row per click, ``seq`` the unique arrival position."""
    return spark.read.schema(CLICKS_SCHEMA).parquet(table_path(data_dir, "click_log"))


def read_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the text files that landed in a folder, with path and line number."""
    return spark.read.schema(TEXT_LINES_SCHEMA).parquet(table_path(data_dir, "text_lines"))


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """A message log as a consumer receives it (topic, partition, offset, key, body)."""
    return spark.read.schema(MESSAGES_SCHEMA).parquet(table_path(data_dir, "topic_messages"))


def read_url_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """A key-value hash dump: one row per field of hash ``hash_key``."""
    return spark.read.schema(HASH_SCHEMA).parquet(table_path(data_dir, "url_store"))
