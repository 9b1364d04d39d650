"""Ready-made export jobs: shape the rows with Spark, deliver them, read the target back.

Targets are parameters; a job returns the content of the caller's own store if its factory has
a ``read`` method, and otherwise nothing. Without a target, a job writes under the session's shared folder
(``spark.checkpoint.dir``): files for the file sink, a :mod:`rill.sinks.folder_store`
for the key-value, document, wide-column and topic stores, and an embedded in-memory
database for JDBC.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.operators import sharding, words
from rill.operators.visits import daily_pages
from rill.session import run_dir
from rill.sinks import files, jdbc, shaping
from rill.sinks.delivery import deliver, store_content
from rill.sinks.folder_store import FolderStoreFactory
from rill.sinks.published import publish, read_published
from rill.sources.tables import read_clicks, read_text_lines, read_url_store

FIRST_TAG = f"{0:020d}"

TOPIC_SCHEMA = "topic string, key binary, value binary"
HASH_SCHEMA = "hash_key string, field string, value string"
HASH_KEY = ["hash_key", "field"]
DOCUMENT_SCHEMA = "index_name string, doc_id string, body string"
CELL_SCHEMA = "row_key string, family string, qualifier string, value string"
REPORT_SCHEMA = "day bigint, page string, views bigint, visitors bigint"
CLICK_ROW_SCHEMA = "seq bigint, user_name string, url string, ts_ms bigint"


def embedded_database(name: str | None = None) -> tuple[str, dict]:
    """URL and properties of a fresh in-memory database inside this JVM (local runs only)."""
    url = f"jdbc:derby:memory:{name or 'rill_' + uuid.uuid4().hex};create=true"
    return url, {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def file_sink_rolling(spark: SparkSession, data_dir: str, out: str | None = None,
                      max_lines: int = 1_000_000) -> DataFrame:
    """Every click as a rendered line in hourly event-time bucket folders; returns the folder read back."""
    out = out or f"{run_dir(spark, 'file_sink_rolling')}/files"
    files.write_bucketed_lines(shaping.event_lines(read_clicks(spark, data_dir)), out, max_lines)
    return files.read_bucketed_lines(spark, out)


def new_tag() -> str:
    """A delivery tag that sorts after those of all earlier deliveries."""
    return f"{time.time_ns():020d}"


def _delivered(rows: DataFrame, name: str, factory, schema: str, key: list[str] | None = None) -> DataFrame | None:
    """Deliver ``rows``, and return the content of the store if its factory can read it."""
    factory = factory or FolderStoreFactory(f"{run_dir(rows.sparkSession, name)}/store")
    deliver(rows, factory, new_tag())
    return store_content(rows.sparkSession, factory, schema, key)


def shard_files(
    spark: SparkSession, data_dir: str, out: str | None = None,
    policy: Callable[[DataFrame], DataFrame] = sharding.shard_round_robin,
) -> DataFrame:
    """Clicks written as one folder per shard, each by the task that holds the shard; returns
    the folders read back. ``policy`` adds ``shard`` and places the rows (see
    :mod:`rill.operators.sharding`)."""
    out = out or f"{run_dir(spark, 'shard_files')}/files"
    sharded = policy(read_clicks(spark, data_dir))
    with files.open_files(spark):
        sharded.write.partitionBy("shard").parquet(out)
    return spark.read.schema(sharded.schema).parquet(out)


def topic_sink(spark: SparkSession, data_dir: str, factory=None, topic: str = "clicks") -> DataFrame | None:
    """Every text line published as one unkeyed message; returns what the topic received."""
    messages = shaping.topic_messages(read_text_lines(spark, data_dir), "line", topic)
    return _delivered(messages, "topic_sink", factory, TOPIC_SCHEMA)


def db_click_append(spark: SparkSession, data_dir: str, url: str | None = None, table: str = "clicks",
                    properties: dict | None = None) -> DataFrame:
    """Every click's user and URL appended to ``table``; returns the table read back."""
    if url is None:
        url, properties = embedded_database()
    rows = shaping.table_rows(read_clicks(spark, data_dir))
    jdbc.append_once(rows, uuid.uuid4().hex, 0, url, table, properties)
    return jdbc.read(spark, url, table, properties).select(F.col("user").alias("user_name"), "url")


def kv_latest_url(spark: SparkSession, data_dir: str, factory=None) -> DataFrame | None:
    """Each user's last-arriving URL written once to hash ``clicks``; returns the hash."""
    rows = shaping.latest_per_key(read_clicks(spark, data_dir), "clicks")
    return _delivered(rows, "kv_latest_url", factory, HASH_SCHEMA, HASH_KEY)


def kv_latest_url_merge(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Upsert each user's last-arriving URL into the existing hash ``last_url``.

    The store is restored from the url_store dump when it is empty; the updates are
    delivered after it, so updated fields take the new URL and the rest keep theirs.
    Running it again leaves the store unchanged.
    """
    store = FolderStoreFactory(store_root or f"{run_dir(spark, 'kv_latest_url_merge')}/store")
    if store.read(spark, HASH_SCHEMA).isEmpty():
        deliver(read_url_store(spark, data_dir).select("hash_key", "field", "value"), store, FIRST_TAG)
    return _delivered(
        shaping.latest_per_key(read_clicks(spark, data_dir), "last_url"), "", store, HASH_SCHEMA, HASH_KEY
    )


def document_sink(spark: SparkSession, data_dir: str, factory=None) -> DataFrame | None:
    """One document per click in index ``clicks``; returns the index content."""
    docs = shaping.documents(read_clicks(spark, data_dir))
    return _delivered(docs, "document_sink", factory, DOCUMENT_SCHEMA, ["index_name", "doc_id"])


def wide_column_cells(spark: SparkSession, data_dir: str, factory=None, row_key: str = "rowkey") -> DataFrame | None:
    """Every token of the text as a put to ``row_key``/``info:<token>`` = ``"1"``; returns the cells."""
    cells = shaping.wide_column_cells(words.tokenize(read_text_lines(spark, data_dir)), row_key=row_key)
    return _delivered(cells, "wide_column_cells", factory, CELL_SCHEMA, ["row_key", "family", "qualifier"])


def custom_sink(spark: SparkSession, data_dir: str, factory=None) -> DataFrame | None:
    """Every click written through a per-partition connection, keyed by seq; returns the store."""
    clicks = read_clicks(spark, data_dir).select("seq", "user_name", "url", "ts_ms")
    return _delivered(clicks, "custom_sink", factory, CLICK_ROW_SCHEMA, ["seq"])


def daily_page_report(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Views and visitors per page and day, published under ``root`` in place of the former report;
    returns the published report read back."""
    root = root or f"{run_dir(spark, 'daily_page_report')}/report"
    publish(daily_pages(read_clicks(spark, data_dir)), root)
    return read_published(spark, root, REPORT_SCHEMA)
