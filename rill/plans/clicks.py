"""Ready-made batch jobs over a click log in a data folder.

Each function takes a session and the folder holding ``click_log.parquet`` and returns
a lazy DataFrame; nothing runs until the caller writes or collects it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.operators import lateness, running, sharding, transforms, visits
from rill.sources.clicklog import register
from rill.sources.tables import read_clicks, table_path

CLICK_COLUMNS = ["seq", "user_name", "url", "ts_ms"]


def assign_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks with ``event_time``, the instant of ``ts_ms`` (exact to the millisecond)."""
    clicks = read_clicks(spark, data_dir).select(*CLICK_COLUMNS)
    return lateness.with_event_time(clicks)


def lateness_audit_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every click with the 5-second bounded watermark before it and whether it is late."""
    return lateness.audit_bounded(read_clicks(spark, data_dir).select("seq", "user_name", "ts_ms")).select(
        *lateness.AUDIT_COLUMNS
    )


def lateness_audit_monotonic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every click flagged late when its time is below an earlier click's."""
    return lateness.audit_monotonic(read_clicks(spark, data_dir).select("seq", "user_name", "ts_ms")).select(
        *lateness.AUDIT_COLUMNS
    )


def lateness_audit_periodic(spark: SparkSession, data_dir: str, period: int = 100_000) -> DataFrame:
    """Bounded 5-second audit whose watermark is published once per ``period`` arrivals."""
    return lateness.audit_periodic(
        read_clicks(spark, data_dir).select("seq", "user_name", "ts_ms"), period=period
    ).select(*lateness.AUDIT_COLUMNS)


def lateness_audit_punctuated(spark: SparkSession, data_dir: str, marker_user: str = "spider_ops") -> DataFrame:
    """Audit whose watermark only marker clicks of ``marker_user`` move."""
    return lateness.audit_punctuated(
        read_clicks(spark, data_dir).select("seq", "user_name", "ts_ms"), marker_user
    ).select(*lateness.AUDIT_COLUMNS)


def late_clicks_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: clicks, and how many were late under the 5-second bounded watermark."""
    audited = lateness.audit_bounded(read_clicks(spark, data_dir).select("seq", "user_name", "ts_ms"))
    return lateness.late_clicks_by_user(audited)


def user_click_summary_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: click count, first URL, smallest, largest and exact summed event time."""
    return running.user_click_summary(read_clicks(spark, data_dir))


def user_max_by_ts_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the click with the latest event time (earliest arrival wins ties)."""
    return running.extreme_click_by_user(read_clicks(spark, data_dir), "max")


def user_min_by_ts_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the click with the earliest event time (earliest arrival wins ties)."""
    return running.extreme_click_by_user(read_clicks(spark, data_dir), "min")


def top_user_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most active user over all clicks and its click count."""
    return running.top_user(read_clicks(spark, data_dir))


def project_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click's seq and URL."""
    return transforms.project_url(read_clicks(spark, data_dir))


def filter_url_equals(spark: SparkSession, data_dir: str, url: str = "/basket") -> DataFrame:
    """Clicks whose URL equals ``url`` exactly."""
    return transforms.filter_equals(read_clicks(spark, data_dir), "url", url)


def flatten_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three text rows per click: user, URL and timestamp digits."""
    return transforms.flatten_fields(read_clicks(spark, data_dir))


def render_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click rendered as one event display line."""
    return transforms.render_events(read_clicks(spark, data_dir))


def key_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """All clicks, co-located by user."""
    return sharding.key_by(read_clicks(spark, data_dir), "user_name")


def shard_random(spark: SparkSession, data_dir: str, n: int = 4, seed: int = 42) -> DataFrame:
    """Clicks spread over ``n`` shards by a seeded hash of seq."""
    return sharding.shard_random(read_clicks(spark, data_dir), n, seed)


def shard_round_robin(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Clicks dealt over ``n`` shards in arrival order."""
    return sharding.shard_round_robin(read_clicks(spark, data_dir), n)


def shard_rescale(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Each reader's clicks dealt over its own ``k`` targets."""
    return sharding.shard_rescale(read_clicks(spark, data_dir), k)


def shard_broadcast(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Every click copied to each of ``n`` shards."""
    return sharding.shard_broadcast(read_clicks(spark, data_dir), n)


def shard_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks sent to shard ``ts_ms mod 2`` (non-negative; null to 0)."""
    return sharding.shard_custom(read_clicks(spark, data_dir), 2, F.pmod(F.col("ts_ms"), F.lit(2)))


def sharded_source(spark: SparkSession, data_dir: str, readers: int = 2) -> DataFrame:
    """Clicks read by ``readers`` parallel readers, reader i taking positions i mod p.

    Each reader's rows come out of their own partition ``source_shard``.
    """
    register(spark)
    return spark.read.format("clicklog").option("path", table_path(data_dir, "click_log")).option("readers", readers).load()


def keyed_running_ts_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user after each click: first URL, running min/max/sum of time, extreme clicks."""
    return running.running_ts_summary(read_clicks(spark, data_dir))


def running_min_ts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user after each click: smallest event time so far; URL of the first click."""
    return running.running_extreme(read_clicks(spark, data_dir), "min")


def running_max_ts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user after each click: largest event time so far; URL of the first click."""
    return running.running_extreme(read_clicks(spark, data_dir), "max")


def running_sum_ts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user after each click: exact sum of event times so far; URL of the first click."""
    return running.running_extreme(read_clicks(spark, data_dir), "sum")


def running_max_by_ts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user after each click: the click with the latest event time so far."""
    return running.running_extreme_click(read_clicks(spark, data_dir), "max")


def running_min_by_ts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user after each click: the click with the earliest event time so far."""
    return running.running_extreme_click(read_clicks(spark, data_dir), "min")


def running_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user after each click: the user's clicks so far."""
    return running.running_page_views(read_clicks(spark, data_dir))


def running_top_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each click: the most active user so far and its click count."""
    return running.running_top_user(read_clicks(spark, data_dir))


def user_sessions(spark: SparkSession, data_dir: str, pause_ms: int = 1_800_000) -> DataFrame:
    """Each user's visits, split where more than ``pause_ms`` pass without a click."""
    return visits.user_visits(read_clicks(spark, data_dir), pause_ms)


def page_moves(spark: SparkSession, data_dir: str, pause_ms: int = 1_800_000) -> DataFrame:
    """How often users go from one page straight to the next, within ``pause_ms``."""
    return visits.page_moves(read_clicks(spark, data_dir), pause_ms)


def checkout_funnel(
    spark: SparkSession, data_dir: str, pages: tuple[str, ...] = ("/basket", "/checkout", "/checkout/pay")
) -> DataFrame:
    """How many of each day's users who open the first page go on to each of the next ones."""
    return visits.funnel(read_clicks(spark, data_dir), list(pages))
