"""Synthetic click tables sized like a real click log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rill.sources import generate
from rill.sources.tables import read_clicks


def generate_clicks(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """As many seeded clicks of 4 users and 5 URLs as the click log has rows."""
    n = read_clicks(spark, data_dir).count()
    return generate.generate_clicks(spark, n, seed)


def generate_clicks_with_watermark(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """As many seeded clicks of 3 users and 3 URLs as the click log has rows, each with
    its event time and the watermark one millisecond behind it."""
    n = read_clicks(spark, data_dir).count()
    clicks = generate.generate_clicks(spark, n, seed, generate.STAMPED_USERS, generate.STAMPED_URLS)
    return generate.with_source_watermark(clicks)
