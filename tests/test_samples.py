"""Golden results on small sample inputs."""

from pyspark.sql import functions as F

from rill.functions.messages import click_fields
from rill.operators import sharding, transforms

SCHEMA = "seq bigint, user_name string, url string, ts_ms bigint"

# Made-up sample clicks; three share a URL, and some URLs share a prefix.
CLICKS = [
    (0, "bo", "/map", 40), (1, "ida", "/map/north", 90), (2, "cy", "/map/north", 15),
    (3, "bo", "/map/northern", 77), (4, "ida", "/list", 5), (5, "cy", "/map/north", 300),
]


def test_exact_filter_and_flatten(spark):
    df = spark.createDataFrame(CLICKS, SCHEMA)
    kept = sorted(r["seq"] for r in transforms.filter_equals(df, "url", "/map/north").collect())
    assert kept == [1, 2, 5]
    flat = transforms.flatten_fields(df).orderBy("seq", "pos").collect()
    assert len(flat) == 18 and [r["value"] for r in flat[:3]] == ["bo", "/map", "40"]
    assert transforms.project_url(df).count() == 6


def test_custom_shards_of_integers(spark):
    ints = spark.createDataFrame([(i,) for i in range(1, 9)], "value int")
    out = sharding.shard_custom(ints, 2, F.pmod(F.col("value"), F.lit(2)))
    got = {s: sorted(r["value"] for r in out.where(F.col("shard") == s).collect()) for s in (0, 1)}
    assert got == {0: [2, 4, 6, 8], 1: [1, 3, 5, 7]}
    assert out.where(F.spark_partition_id() != F.col("shard")).count() == 0


def test_time_of_a_message_is_digits_only(spark):
    # Made-up messages; a line break is no part of a number.
    df = spark.createDataFrame([("u, /x, 123",), ("u, /x, 123\n",), ("u, /x, 123\r",), ("u, /x, -5",)], "text string")
    assert [r["ts"] for r in df.select(click_fields(F.col("text"))[2].alias("ts")).collect()] == [123, None, None, -5]
