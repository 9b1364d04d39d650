"""Sharding: every row lands in the partition its shard names."""

import os

import pytest
from pyspark.sql import functions as F

from rill.operators import sharding
from rill.plans import clicks
from tests.conftest import data_root


def _placement_ok(df, shard="shard"):
    bad = df.where(F.spark_partition_id() != F.col(shard)).count()
    return bad == 0


@pytest.mark.parametrize(
    "job", ["shard_random", "shard_round_robin", "shard_rescale", "shard_broadcast", "shard_custom", "sharded_source"]
)
def test_partition_equals_shard(spark, odd, job):
    out = getattr(clicks, job)(spark, odd)
    col = "source_shard" if job == "sharded_source" else "shard"
    assert _placement_ok(out, col)


def test_round_robin_and_rescale_small(spark):
    df = spark.createDataFrame([(i * 3, r) for i, r in enumerate([0, 1, 0, 1, 0, 1, 0, 1])], "seq long, reader int")
    rr = {r["seq"]: r["shard"] for r in sharding.shard_round_robin(df, 4).collect()}
    assert [rr[i * 3] for i in range(8)] == [0, 1, 2, 3, 0, 1, 2, 3]
    rs = sharding.shard_rescale(df, 2, "reader", 2, rows_per_block=1)
    got = {r["seq"]: r["shard"] for r in rs.collect()}
    assert [got[i * 3] for i in range(8)] == [0, 2, 1, 3, 0, 2, 1, 3]


def test_shards_keep_values_of_every_type(spark):
    rows = spark.sql("""
        select id, if(id % 3 = 0, null, repeat('zoë ', int(id % 5))) text, cast(id as decimal(38, 2)) amount,
               timestamp_millis(id) at, cast(timestamp_millis(id) as timestamp_ntz) local, date_from_unix_date(int(id)) day,
               cast(id as tinyint) small, id / 7 share, id % 2 = 0 even, cast(cast(id as string) as binary) raw,
               array(id, null) ids, named_struct('a', id, 'b', map('k', id)) nested, interval 1 second * id waited
        from range(100)
    """)
    want = sorted(map(repr, rows.collect()))
    dealt = sharding.place_by_shard(rows, 3, F.pmod("id", F.lit(3)))
    assert _placement_ok(dealt) and dealt.columns == [*rows.columns, "shard"]
    assert sorted(map(repr, dealt.drop("shard").collect())) == want
    copied = sharding.shard_broadcast(rows, 2)
    assert _placement_ok(copied) and copied.columns == [*rows.columns, "shard"]
    assert sorted(map(repr, copied.drop("shard").collect())) == sorted(want * 2)


def _sent_columns(df):
    """Names of the columns that the last exchange of ``df`` sends."""
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() != "RepartitionByExpression":
        plan = plan.children().head()
    names = plan.output()
    return {names.apply(i).name() for i in range(names.size())}


@pytest.mark.parametrize("job", ["shard_random", "shard_round_robin", "shard_rescale", "shard_broadcast", "shard_custom"])
def test_rows_travel_as_compressed_blocks(spark, sf001, job):
    assert _sent_columns(getattr(clicks, job)(spark, sf001)) == {"block", "shard"}


def test_compressed_blocks_are_a_fraction_of_the_rows(spark, sf001):
    rows = clicks.read_clicks(spark, sf001)
    size = sharding._pack(rows).agg(F.sum(F.length("block"))).first()[0]
    assert 0 < size < 20 * rows.count()


def test_custom_negative_and_null_keys(spark):
    df = spark.createDataFrame([(1, -3), (2, 4), (3, None)], "seq long, ts_ms long")
    out = {r["seq"]: r["shard"] for r in sharding.shard_custom(df, 2, F.pmod(F.col("ts_ms"), F.lit(2))).collect()}
    assert out == {1: 1, 2: 0, 3: 0}


def test_random_shards_are_even_and_repeatable(spark):
    big = os.path.join(data_root(), "sf0.1")
    out = clicks.shard_random(spark, big)
    sizes = {r["shard"]: r["count"] for r in out.groupBy("shard").count().collect()}
    total = sum(sizes.values())
    assert total >= 100_000 and all(0.24 <= v / total <= 0.26 for v in sizes.values())
    again = clicks.shard_random(spark, big).select("seq", F.col("shard").alias("s2"))
    assert out.join(again, "seq").where(F.col("shard") != F.col("s2")).count() == 0


def test_broadcast_copies_rows(spark, odd):
    n = spark.read.parquet(os.path.join(odd, "click_log.parquet")).count()
    assert clicks.shard_broadcast(spark, odd).count() == 4 * n


def test_key_by_colocates_users(spark, odd):
    out = clicks.key_by(spark, odd).select("user_name", F.spark_partition_id().alias("p"))
    spread = out.groupBy("user_name").agg(F.countDistinct("p").alias("n")).where(F.col("n") > 1).count()
    assert spread == 0
