"""Generated clicks: repeatable under any partitioning, uniform, and equal as a stream."""

from pyspark.sql import functions as F

from rill.sources import generate


def test_repeatable_and_uniform(spark):
    a = generate.generate_clicks(spark, 120_000, seed=7, partitions=3)
    b = generate.generate_clicks(spark, 120_000, seed=7, partitions=11)
    assert a.exceptAll(b).count() == 0
    other = generate.generate_clicks(spark, 1000, seed=8)
    assert other.exceptAll(generate.generate_clicks(spark, 1000, seed=7)).count() > 0
    for col, values in (("user_name", generate.SHOP_USERS), ("url", generate.SHOP_URLS)):
        shares = {r[col]: r["count"] / 120_000 for r in a.groupBy(col).count().collect()}
        assert set(shares) == set(values)
        assert all(abs(s - 1 / len(values)) <= 0.01 for s in shares.values())
    ts = a.where(F.col("id") == 5).first()["ts_ms"]
    assert ts == generate.START_MS + 5000


def test_stream_equals_batch(spark, tmp_path):
    stream = generate.generate_click_stream(spark, rows_per_batch=50, seed=3)
    q = (stream.writeStream.format("memory").queryName("generated").trigger(processingTime="0 seconds").start())
    try:
        while q.lastProgress is None or q.lastProgress["batchId"] < 3:
            q.awaitTermination(0.2)
    finally:
        q.stop()
    got = spark.sql("SELECT * FROM generated")
    n = got.count()
    assert n >= 150
    assert got.exceptAll(generate.generate_clicks(spark, n, seed=3)).count() == 0


def test_source_watermark(spark):
    df = generate.with_source_watermark(generate.generate_clicks(spark, 10, 1, generate.STAMPED_USERS, generate.STAMPED_URLS))
    r = df.where(F.col("id") == 2).first()
    assert r["watermark_ms"] == r["ts_ms"] - 1 and r["user_name"] in generate.STAMPED_USERS


def test_no_row_of_a_stream_is_late_for_its_source_watermark(spark):
    stream = generate.with_source_watermark(generate.generate_click_stream(spark, rows_per_batch=40, seed=3))
    counts = stream.groupBy(F.window("event_time", "10 seconds")).count()
    q = counts.writeStream.format("memory").queryName("in_time").outputMode("update").trigger(processingTime="0 seconds").start()
    try:
        while q.lastProgress is None or q.lastProgress["batchId"] < 4:
            q.awaitTermination(0.2)
        progress = q.recentProgress
    finally:
        q.stop()
    assert sum(p["numInputRows"] for p in progress) >= 160
    assert sum(s["numRowsDroppedByWatermark"] for p in progress for s in p["stateOperators"]) == 0
