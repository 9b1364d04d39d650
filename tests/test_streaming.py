"""Streaming jobs equal the batch result across micro-batches, restarts and replays."""

import os
import uuid

import pytest

from rill.operators import lateness, running
from rill.session import run_dir
from rill.sources.clicklog import click_stream, seq_bounds
from rill.sources.tables import CLICKS_SCHEMA, read_clicks, table_path
from rill.streaming import clicks
from rill.streaming.state import VersionedTable
from tests.compare import assert_same, normalize


def _legs(spark, data_dir, job, cuts):
    for until in cuts:
        q = job.start(click_stream(spark, table_path(data_dir, "click_log"), until, 500))
        q.awaitTermination()
        assert q.exception() is None
    return job


def _cuts(data_dir, k=3):
    lo, hi = seq_bounds(table_path(data_dir, "click_log"))
    return [lo + (hi - lo) * i // k for i in range(1, k)] + [None]


def test_replayed_batch_changes_nothing(spark):
    rows = [(i, "hot" if i % 3 else "x", f"/{i}", 1000 * i) for i in range(30)]
    df = spark.createDataFrame(rows, CLICKS_SCHEMA.replace(", reader int", ""))
    job = clicks.RunningTopUser(spark, run_dir(spark, "replay"))
    job._run_batch(df.where("seq < 10"), 0)
    job._run_batch(df.where("seq >= 10 and seq < 20"), 1)
    job._run_batch(df.where("seq >= 10 and seq < 20"), 1)
    job._run_batch(df.where("seq >= 20"), 2)
    want = normalize(running.running_top_user(df).collect())
    assert normalize(job.result().collect()) == want


def test_seq_going_backwards_fails(spark):
    schema = "seq long, user_name string, url string, ts_ms long"
    job = clicks.RunningPageViews(spark, run_dir(spark, "backwards"))
    job._run_batch(spark.createDataFrame([(5, "a", "/", 1)], schema), 0)
    with pytest.raises(ValueError):
        job._run_batch(spark.createDataFrame([(3, "a", "/", 1)], schema), 1)


def test_page_view_totals_and_engine_watermark(spark, small):
    job = _legs(spark, small, clicks.PageViewTotals(spark, run_dir(spark, "totals")), _cuts(small))
    assert_same(job.result(), small, "SELECT user_name, count(*) FROM click_log GROUP BY 1")
    wm = _legs(spark, small, clicks.WatermarkedUserCounts(spark, run_dir(spark, "wm")), _cuts(small))
    kept = wm.result().agg({"clicks": "sum"}).first()[0]
    total = read_clicks(spark, small).where("ts_ms is not null").count()
    assert 0 < kept <= total


def test_engine_watermark_drops_late_rows(spark):
    schema = "seq long, user_name string, url string, ts_ms long"
    root = run_dir(spark, "late")
    data = os.path.join(root, "log")
    job = clicks.WatermarkedUserCounts(spark, root, delay_ms=5000)
    batches = [[(0, "a", "/", 100_000)], [(1, "a", "/", 200_000)], [(2, "a", "/", 250_000)],
               [(3, "a", "/", 260_000)], [(4, "a", "/", 270_000)], [(5, "a", "/", 190_000)]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(data)
        q = job.start(spark.readStream.schema(schema).parquet(data))
        q.awaitTermination()
    # 190,000 is far behind the watermark; the engine's watermark trails by a batch or
    # two after each restart, so the late click comes several batches later.
    assert job.result().first()["clicks"] == 5


def test_a_batch_writes_only_changed_rows(spark):
    root = run_dir(spark, "changes")
    table = VersionedTable(spark, root, ["k"], "k string, n bigint", compact_every=2)
    for batch_id, rows in enumerate([[("a", 1), (None, 1)], [("b", 1)], [("a", 2)], [("a", 2), ("c", 9)]]):
        for _ in range(2):  # every batch is replayed
            table.upsert(batch_id, spark.createDataFrame(rows, table.schema))
        assert spark.read.parquet(f"{root}/changes/batch={batch_id:020d}").count() == len(rows)
    assert normalize(table.read().collect()) == normalize([("a", 2), (None, 1), ("b", 1), ("c", 9)])
    assert normalize(table.read(before=2).collect()) == normalize([("a", 1), (None, 1), ("b", 1)])
