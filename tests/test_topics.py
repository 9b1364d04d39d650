"""Message decoding, click validation with quarantine reasons, and topic streams."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rill.functions import messages as m
from rill.session import run_dir
from rill.sources.topic_log import topic_stream
from rill.streaming import topics

# Made-up message bodies: valid clicks, malformed ones and bytes that are not UTF-8.
BODIES = [
    (b"alice, /index, 1777852800000", None),
    (b"  bob ,/a b,  -5 ", None),
    (b"alice; /index; 1", m.REASON_FIELD_COUNT),
    (b"alice, /index", m.REASON_FIELD_COUNT),
    (b"alice, /index, 1, 2", m.REASON_FIELD_COUNT),
    (b" , /index, 1", m.REASON_EMPTY_USER),
    (b"alice, , 1", m.REASON_EMPTY_URL),
    (b"alice, /index, 1.5", m.REASON_BAD_TS),
    (b"alice, /index, 99999999999999999999", m.REASON_BAD_TS),
    (b"alice, /index, +5", m.REASON_BAD_TS),
    (b"", m.REASON_FIELD_COUNT),
    (b"\xff\xfealice, /x, 1", m.REASON_NOT_UTF8),
    (None, m.REASON_TOMBSTONE),
    ("zoë, /kü, 7".encode(), None),
]


def test_quarantine_reasons(spark):
    df = spark.createDataFrame([(i, b) for i, (b, _) in enumerate(BODIES)], "i int, value binary")
    got = {r["i"]: r["reason"] for r in df.select("i", m.quarantine_reason(F.col("value")).alias("reason")).collect()}
    assert [got[i] for i in range(len(BODIES))] == [want for _, want in BODIES]
    user, url, ts, _ = m.click_fields(m.utf8_text(F.col("value")))
    parsed = df.where("i in (1, 13)").select("i", user.alias("u"), url.alias("l"), ts.alias("t")).orderBy("i").collect()
    assert [(r["u"], r["l"], r["t"]) for r in parsed] == [("bob", "/a b", -5), ("zoë", "/kü", 7)]


@pytest.fixture
def log_dir(tmp_path):
    rows = []
    for p in range(3):
        for o in range(20):
            body = BODIES[(p * 20 + o) % len(BODIES)][0]
            rows.append(("shop.clicks" if o % 7 else "shop.clicks.retry", p, o, None, body, 1_000 * (p * 20 + o)))
    rows.append(("other", 0, 0, None, b"x, y, 1", 5))
    table = pa.table({
        "topic": [r[0] for r in rows], "partition": pa.array([r[1] for r in rows], pa.int32()),
        "offset": pa.array([r[2] for r in rows], pa.int64()), "msg_key": pa.array([r[3] for r in rows], pa.binary()),
        "value": pa.array([r[4] for r in rows], pa.binary()),
        "msg_ts": pa.array([r[5] for r in rows], pa.timestamp("ms", tz="UTC")),
    })
    path = tmp_path / "topic_messages.parquet"
    pq.write_table(table, str(path))
    return str(path), rows


def test_ingest_across_restarts(spark, log_dir):
    path, rows = log_dir
    job = topics.ClickIngest(spark, run_dir(spark, "ingest"))
    for until in (20_000, 40_000, None):
        q = job.start(topic_stream(spark, path, ["shop.clicks", "shop.clicks.retry"], "earliest", until))
        q.awaitTermination()
    valid = job.result().collect()
    bad = job.quarantined().collect()
    subscribed = [r for r in rows if r[0] != "other"]
    keys = sorted((r["topic"], r["partition"], r["offset"]) for r in valid + bad)
    assert keys == sorted((r[0], r[1], r[2]) for r in subscribed)
    want_valid = sum(1 for r in subscribed if BODIES[[b for b, _ in BODIES].index(r[4])][1] is None)
    assert len(valid) == want_valid


def test_subscribe_reads_only_the_topic(spark, log_dir):
    path, rows = log_dir
    job = topics.MessageText(spark, run_dir(spark, "text"))
    job.start(topic_stream(spark, path, ["shop.clicks"])).awaitTermination()
    got = job.result()
    assert got.count() == sum(1 for r in rows if r[0] == "shop.clicks")
    assert got.where("value_text is null").count() == sum(
        1 for r in rows if r[0] == "shop.clicks" and (r[4] is None or r[4].startswith(b"\xff"))
    )


def _write_log(path, rows):
    table = pa.table({
        "topic": [r[0] for r in rows], "partition": pa.array([r[1] for r in rows], pa.int32()),
        "offset": pa.array([r[2] for r in rows], pa.int64()), "msg_key": pa.array([None] * len(rows), pa.binary()),
        "value": pa.array([r[3] for r in rows], pa.binary()),
        "msg_ts": pa.array([r[4] for r in rows], pa.timestamp("us", tz="UTC")),
    })
    pq.write_table(table, str(path))


def test_latest_start_skips_existing_messages(spark, tmp_path):
    log = tmp_path / "log"
    log.mkdir()
    # Made-up messages: two already in the log, two appended after the first start.
    _write_log(log / "part-0.parquet", [("shop.clicks", 0, 0, b"a, /x, 1", 1), ("shop.clicks", 1, 0, b"b, /y, 2", 2)])
    job = topics.MessageText(spark, run_dir(spark, "latest"))
    job.start(topic_stream(spark, str(log), ["shop.clicks"], "latest")).awaitTermination()
    assert job.result().count() == 0
    _write_log(log / "part-1.parquet", [("shop.clicks", 0, 1, b"c, /z, 3", 3), ("shop.clicks", 1, 1, b"d, /w, 4", 4)])
    job.start(topic_stream(spark, str(log), ["shop.clicks"], "latest")).awaitTermination()
    got = sorted((r["partition"], r["offset"], r["value_text"]) for r in job.result().collect())
    assert got == [(0, 1, "c, /z, 3"), (1, 1, "d, /w, 4")]
