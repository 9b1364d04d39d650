"""Prefix scans equal a plain Python left fold, whatever the blocking."""

import random

import pytest
from pyspark.sql import functions as F

from rill.operators import lateness, running
from rill.operators.scan import count_so_far, global_running, keyed_running, with_blocks

SCHEMA = "seq bigint, user_name string, url string, ts_ms bigint"

# Made-up out-of-order clicks: two users tie on counts, timestamps repeat.
SAMPLE = [
    (0, "bo", "/a", 700),
    (1, "bo", "/b", 900),
    (2, "ida", "/a", 900),
    (3, "cy", "/c", 100),
    (4, "ida", "/d", 900),
    (5, "ida", "/b", 300),
    (6, "bo", "/e", 900),
    (7, "cy", "/a", 50),
]


def _random_clicks(n, seed):
    rng = random.Random(seed)
    users = ["hot"] * 6 + ["a", "b", None, "c "]
    rows, seq = [], 0
    for _ in range(n):
        seq += rng.choice([1, 1, 2, 7])
        ts = None if rng.random() < 0.05 else rng.randint(-3, 40) * 100
        url = None if rng.random() < 0.05 else f"/p{rng.randint(0, 5)}"
        rows.append((seq, rng.choice(users), url, ts))
    return rows


def _fold(rows):
    """Reference: per-user running values and the global leader, by a Python loop."""
    state, out, best = {}, {}, None
    for seq, user, url, ts in sorted(rows):
        s = state.setdefault(user, {"n": 0, "first": url, "min": None, "max": None, "sum": None,
                                    "maxby": None, "minby": None})
        s["n"] += 1
        if ts is not None:
            s["min"] = ts if s["min"] is None else min(s["min"], ts)
            s["max"] = ts if s["max"] is None else max(s["max"], ts)
            s["sum"] = ts if s["sum"] is None else s["sum"] + ts
            if s["maxby"] is None or ts > s["maxby"][0]:
                s["maxby"] = (ts, seq)
            if s["minby"] is None or ts < s["minby"][0]:
                s["minby"] = (ts, seq)
        if best is None or (s["n"], seq) > (best[0], best[1]):
            best = (s["n"], seq, user)
        out[seq] = (s["n"], s["first"], s["min"], s["max"], s["sum"],
                    s["maxby"] and s["maxby"][1], s["minby"] and s["minby"][1], best[2], best[0])
    return out


@pytest.mark.parametrize("seed,rows_per_block", [(1, 3), (2, 10), (3, 1_000_000)])
def test_running_summary_matches_fold(spark, seed, rows_per_block):
    rows = _random_clicks(300, seed)
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = {r["seq"]: r for r in running.running_ts_summary(df, rows_per_block=rows_per_block).collect()}
    views = {r["seq"]: r["page_views"] for r in running.running_page_views(df, rows_per_block=rows_per_block).collect()}
    top = {r["seq"]: (r["user_name"], r["page_views"])
           for r in running.running_top_user(df, rows_per_block=rows_per_block).collect()}
    want = _fold(rows)
    assert set(got) == set(want)
    for seq, w in want.items():
        g = got[seq]
        assert (views[seq], g["first_url"], g["min_ts"], g["max_ts"],
                None if g["sum_ts"] is None else int(g["sum_ts"]),
                g["max_by_seq"], g["min_by_seq"]) == w[:7], seq
        assert top[seq] == (w[7], w[8]), seq


def test_sample_tie_rules(spark):
    df = spark.createDataFrame(SAMPLE, SCHEMA)
    maxby = {r["seq"]: r["best_seq"] for r in running.running_extreme_click(df, "max").collect()}
    minby = {r["seq"]: r["best_seq"] for r in running.running_extreme_click(df, "min").collect()}
    top = [(r["user_name"], r["page_views"]) for r in running.running_top_user(df).orderBy("seq").collect()]
    assert [maxby[i] for i in range(8)] == [0, 1, 2, 3, 2, 2, 1, 3]
    assert [minby[i] for i in range(8)] == [0, 0, 2, 3, 2, 5, 0, 7]
    assert top == [("bo", 1), ("bo", 2), ("bo", 2), ("bo", 2), ("ida", 2), ("ida", 3), ("bo", 3), ("bo", 3)]


def test_watermark_boundaries(spark):
    rows = [(0, "Mary", "/", 10000), (1, "Bob", "/", 20000), (2, "Bob", "/", 15000), (3, "Bob", "/", 14999),
            (4, "Mary", "/", 9000), (5, "Bob", "/", 10000), (6, "Mary", "/", 20000), (7, "Bob", "/", 19999),
            (8, None, "/", None)]
    df = spark.createDataFrame(rows, SCHEMA)
    bounded = {r["seq"]: (r["watermark_ms"], r["is_late"]) for r in lateness.audit_bounded(df).collect()}
    punct = {r["seq"]: (r["watermark_ms"], r["is_late"]) for r in lateness.audit_punctuated(df, "Mary").collect()}
    mono = [r["is_late"] for r in lateness.audit_monotonic(df).orderBy("seq").collect()]
    assert [bounded[i] for i in range(9)] == [(None, False), (4999, False), (14999, False), (14999, True),
                                              (14999, True), (14999, True), (14999, False), (14999, False),
                                              (14999, False)]
    assert [punct[i][1] for i in range(9)] == [False, False, False, False, True, False, False, True, False]
    assert punct[7][0] == 19999
    assert mono == [False, False, True, True, True, True, False, True, False]


def test_empty_input(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert running.running_top_user(df).count() == 0
    assert lateness.audit_bounded(df).count() == 0


def test_sum_does_not_overflow(spark):
    big = 9_000_000_000_000_000_000
    df = spark.createDataFrame([(0, "u", "/", big), (1, "u", "/", big)], SCHEMA)
    sums = [int(r["sum_ts"]) for r in running.running_extreme(df, "sum").orderBy("seq").collect()]
    assert sums == [big, 2 * big]


def test_periodic_watermark(spark):
    rows = [(0, "Mary", "/", 10000), (1, "Bob", "/", 20000), (2, "Bob", "/", 15000), (3, "Bob", "/", 14999),
            (4, "Mary", "/", 9000), (5, "Bob", "/", 10000), (6, "Mary", "/", 20000), (7, "Bob", "/", 19999),
            (8, None, "/", None)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["seq"]: (r["watermark_ms"], r["is_late"]) for r in lateness.audit_periodic(df, period=3).collect()}
    assert [got[i] for i in range(9)] == [(None, False)] * 3 + [(14999, True)] * 3 + [(14999, False)] * 3


def test_very_large_positions(spark):
    df = spark.createDataFrame([(seq << 57, *rest) for seq, *rest in SAMPLE], SCHEMA)
    top = [r["user_name"] for r in running.running_top_user(df).orderBy("seq").collect()]
    assert top == ["bo", "bo", "bo", "bo", "ida", "ida", "bo", "bo"]


def test_every_large_key_is_cut(spark):
    clicks = spark.range(12_000).selectExpr("id as seq", "concat('u', id % 2000) as user_name")
    views = running.running_page_views(clicks, rows_per_block=2)
    assert views.where("page_views != seq div 2000 + 1").count() == 0
    assert views.count() == 12_000


def test_outliers_do_not_make_uneven_blocks(spark):
    """Made-up times: nearly all within three seconds, a few in 1970, in seconds instead of ms, or far ahead."""
    now = 1_777_852_800_000
    times = [0, 5, now // 1000, 2**62, -(2**63)] + [now + i for i in range(3000)]
    rows = spark.createDataFrame([(t, "u") for t in times] + [(1, "v")], "t long, k string")
    placed, carry = with_blocks(rows, "k", "t", rows_per_block=100, carry=rows.where("t <= 1").drop_duplicates(["k"]))
    blocks = placed.where("k = 'u'").groupBy("__block").agg(F.count("*").alias("n"), F.min("t").alias("lo"), F.max("t").alias("hi"))
    blocks = blocks.orderBy("__block").collect()
    assert max(b.n for b in blocks) <= 400 and sum(b.n for b in blocks) == len(times)
    assert all(a.hi < b.lo for a, b in zip(blocks, blocks[1:]))
    assert [r["__block"] for r in placed.where("k = 'v'").collect()] == [None]
    assert {r.k: r["__block"] for r in carry.collect()} == {"u": -1, "v": None}

    sums = keyed_running(rows, ["k"], ["t"], [count_so_far("n")], rows_per_block=100)
    assert [r.n for r in sums.where("k = 'u'").orderBy("t").collect()] == list(range(1, len(times) + 1))


def test_more_rows_make_more_tasks_not_larger_ones(spark):
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        rows = spark.range(450_000).withColumn("k", F.col("id") % 7)
        for counted in (keyed_running(rows, ["k"], ["id"], [count_so_far("n")]), global_running(rows, ["id"], [count_so_far("n")])):
            assert counted.rdd.getNumPartitions() == 3
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
