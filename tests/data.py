"""Small click logs built by the tests, with the awkward rows real logs have."""

import os
import random

CLICK_SCHEMA = "seq bigint, user_name string, url string, ts_ms bigint, reader int"


def small_clicks(n: int = 1500, seed: int = 11) -> list[tuple]:
    """Made-up clicks: a hot user, case and space variants, nulls, repeats and disorder."""
    rng = random.Random(seed)
    users = ["spider_ops"] * 8 + ["alice", "Alice", "alice ", "zoë", "zoë", "bob", None]
    urls = ["/index", "/INDEX", "/index/", "/basket", "/item/1", "/k%C3%BC", None]
    rows, seq, now = [], 0, 1_777_852_800_000
    for _ in range(n):
        seq += rng.choice([1, 1, 1, 3])
        now += rng.randint(0, 900)
        late = rng.random()
        ts = now - (rng.randint(0, 5000) if late < 0.1 else rng.randint(0, 3_600_000) if late < 0.12 else 0)
        if rng.random() < 0.03:
            ts = None
        if rows and rng.random() < 0.02:
            _, u, l, t, _ = rows[-1]
            rows.append((seq, u, l, t, rng.randint(0, 3)))
            continue
        rows.append((seq, rng.choice(users), rng.choice(urls), ts, rng.randint(0, 3)))
    return rows


def write_small_clicks(spark, folder: str, n: int = 1500) -> str:
    os.makedirs(folder, exist_ok=True)
    spark.createDataFrame(small_clicks(n), CLICK_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, "click_log.parquet")
    )
    return folder
