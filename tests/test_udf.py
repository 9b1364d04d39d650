"""User-function jobs equal their built-in twins."""

import random

import pytest
from pyspark.sql import functions as F

from rill.operators.udf import running_reduce


def test_very_active_keys_are_folded_in_blocks(spark):
    """The fold is not commutative: it keeps the last three names, so order and seams matter."""
    rng = random.Random(9)
    rows = [(i * 3, rng.choice(["hot"] * 8 + ["b", "c", None]), f"n{i}") for i in range(900)]

    def step(acc, row):
        return {"seq": row["seq"], "k": acc["k"], "last": ",".join([*acc["last"].split(","), *row["last"].split(",")][-3:])}

    want, seen = {}, {"hot": ["x", "y"], "b": ["z"]}
    for seq, k, name in rows:
        seen[k] = [*seen.get(k, []), name][-3:]
        want[seq] = (k, ",".join(seen[k]))
    schema = "seq long, k string, last string"
    carry = spark.createDataFrame([(-1, "hot", "x,y"), (-1, "b", "z"), (-1, "unseen", "u")], schema)
    frame = spark.createDataFrame(rows, schema).repartition(5)
    for merge in (None, step):
        out = running_reduce(frame, "k", "seq", step, schema, carry=carry, merge=merge, rows_per_block=50)
        assert {r.seq: (r.k, r.last) for r in out.collect()} == want
    # Placed by key alone, nearly all rows would be in one task.
    together = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(together, "false")
    try:
        tasks = out.groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset(together)
    assert max(t["count"] for t in tasks) < 600
