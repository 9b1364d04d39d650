"""Shaping and delivery to files, JDBC and stores."""

import json
import os
import sys
import time
import types

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from rill.plans import sinks
from rill.sinks import files

SCHEMA = "seq bigint, user_name string, url string, ts_ms bigint"

# Made-up sample clicks for the sinks.
SINK_CLICKS = [
    (0, "nia", "/offers", 61_000), (1, "omar", "/help", 5_500), (2, "nia", "/offers/7", 59_000),
    (3, "pia", "/cart", 70_250), (4, "omar", "/cart", 5_500), (5, "omar", "/pay?step=1", 99_000),
    (6, "nia", "/", 12_000), (7, "pia", "/pay", 70_250), (8, "pia", "/bye", 1_000),
]


@pytest.fixture
def sink_clicks(spark):
    return spark.createDataFrame(SINK_CLICKS + [(9, None, "./x", 1), (10, "Eve", None, 2)], SCHEMA)


class _Failing:
    """A client that fails on its second write and records its close."""

    def __init__(self, root):
        self.root = root

    def __call__(self, tag, partition):
        root = self.root

        class Client:
            writes = 0

            def write(self, rows):
                Client.writes += 1
                if Client.writes > 1:
                    raise RuntimeError("made-up write failure")

            def close(self):
                with open(os.path.join(root, f"closed-{partition}"), "w") as fh:
                    fh.write("1")

        return Client()


def test_carriage_return_stays_in_its_line(spark, tmp_path):
    out = str(tmp_path / "files")
    files.write_bucketed_lines(spark.createDataFrame([("b", "/a\rb")], "bucket string, line string"), out)
    assert [r["line"] for r in files.read_bucketed_lines(spark, out).collect()] == ["/a\rb"]


def test_files_are_cut_by_size(spark, tmp_path):
    # Made-up lines of 10 to 59 bytes, most of them in one bucket.
    rows = [(i, "full" if i % 10 else None, "é" * (i % 25) + "x" * 9) for i in range(3000)]
    out = str(tmp_path / "files")
    lines = spark.createDataFrame(rows, "seq long, bucket string, line string").repartition(7)
    files.write_bucketed_lines(lines, out, max_bytes=5_000)
    back = files.read_bucketed_lines(spark, out)
    assert sorted((r.bucket or "", r.line) for r in back.collect()) == sorted((b or "", t) for _, b, t in rows)
    sizes = sorted(os.path.getsize(os.path.join(d, n)) for d, _, names in os.walk(out) for n in names if n.startswith("part-"))
    assert sizes[-1] < 5_060 and len(sizes) <= sum(sizes) // 5_000 + 2


def test_a_line_feed_inside_a_line_does_not_split_it(spark, tmp_path):
    out = str(tmp_path / "files")
    files.write_bucketed_lines(spark.createDataFrame([("b", "/a\nb")], "bucket string, line string"), out)
    assert [r["line"] for r in files.read_bucketed_lines(spark, out).collect()] == ["/a\\nb"]


@pytest.mark.parametrize("job, kind", [("shard_files", "parquet"), ("file_sink_rolling", "text")])
def test_folders_are_written_without_sorting_a_task(spark, small, tmp_path, monkeypatch, job, kind):
    key, out, found = "spark.sql.maxConcurrentOutputFileWriters", str(tmp_path / "out"), []
    write, before = getattr(DataFrameWriter, kind), spark.conf.get(key)

    def noted(self, path, *args, **kwargs):
        found.extend([int(spark.conf.get(key))] * (path == out))
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, kind, noted)
    assert getattr(sinks, job)(spark, small, out=out).count() == 1500
    assert len(found) == 1 and found[0] > 0 and spark.conf.get(key) == before
