"""Tokenizing, text folders and word counts."""

import os

import pytest
from pyspark.sql import functions as F
from rill.sources.text_folder import read_text_folder, relative_path, stream_text_folder

SPLIT_CASES = [
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a  ", ["a"]),
    ("", [""]),
    ("  ", []),
    ("a\tb", ["a\tb"]),
    ("A a,", ["A", "a,"]),
    ("a \t", ["a", "\t"]),
    ("x\r", ["x\r"]),
]


def _write(path, text, mtime):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    os.utime(path, (mtime, mtime))


@pytest.fixture
def folder(tmp_path):
    # Made-up file contents covering CR, empty lines, a trailing empty line and Unicode forms.
    root = tmp_path / "landing"
    _write(str(root / "d1" / "a.txt"), "red kite\nold kite sleeps\nkite", 1_000)
    _write(str(root / "d1" / "b.txt"), "x  y\r\n\n  \nzoë zoë\n", 2_000)
    _write(str(root / "d2" / "c.txt"), "", 3_000)
    return str(root)


def test_read_text_folder(spark, folder):
    # An empty file holds no lines; a final LF leaves one empty last line.
    rows = sorted((r["path"], r["line_no"], r["line"]) for r in read_text_folder(spark, folder).collect())
    assert rows == [
        ("d1/a.txt", 0, "red kite"), ("d1/a.txt", 1, "old kite sleeps"), ("d1/a.txt", 2, "kite"),
        ("d1/b.txt", 0, "x  y\r"), ("d1/b.txt", 1, ""), ("d1/b.txt", 2, "  "), ("d1/b.txt", 3, "zoë zoë"),
        ("d1/b.txt", 4, ""),
    ]


@pytest.mark.parametrize("width", [1, 7, 64, 1 << 20])
def test_ranges_that_end_anywhere_give_the_same_lines(spark, tmp_path, width):
    # Made-up text: ranges end inside lines and inside characters of several bytes.
    texts = {f"{i}.txt": "\n".join(("é😀" * (j * i % 9) + f" {j}\r") * (j % 4 > 0) for j in range(40)) + "\n" * (i % 3) for i in range(1, 5)}
    texts |= {"one.txt": "\n", "mark.txt": "\ufeffa\n", "open.txt": "\ufeffa"}
    for name, text_ in texts.items():
        _write(str(tmp_path / "in" / name), text_, 1_000)
    settings = {"spark.sql.files.maxPartitionBytes": str(width), "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        lines = read_text_folder(spark, str(tmp_path / "in"))
        got = sorted((r.path, r.line_no, r.line) for r in lines.collect())
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert got == sorted((n, i, line) for n, t in texts.items() for i, line in enumerate(t.removeprefix("\ufeff").split("\n")))


@pytest.mark.parametrize("folder, file", [
    ("hdfs:///shared/in", "hdfs://name:8020/shared/in/a/b.txt"),
    ("s3a://bucket/shared/in/", "s3a://bucket/shared/in/a/b.txt"),
    ("s3a://bucket", "s3a://bucket/a/b.txt"),
    ("/shared/in", "file:///shared/in/a/b.txt"),
    ("file:/shared/in", "file:///shared/in/a/b.txt"),
    ("in", "file:///shared/in/a/b.txt"),
])
def test_paths_are_relative_to_any_folder(spark, folder, file):
    assert spark.range(1).select(relative_path(F.lit(file), folder)).first()[0] == "a/b.txt"


def test_new_files_are_listed_in_few_tasks(spark, tmp_path):
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    spark.conf.unset(key)
    stream_text_folder(spark, str(tmp_path))
    assert int(spark.conf.get(key)) <= 4 * spark.sparkContext.defaultParallelism
