"""Rolling text files in event-time buckets.

Lines go to UTF-8, LF-terminated part files under one folder per bucket
(``bucket=<value>``; a null bucket gets Spark's default partition folder). A line feed inside a line
is written as the two characters ``\\n``, so that every line stays one. A part file never holds more
than ``max_lines`` lines; with ``max_bytes``, a file is closed with the line that reaches that size. In a stream, files close at the end of every
micro-batch, and readers see only files the query committed (its ``_spark_metadata``
log), so a restart neither loses nor doubles a line.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rill.operators.scan import Running, keyed_running


_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def open_files(spark: SparkSession, most: int = 100) -> Iterator[None]:
    """Writes into folders meanwhile keep one file open per folder instead of sorting all rows of a task.

    A task that meets more than ``most`` folders sorts the rest of its rows.
    """
    before = spark.conf.get(_OPEN_FILES)
    spark.conf.set(_OPEN_FILES, most)
    try:
        yield
    finally:
        spark.conf.set(_OPEN_FILES, before)


def _one_line() -> Column:
    return F.replace("line", F.lit("\n"), F.lit("\\n")).alias("line")


def write_bucketed_lines(
    lines: DataFrame, out: str, max_lines: int = 1_000_000, mode: str = "append", max_bytes: int | None = None, order: str = "seq"
) -> None:
    """Write ``(bucket, line)`` rows as text part files partitioned by bucket.

    With ``max_bytes``, the lines of a bucket follow each other by the integer column ``order``. A running sum
    of their sizes, which many tasks compute together, cuts them into files; these are spread over folders
    ``part=<number>`` below the bucket's, and each is written by one task.
    """
    folders, rows = ["bucket"], lines.select(_one_line(), "bucket")
    if max_bytes:
        size = F.octet_length("line").cast("long") + 1
        sized = lines.select(_one_line(), "bucket", order)
        sized = keyed_running(sized, ["bucket"], [order], [Running("__end", size, "sum")])
        part = F.expr(f"(__end - octet_length(line) - 1) div {max_bytes}").alias("part")
        folders, rows = ["bucket", "part"], sized.select("line", "bucket", part).repartition("bucket", "part")
    with open_files(rows.sparkSession):
        rows.write.mode(mode).partitionBy(*folders).option("maxRecordsPerFile", max_lines).text(out, lineSep="\n")


def stream_bucketed_lines(lines: DataFrame, out: str, checkpoint: str, max_lines: int = 1_000_000,
                          trigger: dict | None = None) -> StreamingQuery:
    """Continuously append ``(bucket, line)`` rows to ``out``; a checkpoint is required."""
    return (
        lines.select(_one_line(), "bucket").writeStream.format("text")
        .partitionBy("bucket")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .option("maxRecordsPerFile", max_lines)
        .option("lineSep", "\n")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_bucketed_lines(spark: SparkSession, out: str) -> DataFrame:
    """``(bucket, line)``: every committed line with its bucket."""
    return spark.read.schema("line string, bucket string").format("text").option("lineSep", "\n").load(out).select("bucket", "line")
