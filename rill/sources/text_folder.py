"""Read a folder of UTF-8 text files as lines with their path and line number.

Spark cuts large files into byte ranges, so many tasks read one file. A line belongs to the range
that its first byte is in. Each range counts its lines; a running sum over the ranges of a file
tells every range the number of its first line.

Lines end at LF only, so a CR before the LF stays in the line. Splitting is the inverse of joining
a file's lines with LF: a file that ends without LF gives no extra empty line, one that ends with
LF has an empty last line, and an empty file has no lines. A byte order mark at the start of a file
is not part of its first line. Files are found recursively; ``path`` is relative to the folder.

The file's modification time stands for its landing time and orders files in both
the batch and the streaming reader (the stream picks up new files oldest first).
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_MINIMUM = "spark.sql.files.minPartitionNum"
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

_SCHEME = "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"  # with the host or bucket


def relative_path(file_path: Column, folder: str) -> Column:
    """The part of ``file_path`` below ``folder``.

    Only the paths are compared: a folder may be given without the host that Spark reports,
    as in ``hdfs:///landing``.
    """
    root = re.sub("/+", "/", re.sub(_SCHEME, "", folder)).rstrip("/")
    start = "^" if root.startswith("/") or not root else "/"
    return F.regexp_extract(F.regexp_replace(file_path, _SCHEME, ""), start + r"\Q" + root + r"\E/+(.*)$", 1)


def _lines_of_ranges(raw: DataFrame, folder: str) -> DataFrame:
    return raw.select(
        relative_path(F.col("_metadata.file_path"), folder).alias("path"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("_metadata.file_size").alias("file_size"),
        F.col("_metadata.file_block_start").alias("range_start"),
        F.col("value").alias("line"),
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """``(path, landed_at, line_no, line)`` from lines that know only their file and byte range.

    ``lines`` must come straight from the reader, in the order of each range.
    """
    placed = lines.withColumn("__id", F.monotonically_increasing_id())
    ranges = placed.groupBy("path", "landed_at", "file_size", "range_start").agg(
        F.min("__id").alias("__first_id"), F.count("*").alias("__lines"), F.sum(F.octet_length("line")).alias("__bytes")
    )
    earlier = Window.partitionBy("path").orderBy("range_start").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("__lines").over(earlier), F.lit(0))
    shifts = ranges.select("path", "range_start", (before - F.col("__first_id")).alias("__shift"))
    # A range that the count did not see would lose its lines without notice.
    shift = F.coalesce("__shift", F.raise_error(F.lit("text files changed while they were read")).cast("long"))
    numbered = placed.join(shifts, ["path", "range_start"], "left")
    numbered = numbered.select("path", "landed_at", (F.col("__id") + shift).cast("int").alias("line_no"), "line")

    files = ranges.groupBy("path", "landed_at", "file_size").agg(F.sum("__lines").alias("n"), F.sum("__bytes").alias("bytes"))
    # As many line feeds as lines: the last one ends the file. A byte order mark takes three bytes.
    ended = files.where((F.col("file_size") - F.col("bytes") - F.col("n")).isin(0, 3))
    return numbered.unionByName(ended.select("path", "landed_at", F.col("n").cast("int").alias("line_no"), F.lit("").alias("line")))


def _same_ranges(spark: SparkSession) -> None:
    """Make the cut of files depend on settings only, not on how many executors there are just now."""
    if not spark.conf.get(_MINIMUM, None):
        spark.conf.set(_MINIMUM, str(spark.sparkContext.defaultParallelism))


def _few_listing_tasks(spark: SparkSession) -> None:
    """List the new files of a micro-batch in a few tasks for each core; Spark would start one for every file."""
    most = 4 * spark.sparkContext.defaultParallelism
    if int(spark.conf.get(_LISTING_TASKS)) > most:
        spark.conf.set(_LISTING_TASKS, str(most))


def read_text_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every file under ``folder``: ``(path, landed_at, line_no, line)``."""
    _same_ranges(spark)
    raw = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(folder)
    return number_lines(_lines_of_ranges(raw, folder))


def stream_text_folder(spark: SparkSession, folder: str, files_per_trigger: int = 100) -> DataFrame:
    """The lines of files landing under ``folder`` as a stream, at most ``files_per_trigger`` new
    files per micro-batch: ``(path, landed_at, file_size, range_start, line)``.

    Number them with :func:`number_lines` inside the batch, which holds whole files.
    """
    _few_listing_tasks(spark)
    raw = (
        spark.readStream.option("lineSep", "\n")
        .option("recursiveFileLookup", True)
        .option("maxFilesPerTrigger", files_per_trigger)
        .text(folder)
    )
    return _lines_of_ranges(raw, folder)
