"""Tables that are published as a whole.

Each run writes a new version into a folder of its own. A version counts once Spark has marked it as
complete, which is one step; until then, and for good if the run fails, readers get the former one.
A reader resolves the version when it opens the table and keeps to it. Older versions stay for readers
that still use them; delete them by the age that suits your readers.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from rill.streaming.state import BatchOutputTable, committed_batches


def publish(table: DataFrame, root: str) -> None:
    """Replace what is published under ``root`` by ``table``. Runs may overlap: the last to start wins."""
    BatchOutputTable(table.sparkSession, root).write(time.time_ns(), table)


def read_published(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The newest complete version under ``root``; no rows if there is none yet."""
    versions = committed_batches(spark, root)
    return BatchOutputTable(spark, root).read(schema, since=versions[-1] if versions else 0)
