"""rill: clickstream and text-stream analytics as plain PySpark DataFrame functions.

Sub-packages:

* ``sources``   -- readers for click logs, text landing folders, message topics and
  generated clicks, including replayable Python stream sources.
* ``functions`` -- column expressions (tokenizing, time text, message parsing).
* ``operators`` -- DataFrame -> DataFrame building blocks: running (per-record)
  aggregates, lateness audits, sharding, word counts and row transforms.
* ``sinks``     -- shaping and delivery to files, topics, JDBC and key-value,
  document and wide-column stores.
* ``streaming`` -- Structured Streaming jobs that run the same operators per
  micro-batch with checkpointed carry state.
* ``plans``     -- ready-made jobs over a data folder, one function per job.
"""

__version__ = "0.1.0"
