"""Streaming click jobs: per-record running results that equal the batch result.

Analytic windows are not allowed on streams and one-output-per-record cannot come from
update-mode aggregation, so each job runs the batch operators of
:mod:`rill.operators` inside ``foreachBatch``. The state a batch leaves for the next
(per-user totals, the leader, the running maximum) is kept in tables versioned by batch
id, so a replayed batch reproduces its rows exactly and hot users are split
across tasks exactly as in batch.

Input requirement: within a key, ``seq`` rises from one micro-batch to the next (a job
fails if it goes backwards). The global jobs (leader, lateness) need every batch's seqs
above all earlier ones, which the ``clicklog`` source guarantees.

Jobs whose result is a continuously updated table (:class:`PageViewTotals`,
:class:`WatermarkedUserCounts`) use Spark's own streaming aggregation state instead and
upsert changed rows into a :class:`VersionedTable`.

Every job object has ``start(stream_df, trigger)`` returning the ``StreamingQuery`` and
``result()`` reading what has been committed.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rill.functions.clicks import page_of
from rill.operators import lateness
from rill.operators.running import (
    earliest_click,
    latest_click,
    leader_so_far,
    ts_summary_aggregates,
    ts_summary_columns,
)
from rill.operators.scan import ROWS_PER_BLOCK, Running, count_so_far, extent_of, keyed_running
from rill.operators.udf import running_reduce
from rill.sources.tables import CLICKS_SCHEMA
from rill.streaming.state import BatchOutputTable, CarryTable, VersionedTable

AVAILABLE_NOW = {"availableNow": True}


class _ForeachBatchJob:
    """Common plumbing: a checkpoint, an output table and ``foreachBatch``."""

    output_schema = ""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.output = BatchOutputTable(spark, f"{self.root}/output")
        self._held: list[DataFrame] = []

    def hold(self, df: DataFrame) -> DataFrame:
        """``df``, kept by Spark until the batch is done."""
        self._held.append(df.persist())
        return df

    def process(self, batch: DataFrame, batch_id: int) -> None:
        raise NotImplementedError

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        try:
            self.process(self.hold(batch_df), batch_id)
        finally:
            while self._held:
                self._held.pop().unpersist()

    def start(self, stream: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        return (
            stream.writeStream.foreachBatch(self._run_batch)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(**(trigger or AVAILABLE_NOW))
            .start()
        )

    def result(self) -> DataFrame:
        return self.output.read(self.output_schema)


class AppendRows(_ForeachBatchJob):
    """Every row of the stream, appended exactly once per batch id (replays overwrite)."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        super().__init__(spark, root)
        self.output_schema = schema

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.output.write(batch_id, batch)


class RunningFolds(_ForeachBatchJob):
    """Running aggregates per user, one row for every click, across micro-batches and restarts.

    Subclasses name the aggregates, the columns made from them, and the schema of the totals
    that each batch leaves for the next. Only the totals of users seen in a batch are written.
    """

    totals_schema = ""

    def __init__(self, spark: SparkSession, root: str, key: str = "user_name", order: str = "seq",
                 rows_per_block: int = ROWS_PER_BLOCK):
        super().__init__(spark, root)
        self.key, self.order, self.rows_per_block = key, order, rows_per_block
        self.totals = VersionedTable(
            spark, f"{self.root}/totals", [key], f"{key} string, {self.totals_schema}, last_seq bigint"
        )

    def aggregates(self) -> list[Running]:
        raise NotImplementedError

    def result_columns(self) -> list:
        raise NotImplementedError

    def folded(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The batch with its running aggregates; writes the new totals of its users."""
        k, o, aggs = self.key, self.order, self.aggregates()
        folds = {"min": F.min, "max": F.max, "sum": F.sum}
        seen = self.hold(batch.groupBy(k).agg(
            *[folds[a.how](a.value).alias(a.name) for a in aggs], F.min(o).alias("__first"), F.max(o).alias("last_seq")
        ))
        earlier = self.totals.read(before=batch_id)
        firsts = seen.select(F.col(k).alias("__k"), "__first")
        carry = self.hold(earlier.join(firsts, F.col(k).eqNullSafe(F.col("__k")), "left_semi"))
        back = carry.join(firsts, F.col(k).eqNullSafe(F.col("__k")))
        if back.where("__first <= last_seq").take(1):
            raise ValueError(f"{o} went backwards between micro-batches for some {k}")
        totals = carry.unionByName(seen.drop("__first")).groupBy(k).agg(
            *[folds[a.how](a.name).alias(a.name) for a in aggs], F.max("last_seq").alias("last_seq")
        )
        self.totals.upsert(batch_id, totals)
        return keyed_running(batch, [k], [o], aggs, carry=carry, rows_per_block=self.rows_per_block)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.output.write(batch_id, self.folded(batch, batch_id).select(*self.result_columns()))


class RunningPageViews(RunningFolds):
    """``(seq, user_name, page_views)`` for every click, across micro-batches and restarts."""

    output_schema = "seq bigint, user_name string, page_views bigint"
    totals_schema = "page_views bigint"

    def aggregates(self):
        return [count_so_far("page_views")]

    def result_columns(self):
        return [self.order, self.key, "page_views"]


class RunningTopUser(RunningPageViews):
    """After every click, the most active user so far and its count."""

    def __init__(self, spark: SparkSession, root: str, key: str = "user_name", order: str = "seq",
                 rows_per_block: int = ROWS_PER_BLOCK):
        super().__init__(spark, root, key, order, rows_per_block)
        self.leader = CarryTable(spark, f"{self.root}/leader", "lead struct<n:bigint,o:bigint,k:string>")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        k, o = self.key, self.order
        views = self.folded(batch.select(o, k), batch_id)
        prev = self.leader.before(batch_id)
        carry = None if prev is None else prev.select("lead").scalar()
        rows = leader_so_far(
            views, k, o, "page_views", carry=carry, rows_per_block=self.rows_per_block, extent=extent_of(batch, o)
        )
        self.output.write(batch_id, rows)
        # The leader has the largest (total, last seq). Totals only grow, so it is the earlier leader or
        # a user of this batch.
        best = F.struct(F.col("page_views").alias("n"), F.col("last_seq").alias("o"), F.col(k).alias("k"))
        leaders = self.totals.changed_in(batch_id).select(best.alias("lead"))
        if prev is not None:
            leaders = leaders.unionByName(prev)
        self.leader.write(batch_id, leaders.agg(F.max("lead").alias("lead")))


class RunningTsSummary(RunningFolds):
    """Per click: the user's first URL, running min/max/exact sum of time and extreme clicks."""

    output_schema = (
        "seq bigint, user_name string, first_url string, min_ts bigint, max_ts bigint, "
        "sum_ts decimal(38,0), max_by_seq bigint, min_by_seq bigint"
    )
    totals_schema = (
        "__first_click struct<o:bigint,v:string>, min_ts bigint, max_ts bigint, sum_ts decimal(38,0), "
        "__maxby struct<t:bigint,neg:bigint,o:bigint>, __minby struct<t:bigint,o:bigint>"
    )

    def aggregates(self):
        return ts_summary_aggregates(order=self.order)

    def result_columns(self):
        return ts_summary_columns(self.order, self.key)


class RunningExtremeClicks(RunningFolds):
    """After every click, the user's whole latest and whole earliest click by event time so far."""

    output_schema = (
        "seq bigint, user_name string, latest_seq bigint, latest_url string, latest_ts_ms bigint, "
        "earliest_seq bigint, earliest_url string, earliest_ts_ms bigint"
    )
    totals_schema = (
        "__latest struct<t:bigint,neg:bigint,o:bigint,v:string>, __earliest struct<t:bigint,o:bigint,v:string>"
    )

    def aggregates(self):
        return [
            Running("__latest", latest_click("ts_ms", self.order, "url"), "max"),
            Running("__earliest", earliest_click("ts_ms", self.order, "url"), "min"),
        ]

    def result_columns(self):
        return [self.order, self.key] + [
            F.col(f"__{end}.{field}").alias(f"{end}_{name}")
            for end in ("latest", "earliest")
            for field, name in (("o", "seq"), ("v", "url"), ("t", "ts_ms"))
        ]


class RunningReduce(_ForeachBatchJob):
    """A user function folded over each user's rows, one result per click, across batches.

    ``pairs`` turns clicks into the rows to fold, in ``schema``; ``fn(accumulator, row)``
    returns the next accumulator, which keeps the row's ``seq``, and ``merge`` joins those of two
    stretches of rows, so that very active users are folded by many tasks. The last accumulator of
    each user is kept between batches.
    """

    def __init__(self, spark: SparkSession, root: str, fn: Callable[[dict, dict], dict],
                 pairs: Callable[[DataFrame], DataFrame], schema: str, key: str = "user_name", order: str = "seq",
                 merge: Callable[[dict, dict], dict] | None = None):
        super().__init__(spark, root)
        self.merge = merge
        self.fn, self.pairs, self.output_schema, self.key, self.order = fn, pairs, schema, key, order
        self.accumulators = VersionedTable(spark, f"{self.root}/accumulators", [key], schema)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        rows = self.pairs(batch)
        earlier = self.accumulators.read(before=batch_id)
        users = rows.select(F.col(self.key).alias("__k"))
        carry = earlier.join(users, F.col(self.key).eqNullSafe(F.col("__k")), "left_semi")
        folded = running_reduce(rows, self.key, self.order, self.fn, self.output_schema, carry=carry, merge=self.merge)
        self.output.write(batch_id, folded)
        done = self.output.read(self.output_schema, batch_id, batch_id + 1)
        last = done.groupBy(F.col(self.key).alias("__k")).agg(F.max_by(F.struct(*done.columns), self.order).alias("__last"))
        self.accumulators.upsert(batch_id, last.select("__last.*"))


class CleanClicks(_ForeachBatchJob):
    """Clicks without re-deliveries: of equal user, URL and time, only the first to arrive.

    A click without a time is always kept. A batch is compared with what earlier batches
    kept in its own range of event times, so older files are skipped by their statistics.
    """

    output_schema = CLICKS_SCHEMA

    def process(self, batch: DataFrame, batch_id: int) -> None:
        same = ["user_name", "url", "ts_ms"]
        rest = [c for c in batch.columns if c not in same]
        timed = batch.where("ts_ms is not null").groupBy(*same).agg(F.min(F.struct(*rest)).alias("__first"))
        timed = timed.select(*same, "__first.*").select(*batch.columns)
        span = batch.agg(F.min("ts_ms"), F.max("ts_ms")).first()
        if span[0] is not None:
            kept = self.output.read(self.output_schema, before=batch_id).where(F.col("ts_ms").between(*span))
            kept = kept.select(*[F.col(c).alias(f"__{c}") for c in same])
            again = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in same])
            timed = timed.join(kept, again, "left_anti")
        self.output.write(batch_id, timed.unionByName(batch.where("ts_ms is null")))


class HourlyPageViews(_ForeachBatchJob):
    """Views per page and event-time hour, in time or late for the watermark.

    A click is late if its hour ended at or before the watermark: the largest time of all
    earlier clicks, less ``delay_ms`` and one. ``page`` is a column made from the click. Each
    batch appends the counts that it adds, and the result sums them.
    """

    output_schema = "page string, hour_start_ms bigint, on_time_views bigint, late_views bigint"

    def __init__(self, spark: SparkSession, root: str, page: Column | None = None, delay_ms: int = 5000):
        super().__init__(spark, root)
        self.page, self.delay_ms = page if page is not None else page_of(F.col("url")), delay_ms
        self.high = CarryTable(spark, f"{self.root}/carry", "m bigint")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        prev = self.high.before(batch_id)
        carry = None if prev is None else prev.select("m").scalar()
        hour = F.col("ts_ms") - F.pmod("ts_ms", F.lit(3_600_000))
        clicks = batch.select("seq", "ts_ms", self.page.alias("page"), hour.alias("hour_start_ms"))
        seen = lateness.earlier_max(clicks, F.col("ts_ms"), "__max", carry=carry).where("ts_ms is not null")
        late = F.coalesce(F.col("hour_start_ms") + 3_599_999 <= F.col("__max") - (self.delay_ms + 1), F.lit(False))
        counts = seen.groupBy("page", "hour_start_ms").agg(F.count_if(~late).alias("on_time_views"), F.count_if(late).alias("late_views"))
        self.output.write(batch_id, counts)
        high = clicks.agg(F.max("ts_ms").alias("m"))
        self.high.write(batch_id, high if carry is None else high.select(F.greatest("m", carry).alias("m")))

    def result(self) -> DataFrame:
        return super().result().groupBy("page", "hour_start_ms").agg(
            F.sum("on_time_views").alias("on_time_views"), F.sum("late_views").alias("late_views")
        )


class LatenessAudit(_ForeachBatchJob):
    """The bounded or punctuated lateness audit of every click, across batches."""

    output_schema = "seq bigint, user_name string, ts_ms bigint, watermark_ms bigint, is_late boolean"

    def __init__(self, spark: SparkSession, root: str, policy: str = "bounded", delay_ms: int = 5000,
                 marker_user: str = "spider_ops"):
        super().__init__(spark, root)
        if policy not in ("bounded", "punctuated"):
            raise ValueError("policy must be 'bounded' or 'punctuated'")
        self.policy, self.delay_ms, self.marker_user = policy, delay_ms, marker_user
        self.high = CarryTable(spark, f"{self.root}/carry", "m bigint")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        clicks = batch.select("seq", "user_name", "ts_ms")
        prev = self.high.before(batch_id)
        carry = None if prev is None else prev.select("m").scalar()
        if self.policy == "bounded":
            rows = lateness.audit_bounded(clicks, self.delay_ms, carry_max=carry)
            mark = F.col("ts_ms")
        else:
            rows = lateness.audit_punctuated(clicks, self.marker_user, carry_max=carry)
            mark = F.when(F.col("user_name") == F.lit(self.marker_user), F.col("ts_ms") - F.lit(1))
        self.output.write(batch_id, rows.select(*lateness.AUDIT_COLUMNS))
        high = clicks.agg(F.max(mark).alias("m"))
        if carry is not None:
            high = high.select(F.greatest(F.col("m"), carry).alias("m"))
        self.high.write(batch_id, high)


class PageViewTotals:
    """Clicks per user as a continuously updated table.

    Spark's streaming aggregation keeps the counts in checkpointed state; every batch
    upserts the changed totals (update mode) into a :class:`VersionedTable`.
    """

    schema = "user_name string, page_views bigint"

    def __init__(self, spark: SparkSession, root: str, key: str = "user_name"):
        self.root, self.key = root.rstrip("/"), key
        self.table = VersionedTable(spark, f"{self.root}/table", [key], self.schema)

    def start(self, stream: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        totals = stream.groupBy(self.key).agg(F.count(F.lit(1)).alias("page_views"))
        return (
            totals.writeStream.outputMode("update")
            .foreachBatch(lambda df, b: self.table.upsert(b, df))
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(**(trigger or AVAILABLE_NOW))
            .start()
        )

    def result(self) -> DataFrame:
        return self.table.read()


class WatermarkedUserCounts:
    """Clicks per user and event-time window under an engine watermark.

    Event time is declared with ``delay_ms`` of allowed disorder. The engine judges a
    click by its window: once the window's end is behind the watermark, its state is
    evicted and later clicks for it are dropped before they reach the counts, so the
    window length (default one second) is the granularity of "behind the watermark".
    The engine's watermark trails the data by a micro-batch or two (more after a
    restart); the exact per-row audit is :class:`LatenessAudit`. Changed counts are
    upserted each batch; :meth:`result` sums them per user.
    """

    schema = "user_name string, window_start timestamp, clicks bigint"

    def __init__(self, spark: SparkSession, root: str, delay_ms: int = 5000, window: str = "1 second"):
        self.root, self.delay_ms, self.window = root.rstrip("/"), delay_ms, window
        self.table = VersionedTable(spark, f"{self.root}/table", ["user_name", "window_start"], self.schema)

    def start(self, stream: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        timed = lateness.declare_watermark(lateness.with_event_time(stream), self.delay_ms)
        counts = timed.groupBy("user_name", F.window("event_time", self.window).alias("w")).agg(
            F.count(F.lit(1)).alias("clicks")
        ).select("user_name", F.col("w.start").alias("window_start"), "clicks")
        return (
            counts.writeStream.outputMode("update")
            .foreachBatch(lambda df, b: self.table.upsert(b, df))
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(**(trigger or AVAILABLE_NOW))
            .start()
        )

    def result(self) -> DataFrame:
        return self.table.read().groupBy("user_name").agg(F.sum("clicks").alias("clicks"))
