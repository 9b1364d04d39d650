"""Page views on a click stream: trending pages, and hours that a marker click closes.

Both jobs append to a table what each micro-batch adds to the counts, and read back only the stretch of
time that the batch changes. A replayed batch writes the same rows again. See
:mod:`rill.streaming.clicks` for what jobs have in common.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rill.functions.clicks import page_of, whole_periods
from rill.operators import lateness
from rill.operators.scan import Running, global_running, partitions_for
from rill.streaming.clicks import _ForeachBatchJob
from rill.streaming.state import BatchOutputTable, CarryTable, VersionedTable

_SLOT_MS = 300_000
_SLOTS_PER_WINDOW = 12
_COUNTS_PER_TASK = 50_000  # each is part of twelve hours


class TrendingPages(_ForeachBatchJob):
    """The ``top`` most viewed pages of the past hour, for every five minutes.

    A row is ``(end_s, rank, page, views)``: ``end_s`` is the end of the hour in seconds since 1970, and
    among pages with equal views the one first in code-point order ranks first. A late click corrects all
    hours it lies in. Views are kept per page and five minutes; an hour is the sum of twelve.
    """

    counts_schema = "slot bigint, page string, views bigint"

    def __init__(self, spark: SparkSession, root: str, top: int = 10):
        super().__init__(spark, root)
        self.top = top
        self.counts = BatchOutputTable(spark, f"{self.root}/counts")
        self.table = VersionedTable(
            spark, f"{self.root}/table", ["end_s", "rank"], "end_s bigint, rank int, page string, views bigint"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        known = batch.where("url is not null and ts_ms is not null")
        counts = known.groupBy(whole_periods("ts_ms", _SLOT_MS).alias("slot"), page_of(F.col("url")).alias("page"))
        self.counts.write(batch_id, counts.agg(F.count("*").alias("views")))

        ends = F.explode(F.sequence(F.col("slot") + 1, F.col("slot") + _SLOTS_PER_WINDOW)).alias("end")
        added = self.counts.read(self.counts_schema, batch_id, batch_id + 1)
        first, last = added.agg(F.min("slot"), F.max("slot")).first()
        if first is None:
            return
        reach = _SLOTS_PER_WINDOW - 1
        near = self.counts.read(self.counts_schema, before=batch_id + 1).where(F.col("slot").between(first - reach, last + reach))
        changed = F.broadcast(added.select("slot").distinct().select(ends).distinct())
        # A page has few counts. With all of a page in one task, only the top pages of each task are exchanged.
        near = near.repartition(partitions_for(near, near.count(), _COUNTS_PER_TASK), "page")
        hours = near.groupBy("slot", "page").agg(F.sum("views").alias("views")).select(ends, "page", "views")
        hours = hours.join(changed, "end", "left_semi").groupBy("end", "page").agg(F.sum("views").alias("views"))
        rank = F.row_number().over(Window.partitionBy("end").orderBy(F.desc("views"), "page"))
        ranked = hours.withColumn("rank", rank).where(F.col("rank") <= self.top)
        end_s = (F.col("end") * (_SLOT_MS // 1000)).alias("end_s")
        # An hour never loses pages, so each rank written before is written again.
        self.table.upsert(batch_id, ranked.select(end_s, "rank", "page", "views"))

    def result(self) -> DataFrame:
        return self.table.read()


class HourlyViewsOnMarker(_ForeachBatchJob):
    """Each hour's page views, released once, as soon as a marker click shows that the hour is over.

    ``marker`` is a condition on a click. The first marker click with a time in a later hour ends an hour:
    ``(hour, page, views, released_by_seq)`` is appended in its micro-batch, with the clicks that arrived
    before it. Clicks that arrive after it are late: they change no row and go to :meth:`late_clicks`.
    Hours are counted from 1970; clicks without a time are left out, and those without URL are on the
    null page.
    """

    output_schema = "hour bigint, page string, views bigint, released_by_seq bigint"
    open_schema = "hour bigint, page string, views bigint"
    late_schema = "seq bigint, user_name string, url string, ts_ms bigint"

    def __init__(self, spark: SparkSession, root: str, marker: Column | None = None):
        super().__init__(spark, root)
        self.marker = marker if marker is not None else F.col("user_name") == "spider_ops"
        self.counts = BatchOutputTable(spark, f"{self.root}/counts")
        self.late = BatchOutputTable(spark, f"{self.root}/late")
        self.closed = CarryTable(spark, f"{self.root}/closed", "before bigint")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        earlier = self.closed.before(batch_id)
        closed = None if earlier is None else earlier.first()["before"]
        timed = batch.select("seq", "user_name", "url", "ts_ms").where("ts_ms is not null")
        timed = timed.withColumn("hour", whole_periods("ts_ms", 3_600_000))
        marked = F.when(self.marker, F.col("hour"))
        seen = self.hold(lateness.earlier_max(timed, marked, "__closed", carry=F.lit(closed).cast("long")))
        late = F.coalesce(F.col("hour") < F.col("__closed"), F.lit(False))
        self.late.write(batch_id, seen.where(late).select("seq", "user_name", "url", "ts_ms"))
        on_time = seen.where(~late).groupBy("hour", page_of(F.col("url")).alias("page"))
        self.counts.write(batch_id, on_time.agg(F.count("*").alias("views")))

        markers = seen.where(self.marker & ~late).groupBy("hour").agg(F.min("seq").alias("seq"))
        last = markers.agg(F.max("hour")).first()[0]
        now_closed = closed if last is None else last if closed is None else max(last, closed)
        over = self.counts.read(self.open_schema, before=batch_id + 1).where(F.col("hour") < F.lit(now_closed).cast("long"))
        if closed is not None:
            over = over.where(F.col("hour") >= closed)
        over = over.groupBy("hour", "page").agg(F.sum("views").alias("views"))
        # From the latest hour back, the smallest seq of the markers passed so far; an hour's own marker
        # comes after its pages.
        both = over.withColumn("is_marker", F.lit(0)).unionByName(markers.withColumn("is_marker", F.lit(1)), allowMissingColumns=True)
        released = global_running(
            both.withColumn("back", -F.col("hour")), ["back", "is_marker"], [Running("released_by_seq", F.col("seq"), "min")]
        )
        self.output.write(batch_id, released.where("is_marker = 0").select("hour", "page", "views", "released_by_seq"))
        self.closed.write(batch_id, self.spark.createDataFrame([(now_closed,)], self.closed.schema))

    def late_clicks(self) -> DataFrame:
        """The clicks that arrived after their hour was over."""
        return self.late.read(self.late_schema)
