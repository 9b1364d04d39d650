"""How users move through the site: visits, moves from page to page, and funnels."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rill.functions.clicks import page_of, whole_periods
from rill.operators.scan import ROWS_PER_BLOCK, Running, keyed_running
from rill.session import materialize


DAY_MS = 86_400_000


def _clicks_once(clicks: DataFrame) -> DataFrame:
    """Clicks with a user and a time; those of equal user, URL and time once, at their first arrival."""
    known = clicks.where("user_name is not null and ts_ms is not null")
    return materialize(known.groupBy("user_name", "url", "ts_ms").agg(F.min("seq").alias("seq")), "clicks_once")


def _after_pause(before: str, pause_ms: int):
    """Whether more than ``pause_ms`` lie between the time ``before`` and the click's own."""
    return F.col("ts_ms").cast("decimal(20,0)") - F.col(before) > pause_ms


def user_visits(clicks: DataFrame, pause_ms: int = 1_800_000, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """One row per visit: ``(user_name, start_ms, end_ms, clicks, entry_url, exit_url)``.

    A click more than ``pause_ms`` after the user's click before it, by event time, starts a
    new visit. Clicks without user or time are left out, and clicks of equal user, URL and
    time count once. The previous click is a running maximum over blocks of a user's clicks, so a
    very active user is handled by many tasks. Each block is reduced to its visits where it
    lies; only the visits of users with a visit across blocks are exchanged again.
    """
    paused = keyed_running(
        _clicks_once(clicks), ["user_name"], ["ts_ms", "seq"], [Running("__before", F.col("ts_ms"), "max")],
        inclusive=False, rows_per_block=rows_per_block, keep_block=True,
    )
    is_start = F.col("__before").isNull() | _after_pause("__before", pause_ms)
    so_far = Window.partitionBy("user_name", "__block").orderBy("ts_ms", "seq").rowsBetween(Window.unboundedPreceding, 0)
    # Null for clicks that continue a visit of an earlier block.
    started = paused.withColumn("start_ms", F.max(F.when(is_start, F.col("ts_ms"))).over(so_far))
    place = F.struct("ts_ms", "seq")
    parts = materialize(started.groupBy("user_name", F.col("__block").alias("block"), "start_ms").agg(
        F.max("ts_ms").alias("end_ms"),
        F.count("*").alias("clicks"),
        F.min_by("url", place).alias("entry_url"),
        F.max_by("url", place).alias("exit_url"),
    ), "visits")

    # No more users than blocks.
    across = F.broadcast(parts.where("start_ms is null").select("user_name").distinct())
    cut = keyed_running(
        parts.join(across, "user_name", "left_semi"), ["user_name"], ["block", "start_ms"],
        [Running("__start", F.col("start_ms"), "max")], rows_per_block=rows_per_block,
    )
    joined = cut.groupBy("user_name", F.col("__start").alias("start_ms")).agg(
        F.max("end_ms").alias("end_ms"),
        F.sum("clicks").alias("clicks"),
        F.min_by("entry_url", "block").alias("entry_url"),
        F.max_by("exit_url", "block").alias("exit_url"),
    )
    return parts.join(across, "user_name", "left_anti").select(*joined.columns).unionByName(joined)


def page_moves(clicks: DataFrame, pause_ms: int = 1_800_000, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """How often users go from one page straight to the next: ``(from_page, to_page, moves, users)``.

    A click is a move from the user's click before it, by event time, unless more than ``pause_ms`` lie
    between them. Clicks without user or time are left out, and clicks of equal user, URL and time count
    once. A page is the URL before its first question mark; clicks without URL are on the null page. The
    click before is a running maximum, so a very active user is handled by many tasks.
    """
    visited = _clicks_once(clicks).select("user_name", "ts_ms", "seq", page_of(F.col("url")).alias("to_page"))
    latest = Running("__before", F.struct("ts_ms", "seq", "to_page"), "max")
    paired = keyed_running(
        visited, ["user_name"], ["ts_ms", "seq"], [latest], inclusive=False, rows_per_block=rows_per_block
    )
    moves = paired.where(F.col("__before").isNotNull() & ~_after_pause("__before.ts_ms", pause_ms))
    by_user = moves.groupBy(F.col("__before.to_page").alias("from_page"), "to_page", "user_name").agg(F.count("*").alias("n"))
    return by_user.groupBy("from_page", "to_page").agg(F.sum("n").alias("moves"), F.count("*").alias("users"))


def funnel(clicks: DataFrame, pages: list[str]) -> DataFrame:
    """How many users reach each of ``pages`` in turn: ``(day, stage, page, users)``.

    A user reaches the first page at their earliest click on it, and each further one at the earliest
    click on it that is later than the time of reaching the page before. ``day`` counts days since
    1970-01-01 UTC and is that of reaching the first page; every such day has a row for each stage.

    Only one row per user passes from stage to stage. The clicks of a very active user on one page are
    split over tasks by Spark's adaptive skew join.
    """
    if not pages:
        raise ValueError("a funnel needs at least one page")
    known = clicks.where("user_name is not null and ts_ms is not null")

    def on(page: str) -> DataFrame:
        # The prefix is a filter that the Parquet scan can use.
        return known.where(F.col("url").startswith(page) & (page_of(F.col("url")) == page)).select("user_name", "ts_ms")

    reached = on(pages[0]).groupBy("user_name").agg(F.min("ts_ms").alias("at")).withColumn("first_at", F.col("at"))
    reached = materialize(reached, "funnel")
    stages = F.explode(F.sequence(F.lit(1), F.lit(len(pages)))).alias("stage")
    counts = [reached.select("first_at", stages).withColumn("n", F.when(F.col("stage") == 1, 1).otherwise(0))]
    for stage, page in enumerate(pages[1:], start=2):
        later = on(page).join(reached, "user_name").where("ts_ms > at")
        reached = materialize(later.groupBy("user_name", "first_at").agg(F.min("ts_ms").alias("at")), "funnel")
        counts.append(reached.select("first_at", F.lit(stage).alias("stage"), F.lit(1).alias("n")))
    per_day = reduce(DataFrame.unionByName, counts).groupBy(whole_periods("first_at", DAY_MS).alias("day"), "stage")
    page = F.element_at(F.array(*map(F.lit, pages)), F.col("stage")).alias("page")
    return per_day.agg(F.sum("n").alias("users")).select("day", "stage", page, "users")


def daily_pages(clicks: DataFrame) -> DataFrame:
    """Views and different visitors per page and day: ``(day, page, views, visitors)``.

    Clicks of equal user, URL and time count once; without a time each click counts, on the null day.
    Clicks without URL are on the null page, and those without user have no visitor. Every step groups
    by the user too, before it counts, so a page that everyone visits is still counted by many tasks.
    """
    same = clicks.groupBy("user_name", "url", "ts_ms").agg(F.count("*").alias("copies"))
    views = F.when(F.col("ts_ms").isNull(), F.col("copies")).otherwise(1)
    by_user = same.groupBy(whole_periods("ts_ms", DAY_MS).alias("day"), page_of(F.col("url")).alias("page"), "user_name")
    by_user = by_user.agg(F.sum(views).alias("views"))
    return by_user.groupBy("day", "page").agg(F.sum("views").alias("views"), F.count("user_name").alias("visitors"))
