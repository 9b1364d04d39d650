"""Jobs about pages: moves, funnels, the daily report, reload streaks, trending and closed hours."""

import random

import pytest
from pyspark.sql import functions as F

from rill.operators import visits
from rill.plans import clicks, reference_sql, sinks, udfs
from rill.session import run_dir
from rill.sinks.published import publish, read_published
from rill.sources.tables import CLICKS_SCHEMA, read_clicks
from rill.streaming import pages
from tests.compare import assert_same, normalize

LOG = "seq bigint, user_name string, url string, ts_ms bigint"
JOBS = {
    "page_moves": clicks.page_moves,
    "checkout_funnel": clicks.checkout_funnel,
    "daily_page_report": sinks.daily_page_report,
    "reload_streaks": udfs.reload_streaks,
}


@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_sql_on_odd_tables(spark, odd, name):
    assert_same(JOBS[name](spark, odd), odd, reference_sql(name))


def test_very_active_users_are_cut_into_blocks(spark, small):
    moves = visits.page_moves(read_clicks(spark, small), rows_per_block=40)
    assert_same(moves, small, reference_sql("page_moves"))
    assert_same(udfs.reload_streaks(spark, small, rows_per_block=40), small, reference_sql("reload_streaks"))


def test_streaks_do_not_depend_on_where_clicks_are_cut():
    rng = random.Random(4)
    for _ in range(300):
        urls = [rng.choice(["/a", "/b", None]) for _ in range(rng.randint(1, 9))]
        one = {"user_name": "u", "clicks": 1, "first_streak": 1, "streak": 1, "longest": 1}
        stretches = [one | {"seq": i, "url": u, "first_url": u} for i, u in enumerate(urls)]
        want = stretches[0]
        for click in stretches[1:]:
            want = udfs.join_loads(want, click)
        while len(stretches) > 1:
            at = rng.randrange(len(stretches) - 1)
            stretches[at : at + 2] = [udfs.join_loads(*stretches[at : at + 2])]
        assert stretches == [want]


def test_funnel_of_any_length(spark):
    day = 86_400_000
    rows = [
        (1, "a", "/x?q", -1), (2, "a", "/y", -1), (3, "a", "/y", 5),  # the first /y is not later than /x
        (4, "b", "/x", day), (5, "b", "/x2", day + 1), (6, "b", "/y", 3), (7, None, "/x", 0), (8, "c", "/x", None),
    ]
    log = spark.createDataFrame(rows, LOG)
    got = {tuple(r) for r in visits.funnel(log, ["/x", "/y"]).collect()}
    assert got == {(-1, 1, "/x", 1), (-1, 2, "/y", 1), (1, 1, "/x", 1), (1, 2, "/y", 0)}
    assert [tuple(r) for r in visits.funnel(log, ["/x2"]).collect()] == [(1, 1, "/x2", 1)]
    assert visits.funnel(log.limit(0), ["/x", "/y"]).count() == 0
    with pytest.raises(ValueError):
        visits.funnel(log, [])


def test_times_at_both_ends_of_their_range(spark):
    rows = [(1, "u", "/a", -(2**63)), (2, "u", "/b", 2**63 - 1)]
    log = spark.createDataFrame(rows, LOG)
    assert visits.page_moves(log).count() == 0
    assert sorted(r.day for r in visits.daily_pages(log).collect()) == [-(2**63) // 86_400_000, (2**63 - 1) // 86_400_000]


def test_a_failed_run_leaves_the_former_report(spark):
    root = run_dir(spark, "report")
    assert read_published(spark, root, "n bigint").count() == 0
    publish(spark.range(5).select(F.col("id").alias("n")), root)
    broken = spark.range(0, 40, 1, 4).select(F.when(F.col("id") == 35, F.raise_error(F.lit("broken"))).otherwise(F.col("id")).alias("n"))
    with pytest.raises(Exception, match="broken"):
        publish(broken, root)
    assert read_published(spark, root, "n bigint").count() == 5
    publish(spark.range(2).select(F.col("id").alias("n")), root)
    assert read_published(spark, root, "n bigint").count() == 2


@pytest.mark.parametrize("name,factory", [
    ("trending_pages", pages.TrendingPages), ("hourly_views_on_marker", pages.HourlyViewsOnMarker),
])
@pytest.mark.parametrize("batches", [2, 5])
def test_batches_and_replays_do_not_change_the_result(spark, small, name, factory, batches):
    job, log = factory(spark, run_dir(spark, name)), read_clicks(spark, small)
    last = log.agg(F.max("seq")).first()[0]
    for i in range(batches):
        part = log.where((F.col("seq") > last * i // batches - (i == 0)) & (F.col("seq") <= last * (i + 1) // batches))
        for _ in range(1 + (i == 1)):
            job._run_batch(part, i)
    assert_same(job.result(), small, reference_sql(name))


def test_late_clicks_change_no_released_hour(spark):
    hour = 3_600_000
    first = [(1, "a", "/p", 5, 0), (2, "m", "/p?x", 6, 0), (3, "m", None, hour, 0), (4, "a", "/p", 7, 0), (5, "a", None, hour, 0)]
    then = [(6, "a", "/p", 8, 0), (7, "m", "/p", 9, 0), (8, "m", "/p", 3 * hour, 0), (9, "a", "/p", None, 0)]
    job = pages.HourlyViewsOnMarker(spark, run_dir(spark, "marker"), marker=F.col("user_name") == "m")
    job._run_batch(spark.createDataFrame(first, CLICKS_SCHEMA), 0)
    assert [tuple(r) for r in job.result().collect()] == [(0, "/p", 2, 3)]
    job._run_batch(spark.createDataFrame(then, CLICKS_SCHEMA), 1)
    assert normalize(job.result().collect()) == normalize([(0, "/p", 2, 3), (1, None, 2, 8)])
    assert sorted(r.seq for r in job.late_clicks().collect()) == [4, 6, 7]


def test_trending_pages_in_many_small_tasks(spark, small, monkeypatch):
    monkeypatch.setattr(pages, "_COUNTS_PER_TASK", 10)
    job = pages.TrendingPages(spark, run_dir(spark, "trending"))
    job.process(read_clicks(spark, small), 0)
    assert_same(job.result(), small, reference_sql("trending_pages"))


def test_a_visit_across_blocks_is_one_visit(spark):
    rows = [(i, "u", f"/{i}", 1000 * i, 0) for i in range(40)] + [(50, "u", "/late", 9_000_000, 0), (51, "v", None, 5, 0)]
    found = visits.user_visits(spark.createDataFrame(rows, CLICKS_SCHEMA), rows_per_block=4)
    assert sorted(map(tuple, found.collect())) == [
        ("u", 0, 39_000, 40, "/0", "/39"), ("u", 9_000_000, 9_000_000, 1, "/late", "/late"), ("v", 5, 5, 1, None, None),
    ]
    # Clicks were reduced to visits where they lay: none are exchanged again.
    assert "seq" not in found._jdf.queryExecution().optimizedPlan().toString()
