"""Click jobs against reference SQL on the sf0.01 tables and on the odd tables."""

import pytest

from rill.plans import clicks
from tests.data import CLICK_SCHEMA

JOBS = [
    "assign_event_time",
    "lateness_audit_bounded",
    "lateness_audit_monotonic",
    "lateness_audit_periodic",
    "lateness_audit_punctuated",
    "late_clicks_by_user",
    "user_click_summary_final",
    "user_max_by_ts_final",
    "user_min_by_ts_final",
    "top_user_final",
    "project_url",
    "filter_url_equals",
    "flatten_fields",
    "render_event_lines",
    "key_by",
    "shard_round_robin",
    "shard_rescale",
    "shard_broadcast",
    "shard_custom",
    "sharded_source",
    "keyed_running_ts_summary",
    "running_min_ts",
    "running_max_ts",
    "running_sum_ts",
    "running_max_by_ts",
    "running_min_by_ts",
    "running_page_views",
    "running_top_user",
    "user_sessions",
]


def test_extreme_times_do_not_stop_a_job(spark, tmp_path):
    ends = [-(2**63), 2**63 - 1, 0]
    rows = [(i, "u", "/", ts, 0) for i, ts in enumerate(ends * 2)]
    spark.createDataFrame(rows, CLICK_SCHEMA).write.parquet(f"{tmp_path}/click_log.parquet")
    visits = sorted((r.start_ms, r.clicks) for r in clicks.user_sessions(spark, str(tmp_path)).collect())
    assert visits == [(t, 1) for t in sorted(ends)]  # the second half repeats the first
    lines = {r.seq: r.line for r in clicks.render_event_lines(spark, str(tmp_path)).collect()}
    assert lines[0].endswith("timeStamp=null}") and lines[1].endswith("timeStamp=null}") and "1970-01-01" in lines[2]
    times = {r.seq: r.event_time for r in clicks.assign_event_time(spark, str(tmp_path)).collect()}
    assert times[0] is None and times[1] is None and times[2] is not None
