"""Plan checks: built-in jobs stay in the JVM, read only what they use, and never send
the full input through one partition."""

import re

import pytest

from rill.plans import clicks


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [clicks.running_top_user, clicks.keyed_running_ts_summary, clicks.lateness_audit_bounded,
     clicks.lateness_audit_periodic, clicks.shard_round_robin],
)
def test_no_python_and_no_single_partition_over_input(spark, odd, job):
    plan = _plan(job(spark, odd))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # Only small summaries may meet in one partition: below the exchange an
            # aggregate or a bounded top-k must come before any scan or other exchange.
            below = next(l for l in lines[i + 1:] if re.search(r"Aggregate|TakeOrderedAndProject|Scan|Exchange", l))
            assert re.search(r"Aggregate|TakeOrderedAndProject", below), below


def test_scans_prune_columns_and_push_filters(spark, odd):
    plan = _plan(clicks.filter_url_equals(spark, odd))
    assert "PushedFilters: [IsNotNull(url), EqualTo(url,/basket)]" in plan
    plan = _plan(clicks.running_page_views(spark, odd))
    assert "ReadSchema: struct<seq:bigint,user_name:string>" in plan
