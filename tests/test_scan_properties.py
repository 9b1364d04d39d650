"""Property: the keyed and global scans equal a Python fold for any input and blocking."""

from hypothesis import given, settings
from hypothesis import strategies as st

from rill.operators import running

USERS = st.sampled_from(["u", "U", "u ", "v", None])
ROWS = st.lists(st.tuples(USERS, st.one_of(st.none(), st.integers(-5, 5))), min_size=0, max_size=40)


@settings(max_examples=8, deadline=None)
@given(rows=ROWS, rows_per_block=st.integers(1, 6), gaps=st.integers(1, 3))
def test_top_user_and_min_by(spark, rows, rows_per_block, gaps):
    data = [(i * gaps, u, f"/{i}", t) for i, (u, t) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq bigint, user_name string, url string, ts_ms bigint")
    top = {r["seq"]: (r["user_name"], r["page_views"])
           for r in running.running_top_user(df, rows_per_block=rows_per_block).collect()}
    minby = {r["seq"]: r["best_seq"] for r in running.running_extreme_click(df, "min", rows_per_block=rows_per_block).collect()}
    counts, best, best_min = {}, None, {}
    for seq, user, _, ts in data:
        counts[user] = counts.get(user, 0) + 1
        if best is None or (counts[user], seq) > (best[0], best[1]):
            best = (counts[user], seq, user)
        assert top[seq] == (best[2], best[0])
        cur = best_min.get(user)
        if ts is not None and (cur is None or ts < cur[0]):
            best_min[user] = (ts, seq)
        assert minby[seq] == (best_min[user][1] if user in best_min else None)
