"""Seq ranges of the replayable click log."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rill.plans import clicks
from rill.sources import clicklog


def test_ranges_cover_the_log_once_and_skip_gaps(tmp_path):
    # Made-up files: two that overlap, a wide gap, and one more.
    held = {"a": [0, 3, 9], "b": [5, 12], "c": [1_000_000_000, 1_000_000_004]}
    for name, seqs in held.items():
        pq.write_table(pa.table({"seq": pa.array(seqs, pa.int64())}), tmp_path / f"{name}.parquet")
    for start, end in [(clicklog._NOTHING, 1_000_000_004), (3, 12), (12, 999), (4, 1_000_000_001)]:
        parts = clicklog._ranges(str(tmp_path), start, end, 4)
        got = sorted(
            (name, seq) for p in parts for f in p.files for name, seqs in held.items() if f.endswith(f"{name}.parquet")
            for seq in seqs if p.lo <= seq <= p.hi
        )
        assert got == sorted((name, seq) for name, seqs in held.items() for seq in seqs if start < seq <= end)
        assert len(parts) <= 6


def test_many_ranges_stay_narrow(tmp_path):
    pq.write_table(pa.table({"seq": pa.array([0, 9_999], pa.int64())}), tmp_path / "a.parquet")
    assert len(clicklog._ranges(str(tmp_path), clicklog._NOTHING, 9_999, 10)) == 1_000


def test_folders_that_are_not_mounted_are_refused():
    with pytest.raises(ValueError, match="mounted"):
        clicklog.seq_bounds("hdfs://name/shared/clicks")


def test_readers_take_turns_without_an_exchange(spark, tmp_path):
    # Made-up log: two files whose row groups overlap in places, with gaps in seq.
    seqs = [5 * i for i in range(1000)]
    seqs[100:300] = reversed(seqs[100:300])
    (tmp_path / "click_log.parquet").mkdir()
    for name, part in (("b", seqs[:450]), ("a", seqs[450:])):
        rows = pa.table({"seq": part, "user_name": ["u"] * len(part), "url": [None] * len(part), "ts_ms": part, "reader": [1] * len(part)})
        pq.write_table(rows, tmp_path / "click_log.parquet" / f"{name}.parquet", row_group_size=64)
    found = clicks.sharded_source(spark, str(tmp_path), readers=3)
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    got = {r.seq: (r.source_shard, r.part) for r in found.selectExpr("*", "spark_partition_id() as part").collect()}
    assert got == {5 * i: (i % 3, i % 3) for i in range(1000)}


def test_row_groups_outside_of_a_filter_are_not_read(spark, tmp_path):
    pq.write_table(pa.table({"seq": pa.array(range(1000), pa.int64())}), tmp_path / "a.parquet")
    reader = clicklog._BatchReader({"path": str(tmp_path), "seq_per_partition": 10})
    kept = list(reader.pushFilters([clicklog.GreaterThan(("seq",), 499), clicklog.LessThanOrEqual(("seq",), 519), clicklog.EqualTo(("url",), "/")]))
    assert len(kept) == 3 and [(p.lo, p.hi) for p in reader.partitions()] == [(500, 509), (510, 519)]


def test_a_reader_holds_few_rows_of_a_large_row_group(tmp_path):
    n = 2_000_000
    names = pa.array([f"user {i}" for i in range(n)])
    rows = pa.table({"seq": range(n), "user_name": names, "url": names, "ts_ms": range(n), "reader": pa.array([0] * n, pa.int32())})
    pq.write_table(rows, tmp_path / "a.parquet", row_group_size=n)
    size, before, found, most = rows.nbytes, pa.total_allocated_bytes(), [], 0
    for batch in clicklog._read_range(clicklog.SeqRange([str(tmp_path / "a.parquet")], 10, n - 11)):
        most = max(most, pa.total_allocated_bytes() - before)
        found += batch.column("seq").to_pylist()
    assert found == list(range(10, n - 10))
    assert most < size / 3
