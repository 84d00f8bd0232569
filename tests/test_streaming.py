"""Streaming upsert and streaming daily totals: batches, restarts and replays."""

from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sprintlens.plans import snapshots, work_items
from sprintlens.sources.batches import batch_path, committed_versions
from sprintlens.sources.tables import WORK_ITEMS, load
from sprintlens.streaming import solution_hours, snapshot_upsert, stalled_items
from tests.oracle import assert_same, duck


def _split_export(source: str, target, parts: int, reverse: bool = False):
    """Write the export as ``parts`` files, newest rows first when ``reverse``."""
    table = pq.read_table(f"{source}/work_items.parquet")
    table = table.sort_by([("exported_at", "descending" if reverse else "ascending")])
    n = table.num_rows
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        pq.write_table(chunk, str(target / f"work_items_{i:03d}.parquet"))


def _rows(df):
    # repr makes null and NaN comparable, so row lists compare exactly.
    return sorted(repr(tuple(r)) for r in df.collect())


def test_upsert_is_order_and_batch_independent(spark, sf0001, tmp_path):
    whole = _rows(work_items.latest_snapshots(load(spark, sf0001, "work_items")))
    src = tmp_path / "src"
    src.mkdir()
    _split_export(sf0001, src, 4, reverse=True)
    root = tmp_path / "stream"
    q = snapshot_upsert.start_upsert(
        snapshot_upsert.export_stream(spark, str(src), files_per_batch=1), str(root / "t"), str(root / "c")
    )
    q.awaitTermination()
    assert len(committed_versions(spark, str(root / "t"))) == 4
    assert _rows(snapshots.current_table(spark, str(root / "t"))) == whole
    # Re-applying an export already merged changes nothing.
    again = snapshots.upsert(spark, spark.read.parquet(str(src / "work_items_000.parquet")), str(root / "t"))
    assert _rows(again) == whole


def test_batches_write_in_proportion_to_their_size_and_can_be_repeated(spark, sf0001, tmp_path):
    rows = load(spark, sf0001, "work_items")
    table = str(tmp_path / "t")
    snapshots.merge_batch(rows, table, 0)
    small = rows.where(F.pmod(F.xxhash64("bbid"), F.lit(40)) == 0)
    for version in (1, 2, 2):
        snapshots.merge_batch(small, table, version)
    assert spark.read.parquet(batch_path(table, 2)).count() == small.select(*work_items.SNAPSHOT_KEY).distinct().count()
    assert committed_versions(spark, table) == [0, 1, 2]
    assert _rows(snapshots.current_table(spark, table)) == _rows(work_items.latest_snapshots(rows))


def test_upsert_restart_without_loss_or_double_apply(spark, sf0001, tmp_path):
    whole = _rows(work_items.latest_snapshots(load(spark, sf0001, "work_items")))
    src = tmp_path / "src"
    src.mkdir()
    staged = tmp_path / "staged"
    staged.mkdir()
    _split_export(sf0001, staged, 4)
    root = tmp_path / "stream"
    files = sorted(staged.iterdir())
    for f in files[:2]:
        f.rename(src / f.name)
    snapshot_upsert.start_upsert(
        snapshot_upsert.export_stream(spark, str(src), files_per_batch=1), str(root / "t"), str(root / "c")
    ).awaitTermination()
    for f in files[2:]:
        f.rename(src / f.name)
    snapshot_upsert.start_upsert(
        snapshot_upsert.export_stream(spark, str(src), files_per_batch=1), str(root / "t"), str(root / "c")
    ).awaitTermination()
    assert _rows(snapshots.current_table(spark, str(root / "t"))) == whole


def test_streaming_daily_totals_match_batch(spark, sf0001, tmp_path):
    typed_rows = work_items.typed(load(spark, sf0001, "work_items"))
    on_time = typed_rows.join(work_items.late_rows(typed_rows).select("bbid", "snapshot_id", "exported_at").distinct(),
                              ["bbid", "snapshot_id", "exported_at"], "left_anti")
    want = work_items.solution_load(work_items.with_rate(work_items.valid(on_time)))
    src = tmp_path / "src"
    src.mkdir()
    staged = tmp_path / "staged"
    staged.mkdir()
    _split_export(sf0001, staged, 3)
    files = sorted(staged.iterdir())
    root = str(tmp_path / "stream")
    files[0].rename(src / files[0].name)
    for q in solution_hours.start(spark, str(src), root, files_per_batch=1):
        q.awaitTermination()
    for f in files[1:]:
        f.rename(src / f.name)
    for q in solution_hours.start(spark, str(src), root, files_per_batch=1):
        q.awaitTermination()
    got = {(r[0], r[1]): (r[2], r[3]) for r in solution_hours.read_totals(spark, root).collect()}
    exp = {(r["solution_id"], r["date"]): (r["hours"], r["items"]) for r in want.collect()}
    assert got.keys() == exp.keys()
    for k in exp:
        assert got[k][0] == pytest.approx(exp[k][0]) and got[k][1] == exp[k][1]
    # A batch writes the days it changed, not all of them.
    newest = committed_versions(spark, f"{root}/totals")[-1]
    assert spark.read.parquet(f"{root}/totals/version={newest}").count() < len(exp)
    late = spark.read.parquet(f"{root}/late_rows")
    assert late.count() == work_items.late_rows(typed_rows).count()


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_stalled_items_match_sql(spark, data_dir, tables):
    folder = str(data_dir / tables)
    assert_same(stalled_items.streaming_stalled_items(spark, folder).collect(), duck(folder, stalled_items.STALLED_ITEMS_SQL))


def test_late_exports_withdraw_reports_across_restarts(spark, tmp_path):
    day = lambda d: datetime(2020, 1, 1) + timedelta(days=d)
    exports = [[(1, 0, "New"), (2, 0, "Done"), (3, 0, None), (1, 90, "New")], [(1, 25, "New"), (3, 70, "New")], [(1, 50, "Blocked")]]
    want = [{(1, 0, 90), (3, 0, None)}, {(1, 25, 90), (3, 0, 70)}, {(1, 50, 90), (3, 0, 70)}]
    src, root = tmp_path / "src", str(tmp_path / "state")
    for i, (rows, reports) in enumerate(zip(exports, want)):
        full = [{"bbid": b, "snapshot_id": 1, "exported_at": day(d), "snapshot_status": s} for b, d, s in rows]
        spark.createDataFrame(full, WORK_ITEMS).coalesce(1).write.parquet(str(src / f"work_items_{i}.parquet"))
        stalled_items.start(spark, str(src), root).awaitTermination()
        days = lambda t: None if t is None else (t - day(0)).days
        assert {(r[0], days(r[1]), days(r[3])) for r in stalled_items.read_stalled(spark, root).collect()} == reports
