"""What jobs promise beyond their rows: lasting state, cheap planning, time zones, and inputs as users have them."""

import datetime as dt
import os
import subprocess
import sys
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sprintlens.functions.text import rule_tokens, tokenize_whitespace
from sprintlens.plans import capacity, followup, sprints, triage, work_items
from sprintlens.sources.tables import SPRINTS, WORK_ITEMS, load
from sprintlens.sources.workbook import workbook_items
from sprintlens.streaming import followup_scoring, snapshot_upsert, solution_hours


def _rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def _as_part_files(source: str, target: Path, names: list[str]) -> str:
    """The same tables as folders of part files, the way Spark writes them."""
    for name in os.listdir(source):
        if name.removesuffix(".parquet") not in names:
            (target / name).symlink_to(f"{source}/{name}")
            continue
        (target / name).mkdir()
        table = pq.read_table(f"{source}/{name}")
        half = table.num_rows // 2
        for i, part in enumerate([table.slice(0, half), table.slice(half)]):
            pq.write_table(part, str(target / name / f"part-{i:05d}.parquet"))
    return str(target)


def test_streams_read_tables_of_part_files(spark, sf0001, tmp_path):
    parts = _as_part_files(sf0001, tmp_path, ["work_items", "followup_notes"])
    assert _rows(snapshot_upsert.streaming_snapshot_upsert(spark, parts)) == _rows(
        work_items.latest_snapshots(load(spark, sf0001, "work_items")))
    totals = lambda folder: sorted((str(r[0]), r[1], round(r[2], 6), r[3]) for r in
                                   solution_hours.streaming_daily_solution_hours(spark, folder).collect())
    assert totals(parts) == totals(sf0001)
    stream = followup_scoring.notes_stream(spark, parts)
    query = stream.writeStream.format("memory").queryName("notes").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("notes").count() == load(spark, sf0001, "followup_notes").count()


def test_state_outlives_a_session(spark, sf0001, tmp_path):
    code = (
        "import sys; from pyspark.sql import SparkSession; from sprintlens.streaming import snapshot_upsert as u\n"
        "s = SparkSession.builder.master('local[2]').config('spark.ui.enabled', 'false')"
        ".config('spark.sql.shuffle.partitions', '4').config('spark.sql.session.timeZone', 'UTC').getOrCreate()\n"
        "print('ROWS', u.streaming_snapshot_upsert(s, sys.argv[1], sys.argv[2]).count())"
    )
    source = tmp_path / "in"
    source.mkdir()
    table = pq.read_table(f"{sf0001}/work_items.parquet")
    half = table.num_rows // 2
    state = str(tmp_path / "state")
    env = os.environ | {"PYTHONPATH": os.pathsep.join([str(Path(__file__).resolve().parents[1]), os.environ.get("PYTHONPATH", "")])}
    for i, part in enumerate([table.slice(0, half), table.slice(half)]):
        pq.write_table(part, str(source / f"work_items_{i}.parquet"))
        done = subprocess.run([sys.executable, "-c", code, str(source), state], env=env, capture_output=True, text=True)
        assert "ROWS" in done.stdout, done.stderr[-2000:]
    found = snapshot_upsert.current_table(spark, f"{state}/table")
    assert _rows(found) == _rows(work_items.latest_snapshots(load(spark, sf0001, "work_items")))


def test_each_seed_has_its_own_predictions(spark, sf0001, tmp_path):
    chances = []
    for seed in (1, 2, 1):
        found = followup_scoring.streaming_followup_scoring(spark, sf0001, seed, str(tmp_path))
        assert found.count() == followup.load_documents(spark, sf0001).count()
        assert found.where("p_followup between 0 and 1 and prediction = cast(p_followup > 0.5 as int)").count() == found.count()
        chances.append(_rows(found.select("bbid", "p_followup")))
    assert chances[0] == chances[2] != chances[1]


def test_planning_starts_no_job(spark, sf0001):
    sheets, items = capacity.load_sheets(spark, sf0001), load(spark, sf0001, "work_items")
    spark.sparkContext.setJobGroup("planning", "building plans only")
    try:
        capacity.daily_rows(capacity.allocate_capacity(capacity.kept_rows(sheets)))
        work_items.daily_person_hours(work_items.typed(items), load(spark, sf0001, "sprints"))
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("planning")
        ran = [j for j in jobs if len(spark.sparkContext.statusTracker().getJobInfo(j).stageIds) > 1]
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert ran == []


def test_days_do_not_depend_on_the_time_zone(spark):
    rows = [(1, "2019-03-10 02:30:00", "2019-03-11 02:45:00"), (2, "2019-11-02 12:00:00", "2019-11-03 11:30:00")]
    items = spark.createDataFrame(rows, "id long, a string, b string").select(
        "id", *[F.to_timestamp_ntz(c).alias(c) for c in ("a", "b")])
    before, found = spark.conf.get("spark.sql.session.timeZone"), []
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            found.append(_rows(items.select("id", capacity.span_days("a", "b", timestamps=True))))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found[0] == found[1] == ["(1, 2)", "(2, 1)"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rule_tokens_keep_every_character(spark, data_dir, folder):
    docs = followup.prepared(spark, str(data_dir / folder)).select("text_processed")
    docs = docs.union(spark.createDataFrame([("o'clock rock'n'roll n't isn't' '' $5's",)], "t string"))
    whole = F.array_join(tokenize_whitespace("text_processed"), "")
    assert docs.where(F.array_join(rule_tokens("text_processed"), "") != whole).count() == 0


def test_capacity_and_booked_hours_of_each_sprint(spark, sf0001):
    items = capacity.item_capacity_hours(spark, sf0001).groupBy("sprint_id").agg(F.sum("item_hours").alias("h")).collect()
    booked = work_items.valid(work_items.typed(load(spark, sf0001, "work_items"))).groupBy("snapshot_id").agg(
        F.sum("person_hours").alias("h")).collect()
    got = {r["sprint_id"]: r for r in sprints.sprint_capacity_vs_booked(spark, sf0001).collect()}
    for rows, column in ((items, "allocated"), (booked, "booked")):
        known = {r[0]: r["h"] for r in rows if r[0] in got}
        assert known and all(got[k][column] == pytest.approx(v) for k, v in known.items())


def test_triage_counts_current_snapshots_once(spark, sf0001):
    found = {r["bbid"]: r for r in triage.followup_triage(spark, sf0001).collect()}
    unlabelled = followup.load_documents(spark, sf0001).where("label is null").select("bbid").distinct()
    assert sorted(found) == sorted(r[0] for r in unlabelled.collect())
    current = {}
    for r in work_items.latest_snapshots(load(spark, sf0001, "work_items")).collect():
        current.setdefault(r["bbid"], []).append(r)
    for bbid, r in found.items():
        rows = current.get(bbid, [])
        latest = max(rows, key=lambda x: (x["exported_at"], x["snapshot_id"]), default=None)
        assert r["snapshots"] == len(rows) and r["solution_id"] == (latest and latest["solution_id"])
        assert r["hours"] == pytest.approx(sum(x["person_hours"] for x in rows if (x["person_hours"] or 0) > 0))


def test_workbook_order_changes_no_kpi(spark, sf0001):
    books = load(spark, sf0001, "workbooks")
    kpis = []
    for df in (books, books.orderBy(F.desc("workbook_id"))):
        items = workbook_items(df)
        kpi = capacity.kpi_report(capacity.daily_rows(capacity.allocate_capacity(capacity.kept_rows(items))))
        kpis.append({tuple(r)[:3]: (r["total_hours"], r["kpi"]) for r in kpi.collect()})
    direct = {tuple(r)[:3]: (r["total_hours"], r["kpi"]) for r in capacity.capacity_kpi_from_workbooks(spark, sf0001).collect()}
    assert kpis[0].keys() == kpis[1].keys() == direct.keys() and direct
    for k, v in direct.items():
        assert kpis[0][k] == pytest.approx(v) and kpis[1][k] == pytest.approx(v)


def test_daily_hours_leave_no_shuffle_files_beside_their_output(spark, tmp_path):
    day = dt.date(2024, 1, 1)
    items = spark.createDataFrame(
        [(i, "Defect", "x", i % 9, "sprint 1", "Open", "2024-01-01", "2024-01-05", 1, "e", 1, "s", 5.0,
          dt.datetime(2024, 1, 6)) for i in range(90)], WORK_ITEMS)
    sprints_table = spark.createDataFrame([(i, "sprint 1", 1, day, day, 1.0, "Open", None) for i in range(9)], SPRINTS)

    def shuffle_files():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {files.apply(i).getName() for i in range(files.size()) if files.apply(i).getName().startswith("shuffle_")}

    before = shuffle_files()
    # The hint makes the join shuffle its rows, as large tables do.
    found = work_items.person_hours_job(items.hint("merge"), sprints_table, str(tmp_path))
    until = time.monotonic() + 10
    while shuffle_files() - before and time.monotonic() < until:  # executors delete them in the background
        time.sleep(0.2)
    assert not shuffle_files() - before
    assert found.count() == 90 * 5
