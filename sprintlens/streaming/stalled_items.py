"""Report open backlog items that have had no new export for 30 days, from the export stream.

Every micro-batch is reduced to one row per item and export time and added to a
table under its batch id, so a restarted stream neither loses nor repeats exports.
The reports follow from that table at any time while the stream runs: an export that
arrives late changes them as if it had come in time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sprintlens.session import job_folder
from sprintlens.sources.batches import read_batches, write_batch
from sprintlens.streaming.snapshot_upsert import export_stream

CLOSED = ("Done", "Removed")
STALLED_AFTER_HOURS = 30 * 24


def _states(rows: DataFrame) -> DataFrame:
    """One row per item and export time, with the status of its latest sprint."""
    latest = F.max_by(F.struct("snapshot_id", "snapshot_status"), "snapshot_id").alias("s")
    return rows.groupBy("bbid", "exported_at").agg(latest).select("bbid", "exported_at", "s.*")


def start(spark: SparkSession, source: str, root: str, files_per_batch: int | None = None,
          available_now: bool = True) -> StreamingQuery:
    """Start collecting item states from the export files of ``source`` under ``root``."""
    writer = export_stream(spark, source, files_per_batch=files_per_batch).writeStream.foreachBatch(
        lambda df, batch_id: write_batch(_states(df), f"{root}/states", batch_id)
    ).option("checkpointLocation", f"{root}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def read_stalled(spark: SparkSession, root: str) -> DataFrame:
    """The stalled items as known by now, with when they were exported again, if ever."""
    states = _states(read_batches(spark, f"{root}/states"))
    newest = states.agg(F.max("exported_at")).first()[0]
    resumed = F.lead("exported_at").over(Window.partitionBy("bbid").orderBy("exported_at"))
    is_open = ~F.coalesce(F.col("snapshot_status").isin(*CLOSED), F.lit(False))
    late = F.coalesce("resumed_at", F.lit(newest).cast("timestamp_ntz")) > F.col("exported_at") + F.expr(f"INTERVAL {STALLED_AFTER_HOURS} HOURS")
    return states.withColumn("resumed_at", resumed).where(is_open & late).select(
        "bbid", F.col("exported_at").alias("last_exported_at"), "snapshot_status", "resumed_at")


def streaming_stalled_items(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Run the stream over the export files of ``folder`` to the end and return the reports.

    A later call with the same ``state`` folder reads only files that are new.
    """
    root = job_folder(spark, "streaming_stalled_items", state)
    start(spark, folder, root).awaitTermination()
    return read_stalled(spark, root)


STALLED_ITEMS_SQL = """
WITH states AS (
  SELECT DISTINCT ON (bbid, exported_at) bbid, exported_at, snapshot_status
  FROM work_items ORDER BY bbid, exported_at, snapshot_id DESC
), following AS (
  SELECT *, lead(exported_at) OVER (PARTITION BY bbid ORDER BY exported_at) AS resumed_at FROM states
)
SELECT bbid, exported_at, snapshot_status, resumed_at FROM following
WHERE coalesce(snapshot_status, '') NOT IN ('Done', 'Removed')
  AND coalesce(resumed_at, (SELECT max(exported_at) FROM work_items)) > exported_at + INTERVAL 720 HOUR
"""
