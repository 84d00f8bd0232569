"""Keep the current item-snapshot table up to date from a stream of export files.

Each micro-batch is added to the current table under its batch id (see
:mod:`sprintlens.plans.snapshots`).  The stream's checkpoint records which files
each batch read; after a stop or a crash the restarted query re-runs the
unfinished batch with the same id, which replaces what it had written, so nothing
is lost or applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sprintlens.plans.snapshots import current_table, merge_batch
from sprintlens.session import job_folder
from sprintlens.sources.tables import WORK_ITEMS


def export_stream(spark: SparkSession, source: str, pattern: str = "work_items*.parquet",
                  files_per_batch: int | None = None) -> DataFrame:
    """Export rows arriving in ``source`` as Parquet files, or folders of them, whose names match ``pattern``."""
    reader = spark.readStream.schema(WORK_ITEMS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{source.rstrip('/')}/{pattern}")


def start_upsert(
    stream: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start merging ``stream`` into ``table``; one batch of the table per micro-batch."""
    writer = stream.writeStream.foreachBatch(lambda df, batch_id: merge_batch(df, table, batch_id)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def streaming_snapshot_upsert(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Stream the export files of ``folder`` into the current table and return it.

    Table and checkpoint live in ``state``; a later call with the same folder
    goes on where this one stopped, also in another session.
    """
    root = job_folder(spark, "streaming_snapshot_upsert", state)
    query = start_upsert(export_stream(spark, folder), f"{root}/table", f"{root}/checkpoint")
    query.awaitTermination()
    return current_table(spark, f"{root}/table")
