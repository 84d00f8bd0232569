"""The current item-snapshot table: one row per (bbid, snapshot_id), the latest export.

Each batch of export rows is collapsed per key and written as a Parquet folder of
its own.  Reading takes the newest row of every key over all batches.  Rows equal on
the key and ``exported_at`` are identical, and each batch keeps the export times it
has seen, so applying batches again, in any order or split, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlens.plans.work_items import RAW_COLUMNS, SNAPSHOT_KEY
from sprintlens.session import job_folder
from sprintlens.sources.batches import committed_versions, read_batches, write_batch
from sprintlens.sources.tables import load

SEEN = "__seen"


def _newest() -> Column:
    return F.max_by(F.struct(*[c for c in RAW_COLUMNS if c not in SNAPSHOT_KEY]), "exported_at").alias("__row")


def merge_batch(batch: DataFrame, table: str, version: int) -> None:
    """Add export rows to the table as batch ``version``, replacing an earlier try at it."""
    state = batch.groupBy(*SNAPSHOT_KEY).agg(_newest(), F.collect_set("exported_at").alias(SEEN))
    write_batch(state.select(*SNAPSHOT_KEY, "__row.*", SEEN), table, version)


def current_table(spark: SparkSession, table: str) -> DataFrame:
    """The newest row of every item snapshot, with its number of ``versions``."""
    seen = F.size(F.array_distinct(F.flatten(F.collect_list(SEEN)))).cast("long").alias("versions")
    rows = read_batches(spark, table).groupBy(*SNAPSHOT_KEY).agg(_newest(), seen)
    return rows.select(*SNAPSHOT_KEY, "__row.*", "versions").select(*RAW_COLUMNS, "versions")


def upsert(spark: SparkSession, batch: DataFrame, table: str) -> DataFrame:
    """Apply one export as the table's next batch and return the table."""
    merge_batch(batch, table, max(committed_versions(spark, table), default=-1) + 1)
    return current_table(spark, table)


def snapshot_latest_upsert(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Merge the export in ``folder`` into the current table at ``table`` and return the table.

    Without ``table`` a new one is started.
    """
    return upsert(spark, load(spark, folder, "work_items"), job_folder(spark, "snapshot_latest_upsert", table))
