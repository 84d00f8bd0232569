"""Daily booked hours per solution, updated continuously from the export stream.

Valid rows that arrive on time are spread over their days and summed per
solution and day in Spark's state store; each micro-batch writes the totals
that it changed, and readers take the newest total of each day.  Late rows (exported more than 30
days after their snapshot ended) are set aside by a second query into a
side table through the file sink, whose own log makes it exactly-once.
Both queries restart from their checkpoints without double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sprintlens.operators.intervals import explode_days
from sprintlens.plans.work_items import late_rows, typed, valid, with_rate
from sprintlens.session import job_folder
from sprintlens.sources.batches import read_batches, write_batch
from sprintlens.streaming.snapshot_upsert import export_stream


def on_time_totals(stream: DataFrame) -> DataFrame:
    """Streaming sum of daily rates and count of rows per solution and day."""
    t = typed(stream)
    delay = F.datediff(F.to_date("exported_at"), F.col("snapshot_end"))
    on_time = t.where(~(F.col("snapshot_end").isNotNull() & (delay > 30)))
    rows = with_rate(valid(on_time)).select("solution_id", "snapshot_start", "snapshot_end", "exp_person_hours")
    days = explode_days(rows, "snapshot_start", "snapshot_end", "date")
    return days.groupBy("solution_id", "date").agg(
        F.sum("exp_person_hours").alias("hours"), F.count(F.lit(1)).alias("rows")
    )


def start(spark: SparkSession, source: str, root: str, files_per_batch: int | None = None,
          available_now: bool = True) -> list[StreamingQuery]:
    """Start the totals query and the late-row query under ``root``."""
    def trig(w):
        return w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")

    totals = trig(
        on_time_totals(export_stream(spark, source, files_per_batch=files_per_batch))
        .writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: write_batch(df, f"{root}/totals", batch_id))
        .option("checkpointLocation", f"{root}/checkpoint_totals")
    ).start()
    late = trig(
        late_rows(typed(export_stream(spark, source, files_per_batch=files_per_batch)))
        .writeStream.format("parquet")
        .option("path", f"{root}/late_rows")
        .option("checkpointLocation", f"{root}/checkpoint_late")
    ).start()
    return [totals, late]


def read_totals(spark: SparkSession, root: str) -> DataFrame:
    """The newest total of every solution and day, without days whose sum is zero."""
    changes = read_batches(spark, f"{root}/totals")
    newest = F.max_by(F.struct("hours", "rows"), "version").alias("t")
    totals = changes.groupBy("solution_id", "date").agg(newest).select("solution_id", "date", "t.*")
    return totals.where(F.col("hours") != 0)


def streaming_daily_solution_hours(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Run the stream over the export files of ``folder`` to the end and return the totals.

    A later call with the same ``state`` folder adds only files that are new.
    """
    root = job_folder(spark, "streaming_daily_solution_hours", state)
    for q in start(spark, folder, root):
        q.awaitTermination()
    return read_totals(spark, root)
