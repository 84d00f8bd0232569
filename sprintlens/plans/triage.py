"""Which backlog items to review first: unlabelled survey notes scored and tied to their items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlens.functions.scalars import nan_to_null
from sprintlens.operators.ml import predict
from sprintlens.plans.classify import train_classifier
from sprintlens.plans.followup import DEFAULT_SEED, prepared
from sprintlens.plans.work_items import latest_snapshots
from sprintlens.sources.tables import load


def current_effort(work_items: DataFrame) -> DataFrame:
    """Per item: its current snapshots, their booked hours, and the solution of the latest one."""
    hours = nan_to_null("person_hours")
    latest = F.struct("exported_at", "snapshot_id")
    return latest_snapshots(work_items).groupBy("bbid").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.sum(F.when(hours > 0, hours)).alias("hours"),
        F.max_by("solution_id", latest).alias("solution_id"),
    )


def followup_triage(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Score the notes nobody has labelled and connect them to their backlog items.

    The TF-IDF forest gives each item its probability of needing a follow-up.
    Items without any snapshot stay, with no hours and no solution.
    """
    trained = train_classifier(spark, folder, "tfidf", seed)
    open_notes = prepared(spark, folder, lambda docs: docs.where(F.col("label").isNull())).dropDuplicates(["bbid"])
    items = predict(trained.model, trained.featurizer.add_features(open_notes), "features", chance="p_followup")
    items = items.select("bbid", "p_followup")
    return items.join(current_effort(load(spark, folder, "work_items")), "bbid", "left").select(
        "bbid", "p_followup", (F.col("p_followup") > 0.5).cast("int").alias("prediction"),
        F.coalesce("snapshots", F.lit(0)).cast("long").alias("snapshots"),
        F.coalesce("hours", F.lit(0.0)).alias("hours"), "solution_id",
    )
