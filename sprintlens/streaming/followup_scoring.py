"""Score survey notes as they arrive with the trained follow-up classifier.

The TF-IDF forest is trained once on the labelled notes already present;
new note files are then composed, prepared, vectorised with the fitted
vocabulary and scored micro-batch by micro-batch.  Predictions go to a
Parquet file sink, which with its checkpoint writes every note exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sprintlens.operators.ml import predict
from sprintlens.operators.text import stop_term_list
from sprintlens.plans.classify import TrainedClassifier, train_classifier
from sprintlens.plans.followup import DEFAULT_SEED, documents, prepare
from sprintlens.session import job_folder
from sprintlens.sources.tables import FOLLOWUP_NOTES, load


def notes_stream(spark: SparkSession, source: str, pattern: str = "followup_notes*.parquet",
                 files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(FOLLOWUP_NOTES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{source.rstrip('/')}/{pattern}")


def score_stream(notes: DataFrame, trained: TrainedClassifier, stop_words: list[str]) -> DataFrame:
    """Predictions for a stream of raw survey rows."""
    docs = prepare(documents(notes), stop_words)
    feats = trained.featurizer.add_features(docs, "tokens", "features")
    return predict(trained.model, feats, "features", chance="p_followup").select(
        "bbid", "label", "prediction", "p_followup")


def start(spark: SparkSession, folder: str, root: str, trained: TrainedClassifier,
          files_per_batch: int | None = None) -> StreamingQuery:
    stops = stop_term_list(load(spark, folder, "stop_terms"))
    out = score_stream(notes_stream(spark, folder, files_per_batch=files_per_batch), trained, stops)
    return (
        out.writeStream.format("parquet")
        .option("path", f"{root}/predictions")
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def streaming_followup_scoring(
    spark: SparkSession, folder: str, seed: int = DEFAULT_SEED, state: str | None = None
) -> DataFrame:
    """Train on ``folder``'s labelled notes, score its note files as a stream, return the predictions.

    Each seed's model keeps its predictions apart, so notes are scored once by each.
    """
    trained = train_classifier(spark, folder, "tfidf", seed)
    root = f"{job_folder(spark, 'streaming_followup_scoring', state)}/seed-{seed}"
    start(spark, folder, root, trained).awaitTermination()
    return spark.read.parquet(f"{root}/predictions")
