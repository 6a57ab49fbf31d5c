"""Streaming scoring of contacts with saved encoders and a saved tuned forest.

The encoders and the forest are loaded once, before the stream starts,
and applied as ordinary transformations of the streaming DataFrame, so
scoring is a narrow projection inside each micro-batch. Scores go to a
Parquet file sink, whose commit log together with the checkpoint makes
the output exactly-once across stops and restarts.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame

from verba.ml import encoding as enc
from verba.ml import forest


def score_contacts_stream(
    contacts: DataFrame, encoders: PipelineModel, model: RandomForestClassificationModel, work_dir: str
) -> str:
    """Score a stream of contacts until available input is consumed; returns the output folder."""
    output = os.path.join(work_dir, "scores")
    # One file can hold a whole batch, which a single task would score.
    dealt = contacts.drop("duration").repartition(contacts.sparkSession.sparkContext.defaultParallelism)
    examples = enc.encode(encoders, dealt, ["contact_id"])
    scored = forest.score(model, examples).select("contact_id", "probability_1", "prediction")
    query = (
        scored.writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return output
