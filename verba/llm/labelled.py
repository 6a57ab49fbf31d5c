"""Bounded training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_fold(folds: int, fold: int):
    """Whether a document falls into one of `folds` parts, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """At most `max_rows` labelled documents, `target` (0 or 1) beside `text`.

    Rows come by the order of a hash of their id, so that the sample is the
    same in every run and falls evenly on the corpus. The chosen labels are
    bounded by `max_rows` and are sent to the tasks that read the texts.
    Labels other than 0 and 1 do not count.
    """
    chosen = (
        labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
        .select("doc_id", F.col(label).cast("int").alias("target"))
        .orderBy(F.xxhash64(F.lit("sample"), "doc_id"), "doc_id", "target")
        .limit(max_rows)
    )
    return docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id").select("target", "text")
