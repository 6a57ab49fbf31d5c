"""Incremental ingestion of execution export lines into a typed table.

Line files are read as a stream; each micro-batch is parsed with the
typed scan rules and appended to a table keyed by (file_name, line_no),
storing only keys not seen before. The stream checkpoint records which
source files were consumed; the keyed append makes a replayed batch or a
file offered again add nothing. Rejected lines go to a keyed quarantine
table the same way.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from verba.schemas import LINES_SCHEMA
from verba.sources import lines as L
from verba.sources.tables import BucketedKeyedTable

# Lines of one file that share a bucket, so that a huge file spreads over many.
LINES_PER_BLOCK = 10_000

QUARANTINE_SCHEMA = StructType(
    [LINES_SCHEMA["file_name"], LINES_SCHEMA["line_no"], StructField("reason", StringType()), LINES_SCHEMA["value"]]
)


def typed_execution_schema() -> StructType:
    return StructType([LINES_SCHEMA["file_name"], LINES_SCHEMA["line_no"], *L.EXECUTION_SCHEMA.fields])


def ingest_execution_lines(lines: DataFrame, work_dir: str, buckets: int = 64) -> tuple[BucketedKeyedTable, BucketedKeyedTable]:
    """Run the ingestion until available input is consumed; returns (typed table, quarantine)."""
    spark = lines.sparkSession
    block = [F.col("file_name"), F.floor(F.col("line_no") / LINES_PER_BLOCK)]
    typed = BucketedKeyedTable(spark, os.path.join(work_dir, "executions"), typed_execution_schema(), L.KEY, buckets, block)
    rejected = BucketedKeyedTable(spark, os.path.join(work_dir, "rejected"), QUARANTINE_SCHEMA, L.KEY, buckets, block)

    def load(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*L.KEY, "value").persist()
        typed.append_new(L.scan_execution_lines(batch))
        rejected.append_new(L.validate_execution_lines(batch))
        batch.unpersist()

    query = (
        lines.writeStream.foreachBatch(load)
        .option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return typed, rejected
