"""Streaming and incremental jobs as functions of (spark, tables_dir).

Each job streams its table's files, keeps its checkpoint and result
tables below the session's shared folder and returns the result table
once the available input has been consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from verba.plans import campaign_jobs
from verba.session import read_table, table_path, tables_key, work_path
from verba.sources.tables import stream_files
from verba.streaming import audit as stream_audit
from verba.streaming.ingest import ingest_execution_lines
from verba.streaming.scoring import score_contacts_stream


# Input of one micro-batch; what a stop can cost to repeat.
BATCH_BYTES = 64 << 30


def _work(spark: SparkSession, tables_dir: str, name: str) -> str:
    key = tables_key(tables_dir)
    return work_path(spark, "streams", key, name)


def _stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    schema = read_table(spark, tables_dir, name).schema
    return stream_files(spark, table_path(tables_dir, name), schema, max_bytes_per_trigger=BATCH_BYTES)


def overrun_by_id_streaming(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-id audit kept current over a stream of executions."""
    return stream_audit.overrun_by_id_stream(
        _stream(spark, tables_dir, "executions"),
        read_table(spark, tables_dir, "institutions"),
        _work(spark, tables_dir, "overrun_by_id"),
    )


def overrun_by_entity_streaming(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-entity audit kept current over a stream of executions."""
    return stream_audit.overrun_by_entity_stream(
        _stream(spark, tables_dir, "executions"),
        read_table(spark, tables_dir, "institutions"),
        _work(spark, tables_dir, "overrun_by_entity"),
    )


def overrun_current_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-id audit over latest versions, merged batch by batch."""
    return stream_audit.overrun_current_merge_stream(
        _stream(spark, tables_dir, "executions"),
        read_table(spark, tables_dir, "institutions"),
        _work(spark, tables_dir, "overrun_current_merge"),
    )


def execution_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest version of each execution, merged from a stream of exports."""
    return stream_audit.current_state_stream(
        _stream(spark, tables_dir, "executions"), _work(spark, tables_dir, "execution_current_state")
    )


def ingest_execution_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Execution lines loaded once each into a typed table from a stream of files."""
    typed, _ = ingest_execution_lines(
        _stream(spark, tables_dir, "execution_lines"), _work(spark, tables_dir, "ingest_execution_files")
    )
    return typed.read()


def score_contacts_streaming(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacts scored as they arrive with the saved encoders and tuned forest."""
    contacts = campaign_jobs.spread_campaign(spark, tables_dir)
    encoders, model = campaign_jobs.saved_campaign_model(contacts, campaign_jobs.model_dir(spark, tables_dir))
    output = score_contacts_stream(
        _stream(spark, tables_dir, "campaign"), encoders, model, _work(spark, tables_dir, "score_contacts")
    )
    return spark.read.parquet(output)
