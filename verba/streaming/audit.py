"""Streaming audits: keep the overrun reports current while executions arrive.

Running sums per institution id live in Spark's state store (a streaming
aggregation), checkpointed with the query's progress, so a restart
resumes exactly where the last committed batch ended. Each micro-batch
hands the ids whose sums changed to ``foreachBatch``, which replaces the
report rows of those ids, or of their entities, in ``BucketedTables``.
Everything downstream of the state store sees one row per changed id, never
the executions themselves, so a hot institution costs one state update per
batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

from verba.operators.audit import ID, payable
from verba.operators.versions import KEY, VERSION, latest_versions
from verba.sources.tables import BucketedTables

PER_ID_SCHEMA = StructType(
    [StructField(ID, LongType()), StructField("overrun", DecimalType(38, 2)), StructField("name", StringType())]
)
PER_ENTITY_SCHEMA = StructType(
    [StructField("name", StringType()), StructField("tax_id", StringType()), StructField("overrun", DecimalType(38, 2))]
)
ID_NETS_SCHEMA = StructType([StructField(ID, LongType()), StructField("net", DecimalType(38, 2))])


def _priced():
    return F.col("contract_value").isNotNull() & F.col("total_value").isNotNull()


def _delta():
    return F.col("total_value") - F.col("contract_value")


def _run(stream_writer, checkpoint: str) -> None:
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _registry(institutions: DataFrame) -> DataFrame:
    """The registry columns every micro-batch joins, kept in memory for the stream's life."""
    return institutions.select(ID, "name", "tax_id").persist()


def _running_id_nets(executions: DataFrame) -> DataFrame:
    """Streaming per-id sums of priced, payable executions (state kept per id)."""
    return (
        executions.where(payable() & _priced())
        .select(ID, _delta().alias("delta"))
        .groupBy(ID)
        .agg(F.sum("delta").cast("decimal(38,2)").alias("net"))
    )


def _per_id_rows(nets: DataFrame, institutions: DataFrame) -> DataFrame:
    return nets.where(F.col("net") > 0).join(institutions.select(ID, "name"), ID).select(
        ID, F.col("net").alias("overrun"), "name"
    )


def overrun_by_id_stream(executions: DataFrame, institutions: DataFrame, work_dir: str, buckets: int = 64) -> DataFrame:
    """Per-id overrun kept current over a stream of executions; returns the report.

    ``work_dir`` holds the query checkpoint (progress and running sums) and
    the report, of which a batch rewrites the buckets of changed ids. Runs
    until the stream's available input is consumed.
    """
    tables = BucketedTables(institutions.sparkSession, os.path.join(work_dir, "tables"), {"report": (PER_ID_SCHEMA, [ID])}, buckets)
    registry = _registry(institutions)

    def update(changed: DataFrame, batch_id: int) -> None:
        changed = changed.persist()
        # An id whose sum fell to zero or below loses its rows.
        tables.replace("report", changed, _per_id_rows(changed, registry))
        tables.commit()
        changed.unpersist()

    _run(_running_id_nets(executions).writeStream.outputMode("update").foreachBatch(update), os.path.join(work_dir, "checkpoint"))
    registry.unpersist()
    return tables.read("report")


def _of_entities(registry: DataFrame, entities: DataFrame) -> DataFrame:
    """Registry rows of the given (name, tax_id) pairs, where null matches null."""
    e = entities.select(F.col("name").alias("_name"), F.col("tax_id").alias("_tax_id"))
    same = F.col("name").eqNullSafe(F.col("_name")) & F.col("tax_id").eqNullSafe(F.col("_tax_id"))
    return registry.join(e, same, "left_semi")


def overrun_by_entity_stream(executions: DataFrame, institutions: DataFrame, work_dir: str, buckets: int = 64) -> DataFrame:
    """Per-entity overrun kept current over a stream of executions; returns the report.

    Each batch stores the sums of changed ids, then works out anew only the
    entities registered under one of them.
    """
    tables = BucketedTables(
        institutions.sparkSession,
        os.path.join(work_dir, "tables"),
        {"nets": (ID_NETS_SCHEMA, [ID]), "report": (PER_ENTITY_SCHEMA, ["name", "tax_id"])},
        buckets,
    )
    registry = _registry(institutions)

    def update(changed: DataFrame, batch_id: int) -> None:
        changed = changed.persist()
        tables.replace("nets", changed, changed)
        entities = registry.join(changed.select(ID), ID, "left_semi").select("name", "tax_id").distinct().persist()
        members = _of_entities(registry, entities).persist()
        nets = tables.read("nets", tables.touched("nets", members))
        fresh = (
            members.join(nets, ID)
            .groupBy("name", "tax_id")
            .agg(F.sum("net").cast("decimal(38,2)").alias("overrun"))
            .where(F.col("overrun") > 0)
        )
        tables.replace("report", entities, fresh)
        tables.commit()
        for df in (changed, entities, members):
            df.unpersist()

    _run(_running_id_nets(executions).writeStream.outputMode("update").foreachBatch(update), os.path.join(work_dir, "checkpoint"))
    registry.unpersist()
    return tables.read("report")


def current_state_tables(spark: SparkSession, work_dir: str, schema: StructType, buckets: int = 64) -> BucketedTables:
    """The stored current state of executions, with the per-id sums and report drawn from it."""
    tables = {"state": (schema, [KEY]), "nets": (ID_NETS_SCHEMA, [ID]), "report": (PER_ID_SCHEMA, [ID])}
    return BucketedTables(spark, os.path.join(work_dir, "tables"), tables, buckets)


def _newer_versions(tables: BucketedTables, batch: DataFrame) -> DataFrame:
    """The batch's latest row of each execution that is new or later than the stored one, which becomes ``old``."""
    stored = tables.read("state", tables.touched("state", batch)).select(
        KEY, F.struct(VERSION, ID, "contract_value", "total_value").alias("old")
    )
    later = F.col("old").isNull() | (F.col(VERSION) > F.col(f"old.{VERSION}"))
    return latest_versions(batch, KEY, VERSION).join(stored, KEY, "left").where(later)


def merge_executions(tables: BucketedTables, batch: DataFrame, registry: DataFrame | None = None) -> None:
    """Merge exported execution versions into the stored state; merging them again changes nothing.

    With a ``registry``, the per-id sums and report follow: each new version
    adds its amount to its institution and takes back that of the version it
    replaces. State, sums and report change in one step, so a batch repeated
    after a stop is counted once.
    """
    batch = batch.persist()
    newer = _newer_versions(tables, batch).persist()
    if registry is not None:
        replaced = newer.where(F.col("old").isNotNull()).select("old.*")
        added = newer.where(payable() & _priced()).select(ID, _delta().alias("change"))
        taken = replaced.where(payable() & _priced()).select(ID, (-_delta()).alias("change"))
        changes = added.unionByName(taken).groupBy(ID).agg(F.sum("change").alias("change")).persist()
        stored = tables.read("nets", tables.touched("nets", changes))
        net = (F.coalesce("net", F.lit(0)) + F.col("change")).cast("decimal(38,2)")
        nets = changes.join(stored, ID, "left").select(ID, net.alias("net")).persist()
        tables.replace("nets", nets, nets)
        tables.replace("report", nets, _per_id_rows(nets, registry))
        changes.unpersist()
        nets.unpersist()
    tables.replace("state", newer, newer)
    tables.commit()
    newer.unpersist()
    batch.unpersist()


def current_state_stream(executions: DataFrame, work_dir: str, buckets: int = 64) -> DataFrame:
    """Merge a stream of execution exports into the latest-version table; returns that table."""
    tables = current_state_tables(executions.sparkSession, work_dir, executions.schema, buckets)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_executions(tables, batch)

    _run(executions.writeStream.foreachBatch(merge), os.path.join(work_dir, "checkpoint"))
    return tables.read("state")


def overrun_current_merge_stream(
    executions: DataFrame, institutions: DataFrame, work_dir: str, buckets: int = 64
) -> DataFrame:
    """Per-id overrun over latest execution versions, maintained batch by batch; returns the report."""
    tables = current_state_tables(executions.sparkSession, work_dir, executions.schema, buckets)
    registry = _registry(institutions)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_executions(tables, batch, registry)

    _run(executions.writeStream.foreachBatch(merge), os.path.join(work_dir, "checkpoint"))
    registry.unpersist()
    return tables.read("report")
