"""Audit jobs over the typed tables, each a function of (spark, tables_dir).

``tables_dir`` holds one Parquet table per input (``executions.parquet``,
``institutions.parquet``). Only the columns a job needs are selected, so
the Parquet scan reads just those columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from verba.operators import audit, commitments, distributions, entities, history, quality, spellings, versions
from verba.session import read_table, tables_key, work_path

EXECUTION_COLUMNS = ["institution_id", "contract_value", "total_value"]


def _executions(spark: SparkSession, tables_dir: str, columns=EXECUTION_COLUMNS) -> DataFrame:
    return read_table(spark, tables_dir, "executions").select(*columns)


def _institutions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "institutions")


def overrun_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids whose executed total exceeds the contracted total, with each registered name."""
    return audit.overrun_by_id(_executions(spark, tables_dir), _institutions(spark, tables_dir))


def overrun_by_id_double(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-id audit computed in double precision, for parity with double-based reports."""
    return audit.overrun_by_id(_executions(spark, tables_dir), _institutions(spark, tables_dir), money="double")


def overrun_by_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net overspending per legal entity (name, tax id), keeping cents."""
    return audit.overrun_by_entity(_executions(spark, tables_dir), _institutions(spark, tables_dir))


def overrun_by_entity_whole_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-entity audit with every amount first rounded to whole currency units."""
    return audit.overrun_by_entity(_executions(spark, tables_dir), _institutions(spark, tables_dir), money="whole")


def overrun_by_id_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-id audit over the latest exported version of each execution."""
    rows = _executions(spark, tables_dir, ["execution_id", "recorded_at", *EXECUTION_COLUMNS])
    current = versions.latest_versions(rows)
    return audit.overrun_by_id(current, _institutions(spark, tables_dir))


def net_by_institution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unfiltered net balance, row and priced-row counts per institution id, null and sentinel included."""
    return audit.net_by_institution(_executions(spark, tables_dir))


def overrun_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten largest per-id overruns in a repeatable order, for checking the audit by eye."""
    return audit.overrun_preview(overrun_by_id(spark, tables_dir))


def report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-id audit rows formatted as id;overrun;name report lines."""
    return audit.report_lines(overrun_by_id(spark, tables_dir))


def overrun_grain_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entities whose per-entity verdict disagrees with the verdicts of their ids."""
    return audit.overrun_grain_differences(_executions(spark, tables_dir), _institutions(spark, tables_dir))


def whole_unit_rounding_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entities whose overrun changes when amounts are rounded to whole units."""
    return audit.whole_unit_rounding_effect(_executions(spark, tables_dir), _institutions(spark, tables_dir))


def audit_dropped_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many executions the audit counts or drops, by reason, with their amounts."""
    return quality.audit_dropped_rows(_executions(spark, tables_dir), _institutions(spark, tables_dir))


def unmatched_institution_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids that executions pay from but the registry lacks."""
    return quality.unmatched_institution_ids(_executions(spark, tables_dir), _institutions(spark, tables_dir))


def duplicate_institution_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry ids that occur more than once, with their distinct versions."""
    return quality.duplicate_institution_ids(_institutions(spark, tables_dir))


def shared_entity_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legal entities registered under several ids."""
    return quality.shared_entity_ids(_institutions(spark, tables_dir))


def execution_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Executions exported more than once, as repeats or revisions."""
    return quality.execution_revisions(
        _executions(spark, tables_dir, ["execution_id", "recorded_at", "total_value"])
    )


def execution_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Execution rows whose amounts or dates the audit drops, distorts or misreads."""
    return quality.execution_anomalies(read_table(spark, tables_dir, "executions"))


def audit_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which kinds of public bodies overspend: net overrun and overspending ids per institution type."""
    return audit.audit_by_type(_executions(spark, tables_dir), _institutions(spark, tables_dir))


def overrun_by_signing_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-id overrun split by the year the contracts were signed."""
    rows = _executions(spark, tables_dir, [*EXECUTION_COLUMNS, "signed_date"])
    return audit.overrun_by_signing_year(rows, _institutions(spark, tables_dir))


def late_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Executions exported over six months after signing, per institution: the audit's exposure to late revisions."""
    return audit.late_exports(_executions(spark, tables_dir, [*EXECUTION_COLUMNS, "execution_id", "signed_date", "recorded_at"]))


def overrun_by_linked_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overspending per real legal entity: ids linked by tax numbers, latest versions only, nothing counted twice."""
    rows = _executions(spark, tables_dir, ["execution_id", "recorded_at", *EXECUTION_COLUMNS])
    return entities.overrun_by_linked_entity(rows, _institutions(spark, tables_dir))


def overrun_at_year_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-id audit as it stood at each year end, to show how later revisions restated it."""
    rows = _executions(spark, tables_dir, ["execution_id", "recorded_at", *EXECUTION_COLUMNS])
    return history.overrun_at_year_end(rows, _institutions(spark, tables_dir))


def contracts_under_way(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contracts running per institution and month, with their full value."""
    return commitments.contracts_under_way(read_table(spark, tables_dir, "executions"))


def registry_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names registered in several spellings, which split one entity into several groups of the per-entity audit."""
    return spellings.registry_name_variants(_institutions(spark, tables_dir))


def overrun_quantiles_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How overruns are distributed within each institution type, from summaries kept per export month."""
    folder = work_path(spark, "overrun-summaries", tables_key(tables_dir))
    rows = _executions(spark, tables_dir, [*EXECUTION_COLUMNS, "recorded_at"])
    distributions.summarise_months(rows, _institutions(spark, tables_dir), folder)
    return distributions.overrun_quantiles(spark, folder)
