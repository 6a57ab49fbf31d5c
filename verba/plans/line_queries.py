"""Jobs over the raw line tables, each a function of (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from verba.plans import audit_reports
from verba.session import table_path, work_path
from verba.sources import lines


def _lines(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return lines.read_lines(spark, table_path(tables_dir, name))


def scan_execution_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw execution lines as typed rows; unparsable fields become null."""
    return lines.scan_execution_lines(_lines(spark, tables_dir, "execution_lines"))


def scan_institution_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw registry lines as typed rows, honouring quoted names."""
    return lines.scan_institution_lines(_lines(spark, tables_dir, "institution_lines"))


def scan_campaign_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw campaign CSV lines as typed contacts, header lines skipped."""
    return lines.scan_campaign_lines(_lines(spark, tables_dir, "campaign_lines"))


def parse_institution_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(id, name) pairs from plainly split registry lines."""
    return lines.parse_institution_pairs(_lines(spark, tables_dir, "institution_lines"))


def parse_execution_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(id, executed minus contracted) pairs from plainly split execution lines."""
    return lines.parse_execution_deltas(_lines(spark, tables_dir, "execution_lines"))


def validate_execution_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine report of execution lines that break the export format."""
    return lines.validate_execution_lines(_lines(spark, tables_dir, "execution_lines"))


def validate_institution_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine report of registry lines that break the export format."""
    return lines.validate_institution_lines(_lines(spark, tables_dir, "institution_lines"))


def validate_campaign_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine report of campaign lines that would break feature encoding."""
    return lines.validate_campaign_lines(_lines(spark, tables_dir, "campaign_lines"))


def _reports_prefix(spark: SparkSession, name: str) -> str:
    return work_path(spark, "reports", name)


def audit_by_id_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole per-id audit from raw lines, written as a text report; returns its rows."""
    return audit_reports.audit_by_id_text_report(
        spark,
        table_path(tables_dir, "institution_lines"),
        table_path(tables_dir, "execution_lines"),
        _reports_prefix(spark, "overrun_by_id"),
    ).rows


def audit_by_entity_csv_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole per-entity audit in whole units from raw lines, written as CSV; returns its rows."""
    return audit_reports.audit_by_entity_csv_report(
        spark,
        table_path(tables_dir, "institution_lines"),
        table_path(tables_dir, "execution_lines"),
        _reports_prefix(spark, "overrun_by_entity_csv"),
    ).rows


def audit_by_entity_sql_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-entity audit as one SQL statement over named views, written as CSV; returns its rows."""
    return audit_reports.audit_by_entity_sql_report(
        spark,
        table_path(tables_dir, "institution_lines"),
        table_path(tables_dir, "execution_lines"),
        _reports_prefix(spark, "overrun_by_entity_sql"),
    ).rows
