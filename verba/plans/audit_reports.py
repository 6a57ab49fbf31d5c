"""Whole audit jobs from raw export lines to written reports.

Each job takes the locations of the registry and execution exports (line
tables, or folders of raw text files with ``fmt="text"``) and an output
prefix, and writes its report to a new folder
named after the prefix and the run time. Three forms exist:

* per id, from plainly split lines, as ``id;overrun;name`` text, with a
  quarantine of rejected lines;
* per entity, from lines read with the declared CSV schemas in whole
  currency units, as headerless comma-separated text;
* the same per-entity audit as one SQL statement over two named views.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verba.functions.parse import field, parse_amount, parse_long, split_plain, strip_trailing_cr
from verba.operators import audit
from verba.schemas import EXECUTION_WHOLE_UNITS_SCHEMA
from verba.sources import lines as L
from verba.sources.sinks import timestamped_folder, write_csv_report, write_text_report

ENTITY_SQL_PATH = os.path.join(os.path.dirname(__file__), "overrun_by_entity.sql")
# The per-id text report accepts every plain decimal amount that fits decimal(38,2).
TEXT_REPORT_WHOLE_DIGITS = 36
PLAIN_AMOUNT = r"^ *-?[0-9]+(\.[0-9]{1,2})? *$"


@dataclass
class Report:
    """Result rows of an audit job and where its outputs were written."""

    rows: DataFrame
    folder: str
    quarantine: DataFrame | None = None
    quarantine_folder: str | None = None
    preview: list[str] | None = None


def _institution_rejects(lines: DataFrame) -> DataFrame:
    f = split_plain(strip_trailing_cr(F.col("value")))
    reason = F.when(F.size(f) < 3, "missing_field").when(parse_long(field(f, 0)).isNull(), "bad_id")
    return lines.select("file_name", "line_no", F.lit("institution").alias("source"), reason.alias("reason"), "value")


def _execution_rejects(lines: DataFrame) -> DataFrame:
    f = split_plain(strip_trailing_cr(F.col("value")))
    amounts = [field(f, 5), field(f, 6)]
    unread = parse_amount(amounts[0], TEXT_REPORT_WHOLE_DIGITS).isNull() | parse_amount(amounts[1], TEXT_REPORT_WHOLE_DIGITS).isNull()
    plain = amounts[0].rlike(PLAIN_AMOUNT) & amounts[1].rlike(PLAIN_AMOUNT)
    reason = (
        F.when(F.size(f) < 7, "missing_field")
        .when(parse_long(field(f, 2)).isNull(), "bad_id")
        .when(unread & plain, "amount_too_large")
        .when(unread, "bad_amount")
    )
    return lines.select("file_name", "line_no", F.lit("execution").alias("source"), reason.alias("reason"), "value")


def audit_by_id_text_report(
    spark: SparkSession,
    institution_lines: str,
    execution_lines: str,
    output_prefix: str,
    now: dt.datetime | None = None,
    preview_rows: int = 10,
    fmt: str = "parquet",
) -> Report:
    """Per-id overrun audit from raw lines, written as ``id;overrun;name`` text.

    Lines are split at every ';'. Institution lines need a numeric field 0
    and a field 2 (the name); execution lines a numeric field 2 and plain
    decimal amounts in fields 5 and 6. Other lines go to the quarantine
    (file name, line number, reason). Accepted sentinel lines are dropped,
    each id is netted, ids above zero are kept and paired with every
    accepted registry line of the id.
    """
    inst_lines = L.read_lines(spark, institution_lines, fmt)
    exec_lines = L.read_lines(spark, execution_lines, fmt)
    pairs = L.parse_institution_pairs(inst_lines)
    deltas = L.parse_execution_deltas(exec_lines, whole_digits=TEXT_REPORT_WHOLE_DIGITS)
    per_id = deltas.groupBy("institution_id").agg(F.sum("delta").alias("net")).where(F.col("net") > 0)
    rows = (
        per_id.join(pairs.select("institution_id", "name"), "institution_id")
        .select("institution_id", F.col("net").cast("decimal(38,2)").alias("overrun"), "name")
        .cache()
    )
    folder = write_text_report(audit.report_lines(rows), timestamped_folder(output_prefix, now, "_"))
    quarantine = _institution_rejects(inst_lines).unionByName(_execution_rejects(exec_lines)).where(
        F.col("reason").isNotNull()
    )
    quarantine_folder = folder + "_rejected"
    quarantine.write.mode("errorifexists").parquet(quarantine_folder)
    preview = [r.line for r in audit.report_lines(audit.overrun_preview(rows, preview_rows)).collect()]
    return Report(rows, folder, spark.read.parquet(quarantine_folder), quarantine_folder, preview)


def _whole_unit_tables(spark: SparkSession, institution_lines: str, execution_lines: str, fmt: str):
    institutions = L.scan_institution_lines(L.read_lines(spark, institution_lines, fmt)).drop("file_name", "line_no")
    executions = L.scan_execution_lines(L.read_lines(spark, execution_lines, fmt), EXECUTION_WHOLE_UNITS_SCHEMA).drop(
        "file_name", "line_no"
    )
    return institutions, executions


def audit_by_entity_csv_report(
    spark: SparkSession,
    institution_lines: str,
    execution_lines: str,
    output_prefix: str,
    now: dt.datetime | None = None,
    fmt: str = "parquet",
) -> Report:
    """Per-entity overrun in whole units from lines read with declared schemas, as CSV."""
    institutions, executions = _whole_unit_tables(spark, institution_lines, execution_lines, fmt)
    rows = audit.overrun_by_entity(executions, institutions, result_type="decimal(21,0)").cache()
    folder = write_csv_report(rows, timestamped_folder(output_prefix, now))
    return Report(rows, folder)


def entity_sql() -> str:
    with open(ENTITY_SQL_PATH, encoding="utf-8") as f:
        return f.read()


def audit_by_entity_sql_report(
    spark: SparkSession,
    institution_lines: str,
    execution_lines: str,
    output_prefix: str,
    now: dt.datetime | None = None,
    fmt: str = "parquet",
) -> Report:
    """The per-entity audit as one SQL statement over views ``institutions`` and ``executions``.

    The result is cached so later actions (the report write, previews,
    counts) reuse it instead of re-running the scan and aggregation.
    """
    institutions, executions = _whole_unit_tables(spark, institution_lines, execution_lines, fmt)
    institutions.createOrReplaceTempView("institutions")
    executions.createOrReplaceTempView("executions")
    rows = spark.sql(entity_sql()).cache()
    folder = write_csv_report(rows, timestamped_folder(output_prefix, now))
    return Report(rows, folder)
