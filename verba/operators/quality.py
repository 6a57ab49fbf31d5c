"""Data-quality reports behind the audit: what it drops, repeats or misreads.

Every report aggregates first and joins afterwards, so a hot institution
or a repeated id never lands whole in one join partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verba.functions.parse import WHOLE_UNITS_LIMIT
from verba.operators.audit import ID, SENTINEL_ID

# Why an execution row is or is not counted by the audit, in the order tested.
DROP_REASONS = ["null_institution", "sentinel", "unregistered", "unpriced", "counted"]


def audit_dropped_rows(executions: DataFrame, institutions: DataFrame) -> DataFrame:
    """One row per reason with the rows and amounts it covers; all reasons present.

    Executions are first reduced per (institution id, priced) so the
    registry lookup joins one row per id, not one per execution.
    """
    priced = F.col("contract_value").isNotNull() & F.col("total_value").isNotNull()
    per_id = executions.groupBy(ID, priced.alias("priced")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("contract_value").alias("contract_sum"),
        F.sum("total_value").alias("total_sum"),
    )
    registered = institutions.select(ID).distinct().withColumn("registered", F.lit(True))
    reason = (
        F.when(F.col(ID).isNull(), "null_institution")
        .when(F.col(ID) == SENTINEL_ID, "sentinel")
        .when(F.col("registered").isNull(), "unregistered")
        .when(~F.col("priced"), "unpriced")
        .otherwise("counted")
    )
    by_reason = (
        per_id.join(registered, ID, "left")
        .groupBy(reason.alias("reason"))
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("contract_sum").alias("contract_sum"),
            F.sum("total_sum").alias("total_sum"),
        )
    )
    all_reasons = executions.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, DROP_REASONS))).alias("reason"))
    return (
        all_reasons.join(by_reason, "reason", "left")
        .select(
            "reason",
            F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
            F.col("contract_sum").cast("decimal(38,2)").alias("contract_sum"),
            F.col("total_sum").cast("decimal(38,2)").alias("total_sum"),
        )
    )


def unmatched_institution_ids(executions: DataFrame, institutions: DataFrame) -> DataFrame:
    """Payable ids that executions use but the registry lacks, with their rows and net."""
    per_id = (
        executions.where(F.col(ID).isNotNull() & (F.col(ID) != SENTINEL_ID))
        .groupBy(ID)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.col("total_value") - F.col("contract_value")).cast("decimal(38,2)").alias("net"),
        )
    )
    return per_id.join(institutions.select(ID), ID, "left_anti").select(ID, "rows", "net")


def duplicate_institution_ids(institutions: DataFrame) -> DataFrame:
    """Registry ids with several rows; versions counts distinct (type, name, tax id)."""
    per_version = institutions.groupBy(ID, "type_id", "name", "tax_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_version.groupBy(ID)
        .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("rows") > 1)
        .select(ID, F.col("rows").cast("bigint").alias("rows"), F.col("versions").cast("bigint").alias("versions"))
    )


def shared_entity_ids(institutions: DataFrame) -> DataFrame:
    """Legal entities (exact name and tax id) registered under two or more ids."""
    return (
        institutions.where(F.col("name").isNotNull() & F.col("tax_id").isNotNull())
        .groupBy("name", "tax_id")
        .agg(
            F.count_distinct(ID).alias("ids"),
            F.min(ID).alias("min_id"),
            F.max(ID).alias("max_id"),
        )
        .where(F.col("ids") >= 2)
    )


def execution_revisions(executions: DataFrame) -> DataFrame:
    """Execution ids exported more than once, as repeats or later revisions."""
    total = F.col("total_value")
    changed = F.coalesce(F.min(total) != F.max(total), F.lit(False)) | (
        (F.count_if(total.isNull()) > 0) & (F.count(total) > 0)
    )
    return (
        executions.groupBy("execution_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("recorded_at").alias("versions"),
            F.min("recorded_at").alias("first_recorded_at"),
            F.max("recorded_at").alias("last_recorded_at"),
            changed.alias("total_changed"),
        )
        .where(F.col("rows") > 1)
    )


def execution_anomalies(executions: DataFrame) -> DataFrame:
    """Rows whose amounts or dates make the audit drop, distort or misread them.

    A pure row-wise filter: no shuffle.
    """
    contract, total = F.col("contract_value"), F.col("total_value")

    def too_long(c):
        return F.abs(F.round(c, 0)) >= F.lit(WHOLE_UNITS_LIMIT)

    reason = (
        F.when(contract.isNull(), "missing_contract")
        .when(total.isNull(), "missing_total")
        .when(contract == 0, "zero_contract")
        .when(too_long(contract) | too_long(total), "over_ten_digits")
        .when(F.col("end_date") < F.col("start_date"), "end_before_start")
    )
    return executions.select("execution_id", "recorded_at", ID, reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


AUDIT_DROPPED_ROWS_SQL = """
WITH reasons(reason, ord) AS (
  VALUES ('null_institution', 0), ('sentinel', 1), ('unregistered', 2), ('unpriced', 3), ('counted', 4)),
tagged AS (
  SELECT CASE WHEN e.institution_id IS NULL THEN 'null_institution'
              WHEN e.institution_id = -1 THEN 'sentinel'
              WHEN NOT EXISTS (SELECT 1 FROM institutions i WHERE i.institution_id = e.institution_id) THEN 'unregistered'
              WHEN e.contract_value IS NULL OR e.total_value IS NULL THEN 'unpriced'
              ELSE 'counted' END AS reason,
         e.contract_value, e.total_value
  FROM executions e)
SELECT r.reason, count(t.reason) AS rows,
       CAST(sum(t.contract_value) AS DECIMAL(38,2)) AS contract_sum,
       CAST(sum(t.total_value) AS DECIMAL(38,2)) AS total_sum
FROM reasons r LEFT JOIN tagged t ON t.reason = r.reason
GROUP BY r.reason, r.ord
ORDER BY r.ord
"""

UNMATCHED_INSTITUTION_IDS_SQL = """
SELECT e.institution_id, count(*) AS rows, CAST(sum(e.total_value - e.contract_value) AS DECIMAL(38,2)) AS net
FROM executions e
WHERE e.institution_id IS NOT NULL AND e.institution_id <> -1
  AND NOT EXISTS (SELECT 1 FROM institutions i WHERE i.institution_id = e.institution_id)
GROUP BY e.institution_id
"""

DUPLICATE_INSTITUTION_IDS_SQL = """
SELECT institution_id, count(*) AS rows,
       count(DISTINCT (type_id, name, tax_id)) AS versions
FROM institutions
GROUP BY institution_id
HAVING count(*) > 1
"""

SHARED_ENTITY_IDS_SQL = """
SELECT name, tax_id, count(DISTINCT institution_id) AS ids, min(institution_id) AS min_id, max(institution_id) AS max_id
FROM institutions
WHERE name IS NOT NULL AND tax_id IS NOT NULL
GROUP BY name, tax_id
HAVING count(DISTINCT institution_id) >= 2
"""

EXECUTION_REVISIONS_SQL = """
SELECT execution_id, count(*) AS rows, count(DISTINCT recorded_at) AS versions,
       min(recorded_at) AS first_recorded_at, max(recorded_at) AS last_recorded_at,
       (count(DISTINCT total_value) + max(CASE WHEN total_value IS NULL THEN 1 ELSE 0 END)) > 1 AS total_changed
FROM executions
GROUP BY execution_id
HAVING count(*) > 1
"""

EXECUTION_ANOMALIES_SQL = """
SELECT execution_id, recorded_at, institution_id, reason FROM (
  SELECT execution_id, recorded_at, institution_id,
         CASE WHEN contract_value IS NULL THEN 'missing_contract'
              WHEN total_value IS NULL THEN 'missing_total'
              WHEN contract_value = 0 THEN 'zero_contract'
              WHEN abs(round(contract_value, 0)) >= 10000000000 OR abs(round(total_value, 0)) >= 10000000000 THEN 'over_ten_digits'
              WHEN end_date < start_date THEN 'end_before_start'
         END AS reason
  FROM executions)
WHERE reason IS NOT NULL
"""
