"""Latest-version merge of exported execution rows.

Exports repeat rows and later re-export corrected versions of the same
execution. The current state keeps, per execution_id, the row with the
greatest recorded_at. The merge is a plain aggregation (max_by over the
row), so it is order- and batching-independent: merging a batch twice, or
an older version after a newer one, changes nothing. It also pre-reduces
on the map side before the shuffle, unlike a row_number window that would
shuffle and sort every version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = "execution_id"
VERSION = "recorded_at"


def latest_versions(rows: DataFrame, key: str = KEY, version: str = VERSION) -> DataFrame:
    """One row per key: the row with the greatest version column, columns in input order.

    Rows sharing key and version are copies, so taking each column from the
    row with the greatest version (``max_by`` per column, nulls kept) yields
    one whole row. Per-column buffers of fixed-width types keep this a hash
    aggregate with map-side partial aggregation; a struct-valued buffer
    would fall back to a sort-based aggregate.
    """
    others = [c for c in rows.columns if c not in (key, version)]
    latest = rows.groupBy(key).agg(
        *[F.max_by(F.col(c), F.col(version)).alias(c) for c in others], F.max(version).alias(version)
    )
    return latest.select(*rows.columns)


EXECUTION_CURRENT_STATE_SQL = """
SELECT execution_id, project_id, institution_id, person_id, tender_id, contract_value, total_value,
       signed_date, start_date, end_date, recorded_at
FROM (SELECT *, row_number() OVER (PARTITION BY execution_id ORDER BY recorded_at DESC) AS rn FROM executions)
WHERE rn = 1
"""

OVERRUN_BY_ID_CURRENT_SQL = """
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY execution_id ORDER BY recorded_at DESC) AS rn
                 FROM executions) WHERE rn = 1),
per_id AS (
  SELECT institution_id, sum(total_value - contract_value) AS overrun
  FROM cur
  WHERE institution_id IS NOT NULL AND institution_id <> -1
  GROUP BY institution_id
  HAVING sum(total_value - contract_value) > 0)
SELECT p.institution_id, CAST(p.overrun AS DECIMAL(38,2)) AS overrun, i.name
FROM per_id p JOIN institutions i ON i.institution_id = p.institution_id
"""
