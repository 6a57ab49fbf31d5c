"""The per-id audit as it stood at earlier times, by the versions exported until then."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verba.operators.audit import ID, payable
from verba.operators.versions import KEY, VERSION


def year_recorded() -> Column:
    """Year of the export in UTC, whatever the session's time zone."""
    return F.year(F.to_utc_timestamp(VERSION, F.current_timezone()))


def overrun_at_year_end(executions: DataFrame, institutions: DataFrame) -> DataFrame:
    """Registered ids above their contracts at each year end: `year, institution_id, overrun`.

    Every year between the first and the last export is reported. A year's
    last version of an execution takes back what the version before it had
    added, perhaps to another institution, and adds its own amount. These
    changes are summed per institution and year before anything else, so the
    running sums see at most one row per institution and year, and earlier
    exports are never read again for a later year.
    """
    last_year = executions.agg(F.max(year_recorded())).first()[0]
    amount = F.when(payable(), F.col("total_value") - F.col("contract_value"))
    versions = executions.select(KEY, VERSION, year_recorded().alias("year"), ID, amount.alias("amount"))
    kept = versions.groupBy(KEY, "year").agg(F.max_by(ID, VERSION).alias(ID), F.max_by("amount", VERSION).alias("amount"))

    by_year = Window.partitionBy(KEY).orderBy("year")
    new = F.struct(F.col(ID), F.col("amount"))
    old = F.struct(F.lag(ID).over(by_year).alias(ID), (-F.lag("amount").over(by_year)).alias("amount"))
    changes = kept.select("year", F.array(new, old).alias("changes")).select("year", F.inline("changes"))
    changes = changes.where("amount is not null").groupBy(ID, "year").agg(F.sum("amount").alias("change"))

    by_id = Window.partitionBy(ID).orderBy("year")
    standing = changes.select(
        ID,
        "year",
        F.sum("change").over(by_id).cast("decimal(38,2)").alias("overrun"),
        F.coalesce(F.lead("year").over(by_id) - 1, F.lit(last_year)).alias("until"),
    )
    registered = institutions.select(ID).distinct()
    over = standing.where("overrun > 0").join(registered, ID, "left_semi")
    return over.select(F.explode(F.sequence("year", "until")).alias("year"), ID, "overrun")


OVERRUN_AT_YEAR_END_SQL = """
WITH years AS (
  SELECT CAST(unnest(range(min(year(recorded_at AT TIME ZONE 'UTC')), max(year(recorded_at AT TIME ZONE 'UTC')) + 1)) AS INTEGER) AS year
  FROM executions),
standing AS (
  SELECT y.year, e.*, row_number() OVER (PARTITION BY y.year, execution_id ORDER BY recorded_at DESC) AS rn
  FROM years y JOIN executions e ON year(e.recorded_at AT TIME ZONE 'UTC') <= y.year)
SELECT year, institution_id, CAST(sum(total_value - contract_value) AS DECIMAL(38,2)) AS overrun
FROM standing
WHERE rn = 1 AND institution_id <> -1 AND institution_id IN (SELECT institution_id FROM institutions)
GROUP BY year, institution_id
HAVING sum(total_value - contract_value) > 0
"""
