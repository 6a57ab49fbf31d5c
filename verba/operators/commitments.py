"""Contract money that an institution has running at any time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verba.operators.audit import ID, payable
from verba.operators.versions import latest_versions


def contracts_under_way(executions: DataFrame) -> DataFrame:
    """Contracts and their full value per institution and month: `institution_id, month, contracts, contract_sum`.

    A contract runs in every month from that of its start to that of its end;
    only the latest version of each counts, and only with dates in that order.
    A contract without a value is counted and adds nothing; the sum is null if
    no contract of the month has one.

    Contracts are not spread over their months. Each adds to the month it
    starts in and is taken off in the month after its end; these changes are
    summed per institution and month before they are run through in time, so an
    institution with a large share of all contracts still has few rows there.
    """
    dated = F.col("start_date").isNotNull() & (F.col("end_date") >= F.col("start_date"))
    columns = ["execution_id", "recorded_at", ID, "contract_value", "start_date", "end_date"]
    running = latest_versions(executions.select(*columns)).where(payable() & dated)

    value, priced = F.col("contract_value").cast("decimal(38,2)"), F.col("contract_value").isNotNull().cast("bigint")
    begins = F.struct(F.trunc("start_date", "month").alias("month"), F.lit(1).alias("contracts"), priced.alias("priced"), value.alias("value"))
    after = F.add_months(F.trunc("end_date", "month"), 1)
    ends = F.struct(after.alias("month"), F.lit(-1).alias("contracts"), (-priced).alias("priced"), (-value).cast("decimal(38,2)").alias("value"))
    changes = running.select(ID, F.inline(F.array(begins, ends))).groupBy(ID, "month")
    changes = changes.agg(F.sum("contracts").alias("contracts"), F.sum("priced").alias("priced"), F.sum("value").alias("value"))

    in_time = Window.partitionBy(ID).orderBy("month")
    standing = changes.select(
        ID,
        "month",
        F.sum("contracts").over(in_time).alias("contracts"),
        F.sum("priced").over(in_time).alias("priced"),
        F.sum("value").over(in_time).cast("decimal(38,2)").alias("value"),
        F.add_months(F.lead("month").over(in_time), -1).alias("until"),
    ).where("contracts > 0")
    months = F.explode(F.sequence("month", "until", F.expr("interval 1 month")))
    return standing.select(ID, months.alias("month"), "contracts", F.when(F.col("priced") > 0, F.col("value")).alias("contract_sum"))


CONTRACTS_UNDER_WAY_SQL = """
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY execution_id ORDER BY recorded_at DESC) AS rn
                 FROM executions) WHERE rn = 1),
months AS (
  SELECT institution_id, contract_value,
         unnest(generate_series(date_trunc('month', start_date), date_trunc('month', end_date), INTERVAL 1 MONTH)) AS month
  FROM cur WHERE institution_id <> -1 AND end_date >= start_date)
SELECT institution_id, CAST(month AS DATE) AS month, count(*) AS contracts, CAST(sum(contract_value) AS DECIMAL(38,2)) AS contract_sum
FROM months GROUP BY ALL
"""
