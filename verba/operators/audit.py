"""Contract-overrun audit: who spent more than they contracted.

Two grains answer two different questions:

* per institution id: sum each id's executed-minus-contracted amounts,
  keep ids above zero, then attach the registered name;
* per legal entity (name and tax id): pair executions with registry rows,
  then net all pairs of one entity together.

Both are written aggregation-first: executions are reduced to one sum per
institution id (partial aggregation on the map side) before any join, so
the join and the final grouping only see one row per id. A hot institution
that holds a large share of executions collapses into one partial sum per
task instead of skewing a join or shuffle partition. The per-id sums are
bounded by the registry size, so Spark's size-checked broadcast (or
adaptive execution at run time) decides the join strategy.

Money is exact by default (decimal cents). ``money="whole"`` rounds every
amount to whole units first (the whole-unit money type) and
``money="double"`` reproduces double-precision reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verba.functions.parse import whole_units

SENTINEL_ID = -1
ID = "institution_id"

MONEY_TYPES = {
    "cents": "decimal(38,2)",
    "whole": "decimal(21,0)",
    "double": "double",
}


def payable(c: Column | None = None) -> Column:
    """True for executions that name a real institution (not null, not the sentinel)."""
    c = F.col(ID) if c is None else c
    return c.isNotNull() & (c != F.lit(SENTINEL_ID))


def amounts(money: str = "cents") -> tuple[Column, Column]:
    """(contract, total) columns in the requested money type."""
    contract, total = F.col("contract_value"), F.col("total_value")
    if money == "cents":
        return contract, total
    if money == "whole":
        return whole_units(contract), whole_units(total)
    if money == "double":
        return contract.cast("double"), total.cast("double")
    raise ValueError(f"unknown money type {money!r}; use one of {sorted(MONEY_TYPES)}")


def net_per_id(executions: DataFrame, money: str = "cents") -> DataFrame:
    """Per payable institution id, the net of executed minus contracted amounts.

    A row with either amount null adds nothing; an id with no priced row
    gets a null net. Columns: institution_id, net.
    """
    contract, total = amounts(money)
    return (
        executions.where(payable())
        .select(ID, (total - contract).alias("delta"))
        .groupBy(ID)
        .agg(F.sum("delta").alias("net"))
    )


def overrun_by_id(executions: DataFrame, institutions: DataFrame, money: str = "cents") -> DataFrame:
    """Ids whose net is above zero, once per registry row of the id.

    Netting is by id only; a repeated registry row repeats the output row
    and an unregistered id yields nothing.
    Columns: institution_id, overrun, name.
    """
    over = net_per_id(executions, money).where(F.col("net") > 0)
    names = institutions.select(ID, "name")
    return over.join(names, ID).select(
        ID, F.col("net").cast(MONEY_TYPES[money]).alias("overrun"), "name"
    )


def overrun_by_entity(
    executions: DataFrame, institutions: DataFrame, money: str = "cents", result_type: str | None = None
) -> DataFrame:
    """Net overrun per (name, tax_id) over execution/registry pairs, kept above zero.

    Names and tax ids are compared exactly; null forms its own group. A
    repeated registry row counts its id's executions twice and ids sharing
    name and tax id net together. Columns: name, tax_id, overrun.
    ``result_type`` overrides the type of overrun (for amounts already
    stored in whole units).
    """
    per_id = net_per_id(executions, money)
    registry = institutions.select(ID, "name", "tax_id")
    return (
        per_id.join(registry, ID)
        .groupBy("name", "tax_id")
        .agg(F.sum("net").alias("overrun"))
        .where(F.col("overrun") > 0)
        .select("name", "tax_id", F.col("overrun").cast(result_type or MONEY_TYPES[money]).alias("overrun"))
    )


def net_by_institution(executions: DataFrame) -> DataFrame:
    """Unfiltered balance per institution id; null and the sentinel are ids too."""
    priced = F.col("contract_value").isNotNull() & F.col("total_value").isNotNull()
    delta = F.col("total_value") - F.col("contract_value")
    return executions.groupBy(ID).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(priced).alias("priced_rows"),
        F.sum(delta).cast("decimal(38,2)").alias("net"),
        F.count_if(priced & (F.col("total_value") > F.col("contract_value"))).alias("over_rows"),
    )


def overrun_preview(per_id_rows: DataFrame, n: int = 10) -> DataFrame:
    """The n largest per-id overruns in a total, repeatable order, ranked from 1.

    Uses a top-k (TakeOrderedAndProject) so no full sort of the audit is needed.
    """
    order = [F.col("overrun").desc(), F.col(ID).asc(), F.col("name").asc_nulls_first()]
    top = per_id_rows.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), ID, "overrun", "name"
    )


def report_lines(per_id_rows: DataFrame) -> DataFrame:
    """Format per-id rows as ``id;overrun;name`` lines (two decimals, empty null name)."""
    # A decimal with scale 2 prints plainly with exactly two fraction digits.
    overrun = F.col("overrun").cast("decimal(38,2)").cast("string")
    line = F.concat(F.col(ID).cast("string"), F.lit(";"), overrun, F.lit(";"), F.coalesce(F.col("name"), F.lit("")))
    return per_id_rows.select(line.alias("line"))


def overrun_grain_differences(executions: DataFrame, institutions: DataFrame) -> DataFrame:
    """Entities whose per-entity verdict differs from the verdicts of their ids.

    Only priced executions with a payable id count. An id is over when its
    net is above zero; an entity (non-null name and tax id) is over when the
    net over its pairs is above zero.
    """
    priced = F.col("contract_value").isNotNull() & F.col("total_value").isNotNull()
    per_id = net_per_id(executions.where(priced))
    members = institutions.where(F.col("name").isNotNull() & F.col("tax_id").isNotNull()).select(
        ID, "name", "tax_id"
    )
    by_entity = (
        members.join(per_id, ID, "left")
        .groupBy("name", "tax_id")
        .agg(
            F.count_distinct(ID).alias("ids"),
            F.count_distinct(F.when(F.col("net") > 0, F.col(ID))).alias("over_ids"),
            F.sum("net").cast("decimal(38,2)").alias("entity_net"),
        )
    )
    entity_over = F.coalesce(F.col("entity_net") > 0, F.lit(False))
    return by_entity.where(
        ((F.col("over_ids") > 0) & ~entity_over) | (entity_over & (F.col("over_ids") == 0))
    ).select("name", "tax_id", "ids", "over_ids", "entity_net")


def whole_unit_rounding_effect(executions: DataFrame, institutions: DataFrame) -> DataFrame:
    """Per entity, the overrun in cents against the overrun in whole units.

    Keeps entities whose two sums differ or where exactly one is null;
    lost_pairs counts priced pairs that whole-unit rounding drops.
    """
    contract, total = F.col("contract_value"), F.col("total_value")
    whole_c, whole_t = whole_units(contract), whole_units(total)
    priced = contract.isNotNull() & total.isNotNull()
    per_id = (
        executions.where(payable())
        .groupBy(ID)
        .agg(
            F.sum(total - contract).alias("cents"),
            F.sum(whole_t - whole_c).alias("whole"),
            F.count_if(priced & (whole_c.isNull() | whole_t.isNull())).alias("lost"),
        )
    )
    registry = institutions.select(ID, "name", "tax_id")
    by_entity = (
        per_id.join(registry, ID)
        .groupBy("name", "tax_id")
        .agg(
            F.sum("cents").cast("decimal(38,2)").alias("overrun_cents"),
            F.sum("whole").cast("decimal(21,0)").alias("overrun_whole"),
            F.sum("lost").alias("lost_pairs"),
        )
    )
    cents, whole = F.col("overrun_cents"), F.col("overrun_whole")
    differs = (cents != whole) | (cents.isNull() != whole.isNull())
    return by_entity.where(differs).select("name", "tax_id", "overrun_cents", "overrun_whole", "lost_pairs")


def audit_by_type(executions: DataFrame, institutions: DataFrame) -> DataFrame:
    """Net overrun and overspending institutions per institution type.

    An id counts once for each distinct type of its registry rows, null being
    a type too, with or without executions. ``overrun`` sums the nets of all
    its ids, underspending included, and is null when none has a net.
    """
    members = institutions.where(payable()).select(ID, "type_id").distinct()
    return (
        members.join(net_per_id(executions), ID, "left")
        .groupBy("type_id")
        .agg(
            F.count(F.lit(1)).alias("institutions"),
            F.count_if(F.col("net") > 0).alias("over_institutions"),
            F.sum("net").cast("decimal(38,2)").alias("overrun"),
        )
    )


def overrun_by_signing_year(executions: DataFrame, institutions: DataFrame) -> DataFrame:
    """The overrun of each registered id above zero, split by the year its contracts were signed.

    A missing signing date forms a null year; a single year may be zero or
    negative. The years of an id add up to its overrun in the per-id audit.
    """
    priced = F.col("contract_value").isNotNull() & F.col("total_value").isNotNull()
    yearly = (
        executions.where(payable() & priced)
        .groupBy(ID, F.year("signed_date").alias("signing_year"))
        .agg(F.sum(F.col("total_value") - F.col("contract_value")).cast("decimal(38,2)").alias("overrun"))
    )
    over = yearly.withColumn("net", F.sum("overrun").over(Window.partitionBy(ID))).where(F.col("net") > 0)
    return over.join(institutions.select(ID), ID, "left_semi").select(ID, "signing_year", "overrun")


def late_exports(executions: DataFrame, months: int = 6) -> DataFrame:
    """Executions exported more than ``months`` months after signing, per institution.

    The export day is taken in UTC whatever the session's time zone. Rows
    without a signing date are never late; ``late_net`` is null when no late
    row has both amounts.
    """
    exported = F.date_from_unix_date(F.floor(F.unix_seconds("recorded_at") / 86400).cast("int"))
    return (
        executions.where(payable() & (exported > F.add_months("signed_date", months)))
        .groupBy(ID)
        .agg(
            F.count(F.lit(1)).alias("late_rows"),
            F.count_distinct("execution_id").alias("late_executions"),
            F.sum(F.col("total_value") - F.col("contract_value")).cast("decimal(38,2)").alias("late_net"),
        )
    )


# Reference SQL (DuckDB dialect) stating what each audit returns, over
# tables registered under their own names; tests compare the operators
# above with these statements.

OVERRUN_BY_ID_SQL = """
WITH per_id AS (
  SELECT institution_id, sum(total_value - contract_value) AS overrun
  FROM executions
  WHERE institution_id IS NOT NULL AND institution_id <> -1
  GROUP BY institution_id
  HAVING sum(total_value - contract_value) > 0)
SELECT p.institution_id, CAST(p.overrun AS DECIMAL(38,2)) AS overrun, i.name
FROM per_id p JOIN institutions i ON i.institution_id = p.institution_id
"""

OVERRUN_BY_ID_DOUBLE_SQL = """
WITH per_id AS (
  SELECT institution_id,
         sum(CAST(total_value AS DOUBLE) - CAST(contract_value AS DOUBLE)) AS overrun
  FROM executions
  WHERE institution_id IS NOT NULL AND institution_id <> -1
  GROUP BY institution_id)
SELECT p.institution_id, p.overrun, i.name
FROM per_id p JOIN institutions i ON i.institution_id = p.institution_id
WHERE p.overrun > 0
"""

OVERRUN_BY_ENTITY_SQL = """
SELECT i.name, i.tax_id, CAST(sum(e.total_value - e.contract_value) AS DECIMAL(38,2)) AS overrun
FROM executions e JOIN institutions i ON i.institution_id = e.institution_id
WHERE e.institution_id IS NOT NULL AND e.institution_id <> -1
GROUP BY i.name, i.tax_id
HAVING sum(e.total_value - e.contract_value) > 0
"""

OVERRUN_BY_ENTITY_WHOLE_UNITS_SQL = """
WITH rounded AS (
  SELECT institution_id,
         CASE WHEN abs(round(contract_value, 0)) < 10000000000 THEN CAST(round(contract_value, 0) AS DECIMAL(10,0)) END AS c,
         CASE WHEN abs(round(total_value, 0)) < 10000000000 THEN CAST(round(total_value, 0) AS DECIMAL(10,0)) END AS t
  FROM executions
  WHERE institution_id IS NOT NULL AND institution_id <> -1)
SELECT i.name, i.tax_id, CAST(sum(r.t - r.c) AS DECIMAL(21,0)) AS overrun
FROM rounded r JOIN institutions i ON i.institution_id = r.institution_id
GROUP BY i.name, i.tax_id
HAVING sum(r.t - r.c) > 0
"""

NET_BY_INSTITUTION_SQL = """
SELECT institution_id,
       count(*) AS rows,
       count(*) FILTER (WHERE contract_value IS NOT NULL AND total_value IS NOT NULL) AS priced_rows,
       CAST(sum(total_value - contract_value) AS DECIMAL(38,2)) AS net,
       count(*) FILTER (WHERE total_value > contract_value) AS over_rows
FROM executions
GROUP BY institution_id
"""

OVERRUN_PREVIEW_SQL = """
WITH per_id AS (
  SELECT institution_id, sum(total_value - contract_value) AS overrun
  FROM executions
  WHERE institution_id IS NOT NULL AND institution_id <> -1
  GROUP BY institution_id
  HAVING sum(total_value - contract_value) > 0),
rows_ AS (
  SELECT p.institution_id, CAST(p.overrun AS DECIMAL(38,2)) AS overrun, i.name
  FROM per_id p JOIN institutions i ON i.institution_id = p.institution_id)
SELECT CAST(row_number() OVER (ORDER BY overrun DESC, institution_id ASC, name ASC NULLS FIRST) AS INTEGER) AS rank,
       institution_id, overrun, name
FROM rows_
ORDER BY overrun DESC, institution_id ASC, name ASC NULLS FIRST
LIMIT 10
"""

REPORT_LINES_SQL = """
WITH per_id AS (
  SELECT institution_id, sum(total_value - contract_value) AS overrun
  FROM executions
  WHERE institution_id IS NOT NULL AND institution_id <> -1
  GROUP BY institution_id
  HAVING sum(total_value - contract_value) > 0)
SELECT CAST(p.institution_id AS VARCHAR) || ';' || CAST(CAST(p.overrun AS DECIMAL(38,2)) AS VARCHAR)
       || ';' || coalesce(i.name, '') AS line
FROM per_id p JOIN institutions i ON i.institution_id = p.institution_id
"""

OVERRUN_GRAIN_DIFFERENCES_SQL = """
WITH per_id AS (
  SELECT institution_id, sum(total_value - contract_value) AS net
  FROM executions
  WHERE institution_id IS NOT NULL AND institution_id <> -1
    AND contract_value IS NOT NULL AND total_value IS NOT NULL
  GROUP BY institution_id),
groups AS (
  SELECT i.name, i.tax_id,
         count(DISTINCT i.institution_id) AS ids,
         count(DISTINCT CASE WHEN p.net > 0 THEN i.institution_id END) AS over_ids,
         CAST(sum(p.net) AS DECIMAL(38,2)) AS entity_net
  FROM institutions i LEFT JOIN per_id p ON p.institution_id = i.institution_id
  WHERE i.name IS NOT NULL AND i.tax_id IS NOT NULL
  GROUP BY i.name, i.tax_id)
SELECT name, tax_id, ids, over_ids, entity_net
FROM groups
WHERE (over_ids > 0 AND NOT coalesce(entity_net > 0, false))
   OR (coalesce(entity_net > 0, false) AND over_ids = 0)
"""

WHOLE_UNIT_ROUNDING_EFFECT_SQL = """
WITH pairs AS (
  SELECT i.name, i.tax_id, e.contract_value AS c, e.total_value AS t,
         CASE WHEN abs(round(e.contract_value, 0)) < 10000000000 THEN round(e.contract_value, 0) END AS wc,
         CASE WHEN abs(round(e.total_value, 0)) < 10000000000 THEN round(e.total_value, 0) END AS wt
  FROM executions e JOIN institutions i ON i.institution_id = e.institution_id
  WHERE e.institution_id IS NOT NULL AND e.institution_id <> -1),
g AS (
  SELECT name, tax_id,
         CAST(sum(t - c) AS DECIMAL(38,2)) AS overrun_cents,
         CAST(sum(wt - wc) AS DECIMAL(21,0)) AS overrun_whole,
         count(*) FILTER (WHERE c IS NOT NULL AND t IS NOT NULL AND (wc IS NULL OR wt IS NULL)) AS lost_pairs
  FROM pairs GROUP BY name, tax_id)
SELECT * FROM g
WHERE overrun_cents <> overrun_whole OR ((overrun_cents IS NULL) <> (overrun_whole IS NULL))
"""

AUDIT_BY_TYPE_SQL = """
WITH nets AS (
  SELECT institution_id, sum(total_value - contract_value) AS net FROM executions GROUP BY institution_id),
members AS (SELECT DISTINCT institution_id, type_id FROM institutions WHERE institution_id <> -1)
SELECT type_id, count(*) AS institutions, count(*) FILTER (WHERE net > 0) AS over_institutions,
       CAST(sum(net) AS DECIMAL(38,2)) AS overrun
FROM members LEFT JOIN nets USING (institution_id)
GROUP BY type_id
"""

OVERRUN_BY_SIGNING_YEAR_SQL = """
WITH over_ids AS (
  SELECT institution_id FROM executions
  WHERE institution_id <> -1 AND institution_id IN (SELECT institution_id FROM institutions)
  GROUP BY institution_id HAVING sum(total_value - contract_value) > 0)
SELECT institution_id, CAST(year(signed_date) AS INTEGER) AS signing_year,
       CAST(sum(total_value - contract_value) AS DECIMAL(38,2)) AS overrun
FROM executions JOIN over_ids USING (institution_id)
WHERE total_value IS NOT NULL AND contract_value IS NOT NULL
GROUP BY 1, 2
"""

LATE_EXPORTS_SQL = """
SELECT institution_id, count(*) AS late_rows, count(DISTINCT execution_id) AS late_executions,
       CAST(sum(total_value - contract_value) AS DECIMAL(38,2)) AS late_net
FROM executions
WHERE institution_id <> -1 AND CAST(recorded_at AT TIME ZONE 'UTC' AS DATE) > signed_date + INTERVAL 6 MONTH
GROUP BY institution_id
"""
