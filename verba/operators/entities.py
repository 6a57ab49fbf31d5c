"""Overspending per real legal entity: institutions that share a tax number count as one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verba.operators.audit import ID, net_per_id, payable
from verba.operators.components import connected_components
from verba.operators.versions import latest_versions


def entity_of_ids(institutions: DataFrame) -> DataFrame:
    """`institution_id, entity_id` once per registered id, the sentinel left out.

    Two ids belong together when rows of theirs share a tax number, that is
    the digits of `tax_id`, or when other ids link them. The entity bears its
    smallest id. Names play no part. Each id is linked only to the smallest one
    with its number, so a number that many ids share costs one link per id.
    """
    digits = F.regexp_replace("tax_id", "[^0-9]", "")
    numbers = institutions.where(payable()).select(ID, F.when(digits != "", digits).alias("number")).distinct()
    smallest = numbers.where("number is not null").groupBy("number").agg(F.min(ID).alias("b"))
    links = numbers.join(smallest, "number").select(F.col(ID).alias("a"), "b")
    components = connected_components(links).withColumnRenamed("node", ID)
    ids = numbers.select(ID).distinct().join(components, ID, "left")
    return ids.select(ID, F.coalesce("component", ID).alias("entity_id"))


def overrun_by_linked_entity(executions: DataFrame, institutions: DataFrame) -> DataFrame:
    """Entities whose executed total exceeds the contracted one: `entity_id, ids, overrun`.

    Only the latest version of each execution counts, and only once, however
    often its institution is registered.
    """
    net = net_per_id(latest_versions(executions))
    return (
        entity_of_ids(institutions)
        .join(net, ID, "left")
        .groupBy("entity_id")
        .agg(F.count("*").alias("ids"), F.sum("net").cast("decimal(38,2)").alias("overrun"))
        .where("overrun > 0")
    )


OVERRUN_BY_LINKED_ENTITY_SQL = """
WITH RECURSIVE reg AS (
  SELECT DISTINCT institution_id AS id, nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') AS number
  FROM institutions WHERE institution_id <> -1),
reach AS (
  SELECT DISTINCT id, id AS other FROM reg
  UNION
  SELECT r.id, b.id FROM reach r JOIN reg a ON a.id = r.other JOIN reg b ON b.number = a.number),
entity AS (SELECT id, min(other) AS entity_id FROM reach GROUP BY id),
cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY execution_id ORDER BY recorded_at DESC) AS rn
                 FROM executions) WHERE rn = 1),
net AS (SELECT institution_id AS id, sum(total_value - contract_value) AS net FROM cur GROUP BY institution_id)
SELECT entity_id, count(*) AS ids, CAST(sum(net) AS DECIMAL(38,2)) AS overrun
FROM entity LEFT JOIN net USING (id) GROUP BY entity_id HAVING sum(net) > 0
"""
