"""Ids that tell rows apart where documents have none, or share one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verba.session import cut_lineage

ROW_ID = "row id"
# Ids made here are above this one, so that a group's smallest id is a given one if it has any.
FIRST_MADE = 1 << 62


def with_row_ids(docs: DataFrame) -> DataFrame:
    """`docs` with a `row id`: the `doc_id`, or a hash of the whole row if that is null or on several rows.

    The hash is the same whenever the row is read again. Only rows that are
    equal in all columns share an id.
    """
    given = F.col("doc_id").cast("long")
    unclear = cut_lineage(docs.groupBy(given.alias("unclear id")).agg(F.count("*").alias("rows")).where("rows > 1 or `unclear id` is null").drop("rows"))
    if unclear.isEmpty():
        return docs.withColumn(ROW_ID, given)
    made = F.shiftrightunsigned(F.xxhash64(*docs.columns), 2) + F.lit(FIRST_MADE)
    marked = docs.join(unclear, given == F.col("unclear id"), "left")
    own = given.isNotNull() & F.col("unclear id").isNull()
    return marked.withColumn(ROW_ID, F.when(own, given).otherwise(made)).drop("unclear id")


def one_of_equal_rows(rows: DataFrame) -> DataFrame:
    """Rows with a `row id`, each id once. Rows with ids of their own are not moved."""
    made = F.col(ROW_ID) >= FIRST_MADE
    return rows.where(~made).union(rows.where(made).dropDuplicates([ROW_ID]))


def by_row_id(rows: DataFrame) -> DataFrame:
    """The rows with their `row id` as `doc_id`."""
    return rows.withColumn("doc_id", F.col(ROW_ID)).drop(ROW_ID)
