"""Positions and running totals over a whole table, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verba.session import cut_lineage

# monotonically_increasing_id counts the rows of a partition in its lower 33 bits.
ROW_BITS = 33


def with_rows_before(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """`rows` with a bigint column `name`: how many rows come earlier in `order`, from 0 without gaps.

    Rows that `order` leaves tied follow each other in any order. The rows are
    dealt out by ranges of `order` and written once to the checkpoint folder;
    then only one count per partition is summed up. Ranges are drawn from a
    sample, which reads `rows` once more: store them first if they are costly.
    """
    placed = _in_order(rows, order)
    return _with_earlier_partitions(placed, F.lit(1), name, F.col("_row"))


def with_total_before(rows: DataFrame, order: list[Column], amount: str, name: str) -> DataFrame:
    """`rows` with a column `name`: the sum of `amount` over all rows earlier in `order`, 0 for the first.

    Works as `with_rows_before` does; null amounts add nothing.
    """
    placed = _in_order(rows, order)
    earlier = Window.partitionBy("_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    return _with_earlier_partitions(placed, F.col(amount), name, F.coalesce(F.sum(amount).over(earlier), F.lit(0)))


def _in_order(rows: DataFrame, order: list[Column]) -> DataFrame:
    dealt = cut_lineage(rows.repartitionByRange(*order).sortWithinPartitions(*order))
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    return dealt.select("*", F.spark_partition_id().alias("_part"), row.alias("_row"))


def _with_earlier_partitions(placed: DataFrame, amount: Column, name: str, within: Column) -> DataFrame:
    """Add up `within` and the total of all earlier partitions."""
    # One row per partition, so this window stays small however many rows there are.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("_part").agg(F.sum(amount).alias("_sum"))
    parts = parts.select("_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_base"))
    counted = placed.select("*", within.alias("_within")).join(parts, "_part")
    return counted.withColumn(name, F.col("_base") + F.col("_within")).drop("_part", "_row", "_within", "_base")
