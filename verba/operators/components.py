"""Connected components of an undirected graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verba.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node reachable from it.

    `links` has two bigint columns, `a` and `b`; order, repeats and self
    links do not matter, and links with a null end are ignored. Returns
    `node, component` for every node with a link to another node.

    Alternates two rewrites until nothing changes: each node hands its
    larger neighbours, then its smaller ones, to the smallest node next to
    it. Links never grow in number, and paths shrink to stars in a number of
    rounds that grows with the logarithm of the largest component. A node
    with very many neighbours costs one pre-aggregated minimum and a join
    whose large side adaptive execution can split.
    """
    oriented = links.select(
        F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"), F.col("a").isNull() | F.col("b").isNull()
    )
    stars = cut_lineage(oriented.where("hi > lo").where(~oriented[2]).select("hi", "lo").distinct())
    before = _fingerprint(stars)
    while before[0]:
        stars = cut_lineage(_link_smaller(_link_larger(stars)))
        after = _fingerprint(stars)
        if after == before:
            break
        before = after
    nodes = stars.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    roots = stars.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return nodes.union(roots)


def _link_larger(stars: DataFrame) -> DataFrame:
    both = stars.select(F.col("hi").alias("node"), F.col("lo").alias("other")).union(
        stars.select(F.col("lo").alias("node"), F.col("hi").alias("other"))
    )
    smallest = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
    return (
        both.where("other > node").join(smallest, "node").select(F.col("other").alias("hi"), F.col("root").alias("lo")).distinct()
    )


def _link_smaller(stars: DataFrame) -> DataFrame:
    smallest = stars.groupBy("hi").agg(F.min("lo").alias("root"))
    moved = stars.join(smallest, "hi").where("lo > root").select(F.col("lo").alias("hi"), F.col("root").alias("lo"))
    return moved.union(smallest.select("hi", F.col("root").alias("lo"))).distinct()


def _fingerprint(stars: DataFrame) -> tuple:
    """Row count and an order-free hash sum: equal when the links are the same."""
    row = stars.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(20,0)"))).first()
    return row[0], row[1]
