"""A manifest of a document set: one digest that changes with any document, and short proofs for each.

Every document is a leaf. The leaves of one source, by ascending `doc_id`, are
hashed in runs of 16, the results again, and so on up to one subroot; the
subroots of all sources give the root in the same way. Who holds the root can
check any single document with the digests beside its way up.

Leaves are never sorted. A source's ids are kept as a bitmap of 64-bit words,
without the empty ones, and a directory tells how many ids lie before each
word. A leaf's place is that number plus the bits before its own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verba.llm.row_ids import ROW_ID, one_of_equal_rows, with_row_ids
from verba.operators.ordering import with_rows_before, with_total_before
from verba.session import cut_lineage

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
# Digests hashed together: 16, as a power of two.
RUN_BITS = 4
RUN = 1 << RUN_BITS
# Ids in one word of a bitmap, and words that one entry of the coarse directory counts.
WORD_BITS = 6
BLOCK_BITS = 9

SIBLINGS = "array<struct<left: string, right: string>>"


@dataclass
class Manifest:
    """What is needed to check copies of the documents.

    `leaves`: `id`, `tree` (the source's number), `place`, `size` (leaves of
    the tree) and `digest`. `runs`: 16 neighbouring leaf `digests` of a tree,
    the digests beside their common `path` up, `subroot` and `root`.
    """

    leaves: DataFrame
    runs: DataFrame


def build_manifest(docs: DataFrame) -> Manifest:
    """Hash all documents into a manifest.

    Nulls in any column are hashed as such, and a null source is a source of
    its own, the first. Rows that are equal in all five columns are one leaf.
    Different rows without a `doc_id`, or that share one, follow the others of
    their source in an order that depends on their content only. Other columns are
    ignored. No documents give an empty manifest.
    """
    rows = one_of_equal_rows(with_row_ids(docs.select(*FIELDS)))
    hashed = cut_lineage(rows.select(F.col(ROW_ID).alias("id"), "source", leaf_digest().alias("digest")))
    sources = with_rows_before(hashed.select("source").distinct(), [F.col("source").asc_nulls_first()], "tree")
    named = sources.withColumnRenamed("source", "name")
    leaves = _placed(hashed.join(named, F.col("source").eqNullSafe(F.col("name"))).select("id", "tree", "digest"))

    levels, subroots = _grow(leaves)
    trees = cut_lineage(
        subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("place"), F.lit(sources.count()).alias("size"), "digest")
    )
    tops = _with_paths(_grow(trees)[0], trees.limit(1).select("tree", F.array().cast(SIBLINGS).alias("path")))
    tops = _nodes(tops).select(
        F.col("place").alias("tree"), "path", F.col("digest").alias("subroot"), folded(F.col("digest"), F.col("path")).alias("root")
    )
    runs = _with_paths(levels, tops.select("tree", "path")).join(tops.drop("path"), "tree")
    return Manifest(leaves, cut_lineage(runs))


def check_documents(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Check each document against the manifest, by its `doc_id`.

    Returns `doc_id`, the `leaf`, `subroot` and `root` of the manifest, the
    SHA-256 of the proof's digests, the `folded_root` that the given document
    and the proof lead to, and `verified`: whether that is the root. A document
    that the manifest does not know has nulls and is not verified. Rows without
    a `doc_id` or sharing one are known by their content, so that a changed one
    is unknown. Every row of `docs` gives one row.
    """
    given = with_row_ids(docs.select(*FIELDS)).select("doc_id", F.col(ROW_ID).alias("id"), leaf_digest().alias("given"))
    known = manifest.leaves.withColumnRenamed("digest", "leaf").withColumn("run", F.shiftright("place", RUN_BITS))
    slot = F.col("place").bitwiseAND(RUN - 1).cast("int")
    path = _path(F.col("digests"), slot)
    proof = F.array_join(F.transform(path, lambda level: F.concat(level["left"], level["right"])), "")
    checked = given.join(known, "id", "left").join(manifest.runs.drop("size"), ["tree", "run"], "left")
    folded_root = folded(F.col("given"), path)
    return checked.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(proof, 256).alias("proof_sha256"), folded_root.alias("folded_root")
    ).withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))


def leaf_digest() -> Column:
    """SHA-256 of a document's fields, each with its length before it, so that no two documents read alike."""
    values = [F.col(name).cast("string") for name in FIELDS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def folded(digest: Column, path: Column) -> Column:
    """The root that a digest leads to along the digests beside its way."""
    return F.aggregate(path, digest, lambda below, level: F.sha2(F.concat(level["left"], below, level["right"]), 256))


def _placed(leaves: DataFrame) -> DataFrame:
    """Leaves with their `place` among the ids of their tree, and the tree's `size`."""
    bit = F.expr("shiftleft(1L, cast(id & 63 as int))")
    bits_before = F.expr("bit_count(shiftleft(shiftleft(bits, 63 - cast(id & 63 as int)), 1))")
    leaves = leaves.withColumn("word", F.shiftright("id", WORD_BITS))
    words = cut_lineage(leaves.groupBy("tree", "word").agg(F.bit_or(bit).alias("bits")))
    words = words.withColumn("block", F.shiftright("word", BLOCK_BITS))
    blocks = words.groupBy("tree", "block").agg(F.sum(F.bit_count("bits")).alias("ids"))
    blocks = with_total_before(blocks, [F.col("tree"), F.col("block")], "ids", "before")
    trees = blocks.groupBy("tree").agg(F.min("before").alias("first"), F.sum("ids").alias("size"))
    directory = words.join(blocks.drop("ids"), ["tree", "block"]).join(trees, "tree")
    # At most 512 words lie in a block.
    within = F.expr(
        "coalesce(sum(bit_count(bits)) over (partition by tree, block order by word rows between unbounded preceding and 1 preceding), 0)"
    )
    directory = directory.select("tree", "word", "bits", "size", (F.col("before") - F.col("first") + within).alias("before"))
    place = F.col("before") + bits_before
    return cut_lineage(leaves.join(directory, ["tree", "word"]).select("id", "tree", place.alias("place"), "size", "digest"))


def _grow(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Runs of 16 on each level, leaves first, and the last digest of each tree.

    The runs of a level are those of the trees that still have several nodes
    there; the first level has all trees.
    """
    largest = leaves.agg(F.max("size")).first()[0] or 0
    levels, nodes = [], leaves
    subroots = leaves.where("size = 1").select("tree", "digest")
    while not levels or largest > 1:
        member = F.struct("place", "digest")
        runs = nodes.groupBy("tree", "size", F.shiftright("place", RUN_BITS).alias("run")).agg(F.array_sort(F.collect_list(member)).alias("members"))
        levels.append(cut_lineage(runs.select("tree", "size", "run", F.col("members.digest").alias("digests"))))
        nodes = levels[-1].where("size > 1").select(
            "tree",
            F.col("run").alias("place"),
            F.shiftright(F.col("size") + (RUN - 1), RUN_BITS).alias("size"),
            F.sha2(F.array_join("digests", ""), 256).alias("digest"),
        )
        subroots = subroots.union(nodes.where("size = 1").select("tree", "digest"))
        nodes = nodes.where("size > 1")
        largest = (largest + RUN - 1) >> RUN_BITS
    return levels, subroots


def _with_paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The runs of the first level with the digests beside the way from their common node up, `tops` those above each tree."""
    runs = None
    for level in reversed(levels):
        last = level.where(F.col("size") <= RUN).join(tops, "tree")
        if runs is not None:
            above = _nodes(runs).select("tree", F.col("place").alias("run"), "path")
            last = last.unionByName(level.where(F.col("size") > RUN).join(above, ["tree", "run"]))
        runs = last
    return runs


def _nodes(runs: DataFrame) -> DataFrame:
    """Each digest of the runs with its place and the digests beside its way up."""
    each = runs.select("*", F.posexplode("digests").alias("slot", "digest"))
    place = F.shiftleft("run", RUN_BITS) + F.col("slot")
    return each.select("tree", place.alias("place"), "digest", _path(F.col("digests"), F.col("slot")).alias("path"))


def _path(digests: Column, slot: Column) -> Column:
    """The way up from a slot of a run: its neighbours, then the run's own path. A tree's only node has no neighbours."""
    left, right = F.slice(digests, F.lit(1), slot), F.slice(digests, slot + F.lit(2), F.lit(RUN))
    beside = F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right"))
    return F.when(F.col("size") > 1, F.concat(F.array(beside), F.col("path"))).otherwise(F.col("path"))
