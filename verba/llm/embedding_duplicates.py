"""Near-duplicate embeddings: a small-world graph for each shard, asked by every vector."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verba.llm.small_world import SmallWorld
from verba.llm.vectors import cosines, matrix, unit_rows, usable_vectors
from verba.operators.components import connected_components
from verba.session import cut_lineage

MIN_COSINE = 0.95
MIN_SHARDS = 4
SHARD_ROWS = 32_768
QUERY_BLOCK = 8192
FIRST_BEAM = 16
WIDEST_BEAM = 256
MIN_RECALL = 0.99
AUDITED = 256
# Every one of these may be a link, which takes about 100 bytes until it is counted.
PAIRS_AT_ONCE = 1 << 20


def audited_beam(graph: SmallWorld, units: np.ndarray, min_cosine: float) -> int:
    """The beam width at which the graph finds the links of a sample of its own vectors.

    The sample is spread evenly over the shard and compared with all of it,
    itself included. The beam doubles until it finds `MIN_RECALL` of their
    links. Vectors for which half of it comes back as links do not count,
    as `shard_links` widens it for them in any case. 0 says that no beam up
    to the widest does, and the shard has to be compared whole.
    """
    asked = units[:: max(1, len(units) // AUDITED)]
    true = (asked.astype(np.float32) @ graph.units.T) >= min_cosine
    width = FIRST_BEAM
    while width <= WIDEST_BEAM:
        ids, scores = graph.search(asked, width)
        settled = scores[:, width // 2] < min_cosine - 1e-4
        rows, columns = _found_once(np.where(settled[:, None], ids, -1), len(units))
        if true[rows, columns].sum() >= MIN_RECALL * true[settled].sum():
            return width
        width *= 2
    return 0


def shard_links(graph: SmallWorld, units: np.ndarray, asked: np.ndarray, beam: int, min_cosine: float):
    """Rows of `asked` and places in the shard whose cosine is `min_cosine` or more, in parts.

    Where half a beam comes back as links there may be more, so it widens for
    those vectors; beyond the widest beam they are compared with the whole
    shard. Cosines found in single precision are verified in double.
    """
    left, width = np.arange(len(asked)), beam
    while len(left) and 0 < width <= WIDEST_BEAM:
        ids, scores = graph.search(asked[left], width)
        full = scores[:, width // 2] >= min_cosine - 1e-4
        rows, places = _found_once(np.where(scores >= min_cosine - 1e-4, ids, -1)[~full], len(units))
        yield _verified(left[~full][rows], places, units, asked, min_cosine)
        left, width = left[full], width * 4
    rows_at_once = max(1, PAIRS_AT_ONCE // len(units))
    for at in range(0, len(left), rows_at_once):
        part = left[at : at + rows_at_once]
        rows, places = np.nonzero(asked[part].astype(np.float32) @ graph.units.T >= min_cosine - 1e-4)
        yield _verified(part[rows], places, units, asked, min_cosine)


def _found_once(ids: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    rows, columns = np.nonzero(ids >= 0)
    pairs = np.unique(rows * size + ids[rows, columns])
    return pairs // size, pairs % size


def _verified(rows, places, units, asked, min_cosine):
    near = np.concatenate([cosines(asked[rows[i : i + 65536]], units[places[i : i + 65536]]) >= min_cosine for i in range(0, len(rows), 65536)] or [np.empty(0, bool)])
    return rows[near], places[near]


def joining_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same nodes as `a`-`b` do, one for each node but the smallest of a group."""
    nodes, at = np.unique(np.concatenate((a, b)), return_inverse=True)
    left, right = at[: len(a)], at[len(a) :]
    label = np.arange(len(nodes))
    while True:
        low, before = np.minimum(label[left], label[right]), label.copy()
        np.minimum.at(label, left, low)
        np.minimum.at(label, right, low)
        label = label[label]
        if (label == before).all():
            moved = label != np.arange(len(nodes))
            return nodes[moved], nodes[label[moved]]


def duplicate_vectors(embeddings: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Count each vector's near duplicates and name its group.

    `embeddings` has `vec_id, embedding`; other columns are not read. Returns
    one row per id: `vec_id`, `n_links` (other vectors found with a cosine of
    `min_cosine` or more), `component_id` (the smallest id that such links
    lead to, its own included) and `kept` (whether that is its own). Vectors
    that are null or zero, or have a null or non-finite component, link with
    nothing; so do vectors of different lengths. Repeated ids count once, by
    one of their rows. Rows without an id are left out.

    Equal vectors stand for one another: one of each is compared, with the
    number it stands for. These fall into shards, each shard becomes a graph,
    and every block of vectors asks every shard. Of a block's links with a
    shard only counts and the links that join groups leave the task, so a
    large group costs no more rows than it has vectors.
    """
    ids = embeddings.where("vec_id is not null").select(F.col("vec_id").cast("long")).distinct()
    rows = usable_vectors(embeddings).dropDuplicates(["vec_id"])
    key = F.xxhash64("vector")
    distinct = cut_lineage(rows.groupBy("dim", "vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")))
    count = distinct.count()
    shards, blocks = max(MIN_SHARDS, -(-count // SHARD_ROWS)), 1 + count // QUERY_BLOCK

    def build(table: pa.Table) -> pa.Table:
        units = unit_rows(matrix(table["vector"]))
        graph = SmallWorld(units)
        beam = audited_beam(graph, units, min_cosine)
        links, members = graph.packed()
        return pa.table(
            {"dim": table["dim"][:1], "shard": table["shard"][:1], "links": [links], "units": [units.tobytes()], "members": [members]}
            | {"nodes": [table["node"].to_numpy().tobytes()], "copies": [table["copies"].to_numpy().tobytes()], "beam": pa.array([beam], pa.int32())}
        )

    def ask(left: pa.Table, right: pa.Table) -> pa.Table:
        empty = np.empty(0, np.int64)
        if not left.num_rows or not right.num_rows:
            return _counts(empty, empty, empty)
        asked, nodes = unit_rows(matrix(left["vector"])), left["node"].to_numpy()
        dim = asked.shape[1]
        units = np.frombuffer(right["units"][0].as_py(), "<f8").reshape(-1, dim)
        graph = SmallWorld.restore(units, right["links"][0].as_py(), right["members"][0].as_py())
        others, copies = (np.frombuffer(right[name][0].as_py(), np.int64) for name in ("nodes", "copies"))
        counts = np.zeros(len(nodes), np.int64)
        ends: list[tuple[np.ndarray, np.ndarray]] = []
        for at, place in shard_links(graph, units, asked, right["beam"][0].as_py(), min_cosine):
            other = others[place] != nodes[at]
            at, place = at[other], place[other]
            np.add.at(counts, at, copies[place])
            ends.append(joining_links(nodes[at], others[place]))
            if sum(len(a) for a, _ in ends) > PAIRS_AT_ONCE:
                ends = [joining_links(*(np.concatenate([end[i] for end in ends]) for i in (0, 1)))]
        a, b = joining_links(*(np.concatenate([end[i] for end in ends] or [empty]) for i in (0, 1)))
        linked = np.flatnonzero(counts)
        return _counts(np.concatenate((nodes[linked], a)), np.concatenate((np.full(len(linked), -1), b)), np.concatenate((counts[linked], np.zeros(len(a), np.int64))))

    shard = F.pmod(F.xxhash64(F.lit("shard"), key), F.lit(shards)).cast("int").alias("shard")
    block = F.pmod(F.xxhash64(F.lit("block"), key), F.lit(blocks)).cast("int").alias("block")
    graphs = cut_lineage(
        distinct.select("*", shard)
        .groupBy("dim", "shard")
        .applyInArrow(build, "dim int, shard int, links binary, units binary, members binary, nodes binary, copies binary, beam int")
    )
    tile = ["dim", "shard", "block"]
    asked = distinct.select("dim", "node", "vector", block, F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    asking = graphs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    found = cut_lineage(asked.groupBy(*tile).cogroup(asking.groupBy(*tile)).applyInArrow(ask, "node long, other long, links long"))
    groups = connected_components(found.where("links = 0").select(F.col("node").alias("a"), F.col("other").alias("b")))
    links = found.where("links > 0").groupBy("node").agg(F.sum("links").alias("links"))
    named = distinct.join(links, "node", "left").join(groups, "node", "left")
    members = rows.join(named, ["dim", "vector"]).select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")
    )
    component = F.coalesce("component_id", "vec_id")
    return ids.join(members, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept")
    )


def _counts(nodes, others, links) -> pa.Table:
    return pa.table({"node": pa.array(nodes, pa.int64()), "other": pa.array(others, pa.int64()), "links": pa.array(links, pa.int64())})
