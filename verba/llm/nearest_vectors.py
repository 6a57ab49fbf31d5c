"""Nearest neighbours by cosine, as a block matrix join of int8 tiles with error bounds."""

from __future__ import annotations

import heapq
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verba.llm.vectors import cosines, matrix, unit_rows, usable_vectors
from verba.session import cut_lineage

NEIGHBOURS = 5
# Rows of a tile on either side, and candidates multiplied at once within it.
QUERY_BLOCK = 8192
CANDIDATE_BLOCK = 4096
STRIP = 512
FOUND = "query_id long, vec_id long, score double"


def quantise(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit rows as int8, the scale of each row, and the length of what rounding took from it."""
    scales = np.abs(units).max(axis=1) / 127
    codes = np.rint(units / scales[:, None]).astype(np.int8)
    lost = np.sqrt(((units - codes * scales[:, None]) ** 2).sum(axis=1))
    return codes, scales, lost


def distinct_enough(ids: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Places of rows that can be among some query's `k` nearest: of equal vectors, the k + 1 with the smallest ids."""
    same = np.unique(vectors.view(f"V{vectors.shape[1] * 8}").ravel(), return_inverse=True)[1]
    order = np.lexsort((ids, same))
    begins = np.flatnonzero(np.concatenate(([True], np.diff(same[order]) > 0)))
    rank = np.arange(len(ids)) - np.repeat(begins, np.diff(np.append(begins, len(ids))))
    return order[rank <= k]


def tile_neighbours(query_ids, queries, ids, vectors, k: int) -> list[tuple[int, int, float]]:
    """The `k` nearest candidates of each query within a tile, as (query, candidate, cosine).

    Products of int8 codes are whole numbers below 2**24 for up to 1,040
    components, which single precision holds exactly, so a float matrix
    product gives them. For unit vectors the true cosine differs from the
    scaled product by at most the two rounding losses (and their product).
    A candidate whose upper bound is below the k-th best lower bound is out;
    the others are computed anew from the original vectors. A heap for each
    query merges the strips.
    """
    kept = distinct_enough(ids, np.ascontiguousarray(vectors), k)
    ids, units, asked = ids[kept], unit_rows(vectors[kept]), unit_rows(queries)
    codes, scales, lost = quantise(units)
    asked_codes, asked_scales, asked_lost = quantise(asked)
    exact = np.float32 if vectors.shape[1] <= 1040 else np.float64
    asked_codes, codes = asked_codes.astype(exact), codes.astype(exact)
    heaps: list[list[tuple[float, int]]] = [[] for _ in query_ids]
    floor = np.full(len(query_ids), -np.inf)
    for start in range(0, len(ids), STRIP):
        strip = slice(start, start + STRIP)
        near = (asked_codes @ codes[strip].T).astype(np.float64) * asked_scales[:, None] * scales[None, strip]
        slack = asked_lost[:, None] + (1 + asked_lost[:, None]) * lost[None, strip] + 1e-12
        own = query_ids[:, None] == ids[None, strip]
        low = np.where(own, -np.inf, near - slack)
        if low.shape[1] >= k:
            floor = np.maximum(floor, np.partition(low, -k, axis=1)[:, -k])
        rows, columns = np.nonzero(~own & (near + slack >= floor[:, None]))
        scores = cosines(asked[rows], units[columns + start])
        for row, vec, score in zip(rows.tolist(), ids[columns + start].tolist(), scores.tolist(), strict=True):
            heap = heaps[row]
            if len(heap) < k:
                heapq.heappush(heap, (score, -vec))
            elif (score, -vec) > heap[0]:
                heapq.heapreplace(heap, (score, -vec))
        floor = np.array([max(f, heap[0][0]) if len(heap) == k else f for f, heap in zip(floor.tolist(), heaps, strict=True)])
    return [(query, -vec, score) for query, heap in zip(query_ids.tolist(), heaps, strict=True) for score, vec in sorted(heap, key=lambda x: (-x[0], -x[1]))]


def nearest_vectors(embeddings: DataFrame, is_query: Column | str, k: int = NEIGHBOURS) -> DataFrame:
    """The `k` rows nearest to each query row by cosine: `query_id, rank, vec_id, score`.

    `embeddings` has `vec_id, embedding`; `is_query` selects the queries
    among its rows, and every row with another id is a candidate. Ranks start
    at 1, nearest first, ties to the smaller id. Rows without a direction
    (null, zero, or a component that is null or not finite) take no part, and
    vectors of different lengths are not compared. Repeated rows count once.

    Queries and candidates are cut into blocks; each pair of blocks is a tile
    and a task's work, so memory is bounded, and a tile returns k rows a
    query at most.
    """
    query = F.expr(is_query) if isinstance(is_query, str) else is_query
    asks = F.coalesce(query, F.lit(False)).alias("asks")
    rows = cut_lineage(usable_vectors(embeddings, asks).dropDuplicates(["vec_id"]))
    count, asked = rows.agg(F.count("*"), F.count_if("asks")).first()
    across, down = 1 + count // CANDIDATE_BLOCK, 1 + asked // QUERY_BLOCK
    block = lambda salt, n: F.pmod(F.xxhash64(F.lit(salt), "vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    columns = ["dim", "down", "across", "asks", "vec_id", "vector"]
    candidates = rows.withColumn("across", block("candidate", across)).withColumn("down", every(down)).withColumn("asks", F.lit(False))
    queries = rows.where("asks").withColumn("down", block("query", down)).withColumn("across", every(across)).withColumn("asks", F.lit(True))

    def search(table: pa.Table) -> pa.Table:
        asks = np.asarray(table["asks"].combine_chunks().to_numpy(zero_copy_only=False))
        ids, vectors = table["vec_id"].to_numpy(), matrix(table["vector"])
        found = tile_neighbours(ids[asks], vectors[asks], ids[~asks], vectors[~asks], k) if asks.any() and not asks.all() else []
        return _found(found)

    def merge(table: pa.Table) -> pa.Table:
        runs: dict[tuple[int, int], list] = {}
        for query, across, vec, score in zip(*(table[i].to_pylist() for i in ("query_id", "across", "vec_id", "score")), strict=True):
            runs.setdefault(query, {}).setdefault(across, []).append((-score, vec))
        best = ((query, islice(heapq.merge(*map(sorted, lists.values())), k)) for query, lists in runs.items())
        rows = [(query, rank, vec, -score) for query, merged in best for rank, (score, vec) in enumerate(merged, 1)]
        return pa.table({name: pa.array([row[i] for row in rows], kind) for i, (name, kind) in enumerate([("query_id", pa.int64()), ("rank", pa.int32()), ("vec_id", pa.int64()), ("score", pa.float64())])})

    tiles = candidates.select(columns).union(queries.select(columns)).groupBy("dim", "down", "across").applyInArrow(search, FOUND)
    part = F.pmod(F.xxhash64("query_id"), F.lit(1 + asked // 64)).alias("part")
    tiles = tiles.withColumn("across", block("candidate", across))
    return tiles.groupBy(part).applyInArrow(merge, "query_id long, rank int, vec_id long, score double")


def _found(rows: list[tuple[int, int, float]]) -> pa.Table:
    kinds = [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
    return pa.table({name: pa.array([row[i] for row in rows], kind) for i, (name, kind) in enumerate(kinds)})
