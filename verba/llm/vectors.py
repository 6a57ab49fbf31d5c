"""Embeddings as Arrow rows and NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable_vectors(embeddings: DataFrame, *more: Column) -> DataFrame:
    """`vec_id, vector` (array of double), `more` and `dim`, without rows that have no direction.

    Left out are null ids, null or empty vectors, zero vectors and vectors
    with a null or non-finite component.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return (
        embeddings.select(F.col("vec_id").cast("long"), vector.alias("vector"), *more)
        .where(F.col("vec_id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))
        .withColumn("dim", F.size("vector"))
    )


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A list column whose lists have one length as a matrix, one row each."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(lists.flatten()).reshape(len(lists), -1)


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; scaled by their largest component first, so that nothing overflows."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Cosine of each row of one matrix of unit rows with the same row of another, in double precision."""
    return (left * right).sum(axis=1)
