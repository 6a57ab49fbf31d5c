"""Arrow batches in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TEXT_BYTES = 8 << 20


def slices_of_text(batches: Iterator[pa.RecordBatch], column: str, limit: int = TEXT_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows in order, in batches whose texts take up to `limit` bytes, or hold one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < len(ends):
            reached = ends[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(ends, reached + limit, side="right")))
            yield batch.slice(at, end - at)
            at = end
