"""Split text batches into chunks to limit memory usage within a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 * 2**20


def iter_chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices that split a batch of non-null texts into chunks of at most ``max_bytes``.

    A text that exceeds the limit gets its own chunk.
    """
    offsets = compute_byte_offsets(texts)
    start = 0
    while start < len(texts):
        max_stop = (
            np.searchsorted(offsets, offsets[start] + max_bytes, side="right") - 1
        )
        stop = max(start + 1, int(max_stop))
        yield slice(start, stop)
        start = stop


def compute_byte_offsets(texts: pa.Array) -> np.ndarray:
    """Return the starting byte offsets of the concatenated texts, followed by the total length."""
    return np.cumsum(np.append(0, pc.binary_length(texts).to_numpy()), dtype=np.int64)
