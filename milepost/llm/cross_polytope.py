"""Multiprobe cross-polytope locality-sensitive hashing (LSH) for angular similarity search.

Each vector is randomly rotated by three rounds of sign flips and fast Hadamard transforms, then
hashed to the nearest signed axis. See Andoni et al., "Practical and Optimal LSH for Angular
Distance" (2015).
"""

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa

_ROTATIONS, _MIN_WIDTH = 3, 64
_AXES_PROBED = 3
_VALUES_PER_BATCH = 2**16


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """LSH with ``tables`` independent hash tables, each keyed by ``hashes`` signed axes.

    Each vector has one primary bucket per table and also probes the next most likely buckets, for
    ``probes`` in total. More hashes give smaller buckets; more tables or probes improve recall. The
    defaults give over 99.9% recall at a cosine similarity of 0.98, and higher for closer pairs.
    """

    tables: int = 8
    hashes: int = 3
    probes: int = 4
    seed: int = 0

    def __post_init__(self):
        if not 1 <= self.probes <= _AXES_PROBED**self.hashes:
            raise ValueError(
                f"{self.hashes} hashes allow 1 to {_AXES_PROBED**self.hashes} probes"
            )

    def buckets(self, vectors: pa.Array) -> pa.Array:
        """Return each vector's buckets in table order, with each table's primary bucket first.

        Vectors must be finite and non-zero.
        """
        dims = vectors.value_lengths().to_numpy()
        codes = np.empty((len(vectors), self.tables * self.probes), np.int64)
        for dim in np.unique(dims).tolist():
            indices = np.flatnonzero(dims == dim)
            batch_size = max(1, _VALUES_PER_BATCH // dim)
            for batch_indices in np.split(
                indices, range(batch_size, len(indices), batch_size)
            ):
                values = (
                    vectors.take(batch_indices).flatten().to_numpy().reshape(-1, dim)
                )
                codes[batch_indices] = np.hstack(self._probe(normalize_vectors(values)))
        return pa.ListArray.from_arrays(
            np.arange(0, codes.size + 1, codes.shape[1]), codes.ravel()
        )

    def _probe(self, unit_vectors: np.ndarray) -> list[np.ndarray]:
        width = max(_MIN_WIDTH, 1 << (unit_vectors.shape[1] - 1).bit_length())
        padded = np.zeros((width, len(unit_vectors)), np.float32)
        padded[: unit_vectors.shape[1]] = unit_vectors.T
        shape = (self.tables, self.hashes, _ROTATIONS, width, 1)
        sign_flips = np.random.default_rng(self.seed).choice(np.float32([-1, 1]), shape)
        # Enumerate all combinations of the top-ranked axes across a table's hash functions.
        rank_combinations = np.array(
            list(product(range(_AXES_PROBED), repeat=self.hashes))
        ).T
        codes_by_table = []
        for table_flips in sign_flips:
            codes, costs = 0, 0
            for hash_flips, ranks in zip(table_flips, rank_combinations):
                axes, gaps = _find_nearest_axes(rotate(padded, hash_flips))
                codes = codes * 2 * width + axes[:, ranks]
                costs = costs + gaps[:, ranks] ** 2
            best_probes = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            codes_by_table.append(np.take_along_axis(codes, best_probes, axis=1))
        return codes_by_table


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision, rescaling first to avoid overflow or underflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def rotate(vectors: np.ndarray, sign_flips: np.ndarray) -> np.ndarray:
    """Rotate column vectors with rounds of sign flips, each followed by a Hadamard transform.

    The transform is unnormalized, so all results are scaled by the same factor.
    """
    width = len(vectors)
    for signs in sign_flips:
        vectors = vectors * signs
        for level in range(width.bit_length() - 1):
            upper, lower = vectors.reshape(1 << level, 2, -1).swapaxes(0, 1)
            upper[:], lower[:] = upper + lower, upper - lower
    return vectors


def _find_nearest_axes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each column vector's nearest signed axes and their magnitude gaps to the top axis."""
    magnitudes = np.ascontiguousarray(np.abs(vectors).T)
    indices = np.arange(vectors.shape[1])
    axes, top_magnitudes = [], []
    for _ in range(_AXES_PROBED):
        axis = magnitudes.argmax(axis=1)
        axes.append(2 * axis + (vectors[axis, indices] < 0))
        top_magnitudes.append(magnitudes[indices, axis])
        magnitudes[indices, axis] = -1
    return np.column_stack(axes), top_magnitudes[0][:, None] - np.column_stack(
        top_magnitudes
    )
