"""Near-duplicate detection using SimHash and exact, tiled Hamming distance comparisons.

Fingerprints are deduplicated, then packed into tiles by population count (popcount). Each pair of
tiles is compared with a vectorized XOR and bit count. Tiles whose popcounts differ by more than
the radius cannot contain a match and are never paired.

To keep the work proportional to the corpus size, tiles are built within hash buckets (cells).
Fingerprints within the radius match on at least one of radius + 1 bit bands, so bucketing by each
band misses no matches. Skewed cells are split into more tiles, whose pairs are distributed across
the cluster.
"""

import math
from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_digest

from milepost.llm.columns import nest_row, unnest_row, encode_utf8
from milepost.operators.components import with_component
from milepost.operators.joins import lookup_join
from milepost.operators.ranking import first_per_key
from milepost.scratch import materialize

_BITS, _SEED = 64, 42
_ROWS_PER_BATCH = 512


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash: the bits set in more than half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Every occurrence of a shingle
    counts. A text shorter than ``shingle_words`` forms a single shingle. Null texts and texts with
    no words have fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return arrow_udf(compute_fingerprints, "long")(encode_utf8(text))


def group_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Return ``doc_id``, the SimHash ``fingerprint`` and ``component_id`` for each input row.

    See ``group_fingerprints``. Texts without words are duplicates of each other.
    """
    fingerprints = documents.select(
        "doc_id", simhash("text", shingle_words).alias("fingerprint")
    )
    return group_fingerprints(materialize(fingerprints), radius)


def group_fingerprints(
    fingerprints: DataFrame, radius: int = 2, cell_size: int = 4096
) -> DataFrame:
    """Label each ``doc_id`` and ``fingerprint`` with the minimum id in its connected component.

    Two fingerprints share an edge if their Hamming distance is at most ``radius``. A row with a
    null id or fingerprint has no edges and uses its own id as ``component_id``. ``cell_size`` only
    affects performance.
    """
    fingerprints = fingerprints.select("doc_id", "fingerprint")
    min_doc_id = F.min("doc_id").cast("long").alias("node")
    nodes = materialize(fingerprints.dropna().groupBy("fingerprint").agg(min_doc_id))
    tile_pairs = _pair_tiles(_build_tiles(nodes, radius, cell_size), radius)
    edges = tile_pairs.mapInArrow(
        lambda batches: _find_edges(batches, radius), "one LONG, other LONG"
    )
    components = with_component(nodes, "node", materialize(edges), "component_id")
    component_id = when(col("doc_id").isNotNull(), coalesce("component_id", "doc_id"))
    joined = lookup_join(fingerprints, components, ["fingerprint"], "left")
    return joined.select("doc_id", "fingerprint", component_id.alias("component_id"))


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep the document with the minimum id in each group from ``group_near_duplicates``.

    Rows with the same id are deduplicated to one row. All rows with a null id are kept.
    """
    groups = group_near_duplicates(documents, shingle_words, radius)
    representatives = groups.where(col("doc_id") == col("component_id"))
    rows_with_id = nest_row(documents.where(col("doc_id").isNotNull()), "doc_id")
    deduplicated = first_per_key(rows_with_id, ["doc_id"], ["row.text"])
    canonical_docs = unnest_row(
        deduplicated.join(representatives, "doc_id", "left_semi")
    )
    return canonical_docs.union(documents.where(col("doc_id").isNull()))


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = [
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    ]
    digests = b"".join(map(xxh64_digest, map(b" ".join, zip(*shifted)), repeat(_SEED)))
    bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, _BITS)
    majority = bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2
    return int.from_bytes(np.packbits(majority).tobytes(), "big", signed=True)


def _build_band_masks(radius: int) -> np.ndarray:
    n_bands = radius + 1
    masks = [
        sum(1 << bit for bit in range(band, _BITS, n_bands)) for band in range(n_bands)
    ]
    return np.array(masks, np.uint64).view(np.int64)


def _build_tiles(nodes: DataFrame, radius: int, cell_size: int) -> DataFrame:
    """Group nodes by band, cell, popcount and part into tiles of up to about ``2 * cell_size``."""
    n_cells = max(1, math.ceil(nodes.count() / cell_size))
    bands = [
        col("fingerprint").bitwiseAND(mask)
        for mask in _build_band_masks(radius).tolist()
    ]
    cell_ids = array(*[pmod(xxhash64(band), lit(n_cells)) for band in bands])
    bucketed = nodes.select(
        "node", "fingerprint", posexplode(cell_ids).alias("band", "cell")
    )
    part_counts = bucketed.groupBy("band", "cell").agg(
        ceil(count("*") / (2 * cell_size)).alias("parts")
    )
    popcount = bit_count("fingerprint").alias("ones")
    part = pmod(xxhash64("fingerprint", "band"), "parts").alias("part")
    return materialize(
        lookup_join(bucketed, part_counts, ["band", "cell"])
        .groupBy("band", "cell", "parts", popcount, part)
        .agg(collect_list(struct("node", "fingerprint")).alias("tile"))
    )


def _pair_tiles(tiles: DataFrame, radius: int) -> DataFrame:
    """Pair each tile with the tiles in its cell whose popcount is 0 to ``radius`` higher."""
    replicated = tiles.withColumn(
        "partner", explode(sequence(lit(0), col("parts") - 1))
    )
    popcount_diff = col("gap")
    left_tiles = (
        replicated.withColumn("gap", explode(sequence(lit(0), lit(radius))))
        .where((popcount_diff > 0) | (col("part") <= col("partner")))
        .withColumn("ones", col("ones") + popcount_diff)
    )
    join_keys = ["band", "cell", "ones", "part", "partner"]
    right_tiles = replicated.select(
        "band", "cell", "ones", "partner", "part", "tile"
    ).toDF(*join_keys, "other")
    return left_tiles.join(right_tiles, join_keys).select("band", "tile", "other")


def _find_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield the edges in each tile pair, emitting an edge only for its first matching band."""
    masks = _build_band_masks(radius)
    for batch in batches:
        for band, *tiles in zip(
            batch["band"].to_pylist(), batch["tile"], batch["other"]
        ):
            (left_nodes, left_bits), (right_nodes, right_bits) = (
                [column.to_numpy() for column in tile.values.flatten()]
                for tile in tiles
            )
            for offset in range(0, len(left_bits), _ROWS_PER_BATCH):
                xor_matrix = (
                    left_bits[offset : offset + _ROWS_PER_BATCH, None] ^ right_bits
                )
                match_indices = np.flatnonzero(
                    np.bitwise_count(xor_matrix.view(np.uint64)) <= radius
                )
                match_xors = xor_matrix.ravel()[match_indices]
                first_matching_band = ((match_xors[:, None] & masks) == 0).argmax(
                    axis=1
                )
                edge_indices = match_indices[
                    (match_xors != 0) & (first_matching_band == band)
                ]
                if len(edge_indices):
                    rows, columns = np.divmod(edge_indices, len(right_bits))
                    endpoints = [left_nodes[offset + rows], right_nodes[columns]]
                    yield pa.record_batch(endpoints, ["one", "other"])
