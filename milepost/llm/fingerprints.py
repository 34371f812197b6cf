"""Homomorphic multiset fingerprints of paragraphs, implemented with built-in Spark functions.

Each paragraph (a non-empty line) is hashed to a vector of 128 lanes, and a fingerprint is the sum
of its paragraphs' vectors modulo 2^32, stored as 512 bytes. Fingerprints therefore ignore order,
count duplicates, and can be updated incrementally from just the added or removed paragraphs. Based
on Bellare and Micciancio, "A New Paradigm for Collision-Free Hashing" (1997).

The first 16 lanes hold a paragraph's SHA-512 digest and determine equality, and the next lane is
the paragraph count. Each paragraph also sets exactly one of the remaining mark lanes, which are
used to estimate how many paragraphs two texts share. No text is long enough for duplicates to wrap
around to zero. These sizes protect against accidental collisions, not adversarial ones.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    col,
    concat,
    conv,
    greatest,
    lit,
    log,
    lpad,
    sequence,
    sha2,
    size,
    split,
    substr,
    transform,
    unhex,
    when,
    zip_with,
)

from milepost.llm.columns import let

_DIGEST_LANES, _MARK_LANES = 16, 111
_COUNT_LANE = _DIGEST_LANES
_FIRST_MARK_LANE = _DIGEST_LANES + 1
_LANES = _FIRST_MARK_LANE + _MARK_LANES
_LANE_BYTES, _LANE_MASK = 4, 2**32 - 1


def fingerprint(text: Column | str) -> Column:
    """Compute the fingerprint of a text. Null or empty text yields all zeros."""
    paragraphs = array_remove(split(coalesce(text, lit("")), "\n"), "")
    return _pack_lanes(
        aggregate(
            paragraphs,
            _zeros(_LANES),
            lambda acc, paragraph: _add_vectors(acc, _paragraph_vector(paragraph)),
        )
    )


def update_fingerprint(doc_fingerprint: Column, text: Column) -> Column:
    """Add the paragraphs of ``text`` to a document's fingerprint."""
    return _pack_lanes(
        _add_vectors(_unpack_lanes(doc_fingerprint), _unpack_lanes(fingerprint(text)))
    )


def delete(doc_fingerprint: Column, text: Column) -> Column:
    """Remove the paragraphs of ``text`` from a document's fingerprint."""
    return _pack_lanes(
        _add_vectors(
            _unpack_lanes(doc_fingerprint), _unpack_lanes(fingerprint(text)), sign=-1
        )
    )


def paragraph_count(doc_fingerprint: Column) -> Column:
    """Return the number of paragraphs in a fingerprint, including duplicates."""
    return _lane(doc_fingerprint, lit(_COUNT_LANE))


def estimate_jaccard_similarity(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two fingerprints' paragraphs; return 1 only if equal.

    Shared paragraphs cancel out, so the fraction of matching mark lanes estimates the number of
    unshared paragraphs, as in linear counting (Whang et al., 1990). Returns 0 if no non-zero mark
    lane matches, which is also expected once more than about 500 paragraphs differ.
    """
    n_total = paragraph_count(left) + paragraph_count(right)

    def estimate_from_matches(lanes: Column) -> Column:
        n_unshared = log(size(lanes) / _MARK_LANES) / math.log(1 - 1 / _MARK_LANES)
        n_unshared = greatest(n_unshared, lit(1))
        min_shared = size(array_remove(lanes, 0))
        n_shared = greatest((n_total - n_unshared) / 2, min_shared)
        return when(
            min_shared > 0, n_shared / greatest(n_total - n_shared, n_shared + 1)
        ).otherwise(0.0)

    mark_lanes = [
        _unpack_lanes(packed, first=_FIRST_MARK_LANE) for packed in (left, right)
    ]
    matching_lanes = array_compact(zip_with(*mark_lanes, lambda x, y: when(x == y, x)))
    return when(left == right, 1.0).otherwise(
        let(matching_lanes, estimate_from_matches)
    )


def with_fingerprint(documents_df: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` column computed from each row's text, without a shuffle."""
    return documents_df.withColumn("fingerprint", fingerprint("text"))


def sum_fingerprints(documents_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the ``fingerprint`` column per group to get the fingerprint of all its paragraphs.

    The sums can be used to compare two copies of a corpus regardless of ordering or partitioning.
    """
    lanes_df = documents_df.select(
        *keys, _unpack_lanes(col("fingerprint")).alias("fingerprint")
    )
    # Sum as decimal, since a long would overflow at a few billion documents.
    sums = [
        F.sum(col("fingerprint")[lane].cast("decimal(20)")) for lane in range(_LANES)
    ]
    modular_sums = transform(
        array(*sums), lambda total: (total % (_LANE_MASK + 1)).cast("long")
    )
    return lanes_df.groupBy(*keys).agg(_pack_lanes(modular_sums).alias("fingerprint"))


def _paragraph_vector(paragraph: Column) -> Column:
    def build_vector(digest: Column) -> Column:
        lane = (digest[0] % _MARK_LANES).cast("int")
        mark = array(digest[1].bitwiseOR(1))
        return concat(
            digest, lit([1]), _zeros(lane), mark, _zeros(_MARK_LANES - 1 - lane)
        )

    return let(
        _unpack_lanes(unhex(sha2(paragraph, 512)), end=_DIGEST_LANES), build_vector
    )


def _add_vectors(left: Column, right: Column, sign: int = 1) -> Column:
    return zip_with(left, right, lambda x, y: (x + sign * y).bitwiseAND(_LANE_MASK))


def _zeros(count: Column | int) -> Column:
    return array_repeat(lit(0).cast("long"), count)


def _lane(packed: Column, index: Column) -> Column:
    hex_digits = F.hex(substr(packed, index * _LANE_BYTES + 1, lit(_LANE_BYTES)))
    return conv(hex_digits, 16, 10).cast("long")


def _unpack_lanes(packed: Column, first: int = 0, end: int = _LANES) -> Column:
    indices = sequence(lit(first), lit(end - 1))
    return let(
        packed, lambda data: transform(indices, lambda index: _lane(data, index))
    )


def _pack_lanes(lanes: Column) -> Column:
    hex_digits = transform(lanes, lambda lane: lpad(F.hex(lane), 2 * _LANE_BYTES, "0"))
    return unhex(array_join(hex_digits, ""))
