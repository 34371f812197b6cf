"""Cross-document substring deduplication using difference-cover anchors.

A difference cover is a set of residues such that any two positions can be shifted into it by a
common offset smaller than the period. If a window of words occurs twice, both occurrences therefore
contain the same shorter *anchor* at a cover position, and hashing only those positions (6 in 31 for
50-word windows) misses no matches. Anchors shared by several documents are then expanded to all
enclosing windows, which are matched by a 128-bit hash. Occurrences are grouped by hash, never
compared pairwise.

Duplicate hashes within a chunk of documents are resolved map-side, and only one row per hash is
compared across chunks. This avoids task skew even if a passage appears in a third of the corpus.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_set, count, when
from xxhash import xxh3_128_digest

from milepost.llm.chunks import iter_chunks
from milepost.llm.columns import encode_utf8

# Perfect difference sets by period: every residue is the difference of two members.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed": _SPANS_TYPE,
    }
)
_RESULT_DDL = "text STRING, n_words LONG, n_removed LONG, removed ARRAY<STRUCT<start: LONG, end: LONG>>"


def remove_repeated_passages(documents: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Matching uses the original input, and
    sequences repeated only within one document are kept. ``text`` is replaced with the remaining
    words joined by single spaces. Adds ``n_words``, ``n_removed`` and ``removed`` (half-open spans
    of word positions).

    Returns one row per input row. A null text has no words. Rows with the same id are not
    deduplicated against each other, and rows with a null id are excluded from matching.
    """
    cover = _Cover.for_window(window)
    has_id = col("doc_id").isNotNull()
    texts = documents.where(has_id).select("doc_id", encode_utf8("text").alias("text"))
    anchors = _extract_hash_occurrences(
        texts, cover.anchor_hashes, ["hash"], settle_first=True
    )
    shared_anchors = _collect_hashes_per_document(
        anchors, ["hash"], lambda w: count("*").over(w) > 1
    )

    # Both joins keep all documents so that Spark can reuse a single shuffle of the texts.
    with_anchors = documents.select("doc_id", "text").join(
        shared_anchors, "doc_id", "left"
    )
    candidate_text = encode_utf8(when(col("hashes").isNotNull(), col("text")))
    candidates = with_anchors.select("doc_id", candidate_text.alias("text"), "hashes")
    windows = _extract_hash_occurrences(
        candidates, cover.window_hashes, ["hash", "check"], settle_first=False
    )
    duplicates = _collect_hashes_per_document(
        windows, ["hash", "check"], lambda w: col("doc_id") > F.min("doc_id").over(w)
    )

    def remove_spans(texts: pa.Array, hashes: pa.Array) -> pa.Array:
        chunk_results = (
            map(cover.cut, texts[chunk], hashes[chunk]) for chunk in iter_chunks(texts)
        )
        return pa.concat_arrays(
            [pa.array(list(rows), _RESULT_TYPE) for rows in chunk_results]
        )

    joined = documents.drop("removed").join(
        duplicates.toDF("doc_id", "removed"), "doc_id", "left"
    )
    result = joined.withColumn(
        "removed", arrow_udf(remove_spans, _RESULT_DDL)(encode_utf8("text"), "removed")
    )
    return result.withColumns(
        {name: col("removed")[name] for name in _RESULT_TYPE.names}
    )


class _NormalizedText:
    """Text normalized to single spaces, so that any word sequence is a contiguous byte slice."""

    def __init__(self, text: pa.Scalar):
        words = text.as_py().split()
        self.count = len(words)
        self._joined = b" ".join([*words, b""])
        space_offsets = np.flatnonzero(
            np.frombuffer(self._joined, np.uint8) == ord(" ")
        )
        self._starts = np.append(0, space_offsets + 1)

    def runs(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Return the bytes of each ``[start, end)`` word span, including a trailing space."""
        slices = map(slice, self._starts[starts].tolist(), self._starts[ends].tolist())
        return map(self._joined.__getitem__, slices)

    def hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Return the 128-bit hash of the ``length`` words at each start, as two int64 values."""
        digests = b"".join(map(xxh3_128_digest, self.runs(starts, starts + length)))
        return np.frombuffer(digests, "<i8").reshape(-1, 2)


@dataclass(frozen=True)
class _Cover:
    """Per-document hashing and span removal for a fixed window length."""

    window: int
    period: int

    @classmethod
    def for_window(cls, window: int) -> "_Cover":
        """Return the sparsest cover whose anchors span at least a third of the window."""
        if window < 1:
            raise ValueError("a window must hold at least one word")
        return cls(
            window,
            max(
                period for period in DIFFERENCE_COVERS if period <= window - window // 3
            ),
        )

    def anchor_hashes(self, text: pa.Scalar) -> np.ndarray:
        return self._anchors(_NormalizedText(text))[1]

    def window_hashes(
        self, text: pa.Scalar, shared_anchors: pa.ListScalar
    ) -> np.ndarray:
        """Hash every window that contains a shared anchor."""
        if not shared_anchors.is_valid:
            return np.empty((0, 2), np.int64)
        words = _NormalizedText(text)
        positions, hashes = self._anchors(words)
        positions = positions[np.isin(hashes[:, 0], shared_anchors.values.to_numpy())]
        starts = np.arange(words.count - self.window + 1)
        has_anchor = np.searchsorted(positions, starts) < np.searchsorted(
            positions, starts + self.period
        )
        return words.hashes(starts[has_anchor], self.window)

    def cut(
        self, text: pa.Scalar, duplicate_hashes: pa.ListScalar
    ) -> tuple[bytes, int, int, list]:
        """Remove the windows whose hash is in ``duplicate_hashes``."""
        words = _NormalizedText(text)
        starts = np.arange(
            words.count - self.window + 1 if duplicate_hashes.is_valid else 0
        )
        if len(starts):
            hashes = words.hashes(starts, self.window)[:, 0]
            starts = starts[np.isin(hashes, duplicate_hashes.values.to_numpy())]
        is_span_start = np.diff(starts, prepend=-np.inf) > self.window
        span_starts = starts[is_span_start]
        span_ends = starts[np.roll(is_span_start, -1)] + self.window
        remaining_text = b"".join(
            words.runs(np.append(0, span_ends), np.append(span_starts, words.count))
        )
        return (
            remaining_text[:-1],
            words.count,
            (span_ends - span_starts).sum(),
            list(zip(span_starts, span_ends)),
        )

    def _anchors(self, words: _NormalizedText) -> tuple[np.ndarray, np.ndarray]:
        anchor_length = self.window - self.period + 1
        period_starts = np.arange(
            0, words.count if words.count >= self.window else 0, self.period
        )
        positions = np.add.outer(period_starts, DIFFERENCE_COVERS[self.period]).ravel()
        positions = positions[positions + anchor_length <= words.count]
        return positions, words.hashes(positions, anchor_length)


def _extract_hash_occurrences(
    texts: DataFrame,
    hash_fn: Callable[..., np.ndarray],
    keys: Sequence[str],
    settle_first: bool,
) -> DataFrame:
    """Return each row's hashes from ``hash_fn`` with its ``doc_id``, pre-aggregated per chunk.

    For each hash, the smallest ``doc_id`` in a chunk is its representative across chunks. The other
    documents are known duplicates and are flagged ``settled``. With ``settle_first``, a
    representative that has duplicates in its chunk is also emitted as a ``settled`` row.
    """

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk] for batch in batches for chunk in iter_chunks(batch["text"])
        ):
            hashes = list(map(hash_fn, *rows.drop_columns("doc_id").columns))
            doc_ids = np.repeat(
                rows["doc_id"].fill_null(0).to_numpy(), list(map(len, hashes))
            )
            columns = [*np.concatenate(hashes).T[: len(keys)], doc_ids.astype(np.int64)]
            order = np.lexsort(columns[::-1])
            columns = [column[order] for column in columns]
            is_first = _differs_from_previous(columns[:-1])
            is_duplicate = _differs_from_previous(columns) & ~is_first
            is_resolved = is_duplicate
            if settle_first:
                group_ids = np.cumsum(is_first)
                is_resolved = is_duplicate | is_first & np.isin(
                    group_ids, group_ids[is_duplicate]
                )
            for mask, flag in ((is_first, False), (is_resolved, True)):
                output_columns = [column[mask] for column in columns] + [
                    np.full(mask.sum(), flag)
                ]
                yield pa.record_batch(output_columns, [*keys, "doc_id", "settled"])

    schema = ", ".join(f"{name} LONG" for name in [*keys, "doc_id"])
    return texts.mapInArrow(hash_batches, f"{schema}, settled BOOLEAN")


def _differs_from_previous(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Return a mask of rows that differ from the previous row; the first row is always True."""
    changed = np.arange(len(columns[0])) == 0
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def _collect_hashes_per_document(
    occurrences: DataFrame,
    keys: Sequence[str],
    predicate: Callable[[WindowSpec], Column],
) -> DataFrame:
    """Collect each document's ``hashes`` that are ``settled`` or match the window predicate."""
    window_spec = Window.partitionBy(*keys, when(col("settled"), col("doc_id")))
    flagged = occurrences.withColumn(
        "qualifies", col("settled") | predicate(window_spec)
    )
    return (
        flagged.where("qualifies")
        .groupBy("doc_id")
        .agg(collect_set("hash").alias("hashes"))
    )
