"""Pack documents into training sequences using bounded-space online best-fit bin packing.

Pieces are distributed round-robin across shards, capped at the session's shuffle partition count.
Each task packs its shard in a single pass with a bounded number of open sequences. Within a shard,
pieces are processed in fixed-size buckets (waves), each sorted by descending length, so that short
pieces fill the gaps left by long ones.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substr,
    xxhash64,
)

from milepost.llm.tokens import ID_BYTES, Vocabulary, token_ids

CAPACITY = 2048
# Every shard ends with partly filled sequences, so avoid over-partitioning a small corpus.
_WAVES_PER_SHARD = 8


class BestFitPacker:
    """Best-fit bin packer that closes the fullest bin when more than ``limit`` are open.

    ``_rooms`` is a bitmask with bit ``n`` set while some open bin has exactly ``n`` tokens free, so
    finding either the tightest fit or the fullest bin is a lowest-set-bit lookup.
    """

    def __init__(self, capacity: int, limit: int):
        self._capacity, self._limit = capacity, limit
        self._bins: dict[int, list[int]] = {}
        self._rooms = self._open = self._made = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to a bin and return the bin ID and the item's offset within it."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece must hold 1 to {self._capacity} tokens, not {length}"
            )
        if fit_mask := self._rooms >> length:
            free_space = length + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            free_space, bin_id = self._capacity, self._made
            self._made += 1
        if free_space > length:
            self._put(bin_id, free_space - length)
        if self._open > self._limit:
            self._take(_lowest_set_bit(self._rooms))
        return bin_id, self._capacity - free_space

    def _put(self, bin_id: int, free_space: int) -> None:
        self._bins.setdefault(free_space, []).append(bin_id)
        self._rooms |= 1 << free_space
        self._open += 1

    def _take(self, free_space: int) -> int:
        if len(self._bins[free_space]) == 1:
            self._rooms ^= 1 << free_space
        self._open -= 1
        return self._bins[free_space].pop()


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = CAPACITY,
    separator: int = 0,
    open_bins: int = 1024,
) -> DataFrame:
    """Tokenize and split documents with ``cut_documents``, then pack them with ``pack_pieces``."""
    pieces = cut_documents(documents, vocabulary, capacity, separator)
    return pack_pieces(pieces, documents.count(), capacity, open_bins)


def cut_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = CAPACITY,
    separator: int = 0,
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (encoded as by ``token_ids``).
    The separator is appended to every document, so null or empty text yields a one-token piece.
    Only documents that exceed the capacity are split, and only their first piece can be short.
    Each input row is a separate document, even if its ID is null or duplicated.
    """
    ids = concat(
        token_ids("text", vocabulary), lit(separator.to_bytes(ID_BYTES, "little"))
    )
    n_tokens = floor(F.length("ids") / ID_BYTES)
    last_piece = floor((n_tokens - 1) / capacity).cast("int")
    end = n_tokens - (last_piece - col("piece")) * capacity
    start = greatest(end - capacity, lit(0))
    return (
        documents.select("doc_id", ids.alias("ids"))
        .withColumn("piece", explode(sequence(lit(0), last_piece)))
        .select(
            "doc_id",
            "piece",
            start.alias("start"),
            (end - start).alias("length"),
            substr("ids", start * ID_BYTES + 1, (end - start) * ID_BYTES).alias("ids"),
        )
    )


def pack_pieces(
    pieces: DataFrame, n_documents: int, capacity: int = CAPACITY, open_bins: int = 1024
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``; pieces in a sequence are contiguous.

    Requires ``doc_id`` and ``length``; other columns pass through. ``n_documents`` is used to size
    the shards and may be an estimate. A retried task produces the same sequences.
    """
    pieces = pieces.drop("sequence_id", "offset")
    n_waves = max(1, math.ceil(n_documents / open_bins))
    shuffle_partitions = int(
        pieces.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_shards = min(math.ceil(n_waves / _WAVES_PER_SHARD), shuffle_partitions)
    wave = pmod(xxhash64("doc_id"), lit(math.ceil(n_waves / n_shards)))

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = BestFitPacker(capacity, open_bins)
        base_id = TaskContext.get().partitionId() << 32
        for batch in batches:
            placements = [
                packer.place(length) for length in batch["length"].to_pylist()
            ]
            ids = pa.array([base_id + bin_id for bin_id, _ in placements], pa.int64())
            offsets = pa.array([offset for _, offset in placements], pa.int64())
            yield batch.append_column("sequence_id", ids).append_column(
                "offset", offsets
            )

    tiebreakers = [
        name for name in ("doc_id", "piece", "ids") if name in pieces.columns
    ]
    shards = pieces.repartition(n_shards).sortWithinPartitions(
        wave, desc("length"), *tiebreakers
    )
    return shards.mapInArrow(
        pack_shard, f"{pieces.schema.toDDL()}, sequence_id LONG, offset LONG"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
