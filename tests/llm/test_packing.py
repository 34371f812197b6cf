import math
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from milepost.llm import queries
from milepost.llm.packing import (
    BestFitPacker,
    assemble_sequences,
    pack_documents,
    pack_pieces,
)
from tests.llm import corpus


def _assert_gapless(pieces: list[dict], capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@given(lengths=st.lists(st.integers(1, 20), max_size=60), limit=st.integers(1, 5))
def test_bitset_placement_matches_linear_search_of_open_bins(lengths, limit):
    packer, free_capacities = BestFitPacker(20, limit), []
    for length in lengths:
        free_capacity = min(
            (free for free in free_capacities if free >= length), default=20
        )
        assert packer.place(length)[1] == 20 - free_capacity
        if free_capacity < 20:
            free_capacities.remove(free_capacity)
        free_capacities = sorted(
            filter(None, [*free_capacities, free_capacity - length])
        )[-limit:]


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="1 to 20"):
        BestFitPacker(20, 2).place(21)


def test_sample_corpus_is_chunked_correctly_and_packed_efficiently(
    spark, sample_tables, library_ids
):
    expected = []
    for row in corpus.listed(queries.read_corpus(spark, sample_tables)):
        token_ids = np.array([*library_ids(row["text"]), 0], "<u4")
        start = 0
        split_points = range(len(token_ids) % 2048 or 2048, len(token_ids), 2048)
        for piece_index, piece_tokens in enumerate(np.split(token_ids, split_points)):
            expected.append(
                (
                    row["doc_id"],
                    piece_index,
                    start,
                    len(piece_tokens),
                    zlib.crc32(piece_tokens),
                )
            )
            start += len(piece_tokens)
    pieces = corpus.listed(queries.packed_pieces(spark, sample_tables))
    assert sorted(tuple(piece.values())[:5] for piece in pieces) == expected
    min_sequences = math.ceil(sum(piece["length"] for piece in pieces) / 2048)
    assert _assert_gapless(pieces, 2048) <= min_sequences * 1.005


def test_edge_case_rows_round_trip_through_packed_sequences(
    spark, vocabulary, library_ids
):
    texts = [*corpus.EDGE_CASE_TEXTS, " a" * 15, " a" * 16, " a" * 31]
    rows = [(index, text, None) for index, text in enumerate(texts)]
    rows += [(None, "no id", None)] + [(99, "same row", None)] * 40
    documents_df = corpus.with_conflicting_columns(corpus.table(spark, rows))
    packed_df = pack_documents(documents_df, vocabulary, capacity=16, open_bins=2)
    pieces = corpus.listed(packed_df, "piece")
    _assert_gapless(pieces, 16)
    assert (
        len({piece["sequence_id"] >> 32 for piece in pieces if piece["doc_id"] == 99})
        > 1
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    actual = defaultdict(list)
    expected = defaultdict(list)
    for piece in pieces:
        token_ids = np.frombuffer(sequences[piece["sequence_id"]], "<u4")
        actual[piece["doc_id"]] += token_ids[piece["offset"] :][
            : piece["length"]
        ].tolist()
    for doc_id, text, _ in rows:
        expected[doc_id] += [*library_ids(text), 0]
    assert actual == expected


def test_shard_count_is_capped_at_shuffle_partitions(spark):
    lengths_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "1 + pmod(hash(id), 700) AS length"
    )
    pieces = corpus.listed(pack_pieces(lengths_df, 20_000, open_bins=64))
    shards = {piece["sequence_id"] >> 32 for piece in pieces}
    assert len(shards) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert (
        _assert_gapless(pieces, 2048)
        <= 1.02 * sum(piece["length"] for piece in pieces) / 2048
    )


def test_empty_input_returns_no_pieces(spark, vocabulary):
    assert pack_documents(corpus.table(spark, []), vocabulary).collect() == []
