"""Byte-level BPE token counts and ids, computed with vectorized merges.

The distinct pre-tokens in a chunk of texts form one ragged array. Each iteration merges the
lowest-ranked pair of every sequence at once and drops sequences with no merges left. The resulting
tokens match the output of the ``tokenizers`` library. No shuffle is required.
"""

import json
import os
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, octet_length

from milepost.llm.chunks import compute_byte_offsets, iter_chunks
from milepost.llm.columns import encode_utf8
from milepost.llm.pretokens import find_pretoken_offsets

ID_BYTES = 4
_NO_MERGE = np.iinfo(np.uint32).max
_REMOVED_TOKEN = -1


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """A byte-level BPE vocabulary. ``pairs`` and ``merged_ids`` are ordered by merge rank.

    ``joinable[a, b]`` is True if any merge crosses a boundary between bytes ``a`` and ``b``.
    """

    size: int
    byte_ids: np.ndarray
    pairs: pd.Index
    merged_ids: np.ndarray
    joinable: np.ndarray
    special_ids: Mapping[bytes, int]

    @classmethod
    def load(
        cls, name: str = "byte_bpe_50k.json", folder: str | None = None
    ) -> "Vocabulary":
        """Load a ``tokenizers`` JSON file, by default from ``$TOKENIZER_DIR``."""
        config = json.loads(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()
        )
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_plain_byte_level = (
            pre_tokenizer.get("type") == "ByteLevel"
            and not pre_tokenizer["add_prefix_space"]
        )
        if config["normalizer"] or not is_plain_byte_level:
            raise ValueError(f"{name} is not a plain byte-level BPE vocabulary")
        ids = config["model"]["vocab"]
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        symbols = _byte_symbols()
        boundary_pairs = {left[-1] + right[0] for left, right in merges}
        return cls(
            size=len(ids),
            byte_ids=np.array([ids[symbol] for symbol in symbols], np.int32),
            pairs=pd.Index(
                [ids[left] * len(ids) + ids[right] for left, right in merges]
            ),
            merged_ids=np.array(
                [ids[left + right] for left, right in merges], np.int32
            ),
            joinable=np.array(
                [
                    [left + right in boundary_pairs for right in symbols]
                    for left in symbols
                ]
            ),
            special_ids={
                token["content"].encode(): token["id"]
                for token in config["added_tokens"]
            },
        )

    def count(self, texts: pa.Array) -> pa.Array:
        """Count the tokens in each UTF-8 text."""
        encodings, pretoken_indices, text_offsets = self._spell(texts)
        cumulative_counts = np.cumsum(
            np.append(0, encodings.value_lengths().take(pretoken_indices)),
            dtype=np.int64,
        )
        return pa.array(np.diff(cumulative_counts[text_offsets]))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each UTF-8 text as token ids, packed as little-endian unsigned 32-bit integers."""
        encodings, pretoken_indices, text_offsets = self._spell(texts)
        encoded = encodings.take(pretoken_indices)
        ids = encoded.values.to_numpy().astype("<u4")
        ids_per_text = np.split(ids, encoded.offsets.to_numpy()[text_offsets[1:-1]])
        return pa.array([text_ids.tobytes() for text_ids in ids_per_text], pa.binary())

    def _spell(self, texts: pa.Array) -> tuple[pa.Array, pa.Array, np.ndarray]:
        """Pre-tokenize the texts and encode each distinct pre-token.

        Returns the token ids of each distinct pre-token, the dictionary index of every pre-token,
        and each text's offset into those indices.
        """
        data = b"".join(texts.to_pylist())
        text_byte_offsets = compute_byte_offsets(texts)
        offsets = find_pretoken_offsets(data, text_byte_offsets, self.special_ids)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        pretokens = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        dict_encoded = pretokens.dictionary_encode()
        distinct = dict_encoded.dictionary
        starts = compute_byte_offsets(dict_encoded.dictionary)
        ids = self._merge(
            np.frombuffer(distinct.buffers()[2], np.uint8, starts[-1]), starts
        )
        for special_token, special_id in self.special_ids.items():
            if (index := distinct.index(special_token).as_py()) >= 0:
                ids[starts[index] : starts[index + 1]] = _REMOVED_TOKEN
                ids[starts[index]] = special_id
        token_positions = np.flatnonzero(ids != _REMOVED_TOKEN)
        encodings = pa.LargeListArray.from_arrays(
            np.searchsorted(token_positions, starts), ids[token_positions]
        )
        return (
            encodings,
            dict_encoded.indices,
            np.searchsorted(offsets, text_byte_offsets),
        )

    def _merge(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Apply BPE merges and return the token id starting at each byte, or ``_REMOVED_TOKEN``."""
        ids = self.byte_ids[data]
        # Splitting where no merge can cross gives the same tokens in fewer passes on long inputs.
        is_boundary = np.zeros(len(ids) + 1, bool)
        is_boundary[1:-1] = ~self.joinable[data[:-1], data[1:]]
        is_boundary[offsets] = True
        # Track the symbols of unfinished sequences and the merge rank of each with its successor.
        positions = np.arange(len(ids))
        lengths = np.diff(np.flatnonzero(is_boundary))
        ranks = self._ranks(ids, np.roll(ids, -1))
        while len(positions):
            ends = np.cumsum(lengths)
            ranks[ends - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, ends - lengths)
            target_ranks = np.repeat(min_ranks, lengths)
            is_active = target_ranks != _NO_MERGE
            merge_indices = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == target_ranks))
            )
            ids[positions[merge_indices]] = self.merged_ids[ranks[merge_indices]]
            ids[positions[merge_indices + 1]] = _REMOVED_TOKEN
            is_active[merge_indices + 1] = False
            is_merged = np.zeros(len(positions), bool)
            is_merged[merge_indices] = True
            lengths = np.add.reduceat(is_active, ends - lengths, dtype=np.int64)[
                min_ranks != _NO_MERGE
            ]
            active = np.flatnonzero(is_active)
            positions = positions[active]
            ranks = ranks[active]
            merged = np.flatnonzero(is_merged[active])
            stale = np.concatenate([merged - 1, merged])
            ranks[stale] = self._ranks(
                ids[positions[stale]], ids[positions.take(stale + 1, mode="clip")]
            )
        return ids

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        # Unknown pairs get index -1, which wraps to _NO_MERGE when cast to uint32.
        return self.pairs.get_indexer(left.astype(np.int64) * self.size + right).astype(
            np.uint32
        )


def token_count(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Count the tokens in the full text, returning 0 for null or empty text.

    No BOS or EOS token is added. A special token inside the text counts as one token.
    """
    return _make_chunked_udf(vocabulary.count, "long")(encode_utf8(text))


def token_ids(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Return a binary column of little-endian uint32 token ids, tokenized as in ``token_count``."""
    return _make_chunked_udf(vocabulary.encode, "binary")(encode_utf8(text))


def count_tokens(
    documents: DataFrame, vocabulary: Vocabulary, limit: int = 1024
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` columns, treating null text as empty."""
    size_columns = {
        "n_bytes": coalesce(octet_length("text"), lit(0)).cast("long"),
        "n_tokens": token_count("text", vocabulary),
    }
    return documents.withColumns(size_columns).withColumn(
        "over_limit", col("n_tokens") > limit
    )


def _make_chunked_udf(
    chunk_fn: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    def tokenize(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [chunk_fn(texts[chunk]) for chunk in iter_chunks(texts)]
        )

    return arrow_udf(tokenize, return_type)


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of overlapping pairs (e.g. "aaaa"), starting from the left."""
    is_run_start = np.diff(positions, prepend=-2) != 1
    return positions[
        (positions - np.maximum.accumulate(positions * is_run_start)) % 2 == 0
    ]


def _byte_symbols() -> list[str]:
    """Return each byte's vocabulary symbol, remapping space and non-printables to U+0100 and up."""
    remapped = [
        byte for byte in range(256) if chr(byte) == " " or not chr(byte).isprintable()
    ]
    return [
        chr(256 + remapped.index(byte) if byte in remapped else byte)
        for byte in range(256)
    ]
